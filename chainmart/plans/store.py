"""Keyed tables on plain Parquet.

A stored table is a Parquet folder, optionally partitioned by a column derived from
its key (a block range, a day), so a key never moves between partitions.  A merge
rewrites only the partitions its rows touch:

1. the touched partitions' current rows are merged with the new rows (by key, or by
   the newest version when the table tracks one) and staged in a sibling folder;
2. the staged partitions replace the live ones with a dynamic partition overwrite.

A merge with a token can be repeated after a failure: a complete stage (its ``_SUCCESS``
marker) is then used again, so that step 2 does not start from half-replaced partitions.
The stage is removed once the table is written.  A token names one merge for ever, so a
stream's token holds the stream's own id beside the batch number.  The first merge into an
empty table needs no stage.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainmart.session import delete_dir


class KeyClash(RuntimeError):
    """An append found keys that are already stored; nothing was written."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


class StoredTable:
    """A keyed Parquet table.

    ``schema`` lists the declared columns; ``extra`` columns (such as a source version)
    are stored too but not returned by :meth:`read`.  ``partition_by`` is a
    (column name, expression) pair computed from the row.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str],
                 partition_by: tuple[str, Column] | None = None, version: str | None = None,
                 extra: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.partition_by = partition_by
        self.version = version
        self.extra = list(extra) + ([version] if version and version not in extra else [])

    # -- reading -----------------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/_SUCCESS") or (
            self.partition_by is not None and path_exists(self.spark, self.path)
            and self._has_data())

    def _has_data(self) -> bool:
        return self._holds_data(self.path)

    def _holds_data(self, path: str) -> bool:
        fs, hpath = _hadoop_path(self.spark, path)
        if not fs.exists(hpath):
            return False
        return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hpath))

    def partition_path(self, value) -> str:
        return f"{self.path}/{self.partition_by[0]}={value}"

    def read_partition(self, *values) -> DataFrame:
        """The declared columns of the partitions named, without listing the others."""
        paths = [path for path in map(self.partition_path, values) if path_exists(self.spark, path)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append_to_partition(self, rows: DataFrame, value) -> None:
        """Add rows with new keys to partition ``value`` (created if missing) in one write
        job; the partition's existing files are left as they are."""
        columns = [c for c in self._stored_columns() if c != self.partition_by[0]]
        rows.select(*columns).coalesce(1).write.mode("append").parquet(self.partition_path(value))

    def append_partition(self, rows: DataFrame, value) -> None:
        """Write rows that all fall in partition ``value``, which must not exist yet.

        A single write job: Spark commits the partition whole or not at all.
        """
        target = self.partition_path(value)
        if path_exists(self.spark, target):
            raise KeyClash(f"partition {target} is already stored")
        columns = [c for c in self._stored_columns() if c != self.partition_by[0]]
        rows.select(*columns).coalesce(1).write.mode("errorifexists").parquet(target)

    def read_all(self) -> DataFrame:
        """The stored rows with their extra and partition columns."""
        return self.spark.read.parquet(self.path)

    def read(self) -> DataFrame:
        """The declared columns of the stored rows (empty, typed, if nothing is stored)."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        raw = self.read_all()
        return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    # -- writing -----------------------------------------------------------------
    def _with_partition(self, rows: DataFrame) -> DataFrame:
        if self.partition_by is None:
            return rows
        name, expr = self.partition_by
        return rows.withColumn(name, expr)

    def _stored_columns(self) -> list[str]:
        cols = [f.name for f in self.schema.fields] + self.extra
        if self.partition_by is not None:
            cols.append(self.partition_by[0])
        return cols

    def _combine(self, old: DataFrame, new: DataFrame) -> DataFrame:
        cols = self._stored_columns()
        old, new = old.select(*cols), new.select(*cols)
        if self.version is None:
            return old.join(new.select(*self.key), self.key, "left_anti").unionByName(new)
        rest = [c for c in cols if c not in self.key]
        newest = F.max_by(F.struct(*rest), F.col(self.version)).alias("r")
        return old.unionByName(new).groupBy(*self.key).agg(newest).select(*self.key, "r.*")

    def _touched(self, rows: DataFrame) -> list:
        # Partition values are coarse (block ranges, days), so this list stays small.
        name = self.partition_by[0]
        return [r[0] for r in rows.select(name).distinct().collect()]

    def merge(self, rows: DataFrame, token: str | None = None, touched: list | None = None) -> None:
        """Upsert ``rows`` by key.  Rows must hold one row per key unless the table
        keeps a version, in which case the newest version of each key wins.

        ``touched`` may name the partition values the rows fall in, when the caller
        knows them, to save a pass over the rows.
        """
        new = self._with_partition(rows)
        token = token or uuid.uuid4().hex
        stage = f"{self.path}.staging/{token}"
        if not self.exists():
            columns = self._stored_columns()
            self._write(self._combine(new.limit(0), new) if self.version else new.select(*columns), self.path)
            return
        if not path_exists(self.spark, f"{stage}/_SUCCESS"):
            old = self.read_all()
            if self.partition_by is not None:
                touched = touched if touched is not None else self._touched(new)
                if not touched:
                    return
                old = old.filter(F.col(self.partition_by[0]).isin(touched))
            self._write(self._combine(old, new), stage)
        if self._holds_data(stage):
            self._write(self.spark.read.parquet(stage).select(*self._stored_columns()), self.path)
        delete_dir(self.spark, stage)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Write ``rows`` in place of all rows of the partitions that they fall in.

        ``rows`` hold the partition column, and each partition whole in one task.  Nothing is staged:
        the caller must be able to make the same rows again after a failure.
        """
        (rows.select(*self._stored_columns()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd").partitionBy(self.partition_by[0]).parquet(self.path))

    def _write(self, rows: DataFrame, path: str) -> None:
        """Write rows to ``path``, replacing only the partitions that they fall in."""
        writer = rows.write.mode("overwrite")
        if self.partition_by is not None:
            # One task per partition value: each partition is written as one file.
            writer = (rows.repartition(F.col(self.partition_by[0])).write.mode("overwrite")
                      .option("partitionOverwriteMode", "dynamic").partitionBy(self.partition_by[0]))
        writer.parquet(path)


def serial_id_for(stored: DataFrame, key: str, value, id_col: str) -> tuple[int, bool]:
    """(id, already stored): the stored id of ``key == value``, else one more than the
    largest stored id.  One aggregate over the stored table."""
    row = stored.agg(F.max(id_col).alias("top"),
                     F.max(F.when(F.col(key) == F.lit(value), F.col(id_col))).alias("mine")).collect()[0]
    if row["mine"] is not None:
        return row["mine"], True
    return (row["top"] or 0) + 1, False


def serial_ids(new_rows: DataFrame, stored: DataFrame, key: str, id_col: str) -> DataFrame:
    """Give each new row the stored id of its key, or the next ids after the largest
    stored id, in key order.  Used for the day-keyed feature and prediction tables,
    which hold one row per day."""
    known = stored.select(key, F.col(id_col).alias("_known"))
    top = stored.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_top")).collect()[0]["_top"]
    joined = new_rows.drop(id_col).join(known, key, "left")
    fresh = F.row_number().over(Window.partitionBy(F.col("_known").isNull()).orderBy(key))
    assigned = F.coalesce(F.col("_known"), F.lit(top) + fresh).cast("int")
    return joined.withColumn(id_col, assigned).select(*new_rows.columns)
