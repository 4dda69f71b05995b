"""JSON messages at the edges: one unkeyed JSON object per row.

A text folder stands in for a topic here; with the Kafka connector on the classpath
the same ``value`` column is written with ``format("kafka")``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def json_value(columns: Sequence[str]):
    """The named columns as one JSON object text; nulls are written as null and
    timestamps as ISO-8601 instants."""
    return F.to_json(F.struct(*columns), {"timestampFormat": ISO_INSTANT, "ignoreNullFields": "false"})


def encode_json(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``value`` = the row (or ``columns``) as one JSON object."""
    return df.select(json_value(list(columns or df.columns)).alias("value"))


def publish_json(df: DataFrame, path: str, order_by: Sequence[str] | None = None,
                 columns: Sequence[str] | None = None) -> None:
    """Write each row as one JSON message, in ``order_by`` order across the output files.

    ``path`` must not exist yet: publishing never replaces earlier messages."""
    rows = df.orderBy(*order_by) if order_by else df
    encode_json(rows, columns).write.mode("errorifexists").text(path)


def read_json_messages(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse published messages back with their declared schema."""
    return spark.read.schema(schema).option("timestampFormat", ISO_INSTANT).json(path)


# Sources of files need a declared schema; topics bring their own.
FILE_FORMATS = ("parquet", "json", "orc")
MESSAGE = "partition int, offset long, timestamp timestamp, key string, value string"


@dataclass
class Topic:
    """A message source or sink: any format of Spark's with its options, such as a path, or servers and a topic's name."""

    options: dict[str, str]
    format: str = "parquet"

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """``position``, ``timestamp`` and ``value`` of each message, from the earliest one unless the options say otherwise.

        Offsets only count within a partition.  Messages are ordered by timestamp, then
        ``position``, which puts the partition before the offset.
        """
        reader = spark.readStream.format(self.format)
        if self.format in FILE_FORMATS:
            reader = reader.schema(MESSAGE)
        elif self.format == "kafka":
            reader = reader.option("startingOffsets", "earliest")
        position = F.shiftleft(F.coalesce(F.col("partition"), F.lit(0)).cast("long"), 48).bitwiseOR(F.col("offset").cast("long"))
        return reader.options(**self.options).load().select(position.alias("position"), "timestamp", F.col("value").cast("string"))

    def publish(self, messages: DataFrame) -> None:
        """Append messages as made by :func:`keyed_messages`."""
        if self.format not in FILE_FORMATS:  # a broker numbers them itself
            messages = messages.select("key", "value")
        messages.write.format(self.format).options(**self.options).mode("append").save()


def keyed_messages(df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each row as a message of ``columns`` in JSON, stamped with the first of ``order_by``.

    All messages of a key are written by one task in order, so a topic keeps that order however
    many partitions it has.
    """
    rows = df.repartition(key).sortWithinPartitions(*order_by)
    return rows.select(F.spark_partition_id().alias("partition"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
                       F.col(order_by[0]).alias("timestamp"), F.col(key).cast("string").alias("key"), json_value(columns).alias("value"))
