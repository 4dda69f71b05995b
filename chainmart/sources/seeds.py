"""Headerless CSV hand-offs: staging a day's minutes and loading seed files.

CSV binds by position, so the columns are always written and read in declared order
with an explicit schema.  Loads fail fast: one malformed line fails the whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainmart import schemas


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headerless CSV, columns in the frame's order; ``single_file`` for small hand-offs."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every CSV file under ``path`` with ``schema``; any bad line fails the read."""
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)


def load_seed_tables(spark: SparkSession, folders: dict[str, str]) -> dict[str, DataFrame]:
    """Load each stored table's seed folder (``block_price``, ``transactions``,
    ``model_input``, ``model_prediction``) with that table's declared schema."""
    unknown = set(folders) - set(schemas.STORED)
    if unknown:
        raise ValueError(f"no declared schema for {sorted(unknown)}")
    return {name: read_csv(spark, path, schemas.STORED[name]) for name, path in folders.items()}
