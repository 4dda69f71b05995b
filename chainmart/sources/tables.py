"""Read the input tables with their declared schemas.

Each table is ``<base_dir>/<name>.parquet``.  The schema is always given, never
inferred, so a changed upstream file fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chainmart import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """One input table, read with ``schema`` (default: its declared schema)."""
    return spark.read.schema(schema or schemas.INPUTS[name]).parquet(table_path(base_dir, name))


def node_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "node_blocks")


def price_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_feed")


def oracle_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "oracle_reads")


def feed_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_rounds")


def chain_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "chain_transactions")


def rollup_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the transaction columns the minute rollup uses; the wide ``input`` is never read."""
    return read_table(spark, base_dir, "chain_transactions", schemas.ROLLUP_TRANSACTIONS)


def node_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "node_metrics")


def sentiment_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sentiment_readings")


def scaler_params(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scaler_params")


def score_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_weights")
