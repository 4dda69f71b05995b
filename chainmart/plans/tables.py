"""The four stored tables and where their rows come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainmart import schemas
from chainmart.functions import chain
from chainmart.operators import blocks as block_ops
from chainmart.operators import prices as price_ops
from chainmart.plans.store import StoredTable

# block_price is partitioned by ranges of this many block numbers: a merge of a few new
# blocks rewrites one range, and a range never holds more than this many rows.
BLOCK_RANGE = 100_000
SOURCE_VERSION = "source_version"
# Block columns the enrichment reads.
ENRICH_INPUT = ["number", "size", "gas_limit", "gas_used", "transaction_count", "base_fee_per_gas",
                "timestamp", "withdrawals_amount", "fetched_at", "fetch_id"]


def block_price_table(spark: SparkSession, path: str) -> StoredTable:
    """block_price keyed by block.  It also keeps each row's source version (block fetch
    time and id, price message time and id) so a late or replayed older pair never
    replaces a newer one."""
    return StoredTable(spark, path, schemas.BLOCK_PRICE, ["block"],
                       partition_by=("block_range", F.floor(F.col("block") / F.lit(BLOCK_RANGE)).cast("int")),
                       version=SOURCE_VERSION)


def minute_table(spark: SparkSession, path: str) -> StoredTable:
    """The minute rollup (``transactions``) keyed by minute, partitioned by UTC day."""
    return StoredTable(spark, path, schemas.MINUTE_ACTIVITY, ["minute_group_id"],
                       partition_by=("day", chain.utc_day(F.col("block_timestamp"))))


def _month(ts):
    return F.trunc(chain.utc_day(ts), "month")


def model_input_table(spark: SparkSession, path: str) -> StoredTable:
    """Daily features keyed by day, partitioned by month: a daily run rewrites only its
    month (at most 31 rows), and a table of years stays a few files per year."""
    return StoredTable(spark, path, schemas.MODEL_INPUT, ["block_timestamp"],
                       partition_by=("month", _month(F.col("block_timestamp"))))


def model_prediction_table(spark: SparkSession, path: str) -> StoredTable:
    """Daily predictions keyed by their run date, partitioned by month."""
    return StoredTable(spark, path, schemas.MODEL_PREDICTION, ["block_timestamp"],
                       partition_by=("month", _month(F.col("block_timestamp"))))


def address_summary_table(spark: SparkSession, path: str) -> StoredTable:
    """One summary of active addresses a day, partitioned by month."""
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("summary", T.BinaryType())])
    return StoredTable(spark, path, schema, ["day"], partition_by=("month", F.trunc("day", "month")))


def source_version(fetched_at="fetched_at", fetch_id="fetch_id", received_at="received_at", msg_id="msg_id"):
    return F.struct(F.col(fetched_at).alias("fetched_at"), F.col(fetch_id).alias("fetch_id"),
                    F.col(received_at).alias("received_at"), F.col(msg_id).alias("msg_id"))


def block_price_rows(node_blocks: DataFrame, price_feed: DataFrame, with_version: bool = False) -> DataFrame:
    """Every block with its price: latest block version joined with the latest valid
    price message of the block, enriched into the eleven block_price columns.

    Both sides are aggregated by block number first, so the join reuses that
    partitioning.  ``with_version`` adds the source version used by keyed merges.
    """
    # The withdrawal total is summed per fetch, before the aggregation, so neither the
    # list nor unused columns travel through the shuffle.
    return join_latest(block_ops.with_withdrawal_total(node_blocks), price_ops.parse_price_messages(price_feed), with_version)


def join_latest(fetches: DataFrame, parsed: DataFrame, with_version: bool = False) -> DataFrame:
    """:func:`block_price_rows` from fetches with their withdrawal total and parsed price messages."""
    latest_blocks = block_ops.latest_block_versions(fetches, columns=ENRICH_INPUT)
    latest_prices = price_ops.latest_price_per_block(parsed)
    joined = (latest_blocks
              .join(latest_prices.select(F.col("block").alias("number"), "price", "received_at", "msg_id"),
                    "number", "inner"))
    if not with_version:
        return block_ops.enrich_columns(joined)
    return block_ops.enrich_columns(joined.withColumn(SOURCE_VERSION, source_version()), (SOURCE_VERSION,))
