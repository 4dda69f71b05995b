"""The real-time path from published messages: block and price topics in, block_price out.

The stream reads nothing but the messages.  The latest message of each kind wins for a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart import schemas
from chainmart.functions import chain
from chainmart.operators import blocks as block_ops
from chainmart.operators import prices as price_ops
from chainmart.plans.producers import BLOCK_MESSAGE
from chainmart.plans.tables import block_price_table
from chainmart.session import new_run_dir
from chainmart.sources import tables as src
from chainmart.sources.messages import Topic, keyed_messages
from chainmart.streaming.enrichment import latest_pairs, upsert_pairs, valid_prices
from chainmart.streaming.sources import merge_token, run_to_end, start_stateful


def decode_blocks(topic: DataFrame) -> DataFrame:
    """Block messages as the enrichment reads them; text that is no block message gives no row."""
    rows = topic.select("position", "timestamp", F.from_json("value", BLOCK_MESSAGE).alias("m"))
    time = F.unix_seconds(chain.parse_iso_block_time(F.col("m.item_timestamp")))
    return rows.filter(F.col("m.number").isNotNull() & time.isNotNull()).select(
        "m.number", "m.size", "m.gas_limit", "m.gas_used", "m.transaction_count", "m.base_fee_per_gas",
        time.alias("timestamp"), "m.withdrawals_amount", F.col("timestamp").alias("fetched_at"), F.col("position").alias("fetch_id"))


def run_message_stream(spark: SparkSession, blocks: Topic, prices: Topic, store: str, checkpoint: str, rejects: str) -> DataFrame:
    """Read both topics to their end, resuming from the checkpoint, and return the stored block_price.

    Price messages that cannot be used go to the ``rejects`` table with a reason.
    """
    feed = prices.read_stream(spark).select(F.col("position").alias("msg_id"), F.col("timestamp").alias("received_at"), F.col("value").alias("payload"))
    table = block_price_table(spark, store)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        upsert_pairs(table, batch, merge_token(spark, f"{checkpoint}/join", epoch_id))

    joined = start_stateful(spark, latest_pairs(decode_blocks(blocks.read_stream(spark)), valid_prices(feed)).writeStream.outputMode("update")
                            .option("checkpointLocation", f"{checkpoint}/join").trigger(availableNow=True).foreachBatch(upsert))
    rejected = (price_ops.reject_invalid_messages(feed).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/rejects")
                .trigger(availableNow=True).start(rejects))
    for query in (joined, rejected):
        run_to_end(query)
    return table.read()


def run_live_block_price(spark: SparkSession, base_dir: str, root: str | None = None, blocks: Topic | None = None,
                         prices: Topic | None = None) -> DataFrame:
    """Publish all block and price messages and enrich them as one stream.

    Messages go through the topics given, by default through folders under ``root``.
    """
    root = root or new_run_dir(spark, "live")
    blocks, prices = blocks or Topic({"path": f"{root}/blocks"}), prices or Topic({"path": f"{root}/prices"})
    fetches = block_ops.block_export(src.node_blocks(spark, base_dir), carry=("fetched_at",))
    blocks.publish(keyed_messages(fetches, "number", ["fetched_at", "fetch_id"], schemas.column_names(BLOCK_MESSAGE)))
    reads = price_ops.price_export(src.oracle_reads(spark, base_dir))
    prices.publish(keyed_messages(reads, "block", ["read_at", "read_id"], ["block", "price"]))
    return run_message_stream(spark, blocks, prices, f"{root}/block_price", f"{root}/checkpoint", f"{root}/rejects")
