"""The enrichment stream: blocks and price messages into block_price.

Both arrive as one stream of updates keyed by block number.  Its state is one row a block, the
latest fetch and the latest usable price, kept on disk under the session's RocksDB state store;
fetches and prices that come again replace it and add nothing.  A price that arrives hours after its
block (or the reverse) still matches.  Each micro-batch upserts the blocks it touched.  Every stored
row keeps the source version of its pair (block fetch time and id, price message time and id) and a
merge keeps the newest per block, so the stored table after the streams are drained equals the batch
backfill however arrivals were split or replayed.

The plain join of the two streams, which emits every pair, is here too, with and without a time bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart import schemas
from chainmart.operators import blocks as block_ops
from chainmart.operators import prices as price_ops
from chainmart.plans.store import StoredTable
from chainmart.plans.tables import ENRICH_INPUT, SOURCE_VERSION, block_price_table, source_version
from chainmart.streaming.sources import merge_token, read_stream, run_to_end, start_stateful


def valid_prices(feed: DataFrame) -> DataFrame:
    """Usable price messages with their identity, from a raw price-topic frame."""
    return (price_ops.parse_price_messages(feed).filter("valid")
            .select(F.col("block").alias("price_block"), "price", "msg_id", "received_at"))


def narrow_blocks(blocks: DataFrame) -> DataFrame:
    """Only what the enrichment reads, withdrawals summed, so that join state stays small."""
    return block_ops.with_withdrawal_total(blocks).select(*ENRICH_INPUT)


def upsert_pairs(table: StoredTable, batch: DataFrame, token: str) -> None:
    """Merge one micro-batch of pairs; the batch is kept meanwhile, since a merge reads it more than once."""
    rows = enrich_pairs(batch).persist()
    try:
        table.merge(rows, token=token)
    finally:
        rows.unpersist()


def latest_pairs(blocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Of each block its latest fetch with its latest price, once it has both.

    ``blocks`` come from :func:`narrow_blocks`, ``prices`` from :func:`valid_prices`.  On a stream
    this is the state to keep, and a batch gives the blocks that it changed.
    """
    def versions(rows: DataFrame, key: str, kind: str, *version: str) -> DataFrame:
        rest = [c for c in rows.columns if c not in (key, *version)]
        return rows.select(F.col(key).alias("number"), F.struct(*version, *rest).alias(kind))

    updates = versions(blocks, "number", "fetch", "fetched_at", "fetch_id").unionByName(
        versions(prices, "price_block", "quote", "received_at", "msg_id"), allowMissingColumns=True)
    return (updates.groupBy("number").agg(F.max("fetch").alias("fetch"), F.max("quote").alias("quote"))
            .where("fetch is not null and quote is not null").select("number", "fetch.*", "quote.*"))


def block_price_pairs(blocks: DataFrame, feed: DataFrame) -> DataFrame:
    """Every (block fetch, valid price message) pair with equal block number."""
    prices = valid_prices(feed)
    blocks = narrow_blocks(blocks)
    return blocks.join(prices, blocks["number"] == prices["price_block"], "inner")


def enrich_pairs(pairs: DataFrame) -> DataFrame:
    """block_price rows with their source version, from joined pairs."""
    return block_ops.enrich_columns(pairs.withColumn(SOURCE_VERSION, source_version()), (SOURCE_VERSION,))


def start_block_price_stream(spark: SparkSession, blocks_path: str, prices_path: str, store: str,
                             checkpoint: str, rejects: str, files_per_trigger: int | None = None,
                             available_now: bool = True, processing_time: str | None = None):
    """Start the enrichment stream and the reject stream; returns both queries.

    ``blocks_path`` and ``prices_path`` are landing folders of block fetches and raw
    price messages.  Invalid price messages go to the ``rejects`` table with a reason.
    """
    blocks = read_stream(spark, blocks_path, schemas.NODE_BLOCKS, files_per_trigger)
    feed = read_stream(spark, prices_path, schemas.PRICE_FEED, files_per_trigger)
    table = block_price_table(spark, store)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        upsert_pairs(table, batch, merge_token(spark, f"{checkpoint}/join", epoch_id))

    def trigger(writer):
        if processing_time:
            return writer.trigger(processingTime=processing_time)
        return writer.trigger(availableNow=True) if available_now else writer

    joined = start_stateful(spark, trigger(latest_pairs(narrow_blocks(blocks), valid_prices(feed)).writeStream
                                           .outputMode("update").option("checkpointLocation", f"{checkpoint}/join")
                                           .foreachBatch(upsert)))
    rejected = trigger(price_ops.reject_invalid_messages(feed).writeStream.format("parquet")
                       .option("checkpointLocation", f"{checkpoint}/rejects")
                       .outputMode("append")).start(rejects)
    return joined, rejected


def run_block_price_stream(spark: SparkSession, blocks_path: str, prices_path: str, store: str,
                           checkpoint: str, rejects: str, files_per_trigger: int | None = None) -> DataFrame:
    """Drain both landing folders (``availableNow``) and return the stored block_price."""
    for query in start_block_price_stream(spark, blocks_path, prices_path, store, checkpoint, rejects,
                                          files_per_trigger):
        run_to_end(query)
    return block_price_table(spark, store).read()


def run_stream_join(spark: SparkSession, blocks_path: str, prices_path: str, sink: str, checkpoint: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """The raw unbounded join: every (block fetch, valid price) pair, appended exactly once
    to a Parquet sink whose commit log survives restarts.  Returns the sink's rows."""
    blocks = read_stream(spark, blocks_path, schemas.NODE_BLOCKS, files_per_trigger)
    feed = read_stream(spark, prices_path, schemas.PRICE_FEED, files_per_trigger)
    pairs = block_price_pairs(blocks, feed).select("fetch_id", "msg_id", "number", "price")
    writer = (pairs.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    run_to_end(start_stateful(spark, writer, sink))
    return spark.read.parquet(sink)


def run_bounded_block_price_stream(spark: SparkSession, blocks_path: str, prices_path: str, store: str,
                                   checkpoint: str, window_hours: int = 48, watermark: str = "1 hour",
                                   files_per_trigger: int | None = None) -> DataFrame:
    """Bounded-state variant: a block and a price match only when the price message is
    received within ``window_hours`` of the block fetch.  Watermarks on both arrival
    times let Spark evict join state older than the window; later partners are dropped.
    """
    blocks = narrow_blocks(read_stream(spark, blocks_path, schemas.NODE_BLOCKS, files_per_trigger)) \
        .withWatermark("fetched_at", watermark)
    feed = read_stream(spark, prices_path, schemas.PRICE_FEED, files_per_trigger)
    prices = valid_prices(feed).withWatermark("received_at", watermark)
    bound = F.expr(f"INTERVAL {int(window_hours)} HOURS")
    cond = ((blocks["number"] == prices["price_block"])
            & (prices["received_at"] >= blocks["fetched_at"] - bound)
            & (prices["received_at"] <= blocks["fetched_at"] + bound))
    table = block_price_table(spark, store)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        upsert_pairs(table, batch, merge_token(spark, checkpoint, epoch_id))

    writer = (blocks.join(prices, cond, "inner").writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(upsert).trigger(availableNow=True))
    run_to_end(start_stateful(spark, writer))
    return table.read()
