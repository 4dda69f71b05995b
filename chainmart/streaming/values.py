"""The value of every transaction in US dollars, kept right while transactions and price updates stream in.

A transaction is worth its amounts times the feed's price as of its block.  Both streams may bring
rows in any order and however late, so a price update can change transactions stored long ago: those
from its block up to the next update.  Each micro-batch stores its updates and appends its transactions
to those seen, then prices anew the block ranges that either reaches and replaces them in the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainmart import schemas
from chainmart.functions.decimals import div_half_up, shift_down, try_shift_down
from chainmart.operators.prices import final_round_per_block, latest_up_to
from chainmart.plans.store import StoredTable
from chainmart.plans.tables import BLOCK_RANGE
from chainmart.streaming.sources import merge_token, read_stream, run_to_end

VALUES = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("block_number", T.IntegerType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("price", T.DecimalType(24, 8)),
    T.StructField("value_usd", T.DecimalType(32, 12)),
    T.StructField("fee_usd", T.DecimalType(32, 12)),
])
SEEN = T.StructType([*VALUES.fields[:3], T.StructField("value", T.DecimalType(38, 0)), T.StructField("fee", T.DecimalType(38, 0)),
                     T.StructField("block_range", T.IntegerType())])
UPDATES = T.StructType([T.StructField("update_block", T.IntegerType()), T.StructField("answer", T.DecimalType(38, 0))])
WEI, PRICE, PLACES = 18, 8, 12  # decimal places of ETH amounts, of feed answers and of the results


def _block_range(block: Column) -> Column:
    return F.floor(block / BLOCK_RANGE).cast("int")


def value_table(spark: SparkSession, path: str) -> StoredTable:
    """The ledger: one row a transaction that has a price."""
    return StoredTable(spark, path, VALUES, ["tx_hash"], partition_by=("block_range", _block_range(F.col("block_number"))))


def update_table(spark: SparkSession, path: str) -> StoredTable:
    """The feed's final answer for each block with an update."""
    return StoredTable(spark, path, UPDATES, ["update_block"], partition_by=("block_range", _block_range(F.col("update_block"))), version="round_id")


def _in_usd(wei: Column) -> Column:
    """An amount times the answer, rounded once."""
    exact = wei.cast("decimal(38,0)") * F.col("answer")
    return shift_down(div_half_up(exact, F.lit(10 ** (WEI + PRICE - PLACES))), PLACES, 32, PLACES)


def _reach(updates: DataFrame, known: DataFrame, last_range: int) -> list[int]:
    """The block ranges (few, however many rows) that hold blocks priced by ``updates``: up to the next known update."""
    # Seen from above, the next update is the last one before.
    asked = updates.select((-F.col("update_block") - 1).alias("number")).distinct()
    after = latest_up_to(asked, known.select((-F.col("update_block")).alias("at"), F.col("update_block").alias("event")))
    first, last = _block_range(-F.col("number") - 1), F.coalesce(_block_range(F.col("event") - 1), F.lit(last_range))
    spans = after.select(first.alias("first"), last.alias("last")).where("first <= last").distinct()
    return [r[0] for r in spans.select(F.explode(F.sequence("first", "last"))).distinct().collect()]


def _priced(seen: DataFrame, known: DataFrame, ranges: list[int]) -> DataFrame:
    """The ledger rows of whole block ranges, from the transactions seen and the known updates.

    Both are dealt by block range once; there copies are dropped and each transaction takes the last answer before it.
    """
    events = known.select(F.col("update_block").alias("at"), F.col("answer").alias("event"))
    starts = known.sparkSession.createDataFrame([(r * BLOCK_RANGE,) for r in ranges], "number int")
    carried = latest_up_to(starts, events).select(F.col("number").alias("at"), F.col("event").alias("answer"))
    updates = (events.withColumnRenamed("event", "answer").unionByName(carried).withColumn("block_range", _block_range(F.col("at")))
               .where(F.col("block_range").isin(ranges)).withColumn("update_block", F.col("at")))
    line = (seen.where(F.col("block_range").isin(ranges)).withColumn("at", F.col("block_number")).unionByName(updates, allowMissingColumns=True)
            .repartition("block_range").dropDuplicates(["block_range", "tx_hash", "update_block"]))
    # Updates have no tx_hash, so they sort before the transactions of their block.
    so_far = Window.partitionBy("block_range").orderBy("at", "tx_hash").rowsBetween(Window.unboundedPreceding, 0)
    rows = line.withColumn("answer", F.last("answer", ignorenulls=True).over(so_far)).where("tx_hash is not null and answer is not null")
    return rows.select("*", try_shift_down(F.col("answer"), PRICE, 24, 8).alias("price"), _in_usd(F.col("value")).alias("value_usd"),
                       _in_usd(F.col("fee")).alias("fee_usd"))


def price_batch(arrived: DataFrame, seen_path: str, values: StoredTable, updates: StoredTable, token: str) -> None:
    """Bring the tables up to date with one micro-batch.  A repeated batch changes nothing."""
    spark, arrived = values.spark, arrived.persist()
    try:
        new_updates = final_round_per_block(arrived.where("round_id is not null"))
        updates.merge(new_updates, token=f"{token}-updates")
        fee = F.col("gas_price").cast("decimal(20,0)") * F.col("receipt_gas_used").cast("decimal(18,0)")
        new = arrived.where("tx_hash is not null and block_number is not null").select(
            *SEEN.names[:4], fee.cast("decimal(38,0)").alias("fee"), _block_range(F.col("block_number")).alias("block_range"))
        new.write.mode("append").option("compression", "zstd").partitionBy("block_range").parquet(seen_path)
        seen, known = spark.read.schema(SEEN).parquet(seen_path), updates.read()
        last = seen.agg(F.max("block_range")).first()[0]
        touched = {r[0] for r in new.select("block_range").distinct().collect()}
        if last is not None:
            touched |= set(_reach(new_updates, known, last))
        if touched:
            values.replace_partitions(_priced(seen, known, sorted(touched)))
    finally:
        arrived.unpersist()


def run_value_stream(spark: SparkSession, tx_path: str, rounds_path: str, store: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read both landing folders to their end, resuming from the checkpoint; the transactions that have a price."""
    tx = read_stream(spark, tx_path, schemas.CHAIN_TRANSACTIONS, files_per_trigger).select(
        "tx_hash", "block_number", "block_timestamp", "value", "gas_price", "receipt_gas_used")
    rounds = read_stream(spark, rounds_path, schemas.FEED_ROUNDS, files_per_trigger).select("round_id", "block", "answer")
    values, updates = value_table(spark, f"{store}/values"), update_table(spark, f"{store}/updates")
    query = (tx.unionByName(rounds, allowMissingColumns=True).writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda b, e: price_batch(b, f"{store}/seen", values, updates, merge_token(spark, checkpoint, e)))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return values.read().where("price is not null")
