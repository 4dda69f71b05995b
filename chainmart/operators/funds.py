"""Following funds from one address through later transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.plans.bucketed import add_to_buckets, forget_buckets
from chainmart.session import delete_dir, new_run_dir


def value_transfers(tx: DataFrame) -> DataFrame:
    """``sender``, ``receiver`` (lower case) and ``place``, the order on the chain, of each transaction that moved funds."""
    moved = (F.col("value") > 0) & F.col("to_address").isNotNull() & (F.coalesce("receipt_status", F.lit(1)) != 0)
    return tx.where(moved).select(F.lower("from_address").alias("sender"), F.lower("to_address").alias("receiver"),
                                  F.struct("block_number", "transaction_index", "tx_hash").alias("place"))


def first_sender(transfers: DataFrame) -> str | None:
    """The sender of the first transfer."""
    return transfers.agg(F.min_by("sender", "place")).first()[0]


def unfollowed(transfers: DataFrame, new: DataFrame) -> DataFrame:
    """The transfers out of ``new`` addresses after their arrival (``place``), up to the arrival ``known`` before, if any."""
    at = lambda place: F.struct(f"{place}.block_number", f"{place}.transaction_index")
    since = new.select(F.col("address").alias("sender"), at("place").alias("since"), F.when(F.col("known").isNotNull(), at("known")).alias("until"))
    # Hashing the few addresses spares a sort of all transfers.
    return (transfers.join(since.hint("shuffle_hash"), "sender")
            .where((at("place") > F.col("since")) & (F.col("until").isNull() | (at("place") <= F.col("until")))))


def trace_funds(transfers: DataFrame, source: str) -> DataFrame:
    """Every address that funds of ``source`` may have reached, with the transfer that first brought them.

    Each round follows the transfers out of the addresses that were reached for the first time, or
    earlier than known so far, and ends when there are none.  Of an address reached earlier, only the
    transfers before its old arrival are new, so each transfer is followed once.  Transfers are stored
    in buckets of senders: they are shuffled once, and a round moves only the addresses it starts from.
    Rounds are written to the shared folder and read again.
    """
    spark, folder = transfers.sparkSession, new_run_dir(transfers.sparkSession, "funds")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def arrivals(moves: DataFrame) -> DataFrame:
        return moves.where(F.col("receiver") != source.lower()).groupBy(F.col("receiver").alias("address")).agg(F.min("place").alias("place"))

    transfers = add_to_buckets(transfers, f"{folder}/transfers", "sender")
    first = arrivals(transfers.where(F.col("sender") == source.lower()))
    new, number = kept(first.withColumn("known", F.lit(None).cast(first.schema["place"].dataType)), "new-0"), 0
    reached = new.select("address", "place")
    while not new.isEmpty():
        number += 1
        later = unfollowed(transfers, new)
        known = reached.select("address", F.col("place").alias("known"))
        new = kept(arrivals(later).join(known, "address", "left").where("known is null or place < known").select("address", "place", "known"), f"new-{number}")
        reached = kept(reached.unionByName(new.select("address", "place")).groupBy("address").agg(F.min("place").alias("place")), f"reached-{number}")
        if number > 1:
            delete_dir(spark, f"{folder}/reached-{number - 1}")
    forget_buckets(spark, f"{folder}/transfers")
    delete_dir(spark, f"{folder}/transfers")
    return reached.select("address", "place.tx_hash", "place.block_number", "place.transaction_index")
