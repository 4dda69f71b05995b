"""Block side of the enrichment: version resolution, the enriched block_price rows,
producer-side block messages and resume points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.functions import chain
from chainmart.operators.prices import latest_up_to

ENTITY_TYPES = ("block", "transaction")


def latest_block_versions(node_blocks: DataFrame, with_counts: bool = False,
                          columns: list[str] | None = None) -> DataFrame:
    """One row per block number: the fetch with the latest fetched_at (ties: larger fetch_id).

    Re-fetched and reorganised blocks collapse to the chain's current version.  This is
    an aggregation, so a block fetched many times is reduced map-side before the shuffle.
    ``columns`` limits the carried columns, so the scan reads only those.
    """
    keep = columns or node_blocks.columns
    cols = [c for c in keep if c not in ("number", "fetched_at", "fetch_id")] + ["fetched_at", "fetch_id"]
    newest = F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("v")
    aggs = [newest]
    if with_counts:
        aggs += [F.count(F.lit(1)).alias("versions"), F.count_distinct("hash").alias("distinct_hashes")]
    out = node_blocks.groupBy("number").agg(*aggs)
    return out.select("number", "v.*", *(["versions", "distinct_hashes"] if with_counts else []))


def block_versions_report(node_blocks: DataFrame) -> DataFrame:
    """Chosen version per number with how many fetches and distinct hashes it had."""
    return latest_block_versions(node_blocks, with_counts=True).select(
        "number", "fetch_id", "fetched_at", "hash", "gas_used", "transaction_count",
        "versions", "distinct_hashes")


def with_withdrawal_total(blocks: DataFrame) -> DataFrame:
    """Adds ``withdrawals_amount``: the gwei sum of the block's withdrawals (0 if none)."""
    return blocks.withColumn("withdrawals_amount", chain.withdrawals_gwei(F.col("withdrawals")))


def enrich_columns(joined: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The eleven block_price columns from a block joined with its price.

    Expects number, size, gas_limit, gas_used, transaction_count, base_fee_per_gas,
    timestamp (unix seconds), withdrawals_amount (gwei) and price (DECIMAL(16,8)).
    Columns named in ``carry`` are passed through after them.
    """
    return joined.select(
        F.col("number").alias("block"),
        "size",
        F.col("gas_limit").alias("gas_limit_wei"),
        F.col("gas_used").alias("gas_used_wei"),
        "transaction_count",
        chain.base_fee_gwei(F.col("base_fee_per_gas")).alias("base_fee_per_gas_gwei"),
        chain.burned_eth(F.col("base_fee_per_gas"), F.col("gas_used")).alias("burned_eth"),
        chain.block_time(F.col("timestamp")).alias("block_timestamp"),
        chain.static_reward_eth(F.col("number")).alias("static_rewards_eth"),
        chain.withdrawals_eth(F.col("withdrawals_amount")).alias("validator_withdrawals_eth"),
        F.col("price").cast("decimal(16,8)").alias("price"),
        *carry,
    )


def enrich_blocks(blocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner join of one-row-per-block blocks and prices on the block number, enriched.

    Both sides come out of an aggregation keyed by the block number, so the join reuses
    their hash partitioning instead of shuffling again.
    """
    joined = with_withdrawal_total(blocks).join(
        prices.select(F.col("block").alias("number"), "price"), "number", "inner")
    return enrich_columns(joined)


def unpriced_blocks(node_blocks: DataFrame, parsed: DataFrame) -> DataFrame:
    """Blocks the price producer still owes: no valid price message names them."""
    latest = latest_block_versions(node_blocks, columns=["number", "timestamp"])
    valid = parsed.filter("valid").select(F.col("block").alias("number"))
    invalid = (parsed.filter(~F.col("valid") & F.col("block").isNotNull())
               .groupBy(F.col("block").alias("number")).agg(F.count(F.lit(1)).alias("invalid_messages")))
    return (latest.join(valid, "number", "left_anti")
            .join(invalid, "number", "left")
            .select("number", chain.block_time(F.col("timestamp")).alias("block_timestamp"),
                    F.coalesce("invalid_messages", F.lit(0).cast("bigint")).alias("invalid_messages")))


def price_gaps(numbers: DataFrame, owed: DataFrame) -> DataFrame:
    """Each owed block with its gap: the owed blocks that no other known block lies between.

    Blocks of one gap have the same last priced block before them, so an as-of join finds the gaps
    without sorting all blocks in one place.
    """
    priced = numbers.join(owed, "number", "left_anti").select(F.col("number").alias("at"), F.col("number").alias("event"))
    placed = latest_up_to(owed, priced).select("number", F.coalesce("event", F.lit(-1)).alias("priced"))
    gaps = placed.groupBy("priced").agg(F.min("number").alias("gap_start"), F.max("number").alias("gap_end"), F.count("*").alias("gap_blocks"))
    return placed.join(gaps, "priced").drop("priced")


def block_export(node_blocks: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The block producer's flat message per fetched block; a re-fetch is sent again.

    Columns named in ``carry`` are passed through after them."""
    return node_blocks.select(
        "fetch_id",
        F.lit("block").alias("type"),
        "number", "hash", "size", "gas_limit", "gas_used",
        F.col("timestamp").alias("block_timestamp"),
        chain.iso_block_time(F.col("timestamp")).alias("item_timestamp"),
        "transaction_count", "base_fee_per_gas",
        chain.withdrawals_gwei(F.col("withdrawals")).alias("withdrawals_amount"),
        *carry,
    )


def split_block_entities(blocks: DataFrame, transactions: DataFrame,
                         entity_types: tuple[str, ...] | list[str]) -> dict[str, DataFrame]:
    """Split raw node output into the requested entity kinds, ``block`` and/or ``transaction``.

    Asking for neither kind is an error, as is an unknown kind.
    """
    kinds = tuple(entity_types or ())
    if not kinds:
        raise ValueError("at least one entity type must be requested: block or transaction")
    unknown = [k for k in kinds if k not in ENTITY_TYPES]
    if unknown:
        raise ValueError(f"unknown entity types: {unknown}")
    out: dict[str, DataFrame] = {}
    if "block" in kinds:
        out["block"] = block_export(blocks).drop("fetch_id")
    if "transaction" in kinds:
        out["transaction"] = transactions.select(
            F.lit("transaction").alias("type"),
            F.col("tx_hash").alias("hash"), "block_number", "transaction_index",
            "from_address", "to_address", "value", "gas", "gas_price", "input",
            F.unix_seconds("block_timestamp").alias("block_timestamp"),
            F.date_format("block_timestamp", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("item_timestamp"),
            "receipt_gas_used", "receipt_status")
    return out


def last_stored_block(block_price: DataFrame) -> DataFrame:
    """One row: the highest stored block, null for an empty table."""
    return block_price.agg(F.max("block").alias("last_block"))


def block_bounds(node_blocks: DataFrame) -> DataFrame:
    """One row: smallest and largest block number seen."""
    return node_blocks.agg(F.min("number").alias("first"), F.max("number").alias("head"))


def next_block_range(node_blocks: DataFrame, last: int | None, head: int | None, first: int | None,
                     lag: int = 0, size: int = 1000, end: int | None = None) -> DataFrame:
    """Blocks a producer should export next: ``last < number <= target``, latest versions.

    ``target = min(head - lag, last + size, end)``; with no stored block, counting
    starts just below the first known block.  The bounds are single values computed
    beforehand (:func:`block_bounds`, :func:`last_stored_block`).
    """
    if head is None:
        return latest_block_versions(node_blocks).select("number", "fetch_id", "hash").limit(0)
    start = last if last is not None else first - 1
    limits = [head - lag, start + size] + ([end] if end is not None else [])
    target = min(limits)
    cond = F.col("number") <= F.lit(target)
    if last is not None:
        cond = cond & (F.col("number") > F.lit(last))
    return latest_block_versions(node_blocks.filter(cond)).select("number", "fetch_id", "hash")

