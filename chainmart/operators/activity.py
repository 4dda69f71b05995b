"""Transaction activity: the per-minute rollup and daily active addresses.

Copies of a transaction share its ``tx_hash`` and count once.  Every aggregation here
is keyed by a time bucket or by (bucket, address); Spark combines each key map-side
before the shuffle, so a busy router address or a crowded minute never lands whole on
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions import chain
from chainmart.functions.decimals import div_half_up, shift_down

GWEI_PLACES = 9
AVG_PLACES = 16


def distinct_transactions(tx: DataFrame) -> DataFrame:
    """One row per ``tx_hash``; exported copies are exact duplicates."""
    return tx.dropDuplicates(["tx_hash"])


def day_filter(ts: Column, day: dt.date) -> Column:
    """Half-open UTC day range on a bare timestamp, so Parquet row groups are skipped."""
    return (ts >= chain.midnight(day)) & (ts < chain.midnight(day + dt.timedelta(days=1)))


def addresses(tx: DataFrame, bucket: Column) -> DataFrame:
    """(bucket, address) for every sender and receiver; null receivers are dropped."""
    return (tx.select(bucket.alias("bucket"),
                      F.explode(F.array("from_address", "to_address")).alias("address"))
            .filter(F.col("address").isNotNull()))


def _mean_gas_price_gwei(total_wei: Column, n: Column) -> Column:
    # mean(gas_price / 10^9) rounded half up to 16 places == round(sum * 10^7 / n) * 10^-16
    units = div_half_up(total_wei * F.lit(10 ** (AVG_PLACES - GWEI_PLACES)).cast("decimal(20,0)"), n)
    return F.when(n > 0, shift_down(units, AVG_PLACES, 32, AVG_PLACES))


def minute_activity(tx: DataFrame) -> DataFrame:
    """One row per UTC minute with at least one transaction.

    Columns: minute_group_id, block_timestamp (minute start), avg_gas_price_gwei,
    tx_count, tx_fees_eth, volume_eth, active_address.  All sums are exact integers in
    wei, scaled once and rounded half up to 16 places.
    """
    t = distinct_transactions(tx).withColumn("minute", chain.minute_start(F.col("block_timestamp")))
    gas_price = F.col("gas_price").cast("decimal(20,0)")
    fee_wei = F.when(F.col("gas_price").isNotNull() & F.col("receipt_gas_used").isNotNull(),
                     gas_price * F.col("receipt_gas_used").cast("decimal(20,0)"))
    measures = t.groupBy("minute").agg(
        F.sum(gas_price).alias("gas_price_wei"),
        F.count("gas_price").alias("priced"),
        F.sum(fee_wei).alias("fee_wei"),
        F.sum("value").alias("value_wei"),
        F.count(F.lit(1)).alias("tx_count"),
    )
    # Copies carry the same addresses, so distinct addresses need no deduplication by
    # tx_hash: the raw rows feed a (minute, address) aggregation that combines map-side.
    raw = tx.withColumn("minute", chain.minute_start(F.col("block_timestamp")))
    active = (addresses(raw, F.col("minute")).distinct()
              .groupBy(F.col("bucket").alias("minute")).agg(F.count(F.lit(1)).alias("active_address")))
    return measures.join(active, "minute", "left").select(
        chain.minute_group_id(F.col("minute")).alias("minute_group_id"),
        F.col("minute").alias("block_timestamp"),
        _mean_gas_price_gwei(F.col("gas_price_wei"), F.col("priced")).alias("avg_gas_price_gwei"),
        F.col("tx_count").cast("int").alias("tx_count"),
        chain.wei_to_eth(F.col("fee_wei")).alias("tx_fees_eth"),
        chain.wei_to_eth(F.col("value_wei")).alias("volume_eth"),
        F.coalesce(F.col("active_address"), F.lit(0)).cast("int").alias("active_address"),
    )


def minute_activity_for_day(tx: DataFrame, day: dt.date) -> DataFrame:
    """The minute rollup of one UTC day; the day filter reaches the Parquet scan."""
    return minute_activity(tx.filter(day_filter(F.col("block_timestamp"), day)))


def daily_active_addresses(tx: DataFrame) -> DataFrame:
    """Exact distinct senders and receivers per UTC day, and distinct transactions."""
    day = chain.utc_day(F.col("block_timestamp"))
    active = (addresses(tx, day).distinct()
              .groupBy(F.col("bucket").alias("day")).agg(F.count(F.lit(1)).alias("active_address")))
    txs = (tx.select(day.alias("day"), "tx_hash").distinct()
           .groupBy("day").agg(F.count(F.lit(1)).alias("tx_count")))
    return txs.join(active, "day", "left").select(
        "day", F.coalesce("active_address", F.lit(0)).cast("bigint").alias("active_address"),
        F.col("tx_count").cast("bigint"))


def approx_active_addresses(tx: DataFrame, bucket: Column, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct addresses per bucket from mergeable HLL sketches.

    Each task builds one small sketch per bucket and only sketches are shuffled, so the
    (bucket, address) shuffle of the exact count is avoided.  Small buckets are held as
    exact coupon lists inside the sketch, so their estimate is the exact count.
    """
    return (addresses(tx, bucket)
            .groupBy("bucket")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("address", lg_config_k)).alias("estimate")))


def approx_daily_active_addresses(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    est = approx_active_addresses(tx, chain.utc_day(F.col("block_timestamp")), lg_config_k)
    return est.select(F.col("bucket").alias("day"), F.col("estimate").cast("bigint").alias("active_address_est"))


def approx_minute_active_addresses(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    est = approx_active_addresses(tx, chain.minute_start(F.col("block_timestamp")), lg_config_k)
    return est.select(chain.minute_group_id(F.col("bucket")).alias("minute_group_id"),
                      F.col("estimate").cast("int").alias("active_address_est"))


def daily_gas_price_quantiles(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: the 50th, 90th and 99th percentile gas price in gwei and the count
    of priced transactions, for the fee-market panel.

    ``percentile_approx`` keeps a mergeable sketch per day (rank error about
    1/accuracy), so a day with millions of transactions is summarised map-side.
    """
    t = distinct_transactions(tx).filter(F.col("gas_price").isNotNull())
    gwei = F.col("gas_price").cast("double") / F.lit(1e9)
    q = F.percentile_approx(gwei, [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy(chain.utc_day(F.col("block_timestamp")).alias("day"))
            .agg(q.alias("q"), F.count(F.lit(1)).alias("priced"))
            .select("day", F.col("q")[0].alias("p50_gwei"), F.col("q")[1].alias("p90_gwei"),
                    F.col("q")[2].alias("p99_gwei"), "priced"))


# -- addresses over any days, from one small summary a day -------------------------------
#: Summaries keep 2^14 hashes: estimates are off by about 0.8% of the addresses in either range.
SUMMARY_SIZE = 14


def daily_address_summaries(tx: DataFrame) -> DataFrame:
    """``day`` and a mergeable ``summary`` (a theta sketch) of the addresses active on it."""
    return (addresses(tx, chain.utc_day(F.col("block_timestamp"))).groupBy(F.col("bucket").alias("day"))
            .agg(F.theta_sketch_agg("address", SUMMARY_SIZE).alias("summary")))


def _overlap(a: str, b: str) -> tuple[Column, Column]:
    """How many addresses two summaries share and hold together; the first never exceeds the second."""
    either = F.theta_sketch_estimate(F.theta_union(a, b, F.lit(SUMMARY_SIZE)))
    return F.least(F.theta_sketch_estimate(F.theta_intersection(a, b)), either).alias("active_both_est"), either.alias("active_either_est")


def compare_periods(summaries: DataFrame, first: tuple[dt.date, dt.date], second: tuple[dt.date, dt.date]) -> DataFrame:
    """One row: addresses active in both of two day ranges (ends included) and in at least one; null if a range has no day."""
    merged = (F.theta_union_agg(F.when(F.col("day").between(*map(F.lit, days)), F.col("summary")), SUMMARY_SIZE).alias(name)
              for name, days in (("a", first), ("b", second)))
    return summaries.agg(*merged).select(*_overlap("a", "b"))


def address_retention(summaries: DataFrame) -> DataFrame:
    """For every pair of weeks with activity: addresses active in both and in at least one of them.

    Weeks are given by their Monday.  The pairs are made of dates; the summaries join them.
    """
    weeks = summaries.groupBy(F.date_trunc("week", "day").cast("date").alias("week")).agg(F.theta_union_agg("summary", SUMMARY_SIZE).alias("summary"))
    newest = F.max("week").over(Window.partitionBy())  # one row a week
    pairs = weeks.select("week", newest.alias("newest")).select("week", F.explode(F.sequence("week", "newest", F.expr("INTERVAL 7 DAYS"))).alias("later_week"))
    later = weeks.select(F.col("week").alias("later_week"), F.col("summary").alias("later"))
    return pairs.join(weeks, "week").join(later, "later_week").select("week", "later_week", *_overlap("summary", "later"))
