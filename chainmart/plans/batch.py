"""Batch jobs over a folder of input tables, each a function of (spark, base_dir).

Jobs that the daily runs also use are written as plain functions of DataFrames in
``chainmart.operators``; this module wires them to the input tables, writes the stored
tables under the session's shared folder, and returns what was stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.functions import chain
from chainmart.operators import activity, blocks, candles, checks, features, funds, ledger, prices, scoring
from chainmart.plans.tables import (ENRICH_INPUT, address_summary_table, block_price_rows, block_price_table, minute_table,
                                    model_input_table, model_prediction_table)
from chainmart.session import new_run_dir
from chainmart.sources import tables as src


# -- derived inputs ------------------------------------------------------------------
def block_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """block_price rows over all input, not stored."""
    return block_price_rows(src.node_blocks(spark, base_dir), src.price_feed(spark, base_dir))


def minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The minute rollup over all transactions, not stored."""
    return activity.minute_activity(src.rollup_transactions(spark, base_dir))


def model_input(spark: SparkSession, base_dir: str, before: dt.date | None = None) -> DataFrame:
    """Daily features over all input, or over the days before a date, not stored."""
    if before is None:
        return features.daily_features(block_price(spark, base_dir), minutes(spark, base_dir))
    fetches = src.node_blocks(spark, base_dir).filter(F.col("timestamp") < F.unix_seconds(chain.midnight(before)))
    tx = src.rollup_transactions(spark, base_dir).filter(F.col("block_timestamp") < chain.midnight(before))
    return features.daily_features(block_price_rows(fetches, src.price_feed(spark, base_dir)), activity.minute_activity(tx))


def last_transaction_day(spark: SparkSession, base_dir: str) -> dt.date | None:
    """UTC date of the newest transaction (one aggregate value)."""
    return src.rollup_transactions(spark, base_dir).agg(chain.utc_day(F.max("block_timestamp"))).collect()[0][0]


def default_as_of(spark: SparkSession, base_dir: str) -> dt.date:
    """The run date that closes the newest transaction day."""
    day = last_transaction_day(spark, base_dir)
    if day is None:
        raise ValueError("no transactions: a run date cannot be derived")
    return day + dt.timedelta(days=1)


# -- stored tables -------------------------------------------------------------------
def run_block_price_backfill(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Join every block with its price and upsert the keyed block_price table."""
    table = block_price_table(spark, store or new_run_dir(spark, "block_price"))
    rows = block_price_rows(src.node_blocks(spark, base_dir), src.price_feed(spark, base_dir), with_version=True)
    table.merge(rows)
    return table.read()


def run_upsert_block_price(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Store the rows known before the median fetch time, then merge in all rows.

    The second merge replaces every block it carries and leaves the rest; a repeat of
    it changes nothing.
    """
    nb = src.node_blocks(spark, base_dir)
    pf = src.price_feed(spark, base_dir)
    cutoff = nb.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.5).alias("c")).collect()[0]["c"]
    cut = F.timestamp_micros(F.lit(cutoff))
    table = block_price_table(spark, store or new_run_dir(spark, "block_price"))
    table.merge(block_price_rows(nb.filter(F.col("fetched_at") < cut), pf.filter(F.col("received_at") < cut),
                                 with_version=True))
    table.merge(block_price_rows(nb, pf, with_version=True))
    return table.read()


def run_minute_activity(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Roll all transactions up by minute into the day-partitioned minute table."""
    table = minute_table(spark, store or new_run_dir(spark, "transactions"))
    table.merge(minutes(spark, base_dir))
    return table.read()


def run_daily_features(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Build the daily features for every day and store them keyed by day.

    On a rerun into the same store, days keep their ids and new days get the next ones.
    """
    from chainmart.plans.store import serial_ids

    table = model_input_table(spark, store or new_run_dir(spark, "model_input"))
    rows = serial_ids(model_input(spark, base_dir), table.read(), "block_timestamp", "model_input_id")
    table.merge(rows)
    return table.read()


def load_scoring(spark: SparkSession, base_dir: str) -> tuple[scoring.AffineScaler, scoring.LinearModel]:
    return (scoring.AffineScaler.from_table(src.scaler_params(spark, base_dir)),
            scoring.LinearModel.from_table(src.score_weights(spark, base_dir)))


def run_daily_prediction(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Score every complete 30-day sequence and store one prediction per day."""
    from chainmart.plans.store import serial_ids

    scaler, model = load_scoring(spark, base_dir)
    table = model_prediction_table(spark, store or new_run_dir(spark, "model_prediction"))
    rows = serial_ids(scoring.daily_prediction(model_input(spark, base_dir), scaler, model), table.read(),
                      "block_timestamp", "model_prediction_id")
    table.merge(rows)
    return table.read()


# -- reports over derived inputs -----------------------------------------------------
def daily_ohlc(spark: SparkSession, base_dir: str) -> DataFrame:
    return candles.daily_ohlc(block_price(spark, base_dir))


def daily_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return candles.daily_indicators(candles.daily_ohlc(block_price(spark, base_dir)))


def latest_candles(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The newest candles before ``as_of``, by default the day after the newest block."""
    if as_of is None:
        newest = src.node_blocks(spark, base_dir).agg(chain.utc_day(chain.block_time(F.max("timestamp")))).collect()[0][0]
        as_of = (newest or dt.date.min) + dt.timedelta(days=1)
    return candles.latest_candles(candles.daily_ohlc(block_price(spark, base_dir)), as_of)


def daily_block_economics(spark: SparkSession, base_dir: str) -> DataFrame:
    return candles.daily_block_economics(block_price(spark, base_dir))


def minute_price_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.minute_price_pairs(minutes(spark, base_dir), block_price(spark, base_dir))


def daily_volume_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.daily_volume_usd(minutes(spark, base_dir), block_price(spark, base_dir))


def daily_volume_usd_mean_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.daily_volume_usd_mean_price(minutes(spark, base_dir), block_price(spark, base_dir))


def daily_features_mean_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.daily_features_mean_price(block_price(spark, base_dir), minutes(spark, base_dir))


def daily_active_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.daily_active_addresses(src.rollup_transactions(spark, base_dir))


def approx_daily_active_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.approx_daily_active_addresses(src.rollup_transactions(spark, base_dir))


def store_address_summaries(spark: SparkSession, base_dir: str, store: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Summarise the days from ``first`` to ``last`` (default: all) and store them; other days' transactions are not read."""
    tx = src.rollup_transactions(spark, base_dir)
    if first is not None:
        tx = tx.filter(F.col("block_timestamp") >= chain.midnight(first))
    if last is not None:
        tx = tx.filter(F.col("block_timestamp") < chain.midnight(last + dt.timedelta(days=1)))
    table = address_summary_table(spark, store)
    table.merge(activity.daily_address_summaries(tx))
    return table.read()


def run_address_retention(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """How many addresses stay active from week to week, estimated from stored daily summaries."""
    return activity.address_retention(store_address_summaries(spark, base_dir, store or new_run_dir(spark, "address_summaries")))


def run_price_gap_repair(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Price the blocks without a usable message from the captured oracle reads; lists all such blocks with their gap.

    Repaired blocks are added to the stored block_price, which is first filled if no ``store`` is
    given.  Rows that it holds already stay as they are.
    """
    if store is None:
        store = new_run_dir(spark, "block_price")
        run_block_price_backfill(spark, base_dir, store)
    fetches, reads = src.node_blocks(spark, base_dir), prices.price_export(src.oracle_reads(spark, base_dir))
    message = F.to_json(F.struct("block", "price"))
    feed = reads.select(F.col("read_id").alias("msg_id"), F.col("read_at").alias("received_at"), message.alias("payload"))
    parsed = prices.parse_price_messages(src.price_feed(spark, base_dir))
    owed = blocks.unpriced_blocks(fetches, parsed).select("number")
    table = block_price_table(spark, store)
    repaired = (block_price_rows(fetches.join(owed, "number", "left_semi"), feed, with_version=True)
                .join(table.read().select("block"), "block", "left_anti"))
    table.merge(repaired)
    quotes = prices.latest_price_per_block(prices.parse_price_messages(feed)).select(F.col("block").alias("number"), F.col("msg_id").alias("read_id"), "price")
    return blocks.price_gaps(fetches.select("number").distinct(), owed).join(quotes, "number", "left").select(
        "number", "read_id", "price", "gap_start", "gap_end", "gap_blocks")


def address_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.address_ledger(src.rollup_transactions(spark, base_dir))


def run_trace_funds(spark: SparkSession, base_dir: str, source: str | None = None) -> DataFrame:
    """Where the funds of ``source`` may have gone; by default those of the first transfer's sender."""
    transfers = funds.value_transfers(src.chain_transactions(spark, base_dir))
    source = source or funds.first_sender(transfers)
    return funds.trace_funds(transfers, source or "")


def daily_gas_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.daily_gas_price_quantiles(src.rollup_transactions(spark, base_dir))


def approx_minute_active_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.approx_minute_active_addresses(src.rollup_transactions(spark, base_dir))


def parse_price_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.parse_price_messages(src.price_feed(spark, base_dir))


def latest_price_per_block(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.latest_price_per_block(prices.parse_price_messages(src.price_feed(spark, base_dir)))


def run_reject_invalid_messages(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Write the quarantined price messages to a reject table and return it."""
    path = store or new_run_dir(spark, "price_rejects")
    prices.reject_invalid_messages(src.price_feed(spark, base_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def unpriced_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return blocks.unpriced_blocks(src.node_blocks(spark, base_dir),
                                  prices.parse_price_messages(src.price_feed(spark, base_dir)))


def latest_block_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return blocks.block_versions_report(src.node_blocks(spark, base_dir))


def price_as_of_block(spark: SparkSession, base_dir: str) -> DataFrame:
    numbers = src.node_blocks(spark, base_dir).select("number").distinct()
    return prices.price_as_of_block(numbers, src.feed_rounds(spark, base_dir))


def block_price_from_feed_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """block_price with the price taken from on-chain feed updates (as-of the block)."""
    latest = blocks.latest_block_versions(blocks.with_withdrawal_total(src.node_blocks(spark, base_dir)), columns=ENRICH_INPUT)
    as_of = prices.price_as_of_block(latest.select("number"), src.feed_rounds(spark, base_dir))
    fitting = as_of.select("block", F.col("price").try_cast("decimal(16,8)").alias("price")) \
        .filter(F.col("price").isNotNull())
    return blocks.enrich_columns(latest.join(fitting.withColumnRenamed("block", "number"), "number"))


def last_stored_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest block with a price: only numbers are read, no block is enriched."""
    priced = prices.parse_price_messages(src.price_feed(spark, base_dir)).filter("valid").select("block")
    numbers = src.node_blocks(spark, base_dir).select(F.col("number").alias("block"))
    return blocks.last_stored_block(numbers.join(priced, "block", "left_semi"))


def next_block_range(spark: SparkSession, base_dir: str, lag: int = 0, size: int = 1000,
                     end: int | None = None) -> DataFrame:
    """Next blocks to export after the last stored block, behind the head."""
    nb = src.node_blocks(spark, base_dir)
    last = last_stored_block(spark, base_dir).collect()[0]["last_block"]
    bounds = blocks.block_bounds(nb).collect()[0]
    return blocks.next_block_range(nb, last, bounds["head"], bounds["first"], lag, size, end)


def check_freshness(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or default_as_of(spark, base_dir)
    return checks.check_freshness(src.read_table(spark, base_dir, "chain_transactions").select(
        "block_timestamp", "ingested_at"), as_of)


def check_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_row_counts(src.rollup_transactions(spark, base_dir), minutes(spark, base_dir),
                                   model_input(spark, base_dir))


def block_price_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of a block fetch and a valid price message for it, enriched, with a
    flag for decimals that do not fit their declared type: the rows the stream would
    write before keys are resolved."""
    nb = blocks.with_withdrawal_total(src.node_blocks(spark, base_dir))
    valid = prices.parse_price_messages(src.price_feed(spark, base_dir)).filter("valid")
    joined = nb.join(valid.select(F.col("block").alias("number"), "price"), "number", "inner")
    enriched = blocks.enrich_columns(joined, ("base_fee_per_gas", "withdrawals_amount", "gas_used"))
    overflow = ((F.col("base_fee_per_gas_gwei").isNull())
                | (F.col("burned_eth").isNull() & F.col("gas_used").isNotNull())
                | F.col("validator_withdrawals_eth").isNull())
    return enriched.withColumn("decimal_overflow", overflow)


def check_block_price_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_block_price_constraints(block_price_candidates(spark, base_dir), minutes(spark, base_dir))


# -- scoring -------------------------------------------------------------------------
def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    scaler, _ = load_scoring(spark, base_dir)
    return scoring.scale_features(model_input(spark, base_dir), scaler)


def feature_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.feature_sequences(model_input(spark, base_dir))


def feature_tensors(spark: SparkSession, base_dir: str) -> DataFrame:
    scaler, _ = load_scoring(spark, base_dir)
    return scoring.feature_tensors(scoring.feature_sequences(model_input(spark, base_dir)), scaler)


def score_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    scaler, model = load_scoring(spark, base_dir)
    tensors = scoring.feature_tensors(scoring.feature_sequences(model_input(spark, base_dir)), scaler)
    return scoring.score_sequences(tensors, model)


def latest_features(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or default_as_of(spark, base_dir)
    return scoring.latest_features(model_input(spark, base_dir), as_of)


def fit_input_scaler(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.fit_input_scaler(model_input(spark, base_dir))
