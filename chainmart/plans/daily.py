"""The scheduled daily run and its replay over history.

A run for date ``as_of`` closes the day before it:

1. the transaction source must be fresh (data ingested since ``as_of`` midnight);
2. that day's minute rollup is appended to the minute table (never twice);
3. that day's feature row is built from the 52 newest closed candle days and the
   day's minutes, and stored under a serial id;
4. the 30 newest feature rows are scored and the prediction is stored, stamped at
   ``as_of`` midnight.

A failed step stops the run; later steps do not run.  Each step's output is at most
one day of rows (1,440 minutes, one feature row, one prediction), so the small result
is collected once for its checks and written from there instead of being recomputed.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainmart import schemas
from chainmart.functions import chain
from chainmart.operators import activity, candles, checks, features, scoring
from chainmart.plans import batch
from chainmart.plans.store import KeyClash, StoredTable, path_exists, serial_id_for
from chainmart.plans.tables import (block_price_table, minute_table, model_input_table,
                                    model_prediction_table)
from chainmart.session import new_run_dir
from chainmart.sources import tables as src


class StepFailed(RuntimeError):
    """A daily step refused to run or found its result unusable; nothing was stored."""


@dataclass
class DailyStores:
    """The stored tables a daily run reads and writes, under one root folder."""

    spark: SparkSession
    root: str

    @property
    def block_price(self) -> StoredTable:
        return block_price_table(self.spark, f"{self.root}/block_price")

    @property
    def minutes(self) -> StoredTable:
        return minute_table(self.spark, f"{self.root}/transactions")

    @property
    def features(self) -> StoredTable:
        return model_input_table(self.spark, f"{self.root}/model_input")

    @property
    def predictions(self) -> StoredTable:
        return model_prediction_table(self.spark, f"{self.root}/model_prediction")


def _frame(spark: SparkSession, rows: list, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _store_day(table: StoredTable, frame: DataFrame, day: dt.date, stored: bool) -> None:
    """Store a day's row: a new day is appended to its month's partition; a day stored
    before is replaced by rewriting its month."""
    if stored:
        table.merge(frame, touched=[day.replace(day=1)])
    else:
        table.append_to_partition(frame, day.replace(day=1))


def minute_step(spark: SparkSession, tx: DataFrame, as_of: dt.date, stores: DailyStores) -> DataFrame:
    """Roll up the day before ``as_of`` and append it to the minute table.

    Fails on an empty day, and refuses the whole load if any minute is already stored.
    The day's minutes all fall in the day's partition, so only that partition is
    checked and written.
    """
    day = as_of - dt.timedelta(days=1)
    rows = activity.minute_activity_for_day(tx, day).collect()
    if not rows:
        raise StepFailed(f"no transactions on {day}")
    frame = _frame(spark, rows, schemas.MINUTE_ACTIVITY)
    table = stores.minutes
    if path_exists(spark, table.partition_path(day)):
        stored = {r["minute_group_id"] for r in table.read_partition(day).select("minute_group_id").collect()}
        clash = stored & {r["minute_group_id"] for r in rows}
        if clash:
            raise KeyClash(f"minutes of {day} already stored: {sorted(clash)[:3]}")
        table.merge(frame, touched=[day])
    else:
        table.append_partition(frame, day)
    return frame


def feature_row_for_day(block_price: DataFrame, minutes: DataFrame, as_of: dt.date) -> DataFrame:
    """The feature row of the day before ``as_of`` from closed days only.

    Uses the 52 newest candle days before ``as_of``: the widest indicator frame, so the
    values equal those of a backfill over all history.
    """
    day = as_of - dt.timedelta(days=1)
    closed = block_price.filter(F.col("block_timestamp") < chain.midnight(as_of))
    recent = candles.latest_candles(candles.daily_ohlc(closed), as_of, candles.CANDLE_LOOKBACK)
    lines = candles.with_indicators(recent.select("day", "close"))
    half = F.lit(0.5).cast("decimal(2,1)")
    spreads = lines.filter(F.col("day") == F.lit(day)).select(
        "day",
        ((F.col("tenkan") + F.col("kijun")) * half - F.col("span_b")).cast("decimal(32,16)").alias("senkou_span_sub"),
        (F.col("lips") - F.col("jaw")).cast("decimal(32,16)").alias("alligator_sub"))
    day_minutes = minutes.filter(activity.day_filter(F.col("block_timestamp"), day))
    day_blocks = closed.filter(activity.day_filter(F.col("block_timestamp"), day))
    volume = features.daily_volume_usd(day_minutes, day_blocks)
    return volume.join(spreads, "day", "inner").select(
        F.lit(None).cast("int").alias("model_input_id"),
        chain.day_start(F.col("day")).alias("block_timestamp"),
        "volume_usd", "tx_count", "senkou_span_sub", "alligator_sub")


def feature_step(spark: SparkSession, block_price: DataFrame, minutes: DataFrame, as_of: dt.date,
                 stores: DailyStores) -> DataFrame:
    """Store the day's single feature row; no row, or more than one, fails the step."""
    rows = feature_row_for_day(block_price, minutes, as_of).limit(2).collect()
    if len(rows) != 1:
        raise StepFailed(f"feature job for {as_of - dt.timedelta(days=1)} gave {len(rows)} rows, not 1")
    row = rows[0].asDict()
    row["model_input_id"], stored = serial_id_for(stores.features.read(), "block_timestamp",
                                                  row["block_timestamp"], "model_input_id")
    frame = _frame(spark, [row], schemas.MODEL_INPUT)
    _store_day(stores.features, frame, as_of - dt.timedelta(days=1), stored)
    return frame


def prediction_for_day(model_input: DataFrame, as_of: dt.date, scaler: scoring.AffineScaler,
                       model: scoring.LinearModel) -> DataFrame:
    """Score the 30 newest feature rows before ``as_of``; no row if fewer or any null."""
    tensors = scoring.feature_tensors(scoring.newest_sequence(model_input, as_of), scaler)
    return scoring.score_sequences(tensors, model).select(
        F.lit(None).cast("int").alias("model_prediction_id"),
        chain.midnight(as_of).alias("block_timestamp"),
        F.col("score").cast("decimal(16,8)").alias("predict_result"))


def prediction_step(spark: SparkSession, model_input: DataFrame, as_of: dt.date, scaler, model,
                    stores: DailyStores) -> DataFrame:
    """Store the prediction stamped at ``as_of``; a short or incomplete sequence fails."""
    rows = prediction_for_day(model_input, as_of, scaler, model).collect()
    if len(rows) != 1:
        raise StepFailed(f"fewer than {scoring.SEQUENCE_ROWS} complete feature rows before {as_of}")
    row = rows[0].asDict()
    row["model_prediction_id"], stored = serial_id_for(stores.predictions.read(), "block_timestamp",
                                                       row["block_timestamp"], "model_prediction_id")
    frame = _frame(spark, [row], schemas.MODEL_PREDICTION)
    _store_day(stores.predictions, frame, as_of, stored)
    return frame


def run_day(spark: SparkSession, base_dir: str, as_of: dt.date, stores: DailyStores,
            scaler: scoring.AffineScaler, model: scoring.LinearModel, check_fresh: bool = True) -> DataFrame:
    """One scheduled run for ``as_of``; raises :class:`StepFailed` at the first failed step.

    Reads the stored block_price table (kept current by the enrichment stream) and the
    transaction source; writes the minute, feature and prediction tables.
    """
    tx = src.rollup_transactions(spark, base_dir)
    if check_fresh:
        fresh = checks.check_freshness(src.read_table(spark, base_dir, "chain_transactions")
                                       .select("block_timestamp", "ingested_at"), as_of).collect()[0]
        if not fresh["ready"]:
            raise StepFailed(f"transaction source not fresh for {as_of}: latest ingest {fresh['latest_ingest']}")
    minute_step(spark, tx, as_of, stores)
    day = as_of - dt.timedelta(days=1)
    feature_step(spark, stores.block_price.read(), stores.minutes.read_partition(day), as_of, stores)
    return prediction_step(spark, stores.features.read(), as_of, scaler, model, stores)


def seed_stores(spark: SparkSession, base_dir: str, tx: DataFrame, stores: DailyStores, before: dt.date | None = None) -> None:
    """Fill empty stores as the daily runs over ``tx`` would have left them; blocks count up to day ``before``, if given.

    A backfill over the closed history equals the daily runs (same windows, same ids by
    day rank), so the stores are written in one pass instead of day by day.
    """
    stores.block_price.merge(batch.block_price_rows(src.node_blocks(spark, base_dir),
                                                    src.price_feed(spark, base_dir), with_version=True))
    stores.minutes.merge(activity.minute_activity(tx))
    bp = stores.block_price.read()
    if before is not None:
        bp = bp.filter(F.col("block_timestamp") < chain.midnight(before))
    stores.features.merge(features.daily_features(bp, stores.minutes.read()))
    scaler, model = batch.load_scoring(spark, base_dir)
    stores.predictions.merge(scoring.daily_prediction(stores.features.read(), scaler, model))


def seed_stores_before(spark: SparkSession, base_dir: str, as_of: dt.date, stores: DailyStores) -> None:
    """Fill the stores as the runs before ``as_of`` would have left them."""
    day = as_of - dt.timedelta(days=1)
    tx = src.rollup_transactions(spark, base_dir).filter(F.col("block_timestamp") < chain.midnight(day))
    seed_stores(spark, base_dir, tx, stores, before=day)


# -- jobs of (spark, base_dir) ----------------------------------------------------------
def _stores(spark: SparkSession, name: str) -> DailyStores:
    return DailyStores(spark, new_run_dir(spark, name))


def run_minute_activity_for_day(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                                stores: DailyStores | None = None) -> DataFrame:
    as_of = as_of or batch.default_as_of(spark, base_dir)
    stores = stores or _stores(spark, "daily")
    minute_step(spark, src.rollup_transactions(spark, base_dir), as_of, stores)
    day = as_of - dt.timedelta(days=1)
    return stores.minutes.read().filter(activity.day_filter(F.col("block_timestamp"), day))


def run_daily_features_for_day(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                               stores: DailyStores | None = None) -> DataFrame:
    """The feature row of the day before ``as_of``, stored with a serial id."""
    as_of = as_of or batch.default_as_of(spark, base_dir)
    stores = stores or _stores(spark, "daily")
    day = as_of - dt.timedelta(days=1)
    bp = batch.block_price(spark, base_dir)
    minutes = activity.minute_activity_for_day(src.rollup_transactions(spark, base_dir), day)
    feature_step(spark, bp, minutes, as_of, stores)
    return stores.features.read()


def run_daily_prediction_for_day(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                                 stores: DailyStores | None = None) -> DataFrame:
    as_of = as_of or batch.default_as_of(spark, base_dir)
    stores = stores or _stores(spark, "daily")
    scaler, model = batch.load_scoring(spark, base_dir)
    return prediction_step(spark, batch.model_input(spark, base_dir, before=as_of), as_of, scaler, model, stores)


def run_daily_batch(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                    stores: DailyStores | None = None) -> DataFrame:
    """The scheduled run for ``as_of`` over stores holding all earlier days' results.

    Returns the day's prediction row, or no row if a step failed.
    """
    as_of = as_of or batch.default_as_of(spark, base_dir)
    if stores is None:
        stores = _stores(spark, "daily")
        seed_stores_before(spark, base_dir, as_of, stores)
    scaler, model = batch.load_scoring(spark, base_dir)
    try:
        return run_day(spark, base_dir, as_of, stores, scaler, model)
    except (StepFailed, KeyClash):
        return spark.createDataFrame([], schemas.MODEL_PREDICTION)


def _one_row(spark: SparkSession, row: dict, schema: T.StructType) -> DataFrame:
    """A frame of one row given by its values, built without moving data."""
    return spark.range(0, 1, 1, 1).select(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


def _stored_ids(table: StoredTable, id_col: str) -> dict[dt.datetime, int]:
    """The serial id of every stored day (one row a day)."""
    return {r["block_timestamp"]: r[id_col] for r in table.read().select("block_timestamp", id_col).collect()}


def _number(row: dict, id_col: str, ids: dict[dt.datetime, int]) -> bool:
    """Give a day's row its stored id, or the next one; whether the day was stored before."""
    day = row["block_timestamp"]
    stored = day in ids
    row[id_col] = ids.setdefault(day, max(ids.values(), default=0) + 1)
    return stored


def run_daily_replay(spark: SparkSession, base_dir: str, stores: DailyStores | None = None) -> DataFrame:
    """Replay the daily run for every day of the data, in date order, from empty stores unless given.

    The block_price table is first brought up to date (as the enrichment stream keeps
    it).  What a day gets from blocks and transactions depends on no earlier run, so one pass
    rolls up the minutes of all days, and one more their volumes and spreads (one row a day).
    Then the days are stored one after another: the day's feature row is appended, and its
    prediction is scored from the newest rows that the feature table then holds.  A day
    without transactions, or whose minutes were stored already, is skipped whole, as is a day
    whose feature or prediction step fails.  Returns the final prediction table.
    """
    stores = stores or _stores(spark, "replay")
    tx = src.rollup_transactions(spark, base_dir)
    stores.block_price.merge(batch.block_price_rows(src.node_blocks(spark, base_dir),
                                                    src.price_feed(spark, base_dir), with_version=True))
    scaler, model = batch.load_scoring(spark, base_dir)

    def stored_days() -> set[dt.date]:  # one value for each day
        return {r[0] for r in stores.minutes.read().select(chain.utc_day(F.col("block_timestamp"))).distinct().collect()}

    before = stored_days()
    new = activity.minute_activity(tx.filter(~chain.utc_day(F.col("block_timestamp")).isin(before)) if before else tx)
    stores.minutes.merge(new)
    rows = features.daily_features(stores.block_price.read(), stores.minutes.read()).withColumn("day", chain.utc_day(F.col("block_timestamp")))
    by_day = {r["day"]: r.asDict() for r in rows.collect()}  # one row a day

    feature_ids = _stored_ids(stores.features, "model_input_id")
    prediction_ids = _stored_ids(stores.predictions, "model_prediction_id")

    def predict(as_of: dt.date, months: list[dt.date]) -> None:
        for scored in prediction_for_day(stores.features.read_partition(*months), as_of, scaler, model).collect():
            row = scored.asDict()
            stored = _number(row, "model_prediction_id", prediction_ids)
            _store_day(stores.predictions, _one_row(spark, row, schemas.MODEL_PREDICTION), as_of, stored)

    # Predictions follow one another on a thread of their own, while later days' features are stored:
    # a prediction reads only rows before its run date.
    predicted = []
    with ThreadPoolExecutor(1) as predictor:
        for day in sorted(by_day.keys() - before):
            row = by_day[day]
            stored = _number(row, "model_input_id", feature_ids)
            if stored:
                wait(predicted)  # their months are about to be rewritten
            _store_day(stores.features, _one_row(spark, row, schemas.MODEL_INPUT), day, stored)
            newest = sorted(t for t in feature_ids if t <= row["block_timestamp"])[-scoring.SEQUENCE_ROWS:]
            if len(newest) == scoring.SEQUENCE_ROWS:  # with fewer rows the prediction step fails
                months = sorted({t.date().replace(day=1) for t in newest})
                predicted.append(predictor.submit(predict, day + dt.timedelta(days=1), months))
    for done in predicted:
        done.result()
    return stores.predictions.read()
