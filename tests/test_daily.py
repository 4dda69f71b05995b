"""Daily runs: each equals the backfill row of its day; stores refuse repeats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainmart.operators import activity, scoring
from chainmart.plans import batch, daily
from chainmart.plans.store import KeyClash
from chainmart.session import new_run_dir
from chainmart.sources import tables as src

AS_OF = dt.date(2024, 3, 15)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_minute_day_equals_backfill_and_refuses_repeat(spark, base_dir):
    stores = daily.DailyStores(spark, new_run_dir(spark, "t-daily"))
    day = AS_OF - dt.timedelta(days=1)
    got = daily.run_minute_activity_for_day(spark, base_dir, AS_OF, stores)
    want = batch.minutes(spark, base_dir).filter(activity.day_filter(F.col("block_timestamp"), day))
    assert got.count() > 0 and _same(got, want)
    with pytest.raises(KeyClash):
        daily.minute_step(spark, src.rollup_transactions(spark, base_dir), AS_OF, stores)


def test_empty_day_fails(spark, base_dir):
    stores = daily.DailyStores(spark, new_run_dir(spark, "t-daily"))
    with pytest.raises(daily.StepFailed):
        daily.minute_step(spark, src.rollup_transactions(spark, base_dir), dt.date(2030, 1, 1), stores)


def test_feature_and_prediction_days_equal_backfill(spark, base_dir):
    stores = daily.DailyStores(spark, new_run_dir(spark, "t-daily"))
    feats = batch.model_input(spark, base_dir)
    day_start = dt.datetime.combine(AS_OF - dt.timedelta(days=1), dt.time())
    got = daily.run_daily_features_for_day(spark, base_dir, AS_OF, stores).drop("model_input_id")
    want = feats.filter(F.col("block_timestamp") == F.lit(day_start)).drop("model_input_id")
    assert _same(got, want)
    # rerun keeps the id and the single row
    again = daily.run_daily_features_for_day(spark, base_dir, AS_OF, stores)
    assert again.count() == 1 and again.collect()[0]["model_input_id"] == 1
    scaler, model = batch.load_scoring(spark, base_dir)
    pred = daily.run_daily_prediction_for_day(spark, base_dir, AS_OF, stores).collect()[0]
    full = scoring.daily_prediction(feats, scaler, model).filter(
        F.col("block_timestamp") == F.lit(dt.datetime.combine(AS_OF, dt.time()))).collect()[0]
    assert abs(pred["predict_result"] - full["predict_result"]) <= 1e-8 * 2
    assert pred["model_prediction_id"] == 1


def test_batch_run_over_seeded_stores(spark, base_dir):
    out = daily.run_daily_batch(spark, base_dir, AS_OF).collect()
    scaler, model = batch.load_scoring(spark, base_dir)
    full = {r["block_timestamp"]: r for r in scoring.daily_prediction(batch.model_input(spark, base_dir),
                                                                       scaler, model).collect()}
    midnight = dt.datetime.combine(AS_OF, dt.time())
    assert len(out) == 1 and out[0]["block_timestamp"] == midnight
    assert out[0]["model_prediction_id"] == full[midnight]["model_prediction_id"]
