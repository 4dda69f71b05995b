"""Batch queries against reference SQL over the sf0.01 tables."""

import pytest

from chainmart.operators import (activity_sql, blocks_sql, candles_sql, checks_sql, features_sql,
                                 metrics_sql, prices_sql, scoring_sql)
from chainmart.plans import batch, monitoring
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    ("parse_price_messages", prices_sql.PARSE_PRICE_MESSAGES_SQL, ["msg_id"], {}),
    ("latest_price_per_block", prices_sql.LATEST_PRICE_PER_BLOCK_SQL, ["block"], {}),
    ("latest_block_versions", blocks_sql.LATEST_BLOCK_VERSIONS_SQL, ["number"], {}),
    ("block_price", blocks_sql.BLOCK_PRICE_SQL, ["block"], {}),
    ("unpriced_blocks", blocks_sql.UNPRICED_BLOCKS_SQL, ["number"], {}),
    ("minutes", activity_sql.MINUTE_ACTIVITY_SQL, ["minute_group_id"], {}),
    ("daily_active_addresses", activity_sql.DAILY_ACTIVE_ADDRESSES_SQL, ["day"], {}),
    ("daily_ohlc", candles_sql.DAILY_OHLC_SQL, ["day"], {}),
    ("daily_indicators", candles_sql.DAILY_INDICATORS_SQL, ["day"], {}),
    ("daily_block_economics", candles_sql.DAILY_BLOCK_ECONOMICS_SQL, ["day"], {}),
    ("minute_price_pairs", features_sql.MINUTE_PRICE_PAIRS_SQL, ["minute_group_id", "block"], {}),
    ("daily_volume_usd", features_sql.DAILY_VOLUME_USD_SQL, ["day"], {}),
    ("model_input", features_sql.DAILY_FEATURES_SQL, ["block_timestamp"], {}),
    ("price_as_of_block", prices_sql.PRICE_AS_OF_BLOCK_SQL, ["block"], {}),
]


@pytest.mark.parametrize("name,sql,key,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, base_dir, duck, name, sql, key, tol):
    df = getattr(batch, name)(spark, base_dir)
    assert assert_same_rows(df, duck.sql(sql), key, tol) > 0


@pytest.mark.parametrize("name,sql,key,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql, key, tol):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    df = getattr(batch, name)(spark, odd_dir)
    assert assert_same_rows(df, duck_for(odd_dir).sql(sql), key, tol) >= 0


def test_daily_prediction_matches_reference_sql(spark, base_dir, duck):
    from chainmart.operators import scoring
    scaler, model = batch.load_scoring(spark, base_dir)
    df = scoring.daily_prediction(batch.model_input(spark, base_dir), scaler, model)
    assert assert_same_rows(df, duck.sql(scoring_sql.DAILY_PREDICTION_SQL), ["block_timestamp"],
                            {"predict_result": "0.00000002"}) > 0


def test_price_export_matches_reference_sql(spark, base_dir, duck):
    from chainmart.operators import prices
    from chainmart.sources import tables
    df = prices.price_export(tables.oracle_reads(spark, base_dir))
    assert assert_same_rows(df, duck.sql(prices_sql.PRICE_EXPORT_SQL), ["read_id"]) > 0


MONITORING = [
    ("metric_panels", metrics_sql.METRIC_PANELS_SQL, ["sample_id"]),
    ("latest_metric", metrics_sql.LATEST_METRIC_SQL, ["name", "series"]),
    ("metric_series", metrics_sql.METRIC_SERIES_SQL, ["sample_id"]),
]


@pytest.mark.parametrize("name,sql,key", MONITORING, ids=[c[0] for c in MONITORING])
def test_monitoring_matches_reference_sql(spark, base_dir, duck, name, sql, key):
    df = getattr(monitoring, name)(spark, base_dir)
    assert assert_same_rows(df, duck.sql(sql), key, {"value": 1e-12}) > 0


def test_freshness_matches_reference_sql(spark, base_dir, duck):
    assert assert_same_rows(batch.check_freshness(spark, base_dir), duck.sql(checks_sql.CHECK_FRESHNESS_SQL),
                            ["as_of"]) == 1
