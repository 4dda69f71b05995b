"""Guards, hand-offs and resume points on rows made by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainmart import schemas
from chainmart.operators import blocks, checks, scoring
from chainmart.plans import batch, monitoring, producers
from chainmart.sources import seeds
from chainmart.sources import tables as src

DAY = dt.datetime(2024, 1, 1)


def _at(day, minute=0):
    return DAY + dt.timedelta(days=day, minutes=minute)


def test_row_counts_show_planted_faults(spark):
    frame = lambda times: spark.createDataFrame([(t,) for t in times], "block_timestamp timestamp")
    tx = frame([_at(0), _at(3)])
    got = checks.check_row_counts(tx, frame([_at(0), _at(0, 1), _at(2)]), frame([_at(0), _at(2), _at(2), _at(3)])).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(2, 1, True), (0, 0, False), (1, 2, False), (0, 1, False)]


def test_constraints_count_planted_violations(spark):
    candidates = spark.createDataFrame([(1, DAY, 1.0, False), (1, None, 1.0, True), (2, DAY, None, False)],
                                       "block int, block_timestamp timestamp, price double, decimal_overflow boolean")
    minutes = spark.createDataFrame([("202401010000", DAY), ("202401010000", None), ("2024", DAY), (None, DAY)], "minute_group_id string, block_timestamp timestamp")
    got = {(r.table_name, r.rule): r.violations for r in checks.check_block_price_constraints(candidates, minutes).collect()}
    assert got == {("block_price", "duplicate_key"): 1, ("block_price", "null_block_timestamp"): 1, ("block_price", "null_price"): 1,
                   ("block_price", "decimal_overflow"): 1, ("transactions", "duplicate_key"): 2, ("transactions", "bad_key_length"): 2,
                   ("transactions", "null_block_timestamp"): 1}


def test_next_blocks_follow_the_last_stored_one(spark):
    fetches = spark.createDataFrame([(k, DAY + dt.timedelta(seconds=k), n, f"h{k}") for k, n in enumerate((5, 7, 7, 9, 30))],
                                    "fetch_id long, fetched_at timestamp, number int, hash string")
    ask = lambda *args, **more: sorted((r.number, r.fetch_id) for r in blocks.next_block_range(fetches, *args, **more).collect())
    assert ask(5, 30, 5) == [(7, 2), (9, 3), (30, 4)]
    assert ask(5, 30, 5, lag=21) == ask(5, 30, 5, size=4) == [(7, 2), (9, 3)]
    assert ask(None, 30, 5, size=3, end=8) == [(5, 0), (7, 2)]
    assert ask(30, 30, 5) == []
    assert blocks.last_stored_block(fetches.select(F.col("number").alias("block"))).first()[0] == 30
    assert blocks.last_stored_block(fetches.where("false").select(F.col("number").alias("block"))).first()[0] is None


def test_entities_are_split_by_kind(spark, base_dir):
    fetches, tx = src.node_blocks(spark, base_dir), src.chain_transactions(spark, base_dir)
    parts = blocks.split_block_entities(fetches, tx, ("transaction", "block"))
    assert {kind: df.count() for kind, df in parts.items()} == {"block": fetches.count(), "transaction": tx.count()}
    assert list(blocks.split_block_entities(fetches, tx, ("block",))) == ["block"]


def test_scaled_features_by_hand(spark):
    rows = spark.createDataFrame([(DAY, 10.0, 4, None, -1.0)], "block_timestamp timestamp, volume_usd double, tx_count int, senkou_span_sub double, alligator_sub double")
    scaler = scoring.AffineScaler([2, 0, 1, 1], [4, 2, 1, 0.5])
    assert tuple(scoring.scale_features(rows, scaler).first()) == (DAY, 2.0, 2.0, None, -4.0)


def test_exported_minutes_load_again_in_order(spark, base_dir, tmp_path):
    as_of = dt.date(2024, 3, 15)
    rows = producers.run_export_minute_csv(spark, base_dir, as_of, f"{tmp_path}/csv").collect()
    want = [r for r in batch.minutes(spark, base_dir).collect() if r.block_timestamp.date() == as_of - dt.timedelta(days=1)]
    assert rows == sorted(want, key=lambda r: r.block_timestamp) and rows
    assert seeds.load_seed_tables(spark, {"transactions": f"{tmp_path}/csv"})["transactions"].count() == len(rows)
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part.csv").write_text("202401010000,not a time,1,1,1,1,1\n")
    with pytest.raises(Exception, match="(?i)malformed|parse|cast"):
        seeds.read_csv(spark, f"{tmp_path}/bad", schemas.MINUTE_ACTIVITY).collect()


def test_dashboards_come_in_time_order(spark, base_dir):
    for panel in (monitoring.dashboard_price_trend, monitoring.dashboard_chain_activity, monitoring.dashboard_predictions):
        times = [r.block_timestamp for r in panel(spark, base_dir).collect()]
        assert times == sorted(times) and times
