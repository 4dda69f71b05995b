"""Dashboard steps, address summaries and price gaps against plain versions of the same."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chainmart.functions import chain
from chainmart.operators import activity, blocks
from chainmart.plans import batch, monitoring
from chainmart.plans.tables import block_price_table
from chainmart.sources import tables as src

EPOCH = dt.datetime(1970, 1, 1)


def _plain_steps(panels, start, end, step, lookback):
    """Every instant of every series looks through all of its samples."""
    series = defaultdict(list)
    for r in panels:
        if r.value is not None and r.value == r.value:
            series[r.panel, r.series].append((r.ts, r.sample_id, r.value))
    out, at = set(), EPOCH + -(-(start - EPOCH) // step) * step
    while at <= end:
        for key, samples in series.items():
            seen = [s for s in samples if at - lookback < s[0] <= at]
            if seen:
                out.add((*key, at, *max(seen)[1:]))
        at += step
    return out


@pytest.mark.parametrize("step, lookback", [(60, 180), (45, 30), (7, 4000), (1440, 60)])
def test_steps_equal_a_plain_search(spark, base_dir, step, lookback):
    step, lookback = dt.timedelta(minutes=step), dt.timedelta(minutes=lookback)
    start, end = dt.datetime(2024, 2, 1, 0, 30), dt.datetime(2024, 2, 9, 6)
    got = monitoring.dashboard_step_series(spark, base_dir, start, end, step, lookback).collect()
    want = _plain_steps(monitoring.metric_panels(spark, base_dir).collect(), start, end, step, lookback)
    assert len(got) == len(want) and {tuple(r) for r in got} == want and want


def test_halving_the_step_keeps_every_row(spark, base_dir):
    whole, half = (monitoring.dashboard_step_series(spark, base_dir, step=dt.timedelta(minutes=m)) for m in (60, 30))
    assert whole.exceptAll(half).isEmpty() and half.count() > whole.count()


def test_retention_is_within_its_error(spark, base_dir, tmp_path):
    tx = src.rollup_transactions(spark, base_dir)
    week = F.date_trunc("week", "bucket").cast("date")
    active = defaultdict(set)
    for r in activity.addresses(tx, chain.utc_day(F.col("block_timestamp"))).select(week.alias("week"), "address").distinct().collect():
        active[r.week].add(r.address)
    half = dt.date(2024, 3, 1)
    batch.store_address_summaries(spark, base_dir, f"{tmp_path}/s", last=half)
    stored = batch.store_address_summaries(spark, base_dir, f"{tmp_path}/s", first=half + dt.timedelta(days=1))
    got = {(r.week, r.later_week): r for r in activity.address_retention(stored).collect()}
    assert set(got) == {(a, b) for a in active for b in active if a <= b}
    for (a, b), r in got.items():
        allowed = 0.05 * len(active[a] | active[b])
        assert abs(r.active_both_est - len(active[a] & active[b])) <= allowed and r.active_both_est <= r.active_either_est
        assert abs(r.active_either_est - len(active[a] | active[b])) <= allowed
    first, last = min(active), max(active)
    days = lambda monday: (monday, monday + dt.timedelta(days=6))
    assert tuple(activity.compare_periods(stored, days(first), days(last)).first()) == tuple(got[first, last])[2:]


def test_gaps_by_hand(spark):
    numbers = lambda *n: spark.createDataFrame([(k,) for k in n], "number int")
    got = blocks.price_gaps(numbers(1, 4, 6, 9, 200_000, 200_001), numbers(1, 4, 9, 200_000)).collect()
    assert sorted((r.number, r.gap_start, r.gap_end, r.gap_blocks) for r in got) == [
        (1, 1, 4, 2), (4, 1, 4, 2), (9, 9, 200_000, 2), (200_000, 9, 200_000, 2)]


def test_repair_adds_owed_blocks_and_nothing_else(spark, base_dir, tmp_path):
    before = batch.run_block_price_backfill(spark, base_dir, f"{tmp_path}/bp").collect()
    report = batch.run_price_gap_repair(spark, base_dir, f"{tmp_path}/bp").collect()
    table = block_price_table(spark, f"{tmp_path}/bp")
    after = table.read().collect()
    assert {r.number for r in report} == {r.number for r in batch.unpriced_blocks(spark, base_dir).collect()}
    fixed = {r.number: r.price for r in report if r.price is not None}
    assert fixed and {r.block: r.price for r in after} == {r.block: r.price for r in before} | fixed
    assert set(before) <= set(after)
    batch.run_price_gap_repair(spark, base_dir, f"{tmp_path}/bp")
    assert sorted(table.read().collect()) == sorted(after)
