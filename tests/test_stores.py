"""Keyed Parquet tables: upserts, repeats and approximate counts."""

from pyspark.sql import functions as F

from chainmart.plans import batch
from chainmart.plans.tables import block_price_table
from chainmart.session import new_run_dir
from chainmart.sources import tables as src


def test_upsert_then_repeat_changes_nothing(spark, base_dir):
    table_path = new_run_dir(spark, "t-bp")
    after = batch.run_upsert_block_price(spark, base_dir, table_path)
    want = batch.block_price(spark, base_dir)
    assert after.exceptAll(want).count() == 0 and want.exceptAll(after).count() == 0
    table = block_price_table(spark, table_path)
    table.merge(batch.block_price_rows(src.node_blocks(spark, base_dir), src.price_feed(spark, base_dir),
                                       with_version=True))
    again = table.read()
    assert again.count() == want.count() and again.exceptAll(want).count() == 0
    assert again.groupBy("block").count().filter("count > 1").count() == 0


def test_approximate_active_addresses_within_bounds(spark, base_dir):
    exact = batch.daily_active_addresses(spark, base_dir)
    est = batch.approx_daily_active_addresses(spark, base_dir)
    rows = exact.join(est, "day").collect()
    errors = [abs(r["active_address_est"] - r["active_address"]) / r["active_address"] for r in rows]
    assert all(e <= 0.05 for e in errors) and sum(errors) / len(errors) <= 0.02
    assert all(r["active_address_est"] == r["active_address"] for r in rows if r["active_address"] < 100)


def test_gas_price_quantiles_close_to_exact(spark, base_dir):
    import numpy as np
    got = {r["day"]: r for r in batch.daily_gas_price_quantiles(spark, base_dir).collect()}
    tx = src.rollup_transactions(spark, base_dir).dropDuplicates(["tx_hash"]).filter("gas_price is not null")
    by_day = {}
    for r in tx.select(F.to_date("block_timestamp").alias("d"), "gas_price").collect():
        by_day.setdefault(r["d"], []).append(r["gas_price"] / 1e9)
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values = np.sort(np.array(values))
        row = got[day]
        assert row["priced"] == len(values)
        for col, q in (("p50_gwei", 0.5), ("p90_gwei", 0.9)):
            rank = np.searchsorted(values, row[col], side="right") / len(values)
            assert abs(rank - q) <= 0.01 + 1 / len(values)
