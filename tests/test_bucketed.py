"""Inputs stored in buckets of block numbers."""

import pytest

from chainmart.operators import blocks_sql
from chainmart.plans import bucketed
from chainmart.plans.tables import join_latest
from chainmart.session import new_run_dir
from chainmart.sources import tables as src
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bucketed_inputs_give_the_same_rows(spark, scale):
    rows = bucketed.run_block_price_from_buckets(spark, data_dir(scale), buckets=4)
    assert_same_rows(rows, duck_for(data_dir(scale)).sql(blocks_sql.BLOCK_PRICE_SQL), ["block"])


def test_join_moves_no_rows(spark, base_dir):
    store = new_run_dir(spark, "buckets")
    inputs = src.node_blocks(spark, base_dir), src.price_feed(spark, base_dir)
    bucketed.add_inputs(*inputs, store, buckets=4)
    for table in spark.catalog.listTables():  # as a later session would find the store
        if table.name.startswith("bucketed_"):
            spark.sql(f"DROP TABLE {table.name}")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = join_latest(*bucketed.add_inputs(*(t.limit(0) for t in inputs), store, buckets=4))
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert rows.count() == join_latest(*bucketed.add_inputs(*inputs, store, buckets=4)).count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
