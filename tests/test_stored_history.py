"""Merges, replays and day bounds on stores that already hold rows, and the jobs built on them."""

import datetime as dt
import os
import subprocess
import sys
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainmart import schemas
from chainmart.functions import chain
from chainmart.operators import features, ledger, prices, scoring
from chainmart.plans import batch, daily, monitoring, network
from chainmart.plans.tables import minute_table
from chainmart.sources import tables as src
from chainmart.streaming import enrichment, ingest, live


def at(hour, minute=0):
    return dt.datetime(2024, 1, 2, hour, minute, tzinfo=dt.timezone.utc)


def minute_rows(spark, hours, volume=Decimal(1)):
    rows = [(int(at(h).timestamp()) // 60, at(h), Decimal(1), 3, Decimal(1), volume, 2) for h in hours]
    names = schemas.column_names(schemas.MINUTE_ACTIVITY)
    order = ("minute_group_id", "block_timestamp", "avg_gas_price_gwei", "tx_count", "tx_fees_eth", "volume_eth", "active_address")
    return spark.createDataFrame([tuple(dict(zip(order, r))[n] for n in names) for r in rows], schemas.MINUTE_ACTIVITY)


def test_merge_with_a_used_token_keeps_all_rows(spark):
    root = tempfile.mkdtemp(prefix="store-")
    table = minute_table(spark, f"{root}/t")
    for hour in (1, 2, 3):
        table.merge(minute_rows(spark, [hour]), token="epoch-0")
    assert table.read().count() == 3
    assert not os.path.exists(f"{root}/t.staging/epoch-0")


def test_interrupted_merge_finishes_from_its_stage(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="store-")
    table = minute_table(spark, f"{root}/t")
    table.merge(minute_rows(spark, [1, 2]))
    write = table._write

    def fail_on_table(rows, path):
        if path == table.path:
            raise OSError("made up for the test: the writer stops here")
        write(rows, path)

    monkeypatch.setattr(table, "_write", fail_on_table)
    with pytest.raises(OSError):
        table.merge(minute_rows(spark, [3]), token="s-1")
    monkeypatch.undo()
    table.merge(minute_rows(spark, [3]), token="s-1")
    assert table.read().count() == 3


def test_mean_price_keeps_all_digits(spark):
    volume, paid = Decimal("123456789.1234567890123456"), [Decimal("2000.12345678"), Decimal("2010.00000001"), Decimal("1999.5")]
    blocks = spark.createDataFrame([(k, at(1), p) for k, p in enumerate(paid)], "block int, block_timestamp timestamp, price decimal(16,8)")
    got = features.daily_volume_usd_mean_price(minute_rows(spark, [1, 2], volume), blocks).first()
    assert got.tx_count == 3 and abs(got.volume_usd - volume * sum(paid) / 3) <= Decimal("1e-12")


def test_price_text_and_trailing_junk(spark):
    # Made-up price messages.
    texts = ['{"block": 1, "price": "\\t200000000n\\n"}', '{"block": 1, "price": "1n"} junk', ' {"block": "2", "price": "3"} ', '[1]', None,
             '{"block": 1, "price": "1n"}, {"block": 2, "price": "1n"}']
    feed = spark.createDataFrame([(k, at(1), t) for k, t in enumerate(texts)], schemas.PRICE_FEED)
    assert {r.msg_id for r in prices.parse_price_messages(feed).filter("valid").collect()} == {0, 2}
    assert {r.msg_id: r.reason for r in prices.reject_invalid_messages(feed).collect()} == dict.fromkeys([1, 3, 4, 5], "malformed")


def test_days_do_not_depend_on_the_machines_zone():
    code = ("import sys; from chainmart.session import build_session; from chainmart.plans import batch, daily; s = build_session('local[2]');"
            "b = sys.argv[1]; d = batch.default_as_of(s, b); r = daily.run_minute_activity_for_day(s, b);"
            "print('GOT', d, r.count(), r.selectExpr('cast(min(block_timestamp) as string)').first()[0], batch.check_freshness(s, b)"
            ".selectExpr('concat(ready, day_rows)').first()[0])")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    found = {subprocess.run([sys.executable, "-c", code, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")], cwd=root, check=True, text=True,
                            capture_output=True, env=os.environ | {"TZ": zone}).stdout.split("GOT")[1] for zone in ("UTC", "Asia/Bangkok")}
    assert len(found) == 1


def test_replay_equals_backfill_and_extends_stores(spark, base_dir):
    base = base_dir
    folder = tempfile.mkdtemp(prefix="replay-")
    start = src.rollup_transactions(spark, base).agg(chain.utc_day(F.min("block_timestamp"))).first()[0]
    for name in os.listdir(base):  # 39 days of history, then three more days
        if name.split(".")[0] in ("price_feed", "scaler_params", "score_weights"):
            os.symlink(os.path.join(base, name), os.path.join(folder, name))
    end = start + dt.timedelta(days=42)
    src.chain_transactions(spark, base).filter(F.col("block_timestamp") < chain.midnight(end)).write.parquet(f"{folder}/chain_transactions.parquet")
    src.node_blocks(spark, base).filter(F.col("timestamp") < F.unix_seconds(chain.midnight(end))).write.parquet(f"{folder}/node_blocks.parquet")
    stores = daily.DailyStores(spark, tempfile.mkdtemp(prefix="replay-stores-"))
    daily.seed_stores_before(spark, folder, start + dt.timedelta(days=40), stores)
    got = {r.block_timestamp: r.predict_result for r in daily.run_daily_replay(spark, folder, stores).collect()}
    want = {r.block_timestamp: r.predict_result for r in batch.run_daily_prediction(spark, folder).collect()}
    assert got == pytest.approx(want, abs=Decimal("1e-8")) and len(want) >= 3


def test_network_keeps_its_first_output(spark):
    tensors = spark.createDataFrame([(at(0), [1.0] * 120)], "block_timestamp timestamp, tensor array<double>")
    path = tempfile.mkdtemp(prefix="network-")
    spark.createDataFrame([(k, 0.01) for k in range(120)], "slot int, weight double").write.mode("overwrite").parquet(path)
    score = lambda make: scoring.score_with_predict_fn(tensors, make).first().score
    assert score(network.load_tanh_network(spark, path)) == pytest.approx(1.16525045)
    assert score(lambda: lambda x: x.reshape(len(x), -1).sum(1)) == pytest.approx(120)
    assert score(lambda: lambda x: np.stack([x.reshape(len(x), -1).sum(1), x[:, 0, 0, 0]], 1)) == pytest.approx(120)


def test_ledger_matches_sql(spark, base_dir, duck):
    got = {r.address: r for r in batch.address_ledger(spark, base_dir).collect()}
    want = duck.execute(ledger.ADDRESS_LEDGER_WEI_SQL).fetchall()
    assert len(got) == len(want)
    for address, sent, received, out, into, fees, partners, *_ in want:
        r = got[address]
        assert (r.sent_tx, r.received_tx, r.counterparties) == (sent, received, partners)
        assert [int(x.scaleb(18)) for x in (r.sent_eth, r.received_eth, r.fees_eth)] == [int(out), int(into), int(fees)]


def test_message_stream_equals_batch(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {r.block: r for r in live.run_live_block_price(spark, base).collect()}
    reads = prices.price_export(src.oracle_reads(spark, base))
    feed = reads.select(F.col("read_id").alias("msg_id"), F.col("read_at").alias("received_at"), F.to_json(F.struct("block", "price")).alias("payload"))
    from chainmart.plans.tables import block_price_rows
    want = {r.block: r for r in block_price_rows(src.node_blocks(spark, base), feed).collect()}
    assert got == want and want


def test_paced_batches_hold_at_most_n_rows(spark):
    root = tempfile.mkdtemp(prefix="paced-")
    blocks = src.node_blocks(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    blocks.coalesce(1).write.parquet(f"{root}/landing")
    got = sorted((r.fetch_id, r.batch_index) for r in ingest.run_paced_block_ingest(spark, f"{root}/landing", f"{root}/sink", f"{root}/ck", 7).collect())
    sizes = np.bincount([b for _, b in got])
    assert len(got) == blocks.count() and sizes.max() <= 7 and [b for _, b in got] == sorted(b for _, b in got)


def test_range_reports_filter_at_the_scan(spark, base_dir, capsys):
    start = dt.datetime(2024, 3, 1)
    part = monitoring.dashboard_chain_activity(spark, base_dir, start, start + dt.timedelta(minutes=30))
    whole = batch.minutes(spark, base_dir).filter((F.col("block_timestamp") >= chain.instant(start))
                                                  & (F.col("block_timestamp") < chain.instant(start + dt.timedelta(minutes=30))))
    assert sorted(part.collect()) == sorted(whole.collect())
    part.explain("formatted")
    assert "GreaterThanOrEqual(block_timestamp" in capsys.readouterr().out
