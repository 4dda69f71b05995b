"""Streams: late partners, restarts, and equality with the batch jobs."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from chainmart import schemas
from chainmart.plans import batch
from chainmart.sources import messages
from chainmart.sources import tables as src
from chainmart.streaming import enrichment, live
from chainmart.streaming.sources import read_stream, run_to_end


def _land(df, folder, parts=1):
    df.repartition(parts).write.mode("append").parquet(folder)


def _block(spark, number, fetch_id):
    return spark.createDataFrame(
        [(fetch_id, dt.datetime(2024, 1, 1, 0, 0, fetch_id), number, f"0x{number:064x}", "0x", "0x", 1000,
          30_000_000, 21000, 1_704_067_200 + number, 1, None, None)], schemas.NODE_BLOCKS)


def _price(spark, msg_id, block, price="200000000000n"):
    # Made-up price-topic messages for the test.
    return spark.createDataFrame([(msg_id, dt.datetime(2024, 1, 1, 0, 1, msg_id),
                                   f'{{"block": {block}, "price": "{price}"}}')], schemas.PRICE_FEED)


def test_late_partner_after_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    blocks, feed = f"{root}/blocks", f"{root}/prices"
    for i, n in enumerate((1, 2, 3)):
        _land(_block(spark, n, i + 1), blocks)
    for i, n in enumerate((1, 2, 2, 4)):
        _land(_price(spark, i + 1, n), feed)
    pairs = enrichment.run_stream_join(spark, blocks, feed, f"{root}/pairs", f"{root}/ck-pairs")
    assert sorted(r["number"] for r in pairs.collect()) == [1, 2, 2]
    table = enrichment.run_block_price_stream(spark, blocks, feed, f"{root}/bp", f"{root}/ck-bp", f"{root}/rej")
    assert sorted(r["block"] for r in table.collect()) == [1, 2]
    _land(_price(spark, 5, 3), feed)
    pairs = enrichment.run_stream_join(spark, blocks, feed, f"{root}/pairs", f"{root}/ck-pairs")
    assert sorted(r["number"] for r in pairs.collect()) == [1, 2, 2, 3]
    table = enrichment.run_block_price_stream(spark, blocks, feed, f"{root}/bp", f"{root}/ck-bp", f"{root}/rej")
    assert sorted(r["block"] for r in table.collect()) == [1, 2, 3]


def test_enrichment_stream_equals_backfill(spark, base_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    nb, pf = src.node_blocks(spark, base_dir), src.price_feed(spark, base_dir)
    cut_b = F.col("fetched_at") < F.lit(dt.datetime(2024, 3, 1))
    cut_p = F.col("received_at") < F.lit(dt.datetime(2024, 3, 1))
    _land(nb.filter(cut_b), f"{root}/blocks", 3)
    _land(pf.filter(cut_p), f"{root}/prices", 3)
    args = (f"{root}/blocks", f"{root}/prices", f"{root}/bp", f"{root}/ck", f"{root}/rej")
    enrichment.run_block_price_stream(spark, *args, files_per_trigger=1)
    _land(nb.filter(~cut_b), f"{root}/blocks", 2)
    _land(pf.filter(~cut_p), f"{root}/prices", 2)
    streamed = enrichment.run_block_price_stream(spark, *args, files_per_trigger=2)
    want = batch.block_price(spark, base_dir)
    assert streamed.exceptAll(want).count() == 0 and want.exceptAll(streamed).count() == 0
    rejected = spark.read.parquet(f"{root}/rej")
    assert rejected.count() == batch.run_reject_invalid_messages(spark, base_dir).count()


def test_messages_are_ordered_by_time_across_partitions(spark, tmp_path):
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    block = lambda size: ('{"number": 7, "size": %d, "item_timestamp": "2024-01-01T00:00:00Z"}' % size)
    price = lambda usd: '{"block": 7, "price": "%d00000000n"}' % usd
    # Made-up messages: in both topics the later message has the smaller offset, in another partition.
    rows = {"blocks": [(0, 900, at(1), "7", block(1)), (1, 2, at(5), "7", block(2)), (1, 1, at(5), "7", block(3))],
            "prices": [(1, 900, at(2), "7", price(10)), (0, 3, at(4), "7", price(20)), (0, 4, at(6), "7", '{"block": 7}')]}
    topics = [messages.Topic({"path": f"{tmp_path}/{name}"}, "json") for name in rows]
    args = (*topics, f"{tmp_path}/table", f"{tmp_path}/checkpoint", f"{tmp_path}/rejects")
    for k in range(3):  # one message of each kind at a time, with a stop in between
        for topic, sent in zip(topics, rows.values()):
            topic.publish(spark.createDataFrame(sent[k:k + 1], messages.MESSAGE))
        stored = live.run_message_stream(spark, *args).collect()
    assert [(r.block, r.size, int(r.price)) for r in stored] == [(7, 2, 20)]
    assert [r.reason for r in spark.read.parquet(f"{tmp_path}/rejects").collect()] == ["price_missing"]


def test_refetches_add_no_state(spark, tmp_path):
    for k in range(3):
        _land(_block(spark, 1, k + 1), f"{tmp_path}/blocks")
        _land(_price(spark, k + 1, 1), f"{tmp_path}/prices")
    pairs = enrichment.latest_pairs(enrichment.narrow_blocks(read_stream(spark, f"{tmp_path}/blocks", schemas.NODE_BLOCKS, 1)),
                                    enrichment.valid_prices(read_stream(spark, f"{tmp_path}/prices", schemas.PRICE_FEED, 1)))
    query = (pairs.writeStream.outputMode("update").option("checkpointLocation", f"{tmp_path}/state").format("noop")
             .trigger(availableNow=True).start())
    run_to_end(query)
    assert [sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress][-1] == 1


def test_state_is_kept_in_few_partitions(spark, tmp_path):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    _land(_block(spark, 1, 1), f"{tmp_path}/blocks")
    _land(_price(spark, 1, 1), f"{tmp_path}/prices")
    spark.conf.set(setting, "50")
    try:
        enrichment.run_stream_join(spark, f"{tmp_path}/blocks", f"{tmp_path}/prices", f"{tmp_path}/pairs", f"{tmp_path}/join")
        enrichment.run_bounded_block_price_stream(spark, f"{tmp_path}/blocks", f"{tmp_path}/prices", f"{tmp_path}/stored",
                                                  f"{tmp_path}/bounded")
        assert spark.conf.get(setting) == "50"
    finally:
        spark.conf.set(setting, before)
    for checkpoint in ("join", "bounded"):
        partitions = [p for p in (tmp_path / checkpoint / "state/0").iterdir() if p.name.isdigit()]
        assert len(partitions) == spark.sparkContext.defaultParallelism
