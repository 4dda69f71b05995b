"""Small hand-built cases with values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainmart.functions import chain, prices as price_fn
from chainmart.operators import activity, blocks, candles, features, prices, scoring


def test_static_reward_boundaries(spark):
    df = spark.createDataFrame([(n,) for n in (4369999, 4370000, 7279999, 7280000, 15537392, 15537393)], "number int")
    got = [r[0] for r in df.select(chain.static_reward_eth(F.col("number"))).collect()]
    assert got == [5, 3, 3, 2, 2, 0]


def test_base_fee_burn_and_withdrawals(spark):
    df = spark.createDataFrame([(30000000000, 12521957, [(0, 0, "0x0", 1), (1, 1, "0x1", 2)]),
                                (None, 21000, None), (None, 21000, [])],
                               "fee bigint, gas int, w array<struct<index:bigint,validator_index:bigint,"
                               "address:string,amount:bigint>>")
    rows = df.select(chain.base_fee_gwei(F.col("fee")).alias("gwei"),
                     chain.burned_eth(F.col("fee"), F.col("gas")).alias("burned"),
                     chain.withdrawals_gwei(F.col("w")).alias("wd")).collect()
    assert rows[0]["gwei"] == Decimal("30") and rows[0]["burned"] == Decimal("0.375658710")
    assert rows[0]["wd"] == 3
    assert [tuple(r) for r in rows[1:]] == [(Decimal(0), Decimal(0), 0), (Decimal(0), Decimal(0), 0)]


def test_price_text_and_token(spark):
    df = spark.createDataFrame([("188012345678n", "x 188012345678n 5n"), ("12n", "none")], "p string, r string")
    rows = df.select(price_fn.price_usd(price_fn.price_digits(F.col("p"))).alias("usd"),
                     price_fn.first_price_token(F.col("r")).alias("tok")).collect()
    assert rows[0]["usd"] == Decimal("1880.12345678") and rows[0]["tok"] == "188012345678n"
    assert rows[1]["tok"] is None


def test_time_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5), "2023-11-08T07:00:11Z")], "ts timestamp, iso string")
    row = df.select(chain.minute_group_id(chain.minute_start(F.col("ts"))).alias("k"),
                    chain.parse_iso_block_time(F.col("iso")).alias("t")).collect()[0]
    assert row["k"] == "202401020304" and row["t"] == dt.datetime(2023, 11, 8, 7, 0, 11)


def test_price_messages_and_reasons(spark):
    # Made-up payloads covering each way a price message can be unusable.
    feed = spark.createDataFrame([
        (1, '{"block": 1, "price": "12n"}'), (2, '{"price": " 13n ", "block": "2"}'),
        (3, '{"block": 3, "price": null}'), (4, '{"block": 4, "pri'), (5, '{"block": 5, "price": "n/a"}'),
        (6, '{"block": 6, "price": "123456789012345678901n"}'), (7, '{"block": 7, "price": "99999999999999999n"}'),
        (8, None), (9, '{"block": 9.5, "price": "1n"}'), (10, '{"block": 10, "price": "5", "source": "p"}'),
    ], "msg_id bigint, payload string").withColumn("received_at", F.current_timestamp())
    parsed = {r["msg_id"]: r for r in prices.parse_price_messages(feed).collect()}
    assert parsed[1]["valid"] and parsed[1]["price"] == Decimal("0.00000012")
    assert parsed[2]["valid"] and parsed[2]["block"] == 2 and parsed[2]["price_text"] == " 13n "
    assert parsed[10]["valid"] and parsed[10]["price"] == Decimal("0.00000005")
    reasons = {r["msg_id"]: r["reason"] for r in prices.reject_invalid_messages(feed).collect()}
    assert reasons == {3: "price_missing", 4: "malformed", 5: "price_format", 6: "price_format",
                       7: "price_range", 8: "malformed", 9: "block"}


def test_minute_rollup_by_hand(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, 10)
    rows = [("h1", t, 20 * 10**9, 21000, Decimal(10**18), "a", "b"),
            ("h2", t, 40 * 10**9, 50000, Decimal(10 * 10**18), "b", None),
            ("h3", t, 30 * 10**9, 21000, Decimal(0), "a", "a"),
            ("h3", t, 30 * 10**9, 21000, Decimal(0), "a", "a")]
    tx = spark.createDataFrame(rows, "tx_hash string, block_timestamp timestamp, gas_price bigint, "
                                     "receipt_gas_used bigint, value decimal(38,0), from_address string, "
                                     "to_address string")
    m = activity.minute_activity(tx).collect()[0]
    assert m["avg_gas_price_gwei"] == Decimal(30) and m["tx_fees_eth"] == Decimal("0.00305")
    assert m["volume_eth"] == Decimal(11) and m["tx_count"] == 3 and m["active_address"] == 2
    assert m["minute_group_id"] == "202401010000"


def _block_price(spark, rows):
    return spark.createDataFrame(rows, "block int, block_timestamp timestamp, price decimal(16,8)")


def test_ohlc_by_block_order(spark):
    t = dt.datetime(2024, 1, 1, 12)
    bp = _block_price(spark, [(3, t, Decimal(8)), (1, t, Decimal(10)), (4, t, Decimal(11)), (2, t, Decimal(15))])
    row = candles.daily_ohlc(bp).collect()[0]
    assert (row["open"], row["high"], row["low"], row["close"]) == (10, 15, 8, 11)


def test_minute_repeats_per_block(spark):
    t = dt.datetime(2024, 1, 1, 12, 30)
    minutes = spark.createDataFrame([("202401011230", t, 3, Decimal(11))],
                                    "minute_group_id string, block_timestamp timestamp, tx_count int, "
                                    "volume_eth decimal(32,16)")
    bp = _block_price(spark, [(1, t + dt.timedelta(seconds=5), Decimal(2000)),
                              (2, t + dt.timedelta(seconds=40), Decimal(2010))])
    per_block = features.daily_volume_usd(minutes, bp).collect()[0]
    assert per_block["tx_count"] == 6 and per_block["volume_usd"] == Decimal(44110)
    mean = features.daily_volume_usd_mean_price(minutes, bp).collect()[0]
    assert mean["tx_count"] == 3 and mean["volume_usd"] == Decimal(22055)


def test_indicators_on_closes_1_to_60(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), Decimal(i + 1)) for i in range(60)]
    lines = {r["close"]: r for r in candles.daily_indicators(
        spark.createDataFrame(days, "day date, close decimal(16,8)")).collect()}
    last = lines[60]
    assert (last["tenkan"], last["kijun"], last["span_b"], last["jaw"], last["lips"]) == \
        (Decimal(56), Decimal("47.5"), Decimal("34.5"), Decimal("45.5"), Decimal("54.5"))
    assert (last["tenkan"] + last["kijun"]) / 2 - last["span_b"] == Decimal("17.25")
    assert last["lips"] - last["jaw"] == 9
    assert [lines[i]["lips"] for i in (3, 4, 8, 9)] == [None, 1, 3, Decimal("3.5")]
    assert [lines[i]["jaw"] for i in (3, 4, 8, 9)] == [None, None, None, 1]


@pytest.mark.parametrize("rows,expected", [(30, 575960.0), (29, None)])
def test_tensor_layout_and_score(spark, rows, expected):
    data = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=d), *[float(4 * d + f) for f in range(4)])
            for d in range(rows)]
    mi = spark.createDataFrame(data, "block_timestamp timestamp, volume_usd double, tx_count double, "
                                     "senkou_span_sub double, alligator_sub double")
    scaler = scoring.AffineScaler([0, 0, 0, 0], [1, 1, 1, 1])
    model = scoring.LinearModel([k + 1 for k in range(120)])
    tensors = scoring.feature_tensors(scoring.feature_sequences(mi), scaler)
    scores = scoring.score_sequences(tensors, model).collect()
    if expected is None:
        assert scores == []
    else:
        assert tensors.collect()[0]["tensor"] == [float(k) for k in range(120)]
        assert scores[0]["score"] == expected


def test_price_as_of_block(spark):
    rounds = spark.createDataFrame([(Decimal(1), 10, Decimal(100)), (Decimal(2), 13, Decimal(200)),
                                    (Decimal(3), 13, Decimal(150))],
                                   "round_id decimal(38,0), block int, answer decimal(38,0)")
    numbers = spark.createDataFrame([(n,) for n in range(9, 15)], "number int")
    got = {r["block"]: r["answer"] for r in prices.price_as_of_block(numbers, rounds, bucket_width=4).collect()}
    assert got == {10: 100, 11: 100, 12: 100, 13: 150, 14: 150}


def test_split_entities_needs_a_kind(spark):
    with pytest.raises(ValueError):
        blocks.split_block_entities(None, None, [])
