"""Transaction values equal one pass over all rows, whatever the order of arrival."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from chainmart.sources import tables as src
from chainmart.streaming.values import SEEN, UPDATES, _priced, run_value_stream


def _plain_values(transactions, rounds):
    """Every transaction looks through all updates."""
    final = {}
    for r in sorted(rounds, key=lambda r: r.round_id):
        final[r.block] = r.answer
    out = {}
    with localcontext(prec=80):
        for t in transactions:
            before = [b for b in final if b <= t.block_number]
            if before:
                answer = final[max(before)]
                usd = lambda wei: None if wei is None else (Decimal(wei) * answer).scaleb(-26).quantize(Decimal("1e-12"), ROUND_HALF_UP)
                fee = None if None in (t.gas_price, t.receipt_gas_used) else t.gas_price * t.receipt_gas_used
                out[t.tx_hash] = (t.block_number, t.block_timestamp, answer.scaleb(-8), usd(t.value), usd(fee))
    return out


@pytest.mark.parametrize("newest_first", [False, True])
def test_values_do_not_depend_on_arrival(spark, base_dir, tmp_path, newest_first):
    tx, rounds = src.chain_transactions(spark, base_dir), src.feed_rounds(spark, base_dir)
    want = _plain_values(tx.collect(), rounds.collect())
    cuts = [rounds.where(c) for c in ("block < 16000000", "block >= 16000000")]
    halves = tx.where("crc32(tx_hash) % 2 = 0"), tx.where("crc32(tx_hash) % 2 = 1 or crc32(tx_hash) % 5 = 0")
    for some_rounds, some_tx in zip(cuts[::-1] if newest_first else cuts, halves):
        some_rounds.coalesce(1).write.mode("append").parquet(f"{tmp_path}/rounds")
        some_tx.coalesce(1).write.mode("append").parquet(f"{tmp_path}/tx")
        got = run_value_stream(spark, f"{tmp_path}/tx", f"{tmp_path}/rounds", f"{tmp_path}/store", f"{tmp_path}/checkpoint").collect()
    assert len(got) == len(want) and {r.tx_hash: tuple(r)[1:] for r in got} == want


def test_a_batch_moves_each_transaction_once(spark, tmp_path):
    at = datetime(2024, 1, 1)
    seen = spark.createDataFrame([("t1", 5, at, Decimal(10 ** 18), None, 0), ("t1", 5, at, Decimal(10 ** 18), None, 0), ("t2", 100_001, at, None, None, 1)], SEEN)
    known = spark.createDataFrame([(5, Decimal(2 * 10 ** 8))], UPDATES)
    seen.write.parquet(f"{tmp_path}/seen")
    rows = _priced(spark.read.schema(SEEN).parquet(f"{tmp_path}/seen"), known, [0, 1])
    assert "hashpartitioning(tx_hash" not in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.tx_hash, r.price, r.value_usd) for r in rows.collect()) == [("t1", 2, 2), ("t2", 2, None)]
