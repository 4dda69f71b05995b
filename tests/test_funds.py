"""Traced funds equal one pass over the transfers in the order of the chain."""

from itertools import groupby

from chainmart.operators.funds import trace_funds, unfollowed, value_transfers
from chainmart.plans import batch
from chainmart.sources import tables as src


def _plain_trace(rows, source=None):
    moves = sorted({(r.block_number, r.transaction_index, r.tx_hash, r.from_address.lower(), r.to_address.lower())
                    for r in rows if r.value > 0 and r.to_address and r.receipt_status != 0})
    source, reached = source or moves[0][3], {}
    for _, together in groupby(moves, key=lambda m: m[:2]):
        new = {}
        for block, index, tx, sender, receiver in together:
            if (sender == source or sender in reached) and receiver != source and receiver not in reached:
                new.setdefault(receiver, (tx, block, index))
        reached |= new
    return reached


def test_trace_equals_a_pass_in_order(spark, base_dir):
    got = {r.address: tuple(r)[1:] for r in batch.run_trace_funds(spark, base_dir).collect()}
    assert got == _plain_trace(src.chain_transactions(spark, base_dir).collect()) and len(got) > 10


def test_only_later_transfers_carry_funds(spark):
    # Made-up transfers: B pays C, then A pays B, then B pays D; one that failed, one without value, one in upper case.
    rows = [("B", "C", 1, 0, 1, 1), ("A", "B", 2, 0, 1, None), ("b", "D", 2, 1, 1, 1), ("B", "E", 3, 0, 1, 0), ("B", "F", 3, 1, 0, 1), ("D", "a", 4, 0, 1, 1)]
    tx = spark.createDataFrame([(*r[:2], *r[2:], f"t{k}") for k, r in enumerate(rows)],
                               "from_address string, to_address string, block_number int, transaction_index int, value int, receipt_status int, tx_hash string")
    assert sorted((r.address, r.tx_hash) for r in trace_funds(value_transfers(tx), "A").collect()) == [("b", "t1"), ("d", "t2")]
    assert trace_funds(value_transfers(tx), "nobody").collect() == []


def test_an_earlier_arrival_follows_only_what_was_not_followed(spark):
    # B pays at places 1 to 5; its arrival moves from 3 to 1. C is reached for the first time.
    place = "struct<block_number: int, transaction_index: int, tx_hash: string>"
    transfers = spark.createDataFrame([("B", f"r{n}", (n, 0, f"t{n}")) for n in range(1, 6)] + [("C", "r6", (6, 0, "t6"))], f"sender string, receiver string, place {place}")
    new = spark.createDataFrame([("B", (1, 0, "x"), (3, 0, "y")), ("C", (5, 0, "z"), None)], f"address string, place {place}, known {place}")
    assert sorted(r.receiver for r in unfollowed(transfers, new).collect()) == ["r2", "r3", "r6"]
