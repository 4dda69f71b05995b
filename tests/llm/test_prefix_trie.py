"""The prefix tree against one built turn by turn, with and without a trunk."""

import hashlib
import random

import numpy as np
import pytest

from chainmart.llm.prefix_trie import SlotTable, build_trie, gather_turns

# Made-up turns for the test.
ROWS = [(k, turn, role, text) for k in range(60) for turn, (role, text) in enumerate(
    [("user", "hi  there"), ("assistant", "a b c"), ("user", f"q{k % 3}"), (None, None), ("user", f"z{k % 7}")][:1 + k % 5])]
ROWS += [(70, None, "user", "first"), (70, 0, "user", "hi  there"), (71, 0, "us", "erhi  there"), (3, 0, "user", "hi  there")]


def plain_trie(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv_id)
    nodes = {}
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[:-1] == n for m in members)
        ends = ",".join(map(str, sorted(c for c in ids if conversations[c] == node)))
        nodes[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), children(node), sum(children(n) == 0 for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return nodes


@pytest.mark.parametrize("trunk_size", [1, 4, 20_000])
def test_nodes_equal_a_plain_tree(spark, trunk_size):
    conversations = {}
    for conv_id, _, role, text in sorted(ROWS, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    shuffled = random.Random(1).sample(ROWS, len(ROWS))
    turns = gather_turns(spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string"))
    silent = spark.createDataFrame([(90, []), (91, None)], "conv_id long, turns array<struct<role:string,text:string>>")  # no turns
    got = build_trie(turns.unionByName(silent), trunk_size).collect()
    want = plain_trie({k: tuple(v) for k, v in conversations.items()} | {90: (), 91: ()})
    assert len(got) == len(want)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == want


def test_no_conversations(spark):
    assert build_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>, depth int")).collect() == []


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(5).integers(0, 2 ** 63, (5000, 2)).astype(np.uint64)
    table = SlotTable(keys[:4000])
    assert sorted(table.find(keys[:4000])) == list(range(4000))
    assert (table.find(keys[4000:]) == -1).all()
