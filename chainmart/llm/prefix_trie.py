"""The prefix tree of conversations: how many share each opening, and what caching it would save.

A node is a distinct sequence of first turns, known by a chained 128-bit digest.  Spark counts the
nodes, then deals them out in shards of whole subtrees.  A shard gives each of its nodes a slot by a
minimal perfect hash, holds all counts in flat arrays over the slots, and adds them up from the
deepest nodes to the subtree's top.

A subtree that very many conversations share would not fit a shard.  Its upper nodes, those with
more than a set number of conversations, form the trunk; there can be few of those, and the shards'
totals are added to them last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.text import materialize

#: Turns that the nodes of one shard stand for, about, and the least size of a node in the trunk.
SHARD_TURNS, TRUNK_SIZE = 200_000, 20_000
#: The trunk holds fewer nodes than this: all nodes together have one conversation for each turn.
TRUNK_NODES = 1_000_000

NODE = "high long, low long, parent_high long, parent_low long, depth long, words long, n_convs long, conv_id long"
TOTALS = f"{NODE}, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"
PATHS = "conv_id long, path binary, words array<long>, high long, low long"


class SlotTable:
    """A minimal perfect hash: n distinct keys of two 64-bit numbers get the slots 0 to n - 1.

    Each level hashes the keys left over into a bitmap twice their number; those that meet no
    other get the ranks of their bits.  The keys are kept by slot, so that a lookup is verified.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.levels, first = np.empty_like(keys), [], 0
        while len(keys):
            place = self._hash(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(place, minlength=2 * len(keys)) == 1
            ranks = first + np.cumsum(alone) - alone
            settled = alone[place]
            self.levels.append((alone, ranks))
            self.keys[ranks[place[settled]]] = keys[settled]
            first, keys = first + int(settled.sum()), keys[~settled]

    @staticmethod
    def _hash(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = keys[:, 0] ^ (keys[:, 1] + np.uint64(2 * level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key, -1 for one that the table doesn't hold."""
        slots, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, ranks) in enumerate(self.levels):
            place = self._hash(keys[open_], level, len(alone))
            slots[open_[alone[place]]] = ranks[place[alone[place]]]
            open_ = open_[~alone[place]]
        held = np.flatnonzero(slots >= 0)
        slots[held[(self.keys[slots[held]] != keys[held]).any(1)]] = -1
        return slots


def add_up(nodes: pa.Table) -> pa.Table:
    """Nodes of whole subtrees with their children, leaves and savings, and the id of each parent that is among them.

    Columns that start with ``below_`` hold what children elsewhere add to a node.
    """
    column = {name: nodes[name].to_numpy() for name in nodes.column_names}
    keys, parents = (np.stack([column[f"{of}high"], column[f"{of}low"]], 1).view(np.uint64) for of in ("", "parent_"))
    table = SlotTable(keys)
    slots, above = table.find(keys), table.find(parents)
    above[column["depth"] == 0] = -1

    def scatter(values: np.ndarray) -> np.ndarray:
        out = np.empty(len(keys), np.int64)
        out[slots] = values
        return out

    depth, parent, conv_id = (scatter(x) for x in (column["depth"], above, column["conv_id"]))
    below = [column.get(f"below_{name}", np.zeros(len(keys), np.int64)) for name in ("children", "leaves", "saved")]
    children, leaves, saved = map(scatter, below)
    children += np.bincount(parent[parent >= 0], minlength=len(keys))
    leaves += children == 0
    saved += scatter((column["n_convs"] - 1) * column["words"])
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):  # from the deepest up
        inner = level[parent[level] >= 0]
        np.add.at(leaves, parent[inner], leaves[inner])
        np.add.at(saved, parent[inner], saved[inner])
    parent_id = pa.array(conv_id[above], mask=above < 0)
    names = [part.split()[0] for part in NODE.split(", ")]
    return pa.table({**{name: nodes[name] for name in names}, "parent_conv_id": parent_id,
                     "n_children": children[slots], "n_leaves": leaves[slots], "saved_tokens": saved[slots]})


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every conversation the digests of its prefixes, 16 bytes each, the words of its turns, and the last digest."""
    for batch in batches:
        paths, words = [], []
        for turns in batch.column(1).to_pylist():
            path, counts = [bytes(16)], []
            for turn in turns or ():
                role, text = ((turn[part] or "").encode() for part in ("role", "text"))
                path.append(hashlib.blake2b(path[-1] + len(role).to_bytes(8, "big") + role + text, digest_size=16).digest())
                counts.append(len(text.split()))  # of bytes: parts at blanks and at tab to return only
            paths.append(path)
            words.append(counts)
        ends = np.frombuffer(b"".join(path[-1] for path in paths), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([b"".join(path[1:]) for path in paths], pa.binary()), pa.array(words, pa.list_(pa.int64())),
             pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["conv_id", "path", "words", "high", "low"])


def _prefixes(paths: DataFrame, trunk: np.ndarray) -> DataFrame:
    """A row for each prefix of each conversation; ``shard`` is a hash of its first prefix outside the trunk, null inside."""
    table = paths.sparkSession.sparkContext.broadcast(SlotTable(trunk))  # fewer than TRUNK_NODES keys of 16 bytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depths = np.array([len(path) // 16 for path in batch.column(1).to_pylist()], np.int64)
            keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64).reshape(-1, 2)
            owner, starts = np.repeat(np.arange(len(depths)), depths), np.cumsum(depths) - depths
            depth = np.arange(len(keys)) - starts[owner] + 1
            parents = np.where(depth[:, None] > 1, np.roll(keys, 1, 0), 0)
            inside = table.value.find(keys.view(np.uint64)) >= 0
            # A prefix is in the trunk only if all shorter ones are.
            top = (starts + np.bincount(owner[inside], minlength=len(depths)))[owner]
            shard = pa.array(keys[np.minimum(top, len(keys) - 1), 0], mask=inside)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (keys[:, 0], keys[:, 1], parents[:, 0], parents[:, 1], depth)), batch.column(2).flatten(),
                 pa.array(batch.column(0).to_numpy()[owner]), shard],
                ["high", "low", "parent_high", "parent_low", "depth", "words", "conv_id", "shard"])

    return paths.select("conv_id", "path", "words").mapInArrow(
        run, "high long, low long, parent_high long, parent_low long, depth long, words long, conv_id long, shard long")


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of equal nodes, over the ids in the order in which they come."""
    node, digest = None, None
    for batch in batches:
        high, low, ids = (batch.column(k).to_numpy() for k in range(3))
        cuts = np.flatnonzero((np.diff(high) != 0) | (np.diff(low) != 0)) + 1
        done = []
        for start, stop in zip([0, *cuts], [*cuts, len(ids)]):
            if start == stop:
                continue
            if (high[start], low[start]) != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (high[start], low[start]), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids[start:stop].tolist())).encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["high", "low", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], ["high", "low", "ends_sha256"])


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` (``role``, ``text``) by turn number, null first, then role and text; null texts become empty."""
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def build_trie(conversations: DataFrame, trunk_size: int = TRUNK_SIZE) -> DataFrame:
    """Every node of the prefix tree of ``conversations`` (``conv_id``, ``turns`` as from :func:`gather_turns`).

    A node stands for its smallest ``conv_id`` and has ``depth``, ``parent_conv_id``, ``n_convs``
    (conversations that begin with it), ``n_children``, ``n_leaves``, ``saved_tokens`` (words that
    need not be read again in its subtree) and ``ends_sha256``, a digest of the ids of the
    conversations that end there.  Conversations without turns end at the root.  No conversations
    give no node.  ``conv_id`` is never null and has one row; other columns are ignored.
    """
    spark = conversations.sparkSession
    paths = materialize(conversations.select(F.col("conv_id").cast("long"), "turns").mapInArrow(_paths, PATHS))
    size = paths.agg(F.count("*").alias("n"), F.sum(F.size("words")).alias("turns"), F.min("conv_id").alias("first")).first()
    trunk_size, shards = max(trunk_size, (size["turns"] or 0) // TRUNK_NODES), 1 + (size["turns"] or 0) // SHARD_TURNS
    none = np.empty((0, 2), np.uint64)
    common = _prefixes(paths, none).groupBy("high", "low").count().where(F.col("count") > trunk_size).select("high", "low").toArrow()
    trunk_keys = np.stack([common[c].to_numpy() for c in ("high", "low")], 1).view(np.uint64)

    values = ("parent_high", "parent_low", "depth", "words", "shard")  # equal for all rows of a prefix
    nodes = materialize(_prefixes(paths, trunk_keys).groupBy("high", "low").agg(
        *(F.first(c).alias(c) for c in values), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    columns = [part.split()[0] for part in NODE.split(", ")]
    outer = materialize(nodes.where("shard is not null").withColumn("shard", F.pmod("shard", F.lit(shards))).groupBy("shard")
                        .applyInArrow(add_up, TOTALS))
    below = outer.where("parent_conv_id is null").groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(
        F.count("*").alias("below_children"), F.sum("n_leaves").alias("below_leaves"), F.sum("saved_tokens").alias("below_saved"))
    root = spark.createDataFrame([(0, 0, 0, 0, 0, 0, size["n"], size["first"])] if size["n"] else [], NODE)
    trunk = materialize(nodes.where("shard is null").select(columns).unionByName(root).join(below, ["high", "low"], "left").na.fill(0)
                        .groupBy().applyInArrow(add_up, TOTALS))

    parents = trunk.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("trunk_parent"))
    outer = (outer.join(parents, ["parent_high", "parent_low"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "trunk_parent")).drop("trunk_parent"))
    # The ids of a node's members are hashed as they stream by in order, however many there are.
    ends = (paths.select("high", "low", "conv_id").repartition("high", "low").sortWithinPartitions("high", "low", "conv_id")
            .mapInArrow(_hash_members, "high long, low long, ends_sha256 string"))
    return outer.unionByName(trunk).join(ends, ["high", "low"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
