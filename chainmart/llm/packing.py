"""Packing tokenized documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths matters to the packing, and it has at most as many
entries as a sequence has tokens.  The configuration linear program over it (how often to use
each way of filling a sequence) is solved on the driver by multiplicative weights, with a
knapsack dynamic program that prices the fillings.  The most used fillings are rounded to whole
sequences and the program is solved again for the pieces still without a place, until no full
sequence is left to form; the last few pieces are packed largest first.  Spark then deals the
pieces out: the r-th piece of a length goes to the r-th place that the plan has for that length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chainmart.llm.text import materialize

#: How the tokenizer splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Groups that the pieces of one length are ranked in, so that a common length is not one task's work.
RANK_GROUPS = 64
#: Share of the remaining tokens that one solution of the linear program gives a place to.
PLACED_AT_ONCE = 0.7


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens=SPECIAL,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def tokenize_pieces(docs: DataFrame, capacity: int, ranks_path: str, end_id: int = 0) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece of every document.

    A document is its tokens and ``end_id``.  One longer than ``capacity`` is cut from its
    end, so that only its first piece may be shorter.  A null text counts as empty.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # the vocabulary, under 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if rows:
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def _price(values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The unbounded knapsack: the best value for each room up to ``capacity`` and the last length added for it."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        total = values[1:room + 1] + best[room - 1::-1]
        last[room] = np.argmax(total) + 1
        best[room] = total[last[room] - 1]
    return best, last


Filling = tuple[tuple[int, int], ...]


def solve_configurations(counts: np.ndarray, rounds: int = 60, rate: float = 0.5) -> dict[Filling, float]:
    """Fillings of a sequence and how often to use each, from the configuration linear program.

    ``counts[s]`` pieces have length s.  Each round prices the lengths and takes, for every
    length that no filling of the round holds yet, the dearest filling that holds it, if it is
    nearly as dear as the dearest of all.  Lengths that the fillings cover well then lose weight.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    used: Counter = Counter()
    covered, weight = np.zeros(capacity + 1), np.ones(capacity + 1)
    for _ in range(rounds):
        values = np.where(counts > 0, np.arange(capacity + 1) / capacity * weight, -1.0)
        values[0] = -1.0
        best, last = _price(values, capacity)
        worth = values[lengths] + best[capacity - lengths]
        held: set[int] = set()
        for length in lengths[worth >= 0.98 * worth.max()][::-1].tolist():
            if length in held:
                continue
            filling, room = Counter({length: 1}), capacity - length
            while room > 0 and values[last[room]] > 0:
                filling[int(last[room])] += 1
                room -= last[room]
            held.update(filling)
            amount = min(counts[s] / n for s, n in filling.items()) / rounds * 4
            used[tuple(sorted(filling.items(), reverse=True))] += amount
            for s, n in filling.items():
                covered[s] += n * amount
        share = covered[lengths] / counts[lengths]
        weight[lengths] = np.exp(-rate * np.minimum(share, 4))
        weight /= weight[lengths].max()
    return dict(used)


def _largest_first(left: np.ndarray) -> Iterator[tuple[Filling, int]]:
    """Fill sequences with the largest pieces that fit, each filling as often as the pieces allow."""
    capacity = len(left) - 1
    while (lengths := np.flatnonzero(left)).size:
        filling: Counter = Counter()
        room = capacity
        while (k := np.searchsorted(lengths, room, "right")):
            length = int(lengths[k - 1])
            n = int(min(left[length], room // length))
            filling[length] += n
            room -= n * length
            lengths = lengths[:k - 1]
        times = int(min(left[s] // n for s, n in filling.items()))
        for s, n in filling.items():
            left[s] -= n * times
        yield tuple(sorted(filling.items(), reverse=True)), times


def plan_sequences(counts: np.ndarray) -> list[tuple[Filling, int]]:
    """How many sequences to fill in which way so that every piece has one place."""
    capacity = len(counts) - 1
    left, plan, placed = counts.copy(), [], True
    while placed and left.any():
        placed, enough = 0, PLACED_AT_ONCE * (left @ np.arange(capacity + 1)) / capacity
        for filling, amount in sorted(solve_configurations(left).items(), key=lambda x: (-x[1], x[0])):
            times = int(min(np.ceil(amount), *(left[s] // n for s, n in filling)))
            if times > 0 and placed < enough and sum(s * n for s, n in filling) == capacity:
                plan.append((filling, times))
                placed += times
                for s, n in filling:
                    left[s] -= n * times
    return plan + list(_largest_first(left))


def pack_documents(docs: DataFrame, capacity: int = 2048, ranks_path: str | None = None) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``.  Rows that repeat a document are packed once each.  ``ranks_path`` defaults to
    the byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    pieces = materialize(tokenize_pieces(docs, capacity, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)))
    groups = materialize(grouped.groupBy("length", "group").agg(F.count("*").alias("n")))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in groups.groupBy("length").agg(F.sum("n")).collect():  # at most `capacity` rows
        counts[length] = n
    runs, used, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for filling, times in plan_sequences(counts):
        offset = 0
        for length, n in filling:
            used.append((length, runs[length], n, sequence, offset))
            runs[length] += n * times
            offset += n * length
        sequence += times
    lengths, first, per, sequences, offsets = np.array(sorted(used), np.int64).reshape(-1, 5).T
    starts = (lengths << 44) + first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in (3, 5))
            run = np.searchsorted(starts, (length << 44) + rank, "right") - 1
            nth = rank - first[run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[run] + nth // per[run]), pa.array(offsets[run] + nth % per[run] * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    earlier = W.partitionBy("length").orderBy("group").rowsBetween(W.unboundedPreceding, -1)
    before = groups.select("length", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(W.partitionBy("length", "group").orderBy("doc_id", "piece"))
    ranked = (grouped.withColumn("within", within).join(before, ["length", "group"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("within") - 1).alias("rank")))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
