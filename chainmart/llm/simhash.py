"""SimHash near-duplicates, found through deletion variants.

A text's fingerprint is the bitwise majority of its shingles' hashes.  Two fingerprints that
differ in at most ``max_bits`` bits are cut into ``max_bits // 2 + 1`` segments, so at least
one segment differs in at most one bit.  Each segment is therefore indexed once for each of
its bits with that bit blanked: segments at most one bit apart share such a variant.
Fingerprints that share a variant are compared over all their bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.llm.components import connected_components
from chainmart.llm.text import materialize

BITS = 64
#: Fingerprints of one variant that one task holds at a time; larger groups are cut into blocks.
BLOCK_ROWS = 100_000
#: Groups up to this size are compared row by row with their neighbours in the sort order.
SMALL_GROUP = 32


def simhash(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of one text; zero for a text without words.

    ``bytes.lower`` folds A to Z only and ``bytes.split`` cuts at ASCII white space only.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    ones = np.zeros(BITS, np.uint64)
    for start in range(0, len(shingles), 4096):  # bounds the bit matrix of a very long text
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles[start:start + 4096]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [simhash(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def segment_variants(fingerprint: Column, max_bits: int) -> Column:
    """One hash for every bit position: the position and its segment with that bit blanked."""
    edges = [BITS * k // (max_bits // 2 + 1) for k in range(max_bits // 2 + 2)]
    variants = []
    for low, high in zip(edges, edges[1:]):
        segment = ((1 << high) - 1) ^ ((1 << low) - 1)
        for bit in range(low, high):
            mask = segment & ~(1 << bit)
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            variants.append(F.xxhash64(F.lit(bit), fingerprint.bitwiseAND(F.lit(signed))))
    return F.array(*variants)


def _forest(marks: np.ndarray, nodes: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect a group as all its close pairs would, at most one fewer than its rows.

    Each row reached is compared with the rows not reached yet, so a group of near copies
    costs little more than its size.
    """
    while len(marks):
        reached, marks, nodes = [(marks[0], nodes[0])], marks[1:], nodes[1:]
        while reached and len(marks):
            mark, node = reached.pop()
            near = np.bitwise_count(marks ^ mark) <= max_bits
            if near.any():
                yield from ((int(node), int(n)) for n in nodes[near])
                reached.extend(zip(marks[near], nodes[near]))
                marks, nodes = marks[~near], nodes[~near]


def _linker(max_bits: int, block_rows: int | None) -> Callable:
    """Reads (bucket, mark, node) sorted by bucket; yields links (a, b), or the rows of an oversized bucket."""

    def links(bucket: np.ndarray, marks: np.ndarray, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        marks = marks.view(np.uint64)  # bitwise_count would take a negative number's magnitude
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sizes = np.diff(np.r_[starts, len(bucket)])
        small = np.repeat(sizes <= SMALL_GROUP, sizes)
        for step in range(1, min(SMALL_GROUP, sizes.max())):
            near = small[step:] & (bucket[step:] == bucket[:-step]) & (
                np.bitwise_count(marks[step:] ^ marks[:-step]) <= max_bits)
            yield nodes[:-step][near], nodes[step:][near]
        for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
            found = list(_forest(marks[start:start + size], nodes[start:start + size], max_bits))
            if found:
                yield tuple(np.array(found, np.int64).T)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "bucket", "mark"]
        held: list[np.ndarray] = [np.array([], np.int64)] * 3
        oversized = None

        def linked(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            if len(rows[0]):
                for a, b in links(*rows):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.int64())], names)

        def passed(rows: list[np.ndarray]) -> pa.RecordBatch:
            bucket, marks, nodes = map(pa.array, rows)
            return pa.RecordBatch.from_arrays([nodes, pa.nulls(len(nodes), pa.int64()), bucket, marks], names)

        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            if not len(rows[0]):
                continue
            if oversized is not None:
                same = np.searchsorted(rows[0] != oversized, True)
                yield passed([r[:same] for r in rows])
                rows = [r[same:] for r in rows]
                if not len(rows[0]):
                    held = rows
                    continue
                oversized = None
            last = np.searchsorted(rows[0], rows[0][-1])  # the last bucket may go on in the next batch
            yield from linked([r[:last] for r in rows])
            held = [r[last:] for r in rows]
            if block_rows and len(held[0]) > block_rows:
                oversized = held[0][0]
                yield passed(held)
                held = [r[:0] for r in held]
        yield from linked(held)

    return run


def link_fingerprints(marks: DataFrame, max_bits: int = 4, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``max_bits`` bits apart, directly or over others.

    ``marks`` has ``node`` (long) and ``fingerprint`` (long), one row for each different
    fingerprint.  A variant shared by more than ``block_rows`` of them is cut into blocks, and
    each pair of blocks is compared in a task of its own, so no link is lost.
    """
    schema = "a long, b long, bucket long, mark long"

    def compare(rows: DataFrame, limit: int | None) -> DataFrame:
        return (rows.select("bucket", "mark", "node").repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(_linker(max_bits, limit), schema))

    variants = marks.select(F.explode(segment_variants(F.col("fingerprint"), max_bits)).alias("bucket"),
                            F.col("fingerprint").alias("mark"), "node")
    found = materialize(compare(variants, block_rows))
    links, rest = found.where("b is not null").select("a", "b"), found.where("b is null")
    if rest.isEmpty():
        return links
    sizes = rest.groupBy("bucket").agg(F.ceil(2 * F.count("*") / block_rows).cast("int").alias("blocks"))
    blocked = (rest.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("mark"), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                       "mark", F.col("a").alias("node")))
    return links.unionByName(compare(blocked, None).select("a", "b"))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links between fingerprints at
    most ``max_bits`` bits apart.  Empty and null texts share the fingerprint zero and link
    like others.  A document with a null id keeps its row and takes the component of its
    fingerprint.  An empty table gives an empty result.
    """
    prints = materialize(fingerprint_documents(docs, id_col, text_col, shingle_words))
    marks = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(link_fingerprints(marks.where("node is not null"), max_bits))
    groups = (marks.join(components, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_component(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` reduced to the document with the smallest ``doc_id`` of each component.

    Rows that repeat that id are equal candidates; one of them stays.  Documents without an
    id cannot be told apart and stay.
    """
    keys = (near_duplicate_components(docs, "doc_id", "text", shingle_words, max_bits)
            .where("doc_id = component_id").select("doc_id").distinct())
    columns = docs.columns
    first = (docs.where("doc_id is not null").join(keys, "doc_id", "left_semi")
             .dropDuplicates(["doc_id"]).select(columns))
    return first.unionByName(docs.where("doc_id is null"))
