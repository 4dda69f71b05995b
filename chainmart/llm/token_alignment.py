"""Aligning the tokens that two tokenizers cut from the same text.

A is a byte-level vocabulary, B a vocabulary of pieces; both encode a blank and the text.  The
byte offsets where a token of A and one of B end together cut a text into groups, and every
token of A is linked with every token of B in its group.

The ends of A and B are merged by merge path: binary searches along the diagonals of the merge
cut it into pieces of equal work, wherever texts begin and end.  Each piece finds the common
ends within it, and a running count of those joins the groups that a cut has split.

Links are then weighed by how many documents hold them.  Documents stay in the chunks that they
were aligned in, so that counts are fetched once per chunk and id pair, not once per document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chainmart.llm.packing import RANKS_FILE, SPLIT
from chainmart.llm.text import materialize

PIECES_FILE = "piece_bpe_32k.model"
#: A pair of ids is one number: A's id times this, plus B's.
B_IDS = 1 << 15
#: Texts are aligned in chunks of about so many characters, a longer text alone.
CHUNK_CHARS = 1 << 21
#: Tokens of A and B that one piece of the merge takes.
PIECE = 1 << 14
#: Groups with more links than this are linked by distinct ids, so that a long text without a common end stays small.
MANY_LINKS = 256

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, chunk long, pairs array<int>, times array<long>"


class Vocabularies:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, ranks: bytes, model: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.a = tiktoken.Encoding("alignment", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.b.get_piece_size()
        if size > B_IDS or (max(tokens.values()) + 1) * B_IDS > 2 ** 31:
            raise ValueError("the vocabularies are too large for a pair of ids to fit 32 bits")
        self.a_bytes = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, rank in tokens.items():
            self.a_bytes[rank] = len(token)
        pieces = map(self.b.id_to_piece, range(size))
        self.b_tokens = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.b_bytes = np.array([len(t) for t in self.b_tokens])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of every text in A and B; none for an empty text or one that B doesn't keep byte by byte."""
        none = np.zeros(0, np.int64)
        in_a, in_b = [none] * len(texts), [none] * len(texts)
        for k, ids in enumerate(self.b.encode(texts, num_threads=1)):
            text = " " + texts[k]
            if texts[k] and b"".join(map(self.b_tokens.__getitem__, ids)) == text.encode():
                in_a[k], in_b[k] = self.a.encode_to_numpy(text, disallowed_special=()).astype(np.int64), np.array(ids)
        return in_a, in_b


def merge_path(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` lie before every ``piece``-th step of their merge; at ties ``a`` goes first."""
    steps = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (open_ := low < high).any():  # one binary search for all diagonals
        middle = (low + high) // 2
        early = np.zeros(len(steps), bool)
        early[open_] = a[middle[open_]] <= b[(steps - middle - 1)[open_]]
        low, high = np.where(open_ & early, middle + 1, low), np.where(open_ & ~early, middle, high)
    return low, steps - low


def group_tokens(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of A and of B, from 0, given their rising ends."""
    groups_a, groups_b, before = np.empty(len(a), np.int64), np.empty(len(b), np.int64), 0
    cut_a, cut_b = merge_path(a, b, piece)
    for i, j, i_end, j_end in zip(cut_a, cut_b, cut_a[1:], cut_b[1:]):
        near, ends = a[max(i - 1, 0):i_end], b[j:j_end]  # the cut may part two equal ends
        common = ends[np.isin(ends, near, assume_unique=True)]
        groups_a[i:i_end] = before + np.searchsorted(common, a[i:i_end])
        groups_b[j:j_end] = before + np.searchsorted(common, ends)
        before += len(common)
    return groups_a, groups_b


def _distinct(groups: np.ndarray, ids: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``groups``, ``ids`` and how often each occurs, where equal ids of the groups in ``many`` are one row."""
    several = many[groups]
    if not several.any():
        return groups, ids, np.ones(len(ids), np.int64)
    keys, times = np.unique(groups[several] * (1 << 32) + ids[several], return_counts=True)
    groups, ids = (np.concatenate([x[~several], y]) for x, y in ((groups, keys >> 32), (ids, keys & 0xFFFFFFFF)))
    order = np.argsort(groups, kind="stable")
    return groups[order], ids[order], np.concatenate([np.ones(len(ids) - len(keys), np.int64), times])[order]


def link_tokens(groups_a: np.ndarray, ids_a: np.ndarray, groups_b: np.ndarray, ids_b: np.ndarray, doc_of: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every distinct linked id pair of every document: the document, the pair and its links."""
    n = len(doc_of)
    many = np.bincount(groups_a, minlength=n) * np.bincount(groups_b, minlength=n) > MANY_LINKS
    groups_a, ids_a, times_a = _distinct(groups_a, ids_a, many)
    groups_b, ids_b, times_b = _distinct(groups_b, ids_b, many)
    partners = np.bincount(groups_b, minlength=n)
    first, each = (np.cumsum(partners) - partners)[groups_a], partners[groups_a]
    left = np.repeat(np.arange(len(ids_a)), each)
    right = np.arange(len(left)) + np.repeat(first - (np.cumsum(each) - each), each)
    keys = (doc_of[groups_a[left]] << 32) + ids_a[left] * B_IDS + ids_b[right]
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], (times_a[left] * times_b[right])[order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[new] >> 32, keys[new] & 0xFFFFFFFF, np.add.reduceat(times, new) if len(new) else times


def _group_texts(groups_a: np.ndarray, ids_a: np.ndarray, groups_b: np.ndarray, ids_b: np.ndarray, cuts: np.ndarray) -> list[str]:
    """The groups of every document as text, such as ``a1,a2|b1;a3|b2,b3``."""
    words = np.empty(len(ids_a) + len(ids_b), object)
    for groups, ids, others, end, side in ((groups_a, ids_a, groups_b, "|", "left"), (groups_b, ids_b, groups_a, ";", "right")):
        known, which = np.unique(ids, return_inverse=True)
        last = np.diff(groups, append=-1) != 0
        names = np.array([f"{k}{mark}" for mark in (",", end) for k in known], object)
        words[np.arange(len(ids)) + np.searchsorted(others, groups, side)] = names[which + last * len(known)]
    return ["".join(words[start:stop])[:-1] for start, stop in zip(cuts, cuts[1:])]


def _align(doc_ids: list, texts: list[str], vocabularies: Vocabularies, chunk: int) -> pa.RecordBatch:
    in_a, in_b = vocabularies.encode(texts)
    n_a, n_b = np.array([len(x) for x in in_a]), np.array([len(x) for x in in_b])
    ids_a, ids_b = np.concatenate(in_a), np.concatenate(in_b)
    groups_a, groups_b = group_tokens(np.cumsum(vocabularies.a_bytes[ids_a]), np.cumsum(vocabularies.b_bytes[ids_b]))
    # Both tokenizers end a document together, so no group holds two.
    firsts = np.flatnonzero(np.diff(groups_a, prepend=-1))
    doc_of = np.repeat(np.arange(len(texts)), n_a)[firsts]
    links = np.bincount(groups_a, minlength=len(firsts)) * np.bincount(groups_b, minlength=len(firsts))
    docs, pairs, times = link_tokens(groups_a, ids_a, groups_b, ids_b, doc_of)
    lists = np.searchsorted(docs, np.arange(len(texts) + 1)).astype(np.int32)
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, doc_of, links)
    texts_of_groups = _group_texts(groups_a, ids_a, groups_b, ids_b, np.append(0, np.cumsum(n_a + n_b)))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(np.bincount(doc_of, minlength=len(texts))), pa.array(n_links),
         pa.array(texts_of_groups, pa.string()), pa.array(np.full(len(texts), chunk)),
         pa.ListArray.from_arrays(lists, pa.array(pairs.astype(np.int32))), pa.ListArray.from_arrays(lists, pa.array(times))],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "chunk", "pairs", "times"])


@lru_cache(maxsize=1)
def _vocabularies(ranks: bytes, model: bytes) -> Vocabularies:
    return Vocabularies(ranks, model)


def align_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row for each row of ``docs``, with the groups of its tokens as text and the id pairs that they link.

    Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``chunk``, and
    ``pairs`` with ``times``: each linked pair (A's id times ``B_IDS``, plus B's id) and its links.
    Null and empty texts, and texts that B would change (such as one with the character U+2581),
    have no tokens.  Strings of special tokens are plain text.  ``folder`` holds the vocabulary files
    ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``; it defaults to TOKENIZER_DIR.  Rows that
    repeat are aligned once each; other columns of ``docs`` are left out.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (RANKS_FILE, PIECES_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(files))  # two vocabularies, under 2 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies, chunk = _vocabularies(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                if ids and size + len(text) > CHUNK_CHARS:
                    yield _align(ids, texts, vocabularies, chunk)
                    ids, texts, size, chunk = [], [], 0, chunk + 1
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
            if ids:
                yield _align(ids, texts, vocabularies, chunk)
                chunk += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair``, ``documents`` that hold it linked, and ``best``: whether no pair of the same A id is in more."""
    chunks = aligned.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(F.count("*").alias("n"))
    same = W.partitionBy(F.floor(F.col("pair") / B_IDS))  # at most one row for each id of B
    return (chunks.groupBy("pair").agg(F.sum("n").alias("documents"))
            .withColumn("best", F.col("documents") == F.max("documents").over(same)))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Rows of :func:`align_tokens`, without ``chunk``, ``pairs`` and ``times``, with ``n_best`` and ``count_sum``.

    ``count_sum`` adds up, over a document's links, the documents that hold the same id pair linked.
    ``n_best`` counts the links whose pair is in as many documents as any pair of the same A id.
    """
    aligned = materialize(aligned)
    wanted = aligned.select("chunk", F.explode("pairs").alias("pair")).distinct()
    known = wanted.join(count_links(aligned), "pair").select(F.col("chunk").alias("of_chunk"), "pair", "documents", F.col("best").cast("long").alias("best"))
    kept = [c for c in aligned.columns if c not in ("chunk", "pairs", "times")]

    def weigh(documents: pa.Table, counts: pa.Table) -> pa.Table:
        pairs, times = (documents[c].combine_chunks() for c in ("pairs", "times"))
        number, order = times.flatten().to_numpy(), np.argsort(counts["pair"].to_numpy())
        found = order[np.searchsorted(counts["pair"].to_numpy(), pairs.flatten().to_numpy(), sorter=order)]
        cuts = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))
        table = documents.select(kept)
        for name, column in (("n_best", "best"), ("count_sum", "documents")):
            total = np.append(0, np.cumsum(number * counts[column].to_numpy()[found]))
            table = table.append_column(name, pa.array(total[cuts[1:]] - total[cuts[:-1]]))
        return table

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(kept).schema)
    return aligned.groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInArrow(weigh, f"{schema}, n_best long, count_sum long")
