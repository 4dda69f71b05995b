"""Token alignment against a plain merge of the two tokenizers' ends."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chainmart.llm import token_alignment as alignment
from chainmart.llm.packing import RANKS_FILE
from chainmart.llm.queries import align_documents

# Made-up texts: plain, repeated, many scripts, special tokens as text, a character that B changes, long runs.
TEXTS = ["a naïve café, 12345 times", "a naïve café, 12345 times", "", None, "日本語のテキスト🙂🙂", "  tabs\tand\n\n\nlines  ", "<|endoftext|> <s>",
         "odd ▁ blank", "x" * 3000, "=" * 999 + " a" * 500, "?", "the cat; the dog; the cat"]


def plain_groups(text):
    """Groups of A and B ids, one byte offset after another."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as ranks, \
            open(os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECES_FILE), "rb") as model:
        both = alignment.Vocabularies(ranks.read(), model.read())
    if not text or "▁" in text:
        return []
    ids = tokenizer.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
    ends = [dict(zip(np.cumsum(size[np.array(i)]).tolist(), i)) for size, i in zip((both.a_bytes, both.b_bytes), ids)]
    groups, now = [], ([], [])
    for end in range(1, len(text.encode()) + 2):
        for side in (0, 1):
            if end in ends[side]:
                now[side].append(ends[side][end])
        if end in ends[0] and end in ends[1]:
            groups.append(now)
            now = ([], [])
    return groups


def test_links_equal_a_plain_merge(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in align_documents(spark, str(tmp_path)).collect()}
    links = {k: Counter((a, b) for x, y in plain_groups(text) for a in x for b in y) for k, text in enumerate(TEXTS)}
    held = Counter(pair for found in links.values() for pair in found)
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    assert len(got) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        groups, r = plain_groups(text), got[k]
        assert (r.n_a, r.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (r.n_groups, r.n_links) == (len(groups), links[k].total())
        assert r.count_sum == sum(n * held[pair] for pair, n in links[k].items())
        assert r.n_best == sum(n for pair, n in links[k].items() if held[pair] == best[pair[0]])
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert r.groups_sha256 == (hashlib.sha256(shown.encode()).hexdigest() if groups else "")


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 9))
def test_pieces_of_any_size_find_the_same_groups(a, b, piece):
    a, b = (np.array(sorted(x | {61})) for x in (a, b))
    common = np.intersect1d(a, b)
    for got, ends in zip(alignment.group_tokens(a, b, piece), (a, b)):
        assert got.tolist() == np.searchsorted(common, ends).tolist()


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, groups int")
    assert alignment.weigh_links(alignment.align_tokens(none)).collect() == []


@pytest.mark.parametrize("limit", [0, 10 ** 9])
def test_links_do_not_depend_on_how_large_groups_are_counted(monkeypatch, limit):
    monkeypatch.setattr(alignment, "MANY_LINKS", limit)
    groups_a, groups_b, doc_of = np.array([0, 0, 0, 1, 2]), np.array([0, 0, 1, 1, 2]), np.array([0, 0, 1])
    got = alignment.link_tokens(groups_a, np.array([5, 5, 6, 5, 5]), groups_b, np.array([1, 2, 1, 1, 1]), doc_of)
    assert list(zip(*(x.tolist() for x in got))) == [
        (0, 5 * alignment.B_IDS + 1, 4), (0, 5 * alignment.B_IDS + 2, 2), (0, 6 * alignment.B_IDS + 1, 1),
        (0, 6 * alignment.B_IDS + 2, 1), (1, 5 * alignment.B_IDS + 1, 1)]
