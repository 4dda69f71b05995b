"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A word's
likelihood is the sum over all ways of cutting it into pieces, found with the forward
algorithm; a text's is the product over its words.  The probabilities are learned by
expectation maximisation over word counts, with the counting done in Spark.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.llm.text import materialize

#: Runs of letters; a longer run is scored in parts of 24.
WORD = re.compile(r"[^\W\d_]{1,24}")
START = "▁"
VOCABULARY_FILE = "piece_bpe_32k.model"
#: Labelled documents learned from, for each language, on average at most.
TRAINING_DOCUMENTS = 2_000
#: Words that a worker remembers between texts.
REMEMBERED = 400_000
UNDETERMINED = "und"
MISSING, UNKNOWN = 0, 1

Span = tuple[int, int, np.ndarray]


def load_pieces(path: str | None = None) -> dict[str, int]:
    """Numbers from 2 for the vocabulary's pieces of letters; 0 and 1 stand for no piece and an unknown letter."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    usable = dict.fromkeys(p.lower() for p in pieces if WORD.fullmatch(p.removeprefix(START)) or p == START)
    return {p: i for i, p in enumerate(usable, 2)}


def find_words(text: str) -> list[str]:
    """The runs of letters of a text, in lower case."""
    found = WORD.findall(text.lower())
    if not found or "".join(found).isalpha():
        return found
    # Characters such as ½ and ② count as parts of words but are no letters.
    return [part for word in found for part in "".join(c if c.isalpha() else " " for c in word).split()]


def _lattice(words: list[str], pieces: dict[str, int], longest: int) -> list[Span]:
    """For words of one length: the piece between each two positions, where any word has one."""
    words = [START + w for w in words]
    spans = []
    for end in range(1, len(words[0]) + 1):
        for start in range(max(0, end - longest), end):
            other = UNKNOWN if end - start == 1 else MISSING
            ids = np.fromiter((pieces.get(w[start:end], other) for w in words), np.int32, len(words))
            if ids.any():
                spans.append((start, end, ids))
    return spans


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        yield np.flatnonzero(lengths == length)


def _forward(spans: list[Span], chances: np.ndarray, length: int) -> list[np.ndarray]:
    """The summed probability of all segmentations up to each position, for each word and language."""
    alpha = [np.zeros((len(spans[0][2]), chances.shape[1])) for _ in range(length + 1)]
    alpha[0] += 1
    for start, end, ids in spans:
        alpha[end] += alpha[start] * chances[ids]
    return alpha


def score_words(words: list[str], pieces: dict[str, int], chances: np.ndarray) -> np.ndarray:
    """The log likelihood of each word in each language."""
    longest, scores = max(map(len, pieces), default=1), np.empty((len(words), chances.shape[1]))
    for rows in _by_length(words):
        group = [words[r] for r in rows]
        scores[rows] = np.log(_forward(_lattice(group, pieces, longest), chances, len(group[0]) + 1)[-1])
    return scores


def expected_pieces(words: list[str], counts: np.ndarray, pieces: dict[str, int], chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``counts`` (word by language) under the present chances."""
    longest, total = max(map(len, pieces), default=1), np.zeros_like(chances)
    for rows in _by_length(words):
        group = [words[r] for r in rows]
        length, spans = len(group[0]) + 1, _lattice(group, pieces, longest)
        alpha = _forward(spans, chances, length)
        beta = [np.zeros_like(alpha[0]) for _ in range(length)] + [counts[rows] / alpha[-1]]
        for start, end, ids in reversed(spans):
            step = chances[ids] * beta[end]
            beta[start] += step
            np.add.at(total, ids, alpha[start] * step)
    return total


def _normalised(total: np.ndarray) -> np.ndarray:
    """Chances with a little weight on every piece; no piece has none, and an unknown letter the least."""
    chances = total + 0.01
    chances[MISSING] = 0
    chances[UNKNOWN] = 0
    chances /= chances.sum(0)
    chances[UNKNOWN] = 1e-8
    return chances


def learn_languages(docs: DataFrame, usable: Column, pieces: dict[str, int], rounds: int = 3,
                    max_documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """The languages in code point order and their piece chances (piece by language).

    Learns from ``text`` and ``lang`` of the documents where ``usable`` holds.  Of a language
    with more than ``max_documents`` of them, an even share by hash of the id is taken, about
    that many.  Documents with a null language or text are not used.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((len(pieces) + 2, 0))
    shares = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, max_documents / sizes[k]))))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], int] = defaultdict(int)

        def batch_of() -> pa.RecordBatch:
            columns = [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.string()),
                       pa.array(found.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "lang", "n"])

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                for word in find_words(text.as_py()):
                    found[word, lang] += 1
                if len(found) > REMEMBERED:
                    yield batch_of()
                    found.clear()
        yield batch_of()

    counted = chosen.select("text", "lang").mapInArrow(count, "word string, lang string, n long")
    words = materialize(counted.groupBy("word").agg(*(
        F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).cast("double").alias(f"n{k}") for k, lang in enumerate(languages))))
    chances = _normalised(np.zeros((len(pieces) + 2, len(languages))))
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((pieces, chances))  # one row for each piece of the vocabulary

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own_pieces, own_chances = shared.value
            total = np.zeros_like(own_chances)
            for batch in batches:
                if batch.num_rows:
                    counts = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
                    total += expected_pieces(batch.column(0).to_pylist(), counts, own_pieces, own_chances)
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece, pa.int32()), pa.array(lang, pa.int32()), pa.array(total[piece, lang])], ["piece", "lang", "n"])

        sums = words.mapInArrow(expect, "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros_like(chances)
        total[sums["piece"], sums["lang"]] = sums["n"]
        chances = _normalised(total)
    return languages, chances


def identify_languages(docs: DataFrame, languages: list[str], chances: np.ndarray, pieces: dict[str, int]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text alone.

    ``score`` is the likeliest language's share of the likelihoods, taken to the power of one
    over the root of the number of words, as neighbouring words are not independent.  A null
    text, one without a letter, or a model without languages gives ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((pieces, chances))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_pieces, own_chances = shared.value
        places: dict[str, int] = {}
        scores = np.empty((0, len(languages)))
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            texts = [find_words(t.as_py() or "") if languages else [] for t in batch.column(1)]
            if len(places) > REMEMBERED:
                places, scores = {}, scores[:0]
            new = [w for w in dict.fromkeys(w for text in texts for w in text) if w not in places]
            if new:
                places.update(zip(new, range(len(places), len(places) + len(new))))
                scores = np.concatenate([scores, score_words(new, own_pieces, own_chances)])
            names, best = [], []
            for text in texts:
                if not text:
                    names.append(UNDETERMINED)
                    best.append(0.0)
                    continue
                total = scores[np.fromiter(map(places.__getitem__, text), np.int64, len(text))].sum(0)
                names.append(languages[int(total.argmax())])
                best.append(float(1 / np.exp((total - total.max()) / np.sqrt(len(text))).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(best, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))
