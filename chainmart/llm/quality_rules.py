"""Quality rules: an ordered decision list learned from labelled documents.

Each document is described by a few counts (:func:`document_statistics`).  Sequential
covering grows one conjunction of thresholds at a time on two thirds of the labelled rows,
prunes it on the rest, and goes on with the rows that it leaves.  The list becomes one Spark
conditional expression, so applying it is a plain projection of the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.llm.text import SPACE_CHARACTERS, bind, count_characters, split_words

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
#: Labelled rows that the rules are fitted on, at most.
TRAINING_ROWS = 20_000


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more, the first occurrence included."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"]) | (x["h"] == F.get(s, k - 1)["h"])),
            lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(bind(starts, covered))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(bind(windows, repeated))


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE_CHARACTERS))) > 0)
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def document_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one struct column ``_stats`` of counts over the whole text; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = bind(split_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")))
    stats = F.struct(
        counts.alias("words"),
        (F.length(text) - count_characters(text, SPACE_CHARACTERS)).cast("long").alias("word_chars"),
        count_characters(text, SYMBOLS).alias("n_symbols"),
        count_characters(text, CAPITALS).alias("n_capitals"),
        count_characters(text, "!?").alias("n_marks"),
        _duplicate_lines(text).cast("long").alias("n_dup_lines"),
        F.size(F.split(text, "\n")).alias("n_lines"))
    return docs.withColumn("_stats", stats)


def features() -> dict[str, Column]:
    """What the rules may test, as ratios so that a document's length does not matter."""
    s = F.col("_stats")
    words = F.greatest(s["words"]["n_words"], F.lit(1))
    return {
        "characters_per_word": s["word_chars"] / words,
        "symbols_per_word": s["n_symbols"] / words,
        "marks_per_word": s["n_marks"] / words,
        "capital_share": s["n_capitals"] / F.greatest(s["word_chars"], F.lit(1)),
        "duplicate_line_share": s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)),
        "repeated_word_share": s["words"]["n_repeat_words"] / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.feature] > self.threshold if self.above else rows[self.feature] <= self.threshold

    def expression(self, columns: dict[str, Column]) -> Column:
        column = columns[self.feature]
        return column > self.threshold if self.above else column <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, bool), *(c.holds(rows) for c in rule)])


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, weight: np.ndarray, most: int, steps: int) -> Rule:
    """Add the condition with the highest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    covered = weight.copy()
    while len(rule) < most and (covered & ~bad).any():
        p, n = (covered & bad).sum(), (covered & ~bad).sum()
        base, best = np.log2(p / (p + n)), (1e-9, None)
        for name, values in rows.items():
            for cut in np.unique(np.quantile(values[covered], np.linspace(0, 1, steps))):
                for above in (True, False):
                    hit = covered & (values > cut if above else values <= cut)
                    good = (hit & bad).sum()
                    if good and (gain := good * (np.log2(good / hit.sum()) - base)) > best[0]:
                        best = gain, Condition(name, above, float(cut))
        if best[1] is None:
            break
        rule.append(best[1])
        covered &= best[1].holds(rows)
    return tuple(rule)


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, support: int = 3,
                max_conditions: int = 4, max_rules: int = 16, thresholds: int = 48) -> list[Rule]:
    """An ordered list of conjunctions, each of which marks bad rows.

    Every third row is held out for pruning.  A rule is taken only if at least ``precision``
    of all remaining rows that it covers are bad, and ``support`` of them.
    """
    n = len(bad)
    left, prune = np.ones(n, bool), np.arange(n) % 3 == 2
    found: list[Rule] = []
    while len(found) < max_rules and (left & bad & ~prune).any():
        rule = _grow(rows, bad, left & ~prune, max_conditions, thresholds)

        def worth(r: Rule) -> float:
            hit = _covers(r, rows, n) & left & prune
            return ((hit & bad).sum() + 1) / (hit.sum() + 2)

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        hit = _covers(rule, rows, n) & left
        if not rule or (hit & bad).sum() < max(support, precision * hit.sum()):
            break
        found.append(rule)
        left &= ~hit
    return found


def keeps(rules: list[Rule]) -> Column:
    """The list as one conditional expression over :func:`features`: true where no rule rejects."""
    columns, verdict = features(), F.lit(True)
    for rule in reversed(rules):
        test = F.lit(True)
        for condition in rule:
            test = test & condition.expression(columns)
        verdict = F.when(test, False).otherwise(verdict)
    return verdict


def fit_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      max_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Rules that mark documents labelled 0 in ``quality``.

    At most ``max_rows`` labelled documents are used, those whose ids hash lowest, so the
    broadcast ids and the collected statistics stay bounded.  Null labels are left out; with
    no labels there are no rules and every document is kept.
    """
    sample = (labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.min("quality").alias("_quality"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    labelled = docs.select(F.col(id_col).alias("_id"), F.col(text_col)).join(F.broadcast(sample), "_id")
    columns = features()
    table = (document_statistics(labelled, text_col)
             .select("_id", "_quality", *(c.cast("double").alias(k) for k, c in columns.items()))
             .toPandas().sort_values("_id", kind="stable"))
    return learn_rules({k: table[k].to_numpy() for k in columns}, table["_quality"].to_numpy() == 0)


def judge_quality(docs: DataFrame, rules: list[Rule], text_col: str = "text", min_words: int = 20,
                  max_repeated_percent: int = 30) -> DataFrame:
    """``docs`` with the struct ``_stats`` and the booleans ``_base_failed`` and ``_kept``.

    The base check rejects documents under ``min_words`` words or with more than
    ``max_repeated_percent`` of their words in repeated windows; the rules judge the rest.
    A null or empty text fails the base check.
    """
    words = F.col("_stats")["words"]
    failed = (words["n_words"] < min_words) | (
        100 * words["n_repeat_words"] > max_repeated_percent * words["n_words"])
    return (document_statistics(docs, text_col).withColumn("_base_failed", failed)
            .withColumn("_kept", ~F.col("_base_failed") & keeps(rules)))
