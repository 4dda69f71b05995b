"""Document fingerprints from chains of content words that follow common words.

Wherever a common word (an anchor) stands, the next content words form a chain.  The set of a
text's chains is its fingerprint: it follows the running prose and ignores lists, menus and
boilerplate, which hold few common words.  Fingerprints are compared by Jaccard likeness.
The search for similar documents deals them out by set length and by their rarest chains, so
that only sets of nearly equal length that share a rare chain are compared at all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chainmart.llm.components import connected_components
from chainmart.llm.text import bind, materialize

#: Common words of English, German, French and Spanish that anchor a chain.
ANCHORS = (
    "a an and are as at be by for from has he in is it of on or that the this to was were will with "
    "als auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu "
    "au aux avec ce dans du elle en est et il la le les ne ou par pas pour que qui sur un une "
    "al como con del el lo los las más no para por se su y").split()
#: Content words in a chain.
CHAIN = 2
#: One in so many content words, by its hash, also starts a chain, so that lists and other languages get some.
OWN_ANCHORS = 8
DIGITS = 10
_MARK = "^"


def _chains(text: Column) -> Column:
    """The distinct chain hashes of a text, ascending."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    marked = F.array_join(F.transform(words, lambda w: F.when(w.isin(ANCHORS), _MARK).otherwise(w)), " ")
    content = F.split(F.regexp_replace(marked, r"(\^ )+", _MARK), " ")  # a mark now leads the word after an anchor

    def leads(word: Column) -> Column:
        return word.startswith(_MARK) | (F.pmod(F.xxhash64(word), F.lit(OWN_ANCHORS)) == 0)

    def hashes(parts: Column, anchored: bool) -> Column:
        chains = F.transform(parts, lambda w, i: F.when(
            leads(w) if anchored else F.lit(True),
            F.translate(F.concat_ws(" ", *(w if k == 0 else F.get(parts, i + k) for k in range(CHAIN))), _MARK, "")))
        return F.array_sort(F.array_distinct(F.transform(
            F.filter(chains, lambda c: F.length(c) > 0), lambda c: F.shiftrightunsigned(F.xxhash64(c), 64 - 4 * DIGITS))))

    return bind(content, lambda c: bind(hashes(c, True), lambda found: F.when(F.size(found) > 0, found).otherwise(hashes(c, False))))


def fingerprint(text: Column) -> Column:
    """The text's set of chains as an ascending array of numbers.

    A text without anchors takes a chain at every word; one without words, or a null, has an
    empty set.
    """
    return _chains(F.coalesce(text, F.lit("")))


def as_text(marks: Column) -> Column:
    """A fingerprint as one string, ten hexadecimal digits for each chain."""
    return F.array_join(F.transform(marks, lambda m: F.lower(F.lpad(F.hex(m), DIGITS, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two fingerprints; 1 for two empty sets."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(bind(F.size(F.array_intersect(a, b)), lambda both: both / (total - both)))


def _alike(a: Column, b: Column, threshold: float) -> Column:
    """Whether the likeness reaches the threshold; the set lengths alone rule out many pairs."""
    close = F.least(F.size(a), F.size(b)) >= threshold * F.greatest(F.size(a), F.size(b)) - 1e-9
    return close & (likeness(a, b) >= threshold - 1e-9)


def _meeting_places(sets: DataFrame, threshold: float) -> DataFrame:
    """``place`` and ``node`` of every set, such that sets as alike as ``threshold`` share a place.

    Of two such sets, each has one of the other's chains among its own rarest, as many as it may
    lack and one more.  Their lengths lie in the same class or in neighbouring ones, so each set
    goes to the places of its own class and of the next.
    """
    chains = sets.select("node", F.size("marks").alias("length"), F.explode("marks").alias("chain"))
    shared = chains.groupBy("chain").agg(F.count("*").alias("holders")).where("holders > 1")
    rarest = F.row_number().over(W.partitionBy("node").orderBy(F.coalesce("holders", F.lit(1)), "chain"))
    length_class = F.floor(F.log("length") / -math.log(threshold) + 1e-9)
    return (chains.join(shared, "chain", "left").withColumn("rank", rarest)
            .where(F.col("holders").isNotNull() & (F.col("rank") <= F.col("length") - F.ceil(threshold * F.col("length") - 1e-9) + 1))
            .select(F.explode(F.array(length_class, length_class + 1)).alias("class"), "chain", "node")
            .select(F.xxhash64("class", "chain").alias("place"), "node"))


def similar_documents(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ``doc_id`` reachable over pairs as alike as ``threshold``.

    ``prints`` has one row for each document: ``doc_id`` and its fingerprint ``marks``.  Equal
    fingerprints are compared once; all empty ones are one class.  At each place, every set is
    first compared with the one that most documents have, which joins large groups of near
    copies without looking at their pairs.  Only sets still in different classes are then
    compared with each other.  A document without an id takes the class of its fingerprint, or
    null where all documents with that fingerprint lack one.
    """
    sets = materialize(prints.groupBy("marks").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))
    known = sets.where("node is not null").select("node", "marks")
    places = materialize(_meeting_places(known, threshold))
    heads = (places.join(sets.select("node", "copies"), "node").groupBy("place")
             .agg(F.max(F.struct("copies", -F.col("node"), "node"))["node"].alias("head"), F.count("*").alias("n")).where("n > 1"))
    pairs = places.join(heads, "place").where("node != head").select("node", "head").distinct()
    close = (pairs.join(known, "node").join(known.toDF("head", "head_marks"), "head")
             .where(_alike(F.col("marks"), F.col("head_marks"), threshold)).select(F.col("head").alias("a"), F.col("node").alias("b")))
    links = materialize(close)
    members = places.join(heads.select("place"), "place").join(connected_components(links), "node", "left").select(
        "place", "node", F.coalesce("component", "node").alias("class"))
    mixed = members.groupBy("place").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    open_sets = materialize(members.join(mixed.select("place"), "place").join(known, "node"))
    a, b, col = open_sets.alias("a"), open_sets.alias("b"), F.col
    more = (a.join(b, (col("a.place") == col("b.place")) & (col("a.node") < col("b.node")) & (col("a.class") != col("b.class"))
                   & _alike(col("a.marks"), col("b.marks"), threshold)).select(col("a.node").alias("a"), col("b.node").alias("b")))
    classes = connected_components(links.unionByName(more))
    found = sets.join(classes, "node", "left").select("marks", F.coalesce("component", "node").alias("class_id"))
    return prints.join(found, "marks").select("doc_id", "class_id")


def with_next_document(docs: DataFrame, columns: dict[str, Column], blocks: int) -> DataFrame:
    """``doc_id``, ``columns`` and ``next``, a struct of the same columns of the next document by ``doc_id``.

    The last document is followed by the first.  The documents are cut into ``blocks`` ranges
    of ids that hold about equally many; each range also gets a copy of the row that follows
    it, so ranges are ordered in tasks of their own.  Rows that repeat an id follow each other
    by their columns; a null id comes first.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [k / blocks for k in range(1, blocks)], 10 * blocks)).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(cuts)))) if cuts else F.array().cast("array<bigint>")
    block = F.size(F.filter(bounds, lambda b: b < F.col("doc_id")))
    starts = [(r["block"], r["first"]) for r in docs.groupBy(block.alias("block")).agg(F.min("doc_id").alias("first"))
              .orderBy("block").collect() if r["first"] is not None]  # one row for each block
    values = F.struct(*(c.alias(k) for k, c in columns.items()))
    rows = docs.select("doc_id", block.alias("block"), F.lit(False).alias("copy"), values.alias("own"))
    before = {first: starts[k - 1][0] for k, (_, first) in enumerate(starts)}
    if before:
        previous = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))
        rows = rows.unionByName(docs.where(F.col("doc_id").isin(list(before))).select(
            "doc_id", previous[F.col("doc_id")].alias("block"), F.lit(True).alias("copy"), values.alias("own")))
    following = F.lead("own").over(W.partitionBy("block").orderBy("copy", "doc_id", "own"))
    return rows.withColumn("next", following).where("not copy").select("doc_id", "own.*", "next")
