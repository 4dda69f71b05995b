"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words.  Its documents first get the whole copies that the target
allows for all of them.  The rest of the target is a sample without replacement, in which longer
documents have better odds: documents are ranked by their random odds divided by their inclusion
odds, and taken in that order up to the words wanted.  Where the next document is too long for what
is missing, the sample goes on in rank order with those that fit, until hardly a word is missing or
none fits.  Finally one more document closes the gap, if its size comes nearer to it than nothing.

A mix is described by one row for each source (:func:`plan_mix`).  Applying it is a projection
of the documents, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chainmart.llm.text import count_words, materialize

#: Steps of the rank that words are summed over; only the step in which a source's sample ends is sorted.
RANK_STEPS = 4096
#: A plan with more sources than this is joined by a shuffle, not broadcast.
BROADCAST_SOURCES = 10_000
CUTS = "array<struct<after:double,upto:double,most:double>>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, one row for each source, null included.

    Sources in code point order, null last, take the ``weights`` in turn and split ``share``
    of all words by them.  A target stops at ``most`` times its source's size, and the excess
    goes to the others by weight: target = min(most * size, level * weight) for one level.
    """
    everything = W.partitionBy()
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))),
                                          (F.col("rank") % len(weights)).cast("int")))
              .withColumn("cap", most * F.col("source_size")))
    by_level = everything.orderBy(F.col("cap") / F.col("weight"), "rank")
    before = by_level.rowsBetween(W.unboundedPreceding, -1)
    from_here = by_level.rowsBetween(0, W.unboundedFollowing)
    total = share * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(from_here)
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))


def _rank(seed: int) -> Column:
    """Random odds over inclusion odds, mapped from (0, infinity) to (0, 1) in the same order; null for a text without words.

    A document of mean size has the odds that its source is sampled with; others have them
    times the square root of their size over the mean.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11).cast("double") + 0.5) / float(1 << 53)
    inclusion_odds = F.col("inclusion") / (1 - F.col("inclusion")) * F.sqrt(F.col("size") / F.col("mean_size"))
    odds = chance / (1 - chance) / inclusion_odds
    return F.when((F.col("inclusion") > 0) & (F.col("size") > 0), odds / (1 + odds))


def _take(ranked: DataFrame, room: DataFrame) -> DataFrame:
    """Of each source in ``room``: documents in rank order after ``after``, none longer than ``missing``, up to that many words in all.

    Gives ``s``, ``after``, ``most`` (the longest document allowed), ``upto`` (the last rank taken), ``next``
    (that of the first document too long, to go on after) and the words then ``missing``.  Words are first summed by steps of the rank; only the step in
    which a source's words run out is sorted.
    """
    open_ = ranked.join(room, F.col("source").eqNullSafe(F.col("s"))).where("rank > after and size <= missing")
    steps = open_.groupBy("s", "after", "missing", "step").agg(F.sum("size").alias("words"))
    earlier = W.partitionBy("s").orderBy("step").rowsBetween(W.unboundedPreceding, -1)
    last = (steps.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).where("before <= missing")
            .groupBy("s", "after", "missing").agg(F.max("step").alias("last"), F.max("before").alias("before")))
    # The default frame counts equal ranks together, so rows that repeat a document share its fate.
    running = F.col("before") + F.sum("size").over(W.partitionBy("s").orderBy("rank"))
    fits = F.col("sum") <= F.col("missing")
    found = (ranked.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("step") == F.col("last")))
             .where("rank > after and size <= missing").withColumn("sum", running).groupBy("s", "after", "missing", "last", "before")
             .agg(F.max(F.when(fits, F.struct("rank", "sum"))).alias("end"), F.min(F.when(~fits, F.col("rank"))).alias("too_long")))
    upto = F.coalesce("end.rank", F.greatest("after", F.col("last") / RANK_STEPS))
    return found.select("s", "after", F.col("missing").alias("most"), upto.alias("upto"), F.coalesce("too_long", upto).alias("next"),
                        (F.col("missing") - F.coalesce("end.sum", "before")).alias("missing"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             seed: int = 7, near: float = 0.002) -> DataFrame:
    """One row for each source: ``source``, ``source_size``, ``mean_size``, ``target``, ``whole``, ``inclusion``, ``cuts``, ``closing``.

    ``whole`` copies of every document are certain.  One more copy goes to documents whose rank
    and size one of the ``cuts`` admits, and to the one whose ``doc_id`` is ``closing``.  The sample
    goes on until less than the share ``near`` of the target is missing.
    """
    sizes = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    means = sizes.where("size > 0").groupBy(F.col("source").alias("s")).agg(F.avg("size").alias("mean_size"))
    sources = materialize(source_targets(sizes, weights, share, most).join(means, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
                          .withColumn("whole", F.floor(ratio).cast("int")).withColumn("inclusion", ratio - F.col("whole")))
    ranked = materialize(_with_plan(sizes, sources).withColumn("rank", _rank(seed)).where("rank is not null")
                         .select("doc_id", "source", "size", "rank", F.floor(F.col("rank") * RANK_STEPS).alias("step")))
    enough = sources.select(F.col("source").alias("t"), (near * F.col("target")).alias("enough"))
    room = sources.where("inclusion > 0").select(F.col("source").alias("s"), F.lit(0.0).alias("after"), (F.col("inclusion") * F.col("source_size")).alias("missing"))
    cuts = None
    while not room.isEmpty():  # what is missing about halves each time
        taken = materialize(_take(ranked, room))
        cuts = taken if cuts is None else cuts.unionByName(taken)
        room = (taken.join(enough, F.col("s").eqNullSafe(F.col("t"))).where("missing > enough")
                .select("s", F.col("next").alias("after"), "missing"))
    if cuts is None:
        return materialize(sources.select("source", "source_size", "mean_size", "target", "whole", "inclusion",
                                          F.expr(f"cast(array() as {CUTS})").alias("cuts"), F.lit(None).cast(sizes.schema["doc_id"].dataType).alias("closing")))
    cuts = materialize(cuts.groupBy("s").agg(F.collect_list(F.struct("after", "upto", "most")).alias("cuts"), F.min("missing").alias("missing")))
    closing = (ranked.join(cuts, F.col("source").eqNullSafe(F.col("s"))).where(~_admitted())
               .withColumn("off", F.abs(F.col("size") - F.col("missing"))).where(F.col("off") < F.col("missing"))
               .groupBy("s").agg(F.min(F.struct("off", "rank", "doc_id")).alias("best"))
               .select(F.col("s").alias("t"), F.col("best.doc_id").alias("closing")))
    plan = (sources.join(cuts.drop("missing"), F.col("source").eqNullSafe(F.col("s")), "left")
            .join(closing, F.col("source").eqNullSafe(F.col("t")), "left"))
    return materialize(plan.select("source", "source_size", "mean_size", "target", "whole", "inclusion", "cuts", "closing"))


def _admitted() -> Column:
    """Whether one of the source's cuts admits the document."""
    return F.exists("cuts", lambda c: (F.col("rank") > c["after"]) & (F.col("rank") <= c["upto"]) & (F.col("size") <= c["most"]))


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    own = plan.withColumnRenamed("source", "_source")
    if plan.count() <= BROADCAST_SOURCES:
        own = F.broadcast(own)
    return docs.join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def count_copies(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` with the columns of the plan and ``copies``, how often the mix takes each document of ``size`` words.

    Rows that repeat a ``doc_id`` get the same number.  A null ``doc_id`` is ranked like any
    other value; a null source is a source of its own.
    """
    closing = F.coalesce(F.col("doc_id") == F.col("closing"), F.lit(False))
    return (_with_plan(docs, plan).withColumn("rank", _rank(seed))
            .withColumn("copies", F.col("whole") + (F.coalesce(_admitted(), F.lit(False)) | closing).cast("int")).drop("rank"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                  seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with the columns of ``docs``."""
    plan = plan_mix(docs.select("doc_id", "source", "text"), weights, share, most, seed)
    packed = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.struct(*docs.columns).alias("_row"))
    copies = count_copies(packed, plan, seed).where("copies > 0")
    return copies.select(F.explode(F.array_repeat("_row", F.col("copies"))).alias("_row")).select("_row.*")
