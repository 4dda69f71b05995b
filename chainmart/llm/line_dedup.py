"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared by the Jaccard likeness of their sets of eight-character shingles.  A line's
MinHash signature is cut into bands; lines that share a band are candidates, and only pairs
whose exact likeness reaches the threshold are linked.  Of each component of linked lines the
first occurrence, by document id and line number, stays.  All steps are built-in DataFrame
functions.
"""

from __future__ import annotations

import random
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chainmart.llm.components import connected_components
from chainmart.llm.text import SPACE_CHARACTERS, bind, materialize

SHINGLE = 8
BANDS, ROWS = 8, 4  # a band's number is kept in the low bits of its hash, so BANDS is a power of two
#: Lines are cut into chunks of so many characters to take shingles from, so a very long line costs no more per character.
CHUNK = 8
#: Bits of the filter that sifts lines before their texts are shuffled.
FILTER_BITS = 1 << 26


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line with a word: ``doc_key``, ``doc_id``, ``line_no`` from 0, ``line``, ``line_id``.

    Equal lines share a ``line_id``, a 64-bit hash.  ``doc_key`` also tells apart rows that
    repeat an id with another text.
    """
    return (docs.select("doc_id", _document_key().alias("doc_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.length(F.btrim("line", F.lit(SPACE_CHARACTERS))) > 0)
            .withColumn("line_id", F.xxhash64("line")))


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _shingles(line: Column) -> Column:
    """The distinct shingles of a line, as 32-bit hashes; a shorter line is one shingle."""
    parts = F.when(F.length(line) < SHINGLE, F.array(line)).otherwise(
        F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE}}}))"), F.lit(1)))
    return F.array_distinct(F.transform(parts, lambda s: F.hash(s)))


def _alike(a: Column, b: Column, threshold: float) -> Column:
    """Whether the Jaccard likeness of two sets reaches the threshold; the sizes alone rule out most pairs."""
    size_a, size_b = F.size(a), F.size(b)
    return (F.least(size_a, size_b) >= threshold * F.greatest(size_a, size_b)) & (
        F.size(F.array_intersect(a, b)) * (1 + threshold) >= threshold * (size_a + size_b) - 1e-9)


def candidate_bands(lines: DataFrame, seed: int = 11) -> DataFrame:
    """``band``, ``line_id`` and ``members`` of every band that different lines share.

    ``members`` is a hash of the band's lines: near copies mostly meet in several bands, which
    then hold the same lines.

    The signature's i-th value is the smallest shingle hash after flipping the bits of a fixed
    random mask, so one hash serves all of them.
    """
    masks = random.Random(seed)
    chunk = F.regexp_extract_all("line", F.lit(f"(?s)(?=(.{{1,{CHUNK + SHINGLE - 1}}})).{{1,{CHUNK}}}"), F.lit(1))
    last = F.length("chunk") - SHINGLE + 1
    # A chunk's hashes lie side by side, so that a line's minima are updated once a chunk; a short chunk repeats its last.
    hashes = (lines.where(F.length("line") >= SHINGLE).select("line_id", F.explode(chunk).alias("chunk"))
              .where(F.length("chunk") >= SHINGLE)
              .select("line_id", *(F.hash(F.substring("chunk", F.least(F.lit(i + 1), last), SHINGLE)).alias(f"h{i}") for i in range(CHUNK))))

    def smallest(mask: int) -> Column:
        return F.min(F.least(*(F.col(f"h{i}").bitwiseXOR(F.lit(mask)) for i in range(CHUNK))))

    signature = hashes.groupBy("line_id").agg(*(smallest(masks.randrange(-2**31, 2**31)).alias(f"m{k}") for k in range(BANDS * ROWS)))
    bands = F.array(*(F.xxhash64(*(f"m{b * ROWS + r}" for r in range(ROWS))).bitwiseAND(F.lit(-BANDS)).bitwiseOR(F.lit(b))
                      for b in range(BANDS)))
    same = W.partitionBy("band")
    return (signature.select("line_id", F.explode(bands).alias("band"))
            .withColumn("several", F.min("line_id").over(same) != F.max("line_id").over(same))
            .withColumn("members", F.bit_xor(F.xxhash64("line_id")).over(same))
            .where("several").select("band", "line_id", "members"))


def _merge_equal_bands(bands: DataFrame) -> DataFrame:
    """``band`` and ``line_id``, with bands of the same lines merged into one that keeps the lowest of their numbers."""
    number = F.min(F.col("band").bitwiseAND(F.lit(BANDS - 1)))
    return (bands.repartition("line_id").groupBy("line_id", "members").agg(number.alias("number"))
            .select(F.col("members").bitwiseAND(F.lit(-BANDS)).bitwiseOR(F.col("number")).alias("band"), "line_id"))


def _lines_of(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """``line_id``, ``line`` and ``weight`` (characters over all occurrences) of the lines in ``ids``.

    A bitmap of the ids' hashes, of a fixed 8 MB, first sifts out most other lines, so that
    their texts are not shuffled.  The join then decides.
    """
    place = F.pmod(F.xxhash64("line_id"), F.lit(FILTER_BITS)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    likely = lines.withColumn("part", part).join(F.broadcast(bitmap), "part").where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return (likely.select("line_id", "line").join(ids, "line_id").groupBy("line_id")
            .agg(F.first("line").alias("line"), (F.count("*") * F.length(F.first("line"))).alias("weight")))


def near_equal_lines(lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``node`` and ``component`` (both line ids) of every line that is nearly equal to another.

    Candidates are first compared with the head of their band only, which joins most groups
    of near copies without looking at their pairs.  The head is the line with the most
    characters over all its occurrences: mostly the original, which each copy resembles more
    than the others do.  Lines left in another component than their band's head are then
    compared with all lines of the band outside their own, inside the join, so that only links
    leave it.
    """
    bands = materialize(candidate_bands(lines))
    texts = materialize(_lines_of(lines, bands.select("line_id").distinct()))
    heaviest = F.max(F.struct("weight", "line_id")).over(W.partitionBy("band"))["line_id"]
    shared = materialize(_merge_equal_bands(bands).join(texts.select("line_id", "weight"), "line_id")
                         .select("band", "line_id", heaviest.alias("head")))
    heads = texts.select(F.col("line_id").alias("head"), F.col("line").alias("head_line"))
    sets = F.struct(_shingles(F.col("line")).alias("a"), _shingles(F.col("head_line")).alias("b"))
    first = materialize(shared.where("line_id != head").select("head", "line_id").distinct()
                        .join(texts, "line_id").join(heads, "head").where(bind(sets, lambda s: _alike(s["a"], s["b"], threshold)))
                        .select(F.col("head").alias("a"), F.col("line_id").alias("b")))
    found = connected_components(first)
    own = shared.join(found.withColumnRenamed("node", "line_id"), "line_id", "left").withColumn(
        "component", F.coalesce("component", "line_id"))
    tops = found.select(F.col("node").alias("head"), F.col("component").alias("top"))
    own = materialize(own.join(tops, "head", "left").withColumn("apart", F.col("component") != F.coalesce("top", "head"))
                      .select("band", "line_id", "component", "apart"))
    if own.where("apart").isEmpty():
        return found
    open_bands = own.where("apart").select("band").distinct()
    members = own.join(open_bands, "band", "left_semi")
    nth = F.col("band").bitwiseAND(F.lit(BANDS - 1))
    bands = members.groupBy("line_id").agg(*(F.max(F.when(nth == k, F.col("band"))).alias(f"b{k}") for k in range(BANDS)))
    members = members.withColumn("nth", nth).join(bands, "line_id").join(texts, "line_id")
    members = members.repartition("band").withColumn("set", _shingles(F.col("line"))).drop("line", "weight")
    a, b = members.where("apart").alias("a"), members.alias("b")
    col = F.col
    met_before = reduce(or_, ((col("a.nth") > k) & col(f"a.b{k}").eqNullSafe(col(f"b.b{k}")) & col(f"a.b{k}").isNotNull()
                              for k in range(BANDS)))
    links = a.join(b, (col("a.band") == col("b.band")) & (col("a.component") != col("b.component"))
                   & (~col("b.apart") | (col("a.line_id") < col("b.line_id")))
                   & ~met_before & _alike(col("a.set"), col("b.set"), threshold))
    second = materialize(links.select(col("a.component").alias("a"), col("b.component").alias("b")).distinct())
    if second.isEmpty():
        return found
    merged = connected_components(second)  # components are named by their smallest line, which has no row of its own
    return found.join(merged.toDF("component", "top"), "component", "left").select(
        "node", F.coalesce("top", "component").alias("component")).unionByName(merged)


def deduplicate_lines(docs: DataFrame, threshold: float = 0.8, count_col: str | None = None) -> DataFrame:
    """``docs`` with each repeated line removed from ``text``; ``count_col`` adds how many lines went.

    Every document keeps its row, also with no line left.  Lines without a word stay where
    they are and are never compared.  Lines under eight characters only match exactly.  A null
    text stays null.  Rows equal in id and text are one document and keep the same lines.
    """
    lines = _lines(docs.select("doc_id", "text"))
    groups = near_equal_lines(lines, threshold)
    placed = (lines.select("line_id", F.struct("doc_id", "doc_key", "line_no").alias("place"))
              .join(groups.withColumnRenamed("node", "line_id"), "line_id", "left")
              .select(F.coalesce("component", "line_id").alias("group"), "place"))
    firsts = placed.groupBy("group").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    dropped = (placed.join(firsts, "group").where("place != first")
               .groupBy(F.col("place.doc_key").alias("key")).agg(F.collect_set("place.line_no").alias("dropped")))
    kept = bind(F.split("row.text", "\n"), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("dropped")), lambda i: F.get(all_lines, i)), "\n"))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(kept)
    columns = [(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns]
    if count_col:
        columns.append(F.coalesce(F.size("dropped"), F.lit(0)).alias(count_col))
    return docs.select(_document_key().alias("key"), F.struct(*docs.columns).alias("row")).join(dropped, "key", "left").select(columns)
