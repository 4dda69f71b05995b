"""Secrets in texts, and credentials whose parts are too weak to report alone.

Strong parts (a secret with a long value, an access key id, a long hexadecimal string) are always
reported.  Weak ones (a short password, a bare string that looks like a key, an account name) are
common in harmless text; each is reported only if a part that completes it is in its scope, the
``REACH`` characters before and after its start.  Spark finds such pairs by an interval join on
cells of that width.  All steps are built-in DataFrame functions, and only places are kept,
never the secrets themselves.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chainmart.llm.text import materialize

REACH = 200
LONG_VALUE, SHORT_VALUE = 12, 4
ASSIGNMENT = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: What is looked for, in the order in which kinds are listed.  The texts between matches give their places.
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "short": None,  # assignments of a short value
    "key": r"[A-Za-z0-9+/_-]{32,}",
    "login": r"""(?i)(?:client_?id|account(?:_?id)?|user_?name|user|login)["']?\x20*[:=]\x20*["']?[a-z0-9._@+-]{3,}""",
    "endpoint": r"(?:https?|ftp|ssh|smtp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+",
}
KINDS = list(PATTERNS)
STRONG = ("assign", "access", "hex")
#: The parts that complete a weak one.  An endpoint only bears witness.
COMPLETED_BY = {
    "short": ("access", "login", "endpoint"),
    "key": ("access", "login"),
    "login": ("assign", "short", "key"),
}


def document_key(docs: DataFrame) -> Column:
    """A digest of id and text: equal rows share it, rows that only share an id don't."""
    return F.md5(F.concat(F.coalesce(docs["doc_id"].cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))).cast("binary"))


def find_parts(docs: DataFrame) -> DataFrame:
    """``document``, ``kind`` and the code points ``start`` to ``end`` (exclusive) of every part in every text.

    Matches of one pattern never overlap.  A place is the sum of the lengths of all earlier
    matches and of the texts between them.
    """
    patterns = {kind: pattern for kind, pattern in PATTERNS.items() if pattern}
    found = docs.select(document_key(docs).alias("document"), "text", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items()))
    hits = F.array(*(F.when(F.size(k) > 0, F.struct(
        F.lit(k).alias("kind"), F.transform(k, F.length).alias("length"), F.transform(F.split("text", p, -1), F.length).alias("gap"),
        F.transform(k, lambda x: F.length(F.regexp_extract(x, ASSIGNMENT, 2)) if k == "assign" else F.lit(0)).alias("value")))
        for k, p in patterns.items()))
    each = (found.where(reduce(or_, (F.size(k) > 0 for k in patterns))).select("document", F.explode(F.array_compact(hits)).alias("hit"))
            .select("document", "hit.kind", F.posexplode(F.arrays_zip("hit.length", "hit.gap", "hit.value")).alias("nth", "part"))
            .where("part.length is not null")  # the text after the last match
            .select("document", "kind", "nth", "part.*").distinct())
    end = F.sum(F.col("gap") + F.col("length")).over(W.partitionBy("document", "kind").orderBy("nth"))
    kind = F.when((F.col("kind") != "assign") | (F.col("value") >= LONG_VALUE), F.col("kind")).when(F.col("value") >= SHORT_VALUE, "short")
    return (each.withColumn("end", end).select("document", kind.alias("kind"), (F.col("end") - F.col("length")).alias("start"), "end")
            .where(F.col("kind").isNotNull()))


def link_parts(parts: DataFrame) -> DataFrame:
    """The weak ones of ``parts`` that another part in their scope completes.

    A bare key that begins inside a strong part is that part's value and no candidate.  Parts
    of a kind don't overlap, so a scope holds few and a candidate has few partners.
    """
    def cell(place: Column) -> Column:
        return F.floor(place / REACH)

    weak = parts.where(F.col("kind").isin(*COMPLETED_BY)).withColumn("cell", cell(F.col("start"))).alias("weak")
    near = parts.withColumn("cell", F.explode(F.sequence(cell(F.col("start") - REACH), cell(F.col("end") + REACH)))).alias("near")
    kind, other = F.col("weak.kind"), F.col("near.kind")
    completes = reduce(or_, ((kind == k) & other.isin(*partners) for k, partners in COMPLETED_BY.items()))
    inside = (kind == "key") & other.isin(*STRONG) & F.col("weak.start").between(F.col("near.start"), F.col("near.end") - 1)
    in_scope = (F.col("near.start") <= F.col("weak.start") + REACH) & (F.col("near.end") > F.col("weak.start") - REACH)
    pairs = weak.join(near, (F.col("weak.document") == F.col("near.document")) & (F.col("weak.cell") == F.col("near.cell")) & in_scope & (completes | inside))
    return (pairs.groupBy("weak.document", "weak.kind", "weak.start", "weak.end").agg(F.bool_or(inside).alias("inside"))
            .where("not inside").drop("inside"))


def find_credentials(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: the reported parts of every text as an array of ``start``, ``kind`` and ``end``.

    ``kind`` is an index into ``KINDS``; parts are sorted by start, then kind.  Null and empty
    texts have none.  Every row of ``docs`` stays, repeated ones too; a column of the same name is
    replaced.
    """
    parts = materialize(find_parts(docs))
    reported = parts.where(F.col("kind").isin(*STRONG)).unionByName(link_parts(parts))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    of_document = reported.groupBy("document").agg(F.array_sort(F.collect_list(F.struct("start", number.alias("kind"), "end"))).alias("secrets"))
    rows = docs.select(document_key(docs).alias("document"), F.struct(*docs.columns).alias("row"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return (rows.join(of_document, "document", "left")
            .select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "secrets"), F.coalesce("secrets", none).alias("secrets")))


def spans_text(secrets: Column) -> Column:
    """Parts as text, such as ``assign:10:52,hex:20:52``."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
