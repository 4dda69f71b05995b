"""Web archive records: not-modified revisits resolved to the response they stand for.

A revisit with status 304 says that a page has not changed and carries no body.  It is joined
as of its time to the latest earlier full response of the same URL.  If their validators agree,
it takes that response's status and body, and the headers that a 304 may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chainmart.llm.text import bind, materialize

#: Headers that describe the body or the connection; a 304 does not replace a stored response's.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """A URL with scheme and host in small letters, and no default port, fragment or empty path."""
    part = lambda k: F.regexp_extract(url, r"(?s)^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?", k)
    scheme, host = F.lower(part(1)), F.lower(part(2))
    host = F.when(scheme == "http", F.regexp_replace(host, ":80$", "")).when(
        scheme == "https", F.regexp_replace(host, ":443$", "")).otherwise(host)
    whole = F.concat(scheme, F.lit("://"), host, F.when(part(3) == "", "/").otherwise(part(3)), part(4))
    return F.when(scheme == "", url).otherwise(whole)


def header(headers: Column, name: str) -> Column:
    """The first value of a header, null if there is none; names are compared without case."""
    return F.btrim(F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), 0)["value"])


def latest_earlier(rows: DataFrame) -> DataFrame:
    """``id`` and ``source``: for each row the ``id`` of the latest earlier row of its ``key`` that is ``full``.

    ``rows`` has ``id``, ``key``, ``at`` and ``full``; equal times are ordered by ``id``.  The
    rows are cut into ranges in this order, so that a key with a third of all rows spreads
    over many tasks; the last full row of a key is then handed on from range to range.
    """
    ranged = materialize(rows.repartitionByRange("key", "at", "id").withColumn("range", F.spark_partition_id()))
    order = F.struct("at", "id")
    within = W.partitionBy("range", "key").orderBy("at", "id").rowsBetween(W.unboundedPreceding, -1)
    own = ranged.withColumn("source", F.last(F.when(F.col("full"), F.col("id")), ignorenulls=True).over(within))
    ends = ranged.groupBy("key", "range").agg(F.max_by(F.when(F.col("full"), F.col("id")), F.when(F.col("full"), order)).alias("end"))
    across = W.partitionBy("key").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    handed = (ends.withColumn("handed", F.last("end", ignorenulls=True).over(across)).where("handed is not null")
              .select("key", "range", "handed"))
    return own.join(handed, ["key", "range"], "left").select("id", F.coalesce("source", "handed").alias("source"))


def _agree(a: Column, b: Column) -> Column:
    """Entity tags decide if both records have one, else the modification dates; with neither, nothing objects."""
    tag = lambda h: F.regexp_replace(header(h, "etag"), "^W/", "")
    same_tag, same_date = tag(a) == tag(b), header(a, "last-modified") == header(b, "last-modified")
    return F.coalesce(same_tag, same_date, F.lit(True))


def merge_headers(stored: Column, update: Column) -> Column:
    """The stored headers, with those replaced that the update carries and may change."""
    allowed = F.filter(update, lambda h: ~F.lower(h["name"]).isin(*KEPT_HEADERS))
    return bind(allowed, lambda new: bind(F.transform(new, lambda h: F.lower(h["name"])), lambda names: F.concat(
        F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), new)))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every record with its resolved ``status``, ``headers``, ``body_id`` and ``outcome``.

    ``records`` has ``record_id`` (unique), ``url``, ``captured_at``, ``status`` and ``headers``
    (an array of name and value); further columns are ignored, so bodies are never moved:
    ``body_id`` names the record that holds the body.  ``outcome`` is ``full`` for a record
    that is no 304, ``resolved``, ``mismatch`` where the validators disagree, or ``missing``
    where no earlier response exists.  The last two keep their own status and headers and have
    no body.  Records without a URL or time are never joined.
    """
    own = records.select("record_id", "url", "captured_at", "status", F.coalesce("headers", F.array().cast(
        "array<struct<name:string,value:string>>")).alias("headers"))
    keyed = own.where("url is not null and captured_at is not null").select(
        F.col("record_id").alias("id"), canonical_url(F.col("url")).alias("key"), F.col("captured_at").alias("at"),
        F.coalesce(F.col("status") == 200, F.lit(False)).alias("full"))
    sources = latest_earlier(keyed).where("source is not null").select(F.col("id").alias("record_id"), "source")
    revisits = own.where("status = 304").join(sources, "record_id", "left")
    stored = own.where("status = 200").select(F.col("record_id").alias("source"), F.col("headers").alias("stored"))
    joined = revisits.join(stored, "source", "left")
    outcome = F.when(F.col("source").isNull(), "missing").when(_agree(F.col("stored"), F.col("headers")), "resolved").otherwise("mismatch")
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.when(resolved, 200).otherwise(F.col("status")).alias("status"),
        F.when(resolved, merge_headers(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("source")).alias("body_id"), "outcome",
    ).unionByName(own.where("status is null or status != 304").select(
        "record_id", "url", "captured_at", "status", "headers", F.col("record_id").alias("body_id"), F.lit("full").alias("outcome")))
