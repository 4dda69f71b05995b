"""URL filters: explicit rules first, then trust that spreads over the links between hosts.

Hosts whose pages the rules allow are trusted and pass trust along their links.  Hosts whose
pages the rules block are distrusted, and distrust runs against the links, to the hosts that
point there.  Both are personalised PageRanks over the same edges, computed in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.llm.text import materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINKS = r"""(?is)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
_PORT = r"\.?(?::[0-9]*)?$"
_ADDRESS = r"^(?:[0-9.]+(?::[0-9]*)?|\[.*)$"
#: A registered name: one label below a registry such as ``com`` or ``co.uk``, where anybody can have one.
_REGISTERED = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
SCORES = ("trust", "distrust", "leaning")

#: A verdict (allow or block), a host that includes its subdomains, and the start of the path.
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """The host of a URL in small letters; empty for a null or a URL without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty for a null or a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def match_rules(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, as a struct; null where none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def domain_edges(hosts: DataFrame) -> DataFrame:
    """``source`` and ``target``: each host and the registered domain it belongs to.

    The domain counts whether or not it is among ``hosts``, so all hosts of an owner meet there.
    A domain and its registry are tied only where the registry is a host itself.  Numeric
    addresses have no domain.
    """
    owned = (hosts.where(~F.col("host").rlike(_ADDRESS))
             .select(F.col("host").alias("source"), F.regexp_extract(F.regexp_replace("host", _PORT, ""), _REGISTERED, 0).alias("target"))
             .where("target != ''"))
    registries = (owned.select(F.col("target").alias("source"), F.regexp_replace("target", r"^[^.]*\.", "").alias("target")).distinct()
                  .join(hosts.select(F.col("host").alias("target")), "target", "left_semi").select("source", "target"))
    return owned.unionByName(registries)


def host_edges(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight``: links from one host's pages to another host.

    A host and its domain count as linked both ways once, since one owner runs them (see
    :func:`domain_edges`).  Links within a host are left out.
    """
    links = (pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINKS), F.lit(1))).alias("target"))
             .withColumn("target", F.translate("target", CAPITALS, SMALL)))
    parents = domain_edges(pages.select("host").where("host != ''").distinct())
    both = parents.unionByName(parents.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return (links.unionByName(both).where("source != '' and source != target")
            .groupBy("source", "target").agg(F.count("*").alias("weight")))


def spread_trust(edges: DataFrame, seeds: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """``host``, ``trust``, ``distrust`` and ``leaning`` after so many rounds from ``seeds``.

    ``seeds`` has the ``trust`` and ``distrust`` that each host starts with.

    Trust goes from a host to those it links to, in shares of its outgoing weight.  Distrust
    goes from a host to those that link to it, in shares of its incoming weight.  Leaning is
    distrust that is not divided among them: each takes the mean of the hosts it links to, by
    the shares of its own outgoing weight, as far as its seeds leave its own standing open.
    """
    out = edges.groupBy("source").agg(F.sum("weight").alias("out"))
    into = edges.groupBy("target").agg(F.sum("weight").alias("into"))
    known = seeds.select(F.col("host").alias("source"), (F.col("trust") + F.col("distrust")).alias("known"))
    shares = edges.join(out, "source").join(into, "target").join(known, "source", "left")
    along, none = F.col("weight") / F.col("out"), F.lit(0.0)
    steps = materialize(
        shares.select(F.col("source").alias("host"), F.col("target").alias("to"), along.alias("t"), none.alias("d"), none.alias("l"))
        .unionByName(shares.select(F.col("target").alias("host"), F.col("source").alias("to"), none.alias("t"), (F.col("weight") / F.col("into")).alias("d"),
                                   (along * (1 - F.coalesce("known", none))).alias("l"))))
    start = materialize(seeds.withColumn("leaning", F.col("distrust")).select("host", *((F.col(c) * (1 - damping)).alias(c) for c in SCORES)))
    state = start
    if steps.isEmpty():
        return state
    for _ in range(rounds):
        moved = state.join(steps, "host").select(F.col("to").alias("host"), *((damping * F.col(c) * F.col(c[0])).alias(c) for c in SCORES))
        state = materialize(start.unionByName(moved).groupBy("host").agg(*(F.sum(c).alias(c) for c in SCORES)))
    return state


def judge_urls(pages: DataFrame, rules: Sequence[Rule], damping: float = 0.85, rounds: int = 10) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    A page that a rule fits takes the rule's verdict.  Any other page is blocked if its host's
    distrust or leaning exceeds its trust by more than half of what a wholly blocked host starts
    with, and allowed otherwise.  Distrust finds hosts that give much of the links to blocked
    ones; leaning finds those that link to little else, however many there are.  A host's seeds are the shares of its pages that rules allow and
    block.  Pages without a host are allowed.  A null ``html`` has no links.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    judged = parts.select("page_id", "host", "path", match_rules(F.col("host"), F.col("path"), rules).alias("match"))
    share = lambda verdict: F.avg(F.coalesce(F.col("match.verdict") == verdict, F.lit(False)).cast("double"))
    seeds = judged.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = spread_trust(host_edges(parts), seeds, rounds, damping)
    bad = scores.where(F.greatest("distrust", "leaning") - F.col("trust") > (1 - damping) / 2).select("host", F.lit("block").alias("spread"))
    return judged.join(bad, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", "spread", F.lit("allow")).alias("verdict"))
