"""URL verdicts and revisit resolution on small rows."""

import datetime as dt
from urllib.parse import urlsplit

import pytest

from chainmart.llm import revisits, url_trust

RULES = (("block", "net", "/"), ("allow", "good.net", "/en/"), ("allow", "org", "/"))


def pages(spark, rows):
    return spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "page_id long, url string, html string, host string")


def test_urls_and_rules(spark):
    rows = [("HTTP://A.Good.NET/en/x?q#f", None), ("http://good.net/de/", ""), ("https://xgood.net", None), (None, None),
            ("no host/", "<a href='//a.org/'>"), ("x://Ä.ORG:80/ü", None), ("http://net/", None), ("http://plain.com/?a://b", None)]
    # The path of the third URL is empty, so no rule fits; its host inherits the distrust of its parent, net.
    got = {r.page_id: tuple(r)[1:] for r in url_trust.judge_urls(pages(spark, rows), RULES).collect()}
    assert got == {0: ("a.good.net", "/en/x", "good.net/en/", "allow"), 1: ("good.net", "/de/", "net/", "block"),
                   2: ("xgood.net", "", None, "block"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("Ä.org:80", "/ü", None, "allow"), 6: ("net", "/", "net/", "block"), 7: ("plain.com", "/", None, "allow")}
    assert url_trust.judge_urls(pages(spark, rows).limit(0), RULES).count() == 0


def test_trust_follows_links_and_distrust_runs_back(spark):
    link = lambda *hosts: "".join(f'<p><a class="x" href="http://{h}/p">l</a>' for h in hosts)
    rows = [("http://spam.net/", ""), ("http://farm.com/", link("spam.net", "SPAM.net")), ("http://fan.com/", link("a.org", "spam.net")),
            ("http://a.org/", link("fan.com")), ("http://other.com/", link("fan.com"))]
    table = pages(spark, rows)
    verdicts = {urlsplit(rows[r.page_id][0]).hostname: r.verdict for r in url_trust.judge_urls(table, RULES).collect()}
    assert verdicts == {"spam.net": "block", "farm.com": "block", "fan.com": "allow", "a.org": "allow", "other.com": "allow"}
    edges = [("spam.net", "x"), ("farm.com", "spam.net"), ("fan.com", "a.org"), ("fan.com", "spam.net"), ("a.org", "fan.com")]
    seeds = {"spam.net": (0.0, 1.0), "a.org": (1.0, 0.0), "farm.com": (0.0, 0.0)}
    table = spark.createDataFrame([(*e, 1) for e in edges], "source string, target string, weight long")
    start = spark.createDataFrame([(h, *v) for h, v in seeds.items()], "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in url_trust.spread_trust(table, start, rounds=6).collect()}
    hosts = {h for e in edges for h in e}
    now = {h: tuple(0.15 * x for x in seeds.get(h, (0, 0))) for h in hosts}
    first = dict(now)
    for _ in range(6):
        now = {h: (first[h][0] + sum(0.85 * now[a][0] / sum(x == a for x, _ in edges) for a, b in edges if b == h),
                   first[h][1] + sum(0.85 * now[b][1] / sum(x == b for _, x in edges) for a, b in edges if a == h)) for h in hosts}
    for h in hosts:
        assert got.get(h, (0, 0)) == pytest.approx(now[h], abs=1e-12)


def test_distrust_does_not_fade_with_the_number_of_linkers(spark):
    link = lambda *hosts: "".join(f'<a href="http://{h}/">l</a>' for h in hosts)
    farm = [(f"http://farm{k}.com/", link("spam.net")) for k in range(200)]
    rows = [("http://spam.net/", ""), *farm, ("http://news.com/", link("spam.net", *(f"site{k}.com" for k in range(9))))]
    verdicts = {urlsplit(rows[r.page_id][0]).hostname: r.verdict for r in url_trust.judge_urls(pages(spark, rows), RULES).collect()}
    assert verdicts.pop("news.com") == "allow"
    assert len(verdicts) == 201 and set(verdicts.values()) == {"block"}


def test_hosts_of_one_domain_are_tied_without_pages_of_the_domain(spark):
    rows = [("http://a.spam.net/", ""), ("http://b.spam.net/", ""), ("http://www.c.spam.net/x", ""), ("http://other.net/x", ""),
            ("http://10.0.0.1/", ""), ("http://10.2.0.1/x", ""), ("http://bad.co.uk/", ""), ("http://fine.co.uk/x", "")]
    rules = [("block", host, "/") for host in ("a.spam.net", "b.spam.net", "10.0.0.1", "bad.co.uk")]
    verdicts = {urlsplit(rows[r.page_id][0]).hostname: r.verdict for r in url_trust.judge_urls(pages(spark, rows), rules).collect()}
    assert verdicts == {"a.spam.net": "block", "b.spam.net": "block", "www.c.spam.net": "block", "other.net": "allow",
                        "10.0.0.1": "block", "10.2.0.1": "allow", "bad.co.uk": "block", "fine.co.uk": "allow"}


def test_revisits(spark):
    at = lambda m: dt.datetime(2024, 1, 1, 0, m)
    tag = lambda t, *more: [("ETag", t), *more]
    rows = [(1, "http://A.org:80", at(1), 200, tag('"x"', ("Date", "1"), ("Content-Length", "9"))),
            (2, "http://a.org/", at(2), 304, tag('W/"x"', ("date", "2"), ("content-length", "0"))),
            (3, "http://a.org/#top", at(3), 304, tag('"y"')),
            (4, "http://a.org/", at(4), 404, None), (5, "http://a.org/", at(5), 304, None),
            (6, "http://a.org/", at(0), 304, tag('"x"')), (7, None, at(5), 304, None), (8, "http://a.org/", None, 304, None),
            (9, "http://a.org/", at(1), 304, tag('"x"')), (10, "http://b.org/?q", at(9), 304, None), (11, "http://a.org/", at(9), None, None)]
    table = spark.createDataFrame([(*r, "h") for r in rows], "record_id long, url string, captured_at timestamp, status int, "
                                                         "headers array<struct<name:string,value:string>>, key string")
    got = {r.record_id: r for r in revisits.resolve_revisits(table).collect()}
    assert {k: (r.outcome, r.body_id) for k, r in got.items()} == {
        1: ("full", 1), 2: ("resolved", 1), 3: ("mismatch", None), 4: ("full", 4), 5: ("resolved", 1), 6: ("missing", None),
        7: ("missing", None), 8: ("missing", None), 9: ("resolved", 1), 10: ("missing", None), 11: ("full", 11)}
    assert [tuple(h) for h in got[2].headers] == [("Content-Length", "9"), ("ETag", 'W/"x"'), ("date", "2")]
    assert revisits.resolve_revisits(table.limit(0)).count() == 0


def test_latest_earlier_with_one_hot_key(spark):
    rows = [(k, "hot" if k % 3 else f"k{k % 7}", (k * 37) % 500, k % 11 == 0) for k in range(2000)]
    got = {r.id: r.source for r in revisits.latest_earlier(spark.createDataFrame(rows, "id long, key string, at long, full boolean")).collect()}
    last, want = {}, {}
    for k, key, at, full in sorted(rows, key=lambda r: (r[2], r[0])):
        want[k] = last.get(key)
        if full:
            last[key] = k
    assert got == want
