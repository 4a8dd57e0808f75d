"""URL verdicts: rules one by one, and trust against a plain power iteration."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.cases import with_clashing_columns
from userlens.llm.hosts import DAMPING, ROUNDS, URL_RULES, host_edges, judge_urls, page_links, spread_scores

# Invented URLs.
URLS = ["http://Example.ORG/es/1", "https://a.b.example.org/en/12?x=/de/", "http://x.com/de/1", "http://x.com/fr/", "http://x.com/FR/",
        "http://x.com", "http://org/", "http://notexample.org/es/", "no scheme", None, "://", "ftp://x.net#a/b", "http://x.com?u=http://org/",
        "http://example.org/en/2"]
WANT = [("example.org", "/es/1", "example.org/es/"), ("a.b.example.org", "/en/12", "example.org/en/1"), ("x.com", "/de/1", "com/de/"),
        ("x.com", "/fr/", "com/fr/"), ("x.com", "/FR/", None), ("x.com", "", None), ("org", "/", "org/"), ("notexample.org", "/es/", "org/"),
        ("", "", None), ("", "", None), ("", "", None), ("x.net", "", None), ("x.com", "", None), ("example.org", "/en/2", "org/")]


def no_links(spark):
    return spark.createDataFrame([], "source string, target string")


def test_rules(spark):
    pages = with_clashing_columns(spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").drop("host"))
    rows = judge_urls(pages, no_links(spark)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == WANT
    verdicts = {f"{r.host}{r.path}": r.verdict for r in URL_RULES}
    assert all(r.verdict == verdicts[r.rule] for r in rows if r.rule)
    assert judge_urls(pages.limit(0), no_links(spark)).collect() == []


def test_scores_match_power_iteration(spark):
    draw = random.Random(2)
    hosts = [f"h{i}.net" for i in range(30)]
    links = [(draw.choice(hosts), draw.choice(hosts[:12])) for _ in range(200)]
    seeds = [("trust", hosts[0], 3.0), ("trust", hosts[5], 1.0), ("distrust", hosts[1], 2.0)]
    edges = host_edges(spark.createDataFrame([(f"http://{a}/x", f"http://{b}/y") for a, b in links], "source string, target string"))
    got = {(r.kind, r.host): r.score for r in spread_scores(edges, spark.createDataFrame(seeds, "kind string, host string, seed double")).collect()}
    for kind in ("trust", "distrust"):
        steps = [(a, b) if kind == "trust" else (b, a) for a, b in links if a != b]
        out = {h: sum(a == h for a, _ in steps) for h in hosts}
        total = sum(s for k, _, s in seeds if k == kind)
        start = {h: sum(s for k, x, s in seeds if (k, x) == (kind, h)) / total * (1 - DAMPING) for h in hosts}
        scores = start
        for _ in range(ROUNDS):
            scores = {h: start[h] + DAMPING * sum(scores[a] / out[a] for a, b in steps if b == h) for h in hosts}
        assert {h: got.get((kind, h), 0.0) for h in hosts} == pytest.approx(scores, abs=1e-12)


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    pages = spark.createDataFrame([(1, "http://bad.com/de/", None), (2, "http://spam.net/", '<a href="http://bad.com/de/">'),
                                   (3, "http://good.org/", "<a class=x HREF='http://liked.net/a b'> <a href=/own>"), (4, "http://liked.net/", ""),
                                   (5, "http://alone.net/", "")], "page_id long, url string, html string")
    links = page_links(pages)
    assert {r.target for r in links.collect()} == {"http://bad.com/de/", "http://liked.net/a"}
    verdicts = {r.page_id: (r.verdict, F and round(r.distrust, 3)) for r in judge_urls(pages, links).collect()}
    assert verdicts == {1: ("block", 1.0), 2: ("block", 1.0), 3: ("allow", 0.0), 4: ("allow", 0.0), 5: ("allow", 0.0)}
