"""URL filter by rules and by trust that spreads over links.

Allow and block rules name a host, with all its subdomains, and the beginning
of a path; the longest fitting rule decides.  URLs that no rule fits are
judged by their host's place in the link graph.  Trust starts at hosts in
proportion to their allowed pages and follows links; distrust starts at hosts
with blocked pages and follows links backwards, because who links to bad
hosts is suspect.  Both are personalised PageRank.  A host is blocked if
distrust makes up too large a part of what reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.session import work_dir

DAMPING = 0.85
ROUNDS = 12
# Rounds between two checkpoints.
ROUNDS_PER_CHECKPOINT = 4
# A host is blocked if distrust is more than this share of the score that reaches it.
BLOCKED_FROM = 0.5


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str


URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source, target) of the links in the pages that name another host; others stay on their own."""
    return pages.select(F.col(url_col).alias("source"), F.explode(F.regexp_extract_all(
        F.col(html_col), F.lit(r"""(?i)\shref\s*=\s*["']?([a-z]+://[^"'\s>]+)"""), F.lit(1))).alias("target"))


def host_edges(links: DataFrame) -> DataFrame:
    """(source, target, n): links between different hosts."""
    return (links.select(url_host(F.col("source")).alias("source"), url_host(F.col("target")).alias("target"))
            .filter("source != '' and target != '' and source != target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))


def spread_scores(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """(kind, host, score): personalised PageRank from ``seeds`` (kind, host, seed) over ``edges``.

    Scores of kind ``trust`` follow the edges, those of kind ``distrust``
    follow them backwards.  A host passes its score on in proportion to its
    links.  Each kind's seeds are scaled to 1.
    """
    both = edges.select(F.lit("trust").alias("kind"), "source", "target", "n").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "n"))
    out = both.groupBy("kind", "source").agg(F.sum("n").alias("all"))
    steps = both.join(out, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (F.col("n") / F.col("all")).alias("part")).checkpoint()
    total = seeds.groupBy("kind").agg(F.sum("seed").alias("all"))
    start = seeds.join(total, "kind").select("kind", "host", (F.col("seed") / F.col("all") * (1 - damping)).alias("score")).checkpoint()
    scores = start
    for done in range(1, rounds + 1):
        moved = steps.join(scores, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (F.col("score") * F.col("part") * damping).alias("score"))
        scores = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if done % ROUNDS_PER_CHECKPOINT == 0:
            scores = scores.checkpoint()
    return scores


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): the rules for each host or a domain above it."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return (hosts.filter("host != ''").select("host", F.explode(above).alias("rule_host")).join(rules, "rule_host")
            .groupBy("host").agg(F.collect_list(F.struct(
                F.length(F.concat("rule_host", "path")).alias("length"), F.concat("rule_host", "path").alias("rule"),
                "path", "verdict")).alias("rules")))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = URL_RULES, id_col: str = "page_id",
               url_col: str = "url", blocked_from: float = BLOCKED_FROM) -> DataFrame:
    """(id_col, host, path, rule, verdict, distrust), one row per row of ``pages``.

    ``links`` holds (source, target) URLs.  ``rule`` is the longest rule that
    fits, as ``host/path``, and decides; without one the host's ``distrust``
    does, a share from 0 to 1.  A host that neither trust nor distrust
    reaches is allowed and has distrust 0.

    A null URL, or one without ``://``, has an empty host and path, fits no
    rule and is allowed.  Repeated rows are judged each for itself.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = pages.sparkSession
    work_dir(spark)
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    table = F.array(*[F.struct(F.lit(r.host).alias("rule_host"), F.lit(r.path).alias("path"), F.lit(r.verdict).alias("verdict"))
                      for r in rules])
    listed = spark.range(1).select(F.inline(table))
    fitting = _rules_by_host(urls.select("host").distinct(), listed)
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["path"])))
    ruled = urls.join(fitting, "host", "left").select("id", "host", "path", best.alias("best"))
    seeds = ruled.filter("best is not null").groupBy(
        F.when(F.col("best.verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host").agg(
        F.count(F.lit(1)).cast("double").alias("seed"))
    scores = spread_scores(host_edges(links), seeds)
    part = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0))
    shares = scores.groupBy("host").agg((part("distrust") / (part("trust") + part("distrust"))).alias("distrust"))
    distrust = F.coalesce("distrust", F.lit(0.0))
    return ruled.join(shares, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(distrust > blocked_from, "block").otherwise("allow")).alias("verdict"),
        distrust.alias("distrust"))
