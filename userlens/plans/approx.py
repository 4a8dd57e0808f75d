"""Approximate reports with stated error bounds.

* Daily distinct users: HyperLogLog++ with 0.5% relative standard error,
  so the 2% bound is four standard errors.
* Session-duration quantiles: Spark's mergeable quantile sketch with rank
  error 1/10000, well inside the 0.01 bound.
* Most viewed paths: per-partition Misra-Gries summaries (mergeable
  heavy-hitter sketches, k counters each) are merged into one summary of
  at most k paths: every path that could hold 1% of page views survives,
  and no shuffle of all distinct paths is needed.  The k candidates, a
  proven size bound, are then counted exactly through a broadcast join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlens.functions import normalize as N
from userlens.functions.time import utc_date

DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_HITTER_SHARE = 0.01
SUMMARY_COUNTERS = 200


def approx_daily_distinct_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (events.filter(F.col("user_id").isNotNull())
            .groupBy(utc_date("ts").alias("date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est")))


def approx_session_duration_quantiles(sessions: DataFrame) -> DataFrame:
    """n_sessions (exact) and sketched p50, p90, p99 of session duration per device."""
    q = F.percentile_approx("duration_s", list(QUANTILES), QUANTILE_ACCURACY)
    per_device = (sessions.groupBy(F.coalesce("device", F.lit("unknown")).alias("device"))
                  .agg(F.count(F.lit(1)).alias("n_sessions"), q.alias("_q")))
    return per_device.select("device", "n_sessions", *[F.col("_q")[i].alias(name)
                                                        for i, name in enumerate(["p50", "p90", "p99"])])


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Heavy-hitter summary of one partition: (path, counter) for at most k paths.

    Every path holding more than 1/(k+1) of the partition's views survives;
    counters undercount by at most that share.
    """
    counters = pd.Series(dtype="int64")
    for batch in batches:
        counters = counters.add(batch["path"].value_counts(), fill_value=0)
        if len(counters) > k:
            cut = counters.nlargest(k + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    yield pd.DataFrame({"path": counters.index.astype(str), "n": counters.values.astype("int64")})


def approx_top_paths(events: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Page paths (query string removed) holding at least ``share`` of page views, with counts.

    A path with ``share`` of all views holds at least ``share`` of the
    views of some partition, so it survives that partition's summary.  With
    2/share counters it also stays among the largest after merging, since a
    summary misses at most half the share.  ``events`` must hold one row per activity_id.
    """
    counters = max(SUMMARY_COUNTERS, math.ceil(2 / share))
    views = events.filter(F.col("kind") == "page_view").select(N.path_without_query("path").alias("path"))
    partial = views.mapInPandas(lambda it: _misra_gries(it, counters), "path string, n long")
    # Merging summaries: add the counters and keep the k largest (ties at the cut may go either way).
    candidates = (partial.groupBy("path").agg(F.sum("n").alias("n"))
                  .orderBy(F.col("n").desc()).limit(counters).select("path"))
    total = views.agg(F.count(F.lit(1))).scalar()
    counted = (views.join(F.broadcast(candidates), "path")
               .groupBy("path").agg(F.count(F.lit(1)).alias("views_est")))
    return counted.filter(F.col("views_est") >= F.lit(share) * total)
