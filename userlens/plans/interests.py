"""Interests of users, from the site sections that they view; recent views count more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlens.functions import normalize as N
from userlens.functions.time import SECONDS_PER_DAY, seconds_between, utc_instant
from userlens.plans import sql

AS_OF = "2025-07-01"
HALF_LIFE_DAYS = 30


def user_section_interests(events: DataFrame, as_of: str = AS_OF, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """(user_id, section, n_views, last_view, score, share): a view's weight halves every ``half_life_days``.

    ``events`` must hold one row per activity_id.  Views count per user and section before
    they are shuffled, so the users' totals are sums over a few sections each.
    """
    views = events.filter((F.col("kind") == "page_view") & F.col("user_id").isNotNull() & (F.col("ts") < utc_instant(as_of)))
    age_days = seconds_between(utc_instant(as_of), "ts") / SECONDS_PER_DAY
    scores = views.groupBy("user_id", N.section("path").alias("section")).agg(
        F.count(F.lit(1)).alias("n_views"), F.max("ts").alias("last_view"), F.sum(F.pow(F.lit(0.5), age_days / half_life_days)).alias("score"))
    totals = scores.groupBy("user_id").agg(F.sum("score").alias("total"))
    return scores.join(totals, "user_id").select("user_id", "section", "n_views", "last_view", "score", (F.col("score") / F.col("total")).alias("share"))


USER_SECTION_INTERESTS_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
s AS (SELECT user_id, regexp_extract(path, '^/*([^/?]*)', 1) AS section, count(*) AS n_views, max(ts) AS last_view,
             sum(pow(0.5, {sql.seconds("TIMESTAMPTZ '2025-07-01 00:00:00+00'", 'ts')} / 86400 / 30)) AS score
      FROM clean WHERE kind = 'page_view' AND user_id IS NOT NULL AND ts < TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY 1, 2)
SELECT *, score / sum(score) OVER (PARTITION BY user_id) AS share FROM s"""
