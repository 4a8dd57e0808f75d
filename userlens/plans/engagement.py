"""Engagement: rolling active users, first-seen cohorts and activity streaks.

These reports work on distinct (user, day) or (user, week) pairs, which
are bounded per user by the length of the data period, so per-user
windows over them stay small however active a user is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlens.functions.time import utc_date, week_start
from userlens.plans import sql

WEEK_DAYS = 7
MONTH_DAYS = 28


def active_days(events: DataFrame) -> DataFrame:
    """Distinct (user_id, date) pairs of known users."""
    return (events.filter(F.col("user_id").isNotNull())
            .select("user_id", utc_date("ts").alias("date")).distinct())


def _users_in_trailing_window(days: DataFrame, width: int, name: str) -> DataFrame:
    """Distinct users per date over the ``width`` dates ending on it.

    A user active on date d with next active date n is in the window of
    every date from d to min(d + width, n) - 1; those spans are disjoint
    per user, so a running sum of +1/-1 markers per date counts each user
    once without expanding any row.
    """
    nxt = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    spans = days.withColumn("_next", nxt).withColumn(
        "_until", F.least(F.date_add("date", width), F.coalesce("_next", F.date_add("date", width))))
    marks = (spans.select(F.col("date").alias("d"), F.lit(1).alias("m"))
             .unionByName(spans.select(F.col("_until").alias("d"), F.lit(-1).alias("m"))))
    return marks.groupBy("d").agg(F.sum("m").alias(f"_delta_{name}"))


def rolling_active_users(events: DataFrame) -> DataFrame:
    """dau, wau (7 dates), mau (28 dates) and stickiness for every date in range."""
    days = active_days(events)
    dau = days.groupBy("date").agg(F.count(F.lit(1)).alias("dau"))
    calendar = (days.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
                .select(F.explode(F.sequence("lo", "hi")).alias("date")))
    week = _users_in_trailing_window(days, WEEK_DAYS, "wau")
    month = _users_in_trailing_window(days, MONTH_DAYS, "mau")
    joined = (calendar.join(dau, "date", "left")
              .join(week, calendar["date"] == week["d"], "left").drop("d")
              .join(month, calendar["date"] == month["d"], "left").drop("d"))
    # One row per calendar date: the running sums run over a bounded, date-sized table.
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(
        "date",
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.sum(F.coalesce("_delta_wau", F.lit(0))).over(running).cast("long").alias("wau"),
        F.sum(F.coalesce("_delta_mau", F.lit(0))).over(running).cast("long").alias("mau"))
    return out.withColumn("stickiness", F.when(F.col("mau") > 0, F.col("dau") / F.col("mau")))


def first_seen_cohort_retention(events: DataFrame) -> DataFrame:
    """Weekly retention per first-seen week, every offset up to the last week with events."""
    weeks = (events.filter(F.col("user_id").isNotNull())
             .select("user_id", week_start(utc_date("ts")).alias("week")).distinct())
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_week = weeks.agg(F.max("week")).scalar()
    grid = sizes.select(
        "cohort_week", "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff(last_week, F.col("cohort_week")) / WEEK_DAYS).cast("int")))
        .alias("week_offset"))
    active = (weeks.join(cohorts, "user_id")
              .select("cohort_week", (F.datediff("week", "cohort_week") / WEEK_DAYS).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("n_active")))
    out = grid.join(active, ["cohort_week", "week_offset"], "left").select(
        "cohort_week", F.col("week_offset").cast("int"), "cohort_size",
        F.coalesce("n_active", F.lit(0)).cast("long").alias("n_active"))
    return out.withColumn("retention", F.col("n_active") / F.col("cohort_size"))


def activity_streaks(events: DataFrame) -> DataFrame:
    """Longest run of consecutive active dates per user, with its first date."""
    days = active_days(events)
    island = F.date_sub("date", F.row_number().over(Window.partitionBy("user_id").orderBy("date")).cast("int"))
    runs = (days.withColumn("_island", island)
            .groupBy("user_id", "_island")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("date").alias("_start")))
    return runs.groupBy("user_id").agg(
        F.max("_len").cast("int").alias("longest_streak"),
        F.min_by("_start", F.struct(-F.col("_len"), F.col("_start"))).alias("streak_start"),
        F.sum("_len").alias("n_active_days"))


ROLLING_ACTIVE_USERS_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
d AS (SELECT DISTINCT user_id, {sql.utc_date('ts')} AS date FROM clean WHERE user_id IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
r AS (SELECT cal.date,
       (SELECT count(DISTINCT user_id) FROM d WHERE d.date = cal.date) AS dau,
       (SELECT count(DISTINCT user_id) FROM d WHERE d.date BETWEEN cal.date - 6 AND cal.date) AS wau,
       (SELECT count(DISTINCT user_id) FROM d WHERE d.date BETWEEN cal.date - 27 AND cal.date) AS mau
      FROM cal)
SELECT date, dau, wau, mau, CASE WHEN mau > 0 THEN dau / mau END AS stickiness FROM r"""

FIRST_SEEN_COHORT_RETENTION_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week FROM clean
      WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_week, cohort_size,
             unnest(range(0, CAST(((SELECT max(week) FROM w) - cohort_week) // 7 + 1 AS BIGINT))) AS week_offset
      FROM s),
a AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS n_active
      FROM w JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_week, CAST(g.week_offset AS INTEGER) AS week_offset, g.cohort_size,
       coalesce(a.n_active, 0) AS n_active, coalesce(a.n_active, 0) / g.cohort_size AS retention
FROM g LEFT JOIN a ON a.cohort_week = g.cohort_week AND a.week_offset = g.week_offset"""

ACTIVITY_STREAKS_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
d AS (SELECT DISTINCT user_id, {sql.utc_date('ts')} AS date FROM clean WHERE user_id IS NOT NULL),
i AS (SELECT user_id, date, date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INTEGER) AS isl
      FROM d),
r AS (SELECT user_id, isl, count(*) AS len, min(date) AS st FROM i GROUP BY 1, 2)
SELECT user_id, CAST(max(len) AS INTEGER) AS longest_streak, arg_min(st, (-len, st)) AS streak_start,
       CAST(sum(len) AS BIGINT) AS n_active_days
FROM r GROUP BY user_id"""
