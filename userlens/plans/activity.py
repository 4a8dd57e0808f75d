"""Activity reports over the clean event table.

Every report is a grouped aggregation that Spark combines map-side before
shuffling, so a user or device holding a large share of events only
sends one partial row per task across the network.  Money is summed as
``decimal(18, 2)`` (amounts carry cents), which makes totals exact and
independent of partitioning and addition order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlens.functions import normalize as N
from userlens.functions.time import seconds_between, utc_date, utc_truncate
from userlens.plans import sql

MONEY = "decimal(18,2)"

# Report thresholds.
LATE_AFTER_SECONDS = 3600
BOT_EVENTS_PER_MINUTE = 60
HOT_USER_SHARE = 0.01
TOP_SPENDERS = 100


def money_sum(c: Column) -> Column:
    """Exact sum of an amount column, as a double; null over no values."""
    return F.sum(c.cast(MONEY)).cast("double")


def _is(kind: str) -> Column:
    return F.col("kind") == F.lit(kind)


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per-user totals: events, sessions, active days, first/last seen, purchases, last device."""
    purchase = _is("purchase")
    return (events.filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(
                F.count(F.lit(1)).alias("n_events"),
                F.countDistinct("session_id").alias("n_sessions"),
                F.countDistinct(utc_date("ts")).alias("n_active_days"),
                F.min("ts").alias("first_seen"),
                F.max("ts").alias("last_seen"),
                F.count(F.when(purchase, 1)).alias("n_purchases"),
                F.coalesce(money_sum(F.when(purchase, F.col("amount"))), F.lit(0.0)).alias("purchase_amount"),
                F.max_by("device", F.struct("ts", "activity_id")).alias("last_device")))


def daily_kind_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy(utc_date("ts").alias("date"), "kind")
            .agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct("user_id").alias("n_users")))


def purchase_revenue_daily(events: DataFrame) -> DataFrame:
    amount = F.col("amount")
    daily = (events.filter(_is("purchase"))
             .groupBy(utc_date("ts").alias("date"))
             .agg(F.count(F.when(amount > 0, 1)).alias("n_purchases"),
                  F.count(F.when(amount < 0, 1)).alias("n_refunds"),
                  F.count(F.when(amount.isNull(), 1)).alias("n_missing"),
                  F.coalesce(F.sum(F.when(amount > 0, amount.cast(MONEY))), F.lit(0).cast(MONEY)).alias("_gross"),
                  F.coalesce(F.sum(F.when(amount < 0, -amount.cast(MONEY))), F.lit(0).cast(MONEY)).alias("_refunded")))
    return daily.select("date", "n_purchases", "n_refunds", "n_missing",
                        F.col("_gross").cast("double").alias("gross"),
                        F.col("_refunded").cast("double").alias("refunded"),
                        (F.col("_gross") - F.col("_refunded")).cast("double").alias("net"))


def top_spenders(events: DataFrame, n: int = TOP_SPENDERS) -> DataFrame:
    """The ``n`` users with the highest net purchase amount, ties to the smaller user_id."""
    per_user = (events.filter(_is("purchase") & F.col("amount").isNotNull() & F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.sum(F.col("amount").cast(MONEY)).alias("_net"), F.count(F.lit(1)).alias("n_purchases")))
    # orderBy + limit runs as a per-partition top-n followed by a merge of n rows per partition.
    top = per_user.orderBy(F.col("_net").desc(), F.col("user_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("_net").desc(), F.col("user_id").asc())))
    return ranked.select("rank", "user_id", F.col("_net").cast("double").alias("net_amount"), "n_purchases")


def top_sections(events: DataFrame) -> DataFrame:
    """Site sections by page views and visitors; the ranking runs over one row per section."""
    per_section = (events.filter(_is("page_view"))
                   .groupBy(N.section("path").alias("section"))
                   .agg(F.count(F.lit(1)).alias("n_views"), F.countDistinct("user_id").alias("n_users")))
    order = Window.orderBy(F.col("n_views").desc(), F.col("section").asc())
    return per_section.withColumn("rank", F.row_number().over(order))


def _device() -> Column:
    return F.coalesce(F.col("device"), F.lit("unknown"))


def error_rate_by_device(events: DataFrame) -> DataFrame:
    daily = (events.groupBy(utc_date("ts").alias("date"), _device().alias("device"))
             .agg(F.count(F.lit(1)).alias("n_events"), F.count(F.when(_is("error"), 1)).alias("n_errors")))
    return daily.withColumn("error_rate", F.col("n_errors") / F.col("n_events"))


def clock_skew_report(events: DataFrame) -> DataFrame:
    skewed = F.col("received_at") < F.col("ts")
    return (events.groupBy(_device().alias("device"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(skewed, 1)).alias("n_skewed"),
                 F.max(F.when(skewed, seconds_between("ts", "received_at"))).alias("max_skew_s")))


def late_activity_report(events: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    delay = seconds_between("received_at", "ts")
    daily = (events.groupBy(utc_date("ts").alias("date"))
             .agg(F.count(F.lit(1)).alias("n_events"),
                  F.count(F.when(delay > late_after, 1)).alias("n_late"),
                  F.max(delay).alias("max_delay_s")))
    return daily.withColumn("late_share", F.col("n_late") / F.col("n_events"))


def bot_suspects(events: DataFrame, threshold: int = BOT_EVENTS_PER_MINUTE) -> DataFrame:
    per_minute = (events.filter(F.col("user_id").isNotNull())
                  .groupBy("user_id", utc_truncate("ts", 60).alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_minute.filter(F.col("n") >= threshold)
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_busy_minutes"),
                 F.max("n").alias("max_per_minute"),
                 F.min("minute").alias("first_busy")))


def hot_users(events: DataFrame, min_share: float = HOT_USER_SHARE) -> DataFrame:
    """Users owning at least ``min_share`` of all events (anonymous ones count in the total)."""
    per_user = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_events"))
    total = per_user.agg(F.sum("n_events")).scalar()
    return (per_user.withColumn("share", F.col("n_events") / total)
            .filter(F.col("user_id").isNotNull() & (F.col("share") >= min_share)))


def daily_active_users(events: DataFrame) -> DataFrame:
    return (events.groupBy(utc_date("ts").alias("date"))
            .agg(F.countDistinct("user_id").alias("dau"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(F.col("user_id").isNull(), 1)).alias("n_anonymous")))


def device_mix(events: DataFrame) -> DataFrame:
    """Devices per user and the most used one (ties to the alphabetically first)."""
    per_device = (events.filter(F.col("user_id").isNotNull() & F.col("device").isNotNull())
                  .groupBy("user_id", "device").agg(F.count(F.lit(1)).alias("n")))
    per_user = per_device.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_devices"),
        F.array_sort(F.collect_list("device")).alias("devices"),
        F.min_by("device", F.struct(-F.col("n"), F.col("device"))).alias("primary_device"),
        F.max("n").alias("_top"), F.sum("n").alias("_all"))
    return per_user.select("user_id", "n_devices", "devices", "primary_device",
                           (F.col("_top") / F.col("_all")).alias("primary_share"))


USER_ACTIVITY_SUMMARY_SQL = f"""WITH {sql.CLEAN_ACTIVITY}
SELECT user_id, count(*) AS n_events, count(DISTINCT session_id) AS n_sessions,
       count(DISTINCT {sql.utc_date('ts')}) AS n_active_days, min(ts) AS first_seen, max(ts) AS last_seen,
       count(*) FILTER (WHERE kind = 'purchase') AS n_purchases,
       coalesce({sql.money_sum("CASE WHEN kind = 'purchase' THEN amount END")}, 0.0) AS purchase_amount,
       arg_max_null(device, (ts, activity_id)) AS last_device
FROM clean WHERE user_id IS NOT NULL GROUP BY user_id"""

DAILY_KIND_COUNTS_SQL = f"""WITH {sql.CLEAN_ACTIVITY}
SELECT {sql.utc_date('ts')} AS date, kind, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM clean GROUP BY ALL"""

PURCHASE_REVENUE_DAILY_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
d AS (SELECT {sql.utc_date('ts')} AS date,
        count(*) FILTER (WHERE amount > 0) AS n_purchases,
        count(*) FILTER (WHERE amount < 0) AS n_refunds,
        count(*) FILTER (WHERE amount IS NULL) AS n_missing,
        coalesce(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE amount > 0), 0) AS g,
        coalesce(sum(-CAST(amount AS DECIMAL(18,2))) FILTER (WHERE amount < 0), 0) AS r
      FROM clean WHERE kind = 'purchase' GROUP BY 1)
SELECT date, n_purchases, n_refunds, n_missing, CAST(g AS DOUBLE) AS gross, CAST(r AS DOUBLE) AS refunded,
       CAST(g - r AS DOUBLE) AS net FROM d"""

TOP_SPENDERS_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
u AS (SELECT user_id, sum(CAST(amount AS DECIMAL(18,2))) AS net, count(*) AS n_purchases FROM clean
      WHERE kind = 'purchase' AND amount IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY net DESC, user_id) AS INTEGER) AS rank, user_id,
                      CAST(net AS DOUBLE) AS net_amount, n_purchases FROM u) WHERE rank <= 100"""

TOP_SECTIONS_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
s AS (SELECT regexp_extract(path, '^/*([^/?]*)', 1) AS section, count(*) AS n_views,
             count(DISTINCT user_id) AS n_users FROM clean WHERE kind = 'page_view' GROUP BY 1)
SELECT section, n_views, n_users, CAST(row_number() OVER (ORDER BY n_views DESC, section) AS INTEGER) AS rank
FROM s"""

ERROR_RATE_BY_DEVICE_SQL = f"""WITH {sql.CLEAN_ACTIVITY}
SELECT {sql.utc_date('ts')} AS date, coalesce(device, 'unknown') AS device, count(*) AS n_events,
       count(*) FILTER (WHERE kind = 'error') AS n_errors,
       count(*) FILTER (WHERE kind = 'error') / count(*) AS error_rate
FROM clean GROUP BY 1, 2"""

CLOCK_SKEW_REPORT_SQL = f"""WITH {sql.CLEAN_ACTIVITY}
SELECT coalesce(device, 'unknown') AS device, count(*) AS n_events,
       count(*) FILTER (WHERE received_at < ts) AS n_skewed,
       max({sql.seconds('ts', 'received_at')}) FILTER (WHERE received_at < ts) AS max_skew_s
FROM clean GROUP BY 1"""

LATE_ACTIVITY_REPORT_SQL = f"""WITH {sql.CLEAN_ACTIVITY}
SELECT {sql.utc_date('ts')} AS date, count(*) AS n_events,
       count(*) FILTER (WHERE {sql.seconds('received_at', 'ts')} > 3600) AS n_late,
       max({sql.seconds('received_at', 'ts')}) AS max_delay_s,
       count(*) FILTER (WHERE {sql.seconds('received_at', 'ts')} > 3600) / count(*) AS late_share
FROM clean GROUP BY 1"""

BOT_SUSPECTS_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
m AS (SELECT user_id, date_trunc('minute', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute, count(*) AS n
      FROM clean WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, count(*) AS n_busy_minutes, max(n) AS max_per_minute, min(minute) AS first_busy
FROM m WHERE n >= 60 GROUP BY user_id"""

HOT_USERS_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
u AS (SELECT user_id, count(*) AS n_events FROM clean GROUP BY user_id)
SELECT user_id, n_events, n_events / (SELECT count(*) FROM clean) AS share FROM u
WHERE user_id IS NOT NULL AND n_events / (SELECT count(*) FROM clean) >= 0.01"""

DAILY_ACTIVE_USERS_SQL = f"""WITH {sql.CLEAN_ACTIVITY}
SELECT {sql.utc_date('ts')} AS date, count(DISTINCT user_id) AS dau, count(*) AS n_events,
       count(*) FILTER (WHERE user_id IS NULL) AS n_anonymous
FROM clean GROUP BY 1"""

DEVICE_MIX_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
d AS (SELECT user_id, device, count(*) AS n FROM clean
      WHERE user_id IS NOT NULL AND device IS NOT NULL GROUP BY 1, 2)
SELECT user_id, count(*) AS n_devices, list_sort(list(device)) AS devices,
       arg_min(device, (-n, device)) AS primary_device, max(n) / sum(n) AS primary_share
FROM d GROUP BY user_id"""
