"""Continuously maintained activity aggregates.

Both jobs read the clean event stream, where every event appears once,
and fold each micro-batch into stored tables.  Distinct counts are kept
exact by storing the distinct (group, member) pairs seen so far and
counting only pairs that are new to a batch; no watermark is used, so an
event updates its group however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userlens.functions.time import utc_date, utc_truncate
from userlens.operators.store import AppendLog, VersionedTable
from userlens.plans import sql
from userlens.plans.activity import MONEY
from userlens.streaming.batches import batch_merger, run_until_caught_up
from userlens.streaming.ingest import clean_event_stream

HOUR = 3600

# Distinct pairs kept as append-only logs: each micro-batch appends only the pairs it is first to see.
HOURLY_PAIRS = T.StructType([T.StructField("window_start", T.TimestampType()),
                             T.StructField("kind", T.StringType()), T.StructField("user_id", T.LongType())])
USER_SESSIONS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("session_id", T.StringType())])
USER_DAYS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("date", T.DateType())])

HOURLY_COUNTS = "window_start timestamp, kind string, n_events bigint, n_users bigint"
USER_SUMMARY = ("user_id bigint, n_events bigint, n_sessions bigint, n_active_days bigint, first_seen timestamp, "
                "last_seen timestamp, n_purchases bigint, purchase_amount double, last_device string")


def _new_pairs(batch_pairs: DataFrame, stored: DataFrame | None, keys: list[str]) -> DataFrame:
    fresh = batch_pairs.distinct()
    return fresh if stored is None else fresh.join(stored, keys, "left_anti")


def _add_counts(stored: DataFrame | None, delta: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Add ``delta``'s count columns to ``stored`` by key (either side may lack a key)."""
    if stored is None:
        return delta
    merged = stored.alias("s").join(delta.alias("d"), keys, "full_outer")
    return merged.select(*keys, *[
        (F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).alias(c) for c in sums])


def _hourly_merge(batch: DataFrame, previous) -> dict[str, DataFrame]:
    keyed = batch.select(utc_truncate("ts", HOUR).alias("window_start"), "kind", "user_id")
    keys = ["window_start", "kind"]
    events = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_events"))
    pairs = _new_pairs(keyed.filter(F.col("user_id").isNotNull()), previous["users"], [*keys, "user_id"])
    users = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_users"))
    delta = events.join(users, keys, "full_outer").fillna(0, ["n_events", "n_users"])
    return {"counts": _add_counts(previous["counts"], delta, keys, ["n_events", "n_users"]),
            "users": pairs}


def stream_hourly_activity(spark: SparkSession, ingest_dir: str, store_dir: str, checkpoint_dir: str,
                           max_files: int | None = None) -> DataFrame:
    """Keep hourly event counts and distinct users per kind; return the stored counts."""
    stores = {"counts": VersionedTable(spark, f"{store_dir}/counts")}
    logs = {"users": AppendLog(spark, f"{store_dir}/users", HOURLY_PAIRS)}
    query = (clean_event_stream(spark, ingest_dir, max_files).writeStream
             .foreachBatch(batch_merger(stores, _hourly_merge, logs))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_caught_up(query)
    counts = stores["counts"].read()
    if counts is None:
        return spark.createDataFrame([], HOURLY_COUNTS)
    return counts.select("window_start", "kind", F.col("n_events").cast("long"), F.col("n_users").cast("long"))


def _summary_merge(batch: DataFrame, previous) -> dict[str, DataFrame]:
    known = batch.filter(F.col("user_id").isNotNull())
    purchase = F.col("kind") == "purchase"
    delta = known.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count(F.when(purchase, 1)).alias("n_purchases"),
        F.sum(F.when(purchase, F.col("amount").cast(MONEY))).alias("amount"),
        F.max(F.struct("ts", "activity_id", "device")).alias("last_event"))
    sessions = _new_pairs(known.filter(F.col("session_id").isNotNull()).select("user_id", "session_id"),
                          previous["sessions"], ["user_id", "session_id"])
    days = _new_pairs(known.select("user_id", utc_date("ts").alias("date")), previous["days"], ["user_id", "date"])
    delta = (delta.join(sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_sessions")), "user_id", "left")
             .join(days.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_active_days")), "user_id", "left")
             .fillna(0, ["n_sessions", "n_active_days"]))
    stored = previous["summary"]
    if stored is None:
        summary = delta
    else:
        s, d = stored.alias("s"), delta.alias("d")

        def plus(c):
            return (F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).alias(c)

        summary = s.join(d, "user_id", "full_outer").select(
            "user_id", plus("n_events"), plus("n_sessions"), plus("n_active_days"),
            F.least("s.first_seen", "d.first_seen").alias("first_seen"),
            F.greatest("s.last_seen", "d.last_seen").alias("last_seen"),
            plus("n_purchases"),
            (F.when(F.col("s.amount").isNull(), F.col("d.amount"))
             .when(F.col("d.amount").isNull(), F.col("s.amount"))
             .otherwise(F.col("s.amount") + F.col("d.amount"))).cast(MONEY).alias("amount"),
            F.greatest("s.last_event", "d.last_event").alias("last_event"))
    summary = summary.select("user_id", "n_events", "n_sessions", "n_active_days", "first_seen", "last_seen",
                             "n_purchases", "amount", "last_event")
    return {"summary": summary, "sessions": sessions, "days": days}


def stream_user_activity_summary(spark: SparkSession, ingest_dir: str, store_dir: str, checkpoint_dir: str,
                                 max_files: int | None = None) -> DataFrame:
    """Keep per-user activity totals; return them with the columns of the batch summary."""
    stores = {"summary": VersionedTable(spark, f"{store_dir}/summary")}
    logs = {"sessions": AppendLog(spark, f"{store_dir}/sessions", USER_SESSIONS),
            "days": AppendLog(spark, f"{store_dir}/days", USER_DAYS)}
    query = (clean_event_stream(spark, ingest_dir, max_files).writeStream
             .foreachBatch(batch_merger(stores, _summary_merge, logs))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_caught_up(query)
    summary = stores["summary"].read()
    if summary is None:
        return spark.createDataFrame([], USER_SUMMARY)
    return summary.select(
        "user_id", F.col("n_events").cast("long"), F.col("n_sessions").cast("long"),
        F.col("n_active_days").cast("long"), "first_seen", "last_seen", F.col("n_purchases").cast("long"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("purchase_amount"),
        F.col("last_event.device").alias("last_device"))


HOURLY_ACTIVITY_SQL = f"""WITH {sql.CLEAN_ACTIVITY}
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, kind,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM clean GROUP BY 1, 2"""
