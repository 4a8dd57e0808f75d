"""What was known of every account at each month's end.

A record counts for a snapshot only if it happened and arrived before it, so a
late arrival never alters an earlier snapshot.  Each feed is read once: a record is
added up for every snapshot that it counts for, before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlens.functions import normalize as N
from userlens.functions.time import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_instant
from userlens.plans import sql
from userlens.plans.activity import money_sum

MONTHS = ("2025-02-01", "2025-03-01", "2025-04-01", "2025-05-01", "2025-06-01", "2025-07-01")
RECENT_DAYS = 30


def _counts_for(instants: Sequence[str], *times: str) -> Column:
    """One row per instant that lies after all of these times."""
    known = F.greatest(*times) if len(times) > 1 else F.col(times[0])
    return F.explode(F.filter(F.array(*map(utc_instant, instants)), lambda instant: known < instant)).alias("snapshot_at")


def monthly_user_snapshots(accounts: DataFrame, accepted: DataFrame, events: DataFrame, instants: Sequence[str] = MONTHS) -> DataFrame:
    """One row per instant and account created before it, with its profile's state and its activity as known then.

    ``accepted`` may hold redelivered copies; ``events`` must have one row per activity_id.
    """
    key = ["snapshot_at", "user_id"]
    changes = accepted.select("user_id", "change_id", "changed_at", "op", "country", _counts_for(instants, "changed_at", "received_at"))
    profiles = (changes.groupBy(*key).agg(F.max_by(F.struct("op", "country"), F.struct("changed_at", "change_id")).alias("latest"))
                .filter(F.col("latest.op") == "upsert").select(*key, F.lit(True).alias("has_profile"), N.country("latest.country").alias("country")))

    age = F.unix_micros("snapshot_at") - F.unix_micros("ts")
    counted = events.filter(F.col("user_id").isNotNull()).select("user_id", "ts", "kind", "amount", _counts_for(instants, "ts", "received_at"))
    activity = counted.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(age <= RECENT_DAYS * SECONDS_PER_DAY * MICROS_PER_SECOND, 1)).alias("n_events_30d"),
        F.max("ts").alias("last_seen"),
        money_sum(F.when(F.col("kind") == "purchase", F.col("amount"))).alias("purchase_amount"))

    return (accounts.select("user_id", _counts_for(instants, "created_at"))
            .join(profiles, key, "left").join(activity, key, "left")
            .select(*key, F.coalesce("has_profile", F.lit(False)).alias("has_profile"), "country",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_events", "n_events_30d")],
                    "last_seen", F.coalesce("purchase_amount", F.lit(0.0)).alias("purchase_amount")))


MONTHLY_USER_SNAPSHOTS_SQL = f"""WITH {sql.CLEAN_ACTIVITY}, {sql.ACCEPTED_CHANGES},
instants AS (SELECT unnest([{', '.join(f"TIMESTAMPTZ '{m} 00:00:00+00'" for m in MONTHS)}]) AS snapshot_at),
latest AS (SELECT snapshot_at, user_id, arg_max(op, (changed_at, change_id)) AS op, max((changed_at, change_id)) AS last
           FROM accepted JOIN instants ON changed_at < snapshot_at AND received_at < snapshot_at GROUP BY ALL),
p AS (SELECT l.snapshot_at, l.user_id, {sql.NORM_COUNTRY} AS country FROM latest l JOIN accepted a
      ON a.user_id = l.user_id AND (a.changed_at, a.change_id) = l.last WHERE l.op = 'upsert'),
e AS (SELECT snapshot_at, user_id, count(*) AS n_events,
             count(*) FILTER (WHERE ts >= snapshot_at - INTERVAL 720 HOUR) AS n_events_30d, max(ts) AS last_seen,
             {sql.money_sum("CASE WHEN kind = 'purchase' THEN amount END")} AS purchase_amount
      FROM clean JOIN instants ON ts < snapshot_at AND received_at < snapshot_at GROUP BY ALL)
SELECT i.snapshot_at, c.user_id, p.user_id IS NOT NULL AS has_profile, p.country, coalesce(n_events, 0) AS n_events,
       coalesce(n_events_30d, 0) AS n_events_30d, last_seen, coalesce(purchase_amount, 0.0) AS purchase_amount
FROM accounts c JOIN instants i ON c.created_at < i.snapshot_at
LEFT JOIN p ON p.user_id = c.user_id AND p.snapshot_at = i.snapshot_at
LEFT JOIN e ON e.user_id = c.user_id AND e.snapshot_at = i.snapshot_at"""
