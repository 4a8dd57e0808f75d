"""E-mail changes soon followed by purchases on a new device, a sign of a stolen account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlens.functions.time import MICROS_PER_SECOND, SECONDS_PER_DAY, period_index, utc_date
from userlens.operators.asof import asof_join
from userlens.plans import profile_reports, sql
from userlens.plans.refunds import AMOUNT

# Purchases count up to so many hours after the change, and a device is new if unused for so many days before it.
PURCHASE_HOURS = 24
NEW_DEVICE_DAYS = 90


def account_takeover_suspects(email_changes: DataFrame, events: DataFrame, hours: int = PURCHASE_HOURS,
                              new_days: int = NEW_DEVICE_DAYS) -> DataFrame:
    """One row per e-mail change with a purchase soon after it on a device that the user had not used of late.

    ``email_changes`` is the log of e-mail changes and ``events`` holds one row per activity_id.  First come the devices
    that a user bought with around a change, then the last use of each before it; only
    changes with a new device are matched with single purchases.
    """
    span = hours * 3600
    changes = (email_changes.filter(F.col("old_email").isNotNull() & F.col("new_email").isNotNull())
               .select("user_id", "change_id", "changed_at"))
    used = events.filter(F.col("user_id").isNotNull() & F.col("device").isNotNull())
    purchases = (used.filter((F.col("kind") == "purchase") & (F.col("amount") > 0))
                 .select("user_id", "device", "ts", "activity_id", F.col("amount").cast(AMOUNT).alias("amount"),
                         period_index("ts", span).alias("period")))

    # The time after a change touches two periods of its length.
    first = period_index("changed_at", span)
    near = changes.withColumn("period", F.explode(F.array(first, first + 1)))
    bought = near.join(purchases.select("user_id", "device", "period").distinct(), ["user_id", "period"])
    before = F.timestamp_micros(F.unix_micros("changed_at") - 1)
    asked = bought.select(F.struct("user_id", "device").alias("owner"), "change_id", "changed_at", before.alias("before")).distinct()
    uses = used.select(F.struct("user_id", "device").alias("owner"), "ts", "activity_id")
    last_use = F.unix_micros(F.col("last.ts"))
    unused_since = F.unix_micros("changed_at") - new_days * SECONDS_PER_DAY * MICROS_PER_SECOND
    new = (asof_join(asked, uses, "owner", "before", "ts", "activity_id", ["ts"], utc_date, out="last")
           .filter(last_use.isNull() | (last_use < unused_since))
           .select("owner.user_id", "owner.device", "change_id", "changed_at", F.explode(F.array(first, first + 1)).alias("period")))

    after = F.unix_micros("ts") - F.unix_micros("changed_at")
    suspect = new.join(purchases, ["user_id", "device", "period"]).filter(after.between(0, span * MICROS_PER_SECOND))
    return suspect.groupBy("change_id", "user_id", "changed_at").agg(
        F.min("ts").alias("first_purchase_at"), F.min_by("device", F.struct("ts", "activity_id")).alias("device"),
        F.count(F.lit(1)).alias("n_purchases"), F.sum("amount").cast("double").alias("amount"))


ACCOUNT_TAKEOVER_SUSPECTS_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
log AS ({profile_reports.EMAIL_CHANGE_LOG_SQL}),
s AS (SELECT l.change_id, l.user_id, l.changed_at, p.ts, p.device, p.activity_id, p.amount
      FROM log l JOIN clean p ON p.user_id = l.user_id AND p.ts BETWEEN l.changed_at AND l.changed_at + INTERVAL 24 HOUR
      WHERE l.old_email IS NOT NULL AND l.new_email IS NOT NULL AND p.kind = 'purchase' AND p.amount > 0 AND p.device IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM clean e WHERE e.user_id = l.user_id AND e.device = p.device
                        AND e.ts >= l.changed_at - INTERVAL 2160 HOUR AND e.ts < l.changed_at))
SELECT change_id, user_id, changed_at, min(ts) AS first_purchase_at, first(device ORDER BY ts, activity_id) AS device,
       count(*) AS n_purchases, sum(amount) AS amount
FROM s GROUP BY change_id, user_id, changed_at"""
