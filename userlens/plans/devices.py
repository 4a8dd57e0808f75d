"""Users active on two devices at the same time, a sign of shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlens.functions.time import period_index, seconds_between
from userlens.plans import sql

# Visits meet in periods of this length: most touch one or two of them.
PERIOD_SECONDS = 3600


def simultaneous_device_use(events: DataFrame) -> DataFrame:
    """Pairs of visits of one user on different devices that have an instant in common.

    A visit is one session on one device, from its first to its last event.
    Overlapping visits share the period in which the later one starts, and
    are matched there alone: the earlier visit is sent to every
    period that it touches, the later one to its first.  No pair is found twice, and a
    busy user's visits spread over the periods.  ``events`` may hold redelivered copies.
    """
    visit = ["user_id", "session_id", "device"]
    known = F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("device").isNotNull()
    visits = events.filter(known).groupBy(*visit).agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    first, last = (period_index(c, PERIOD_SECONDS) for c in ("start", "end"))
    running = visits.withColumn("period", F.explode(F.sequence(first, last)))
    starting = visits.withColumn("period", first)

    a, b = running.alias("a"), starting.alias("b")
    # Of two visits, the one that starts later is matched with the other; at the same start, the greater device.
    starts_later = (F.col("b.start") > F.col("a.start")) | ((F.col("b.start") == F.col("a.start")) & (F.col("b.device") > F.col("a.device")))
    pairs = a.join(b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.period") == F.col("b.period"))
                   & (F.col("a.device") != F.col("b.device")) & (F.col("b.start") <= F.col("a.end")) & starts_later)
    in_order = F.col("a.device") < F.col("b.device")
    side = lambda column, one, other: F.when(in_order, F.col(f"{one}.{column}")).otherwise(F.col(f"{other}.{column}"))
    found = pairs.select(
        F.col("a.user_id").alias("user_id"), side("device", "a", "b").alias("device_a"), side("session_id", "a", "b").alias("session_a"),
        side("device", "b", "a").alias("device_b"), side("session_id", "b", "a").alias("session_b"),
        F.col("b.start").alias("overlap_start"), F.least("a.end", "b.end").alias("overlap_end"))
    return found.withColumn("overlap_s", seconds_between("overlap_end", "overlap_start"))


SIMULTANEOUS_DEVICE_USE_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
v AS (SELECT user_id, session_id, device, min(ts) AS s, max(ts) AS e FROM clean
      WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND device IS NOT NULL GROUP BY ALL)
SELECT a.user_id, a.device AS device_a, a.session_id AS session_a, b.device AS device_b, b.session_id AS session_b,
       greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end,
       {sql.seconds('least(a.e, b.e)', 'greatest(a.s, b.s)')} AS overlap_s
FROM v a JOIN v b ON a.user_id = b.user_id AND a.device < b.device AND a.s <= b.e AND b.s <= a.e"""
