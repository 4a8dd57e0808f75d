"""Gap-based sessionization over time intervals.

Events of one key that are at most ``gap`` apart belong to one session.
Raw events are first collapsed into one interval per key and time slot of
``gap`` length: two events in the same slot are less than ``gap`` apart,
so they always share a session.  The per-key window then runs over at
most (covered time / gap) slots, however many events a key has, which
keeps a hot key from overwhelming one task.  The same merge works on
previously computed sessions mixed with new events, which is how stored
sessions are revised when late events arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlens.functions.time import MICROS_PER_SECOND, period_index


def events_to_intervals(events: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Collapse events into (key, start_ts, end_ts, n_events) per gap-long UTC slot."""
    return (events.groupBy(key, period_index(ts, gap_seconds).alias("_iv_slot"))
            .agg(F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"),
                 F.count(F.lit(1)).alias("n_events"))
            .drop("_iv_slot"))


def merge_intervals(intervals: DataFrame, key: str, gap_seconds: int,
                    index: str = "session_index") -> DataFrame:
    """Merge (key, start_ts, end_ts, n_events) intervals closer than ``gap`` into sessions.

    A new session starts at an interval whose start is more than ``gap``
    after the latest end seen so far for the key; exactly ``gap`` stays in
    the session.  Returns (key, index, start_ts, end_ts, n_events) with a
    1-based index in time order.
    """
    order = Window.partitionBy(key).orderBy("start_ts", "end_ts")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    gap_micros = gap_seconds * MICROS_PER_SECOND
    latest_end = F.max(F.unix_micros("end_ts")).over(before)
    starts = F.when(latest_end.isNull() | (F.unix_micros("start_ts") - latest_end > F.lit(gap_micros)), 1).otherwise(0)
    flagged = intervals.withColumn("_iv_new", starts)
    numbered = flagged.withColumn(
        index, F.sum("_iv_new").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return (numbered.groupBy(key, index)
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("n_events").cast("long").alias("n_events")))
