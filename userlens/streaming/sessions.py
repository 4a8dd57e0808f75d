"""Inactivity sessions maintained from the event stream.

The stored session table is the state: per user, its sessions with
start, end and event count; the last one is still open.  A micro-batch
turns its events into intervals, mixes them with the stored sessions of
the users it touches and re-merges them, so a late event extends, joins
or adds sessions wherever it falls, and session numbers are renewed for
those users only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.operators.intervals import events_to_intervals, merge_intervals
from userlens.operators.store import VersionedTable
from userlens.plans.sessions import SESSION_GAP_SECONDS
from userlens.streaming.batches import batch_merger, run_until_caught_up
from userlens.streaming.ingest import clean_event_stream

SESSION_COLUMNS = ["user_id", "session_index", "start_ts", "end_ts", "n_events"]


def merge_session_batch(stored: DataFrame | None, events: DataFrame,
                        gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    known = events.filter(F.col("user_id").isNotNull())
    fresh = events_to_intervals(known, "user_id", "ts", gap_seconds)
    if stored is None:
        return merge_intervals(fresh, "user_id", gap_seconds).select(*SESSION_COLUMNS)
    touched = fresh.select("user_id").distinct()
    reopened = stored.join(touched, "user_id", "left_semi").select("user_id", "start_ts", "end_ts", "n_events")
    renewed = merge_intervals(reopened.unionByName(fresh), "user_id", gap_seconds).select(*SESSION_COLUMNS)
    return stored.join(touched, "user_id", "left_anti").select(*SESSION_COLUMNS).unionByName(renewed)


def stream_gap_sessions(spark: SparkSession, ingest_dir: str, store_dir: str, checkpoint_dir: str,
                        max_files: int | None = None) -> DataFrame:
    """Keep the stored session table current; return it."""
    stores = {"sessions": VersionedTable(spark, f"{store_dir}/sessions")}

    def merge(batch, previous):
        return {"sessions": merge_session_batch(previous["sessions"], batch)}

    query = (clean_event_stream(spark, ingest_dir, max_files).writeStream
             .foreachBatch(batch_merger(stores, merge))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_caught_up(query)
    stored = stores["sessions"].read()
    if stored is None:
        return spark.createDataFrame([], "user_id bigint, session_index int, start_ts timestamp, end_ts timestamp, "
                                         "n_events bigint")
    return stored.select(*SESSION_COLUMNS)
