"""Streaming jobs: many micro-batches, a restart in the middle, redeliveries across files.

The feed is the odd activity / change table split into files in arrival
order; the last file also repeats rows of the first one (a made-up
redelivery).  Each job runs twice on the same checkpoint folder, first on
part of the feed and then after the rest has arrived; the final stored
result must equal the batch result over the whole table.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from userlens.operators.store import VersionedTable
from userlens.plans import activity, ingest, profiles, sessions
from userlens.plans.sql import CLEAN_ACTIVITY
from userlens.streaming import aggregates, ingest as stream_ingest
from userlens.streaming import profiles as stream_profiles
from userlens.streaming import sessions as stream_sessions

N_FILES = 6


def _split_feed(source: str, folder: str, name: str) -> list[str]:
    table = pq.read_table(source).sort_by("received_at")
    step = -(-table.num_rows // N_FILES)
    paths = []
    for i in range(N_FILES):
        part = table.slice(i * step, step)
        if i == N_FILES - 1:
            part = part.__class__.from_batches(part.to_batches() + table.slice(0, 25).to_batches())
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(part, path)
    return paths


def _staged(paths: list[str], folder: str, upto: int) -> None:
    for path in paths[:upto]:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


@pytest.fixture(scope="module")
def activity_feed(odd):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(os.path.join(root, "all"))
    return root, _split_feed(f"{odd}/activity.parquet", os.path.join(root, "all"), "activity")


def test_activity_stream_with_restart(spark, odd, activity_feed):
    root, paths = activity_feed
    feed = os.path.join(root, "feed")
    os.makedirs(feed)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    _staged(paths, feed, 3)
    stream_ingest.stream_activity_ingest(spark, feed, "activity-*.parquet", out, f"{ck}/ingest", max_files=1)
    first = {name: fn(spark, out, os.path.join(root, name), f"{ck}/{name}", max_files=1)
             for name, fn in [("hourly", aggregates.stream_hourly_activity),
                              ("summary", aggregates.stream_user_activity_summary),
                              ("sessions", stream_sessions.stream_gap_sessions)]}
    assert all(df.count() > 0 for df in first.values())
    _staged(paths, feed, N_FILES)
    clean = stream_ingest.stream_activity_ingest(spark, feed, "activity-*.parquet", out, f"{ck}/ingest",
                                                 max_files=1)
    assert_matches_sql(clean, ingest.INGEST_ACTIVITY_SQL, odd)

    hourly = aggregates.stream_hourly_activity(spark, out, os.path.join(root, "hourly"), f"{ck}/hourly", max_files=1)
    hourly_sql = f"""WITH {CLEAN_ACTIVITY}
    SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, kind,
           count(*) AS n_events, count(DISTINCT user_id) AS n_users FROM clean GROUP BY 1, 2"""
    assert_matches_sql(hourly, hourly_sql, odd)

    summary = aggregates.stream_user_activity_summary(spark, out, os.path.join(root, "summary"),
                                                      f"{ck}/summary", max_files=1)
    assert_matches_sql(summary, activity.USER_ACTIVITY_SUMMARY_SQL, odd)

    gap = stream_sessions.stream_gap_sessions(spark, out, os.path.join(root, "sessions"), f"{ck}/sessions",
                                              max_files=1)
    assert_matches_sql(gap, sessions.SESSIONIZE_BY_GAP_SQL, odd)


def test_profile_stream_with_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(os.path.join(root, "all"))
    paths = _split_feed(f"{odd}/profile_changes.parquet", os.path.join(root, "all"), "changes")
    feed = os.path.join(root, "feed")
    os.makedirs(feed)
    store, ck = os.path.join(root, "store"), os.path.join(root, "ck")
    _staged(paths, feed, 2)
    stream_profiles.stream_profile_changes(spark, feed, "changes-*.parquet", store, ck, max_files=1)
    _staged(paths, feed, N_FILES)
    final = stream_profiles.stream_profile_changes(spark, feed, "changes-*.parquet", store, ck, max_files=1)
    assert_matches_sql(final, profiles.CURRENT_PROFILES_SQL, odd)
    quarantine = VersionedTable(spark, f"{store}/quarantine").read()
    assert_matches_sql(quarantine, ingest.QUARANTINE_PROFILE_CHANGES_SQL, odd)
