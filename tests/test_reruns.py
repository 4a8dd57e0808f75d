"""Jobs that keep stored state, run again: tables as folders of part files, new files only, one current result."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from userlens import jobs
from userlens.functions.time import utc_date
from userlens.plans import ingest, profiles, stored
from userlens.session import job_dir


@pytest.fixture(scope="module")
def feed(spark, sf001):
    """The small tables, with both feeds as folders of three part files."""
    folder = tempfile.mkdtemp(prefix="run-")
    shutil.copy(f"{sf001}/accounts.parquet", folder)
    for table in ("activity", "profile_changes"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


def _rows(df) -> list:
    return sorted(map(str, df.collect()))


def test_streams_read_folders_and_resume(spark, feed):
    want = _rows(jobs.ingest_activity(spark, feed))
    assert want and _rows(jobs.stream_activity_ingest(spark, feed)) == want
    out = f"{job_dir(spark, 'stream_activity_ingest', feed)}/out/clean"
    files = lambda: {f for f in os.listdir(out) if f.endswith(".parquet")}
    before = files()
    assert _rows(jobs.stream_activity_ingest(spark, feed)) == want and files() == before
    profiles = _rows(jobs.current_profiles(spark, feed))
    assert _rows(jobs.stream_profile_changes(spark, feed)) == profiles == _rows(jobs.stream_profile_changes(spark, feed))


def test_export_has_one_current_version(spark, feed):
    first = jobs.export_profiles(spark, feed)
    again = jobs.export_profiles(spark, feed)
    current = stored.read_export(spark, job_dir(spark, "export_profiles", feed), first.schema)
    assert current.count() == again.count() == jobs.normalize_profiles(spark, feed).count()


def test_erased_users_are_gone_from_the_ingested_table(spark, feed):
    before = jobs.ingest_activity(spark, feed).count()
    remaining = jobs.erase_deleted_users(spark, feed).count()
    folder = job_dir(spark, "ingest_activity", feed)
    current = stored.released_activity(spark, folder)
    log = stored.VersionedTable(spark, f"{folder}/erasure_log").read()
    assert current.count() == remaining < before
    assert log.groupBy().sum("n_events_removed").first()[0] == before - remaining
    assert current.join(log, "user_id").count() == 0
    jobs.ingest_activity(spark, feed)
    renewed = stored.released_activity(spark, folder)
    assert renewed.count() == remaining and renewed.join(log, "user_id").count() == 0


def test_merges_find_rows_that_arrive_after_their_day_was_merged(spark, odd):
    """The first run gets a part of three days; then a merged day gets more rows, and an earlier and a later day appear."""
    raw = spark.read.parquet(f"{odd}/profile_changes.parquet").withColumn("day", utc_date("received_at"))
    days = [r.day for r in raw.groupBy("day").count().orderBy("count").collect()[-5:]]
    whole = raw.filter(F.col("day").isin(days))
    first = whole.filter((F.col("day") > min(days)) & (F.col("day") < max(days)) & (F.col("change_id") % 2 == 0))
    work = tempfile.mkdtemp(prefix="run-")
    for replay, recomputed in [(stored.replay_profile_batches, profiles.current_profiles), (stored.replay_history_batches, profiles.profile_history)]:
        for feed in (first, whole, whole):
            feed = feed.drop("day")
            assert _rows(replay(feed, work)) == _rows(recomputed(ingest.accepted_changes(feed)))
    assert len(stored.VersionedTable(spark, f"{work}/profile_state").versions()) == 3 + 5
