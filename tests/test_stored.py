"""Stored-table jobs: written tables equal their recomputed counterparts; reruns are safe."""

from __future__ import annotations

import os
import tempfile

from tests.compare import assert_matches_sql
from userlens import jobs
from userlens.operators.store import VersionedTable
from userlens.plans import ingest, profiles, stored
from userlens.sources import read_profile_changes


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_ingest_jobs_write_clean_tables(spark, odd):
    assert_matches_sql(jobs.ingest_activity(spark, odd), ingest.INGEST_ACTIVITY_SQL, odd)
    assert_matches_sql(jobs.ingest_profile_changes(spark, odd), ingest.INGEST_PROFILE_CHANGES_SQL, odd)


def test_quarantine_and_clean_cover_every_change_once(spark, odd):
    clean, rejected = stored.write_clean_changes(read_profile_changes(spark, odd), _scratch())
    ids_clean = {r.change_id for r in clean.select("change_id").collect()}
    ids_rejected = [r.change_id for r in rejected.select("change_id").collect()]
    assert len(ids_rejected) == len(set(ids_rejected))
    assert not ids_clean & set(ids_rejected)
    raw_ids = {r.change_id for r in read_profile_changes(spark, odd).select("change_id").collect()}
    assert ids_clean | set(ids_rejected) == raw_ids


def test_batch_merge_equals_current_profiles(spark, odd):
    assert_matches_sql(jobs.merge_profile_batches(spark, odd), profiles.CURRENT_PROFILES_SQL, odd)


def test_scd2_merge_equals_history(spark, odd):
    assert_matches_sql(jobs.scd2_profile_merge(spark, odd), profiles.PROFILE_HISTORY_SQL, odd)


def test_reapplying_a_batch_changes_nothing(spark, odd):
    raw = read_profile_changes(spark, odd)
    folder = os.path.join(_scratch(), "arrivals")
    days = stored.stage_arrival_batches(raw, folder)
    state = None
    history = None
    for day in days[:5]:
        batch = stored.read_arrival_batch(spark, folder, day)
        state = stored.merge_profile_batch(state, batch).checkpoint()
        history = stored.merge_history_batch(history, batch).checkpoint()
    again = stored.merge_profile_batch(state, batch)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, state.collect()))
    again_h = stored.merge_history_batch(history, batch)
    assert sorted(map(repr, again_h.collect())) == sorted(map(repr, history.collect()))


def test_export_rerun_replaces_previous(spark, odd):
    root = os.path.join(_scratch(), "export")
    normalized = jobs.normalize_profiles(spark, odd)
    first = stored.publish_profiles(normalized.limit(10), root)
    assert first.count() == 10
    second = stored.publish_profiles(normalized, root)
    rows = second.collect()
    assert len(rows) == normalized.count()
    assert all(r.partition == (r.country or "unknown") for r in rows)
    parts = {name for name in os.listdir(os.path.join(root, "v=00000002")) if name.startswith("partition=")}
    assert parts == {f"partition={r.partition}" for r in rows}
    latest = stored.read_export(spark, root, second.schema)
    assert latest.count() == normalized.count()


def test_versioned_table_commit_is_idempotent(spark):
    table = VersionedTable(spark, os.path.join(_scratch(), "t"))
    assert table.latest() is None
    table.commit(spark.range(3), 1)
    table.commit(spark.range(5), 1)
    assert table.read().count() == 3


def test_erase_deleted_users(spark, odd):
    remaining = jobs.erase_deleted_users(spark, odd)
    deleted = {r.user_id for r in jobs.deleted_profiles(spark, odd).collect()}
    kept_users = {r.user_id for r in remaining.select("user_id").distinct().collect()}
    assert not deleted & kept_users
    assert_matches_sql(remaining, stored.ERASE_DELETED_USERS_SQL, odd)


def test_append_log_and_batch_replay_are_idempotent(spark):
    from pyspark.sql import functions as F

    from userlens.operators.store import AppendLog
    from userlens.streaming.batches import batch_merger

    root = _scratch()
    stores = {"total": VersionedTable(spark, os.path.join(root, "total"))}
    logs = {"seen": AppendLog(spark, os.path.join(root, "seen"), "k long")}

    def merge(batch, previous):
        seen = previous["seen"]
        new = batch.select("k").distinct()
        if seen is not None:
            new = new.join(seen, "k", "left_anti")
        count = new.agg(F.count(F.lit(1)).alias("n"))
        if previous["total"] is not None:
            count = count.select((F.col("n") + F.lit(previous["total"].first()["n"])).alias("n"))
        return {"seen": new, "total": count}

    apply = batch_merger(stores, merge, logs)
    apply(spark.createDataFrame([(1,), (2,), (2,)], "k long"), 0)
    apply(spark.createDataFrame([(2,), (3,)], "k long"), 1)
    apply(spark.createDataFrame([(2,), (3,)], "k long"), 1)      # a replayed micro-batch
    assert stores["total"].read().first()["n"] == 3
    assert sorted(r.k for r in logs["seen"].read().collect()) == [1, 2, 3]
    # A batch whose log was appended but whose store was not committed is completed on replay.
    logs["seen"].append(spark.createDataFrame([(4,)], "k long"), 3)
    apply(spark.createDataFrame([(4,), (1,)], "k long"), 2)
    assert stores["total"].read().first()["n"] == 4
