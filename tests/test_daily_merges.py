"""Daily merges of the change feed: the stored tables are right after every single day, and grow with the changes alone."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from userlens.functions.time import utc_date
from userlens.operators.store import VersionedTable
from userlens.plans import ingest, profiles, stored
from userlens.sources import schemas

DAYS = 30


@pytest.fixture(scope="module")
def feed(spark):
    # Made-up changes: every third one arrives up to 20 days late, some at one instant, and some twice.
    draw = random.Random(5)
    rows = []
    for change in range(400):
        received = dt.datetime(2025, 3, 1, 12) + dt.timedelta(days=change % DAYS)
        changed = received - dt.timedelta(days=draw.choice([0, 0, draw.randrange(20)]), hours=draw.randrange(2) * 5)
        rows += [(change * 7 % 401, draw.choice([1, 1, 2, 3, 4, 5]), draw.choice(["upsert", "upsert", " Delete"]), changed, received, "app",
                  f"user{change}@mail.test", None, None, None, ["a"], None)] * draw.choice([1, 1, 2])
    return spark.createDataFrame(rows, schemas.PROFILE_CHANGES)


def _rows(df) -> list:
    return sorted(map(str, df.collect()))


def _versions_and_last_days(store: VersionedTable) -> list:
    return [(v, dt.date.fromisoformat(note.split(" ")[0])) for v, note in zip(store.versions(), store.notes())]


@pytest.mark.parametrize("replay, name, table, recomputed", [
    (stored.replay_profile_batches, "profile_state", lambda rows: profiles.profiles_from_latest(profiles.latest_changes(rows)), profiles.current_profiles),
    (stored.replay_history_batches, "profile_history", stored.history_table, profiles.profile_history)])
def test_every_day_leaves_the_table_of_that_day(spark, feed, replay, name, table, recomputed):
    work = tempfile.mkdtemp(prefix="run-")
    received = utc_date("received_at")
    replay(feed.filter(received < "2025-03-11"), work)
    assert _rows(replay(feed, work)) == _rows(recomputed(ingest.accepted_changes(feed)))
    schema = schemas.PROFILE_CHANGES if name == "profile_state" else stored.HISTORY_SCHEMA
    store = VersionedTable(spark, f"{work}/{name}", schema=schema)
    days = _versions_and_last_days(store)
    assert len(days) == DAYS
    rows = store.read_all().cache()
    for version, day in days[::4]:
        assert _rows(table(rows.filter(F.col("v") <= version))) == _rows(recomputed(ingest.accepted_changes(feed.filter(received <= day))))


@pytest.mark.parametrize("replay, name, most", [(stored.replay_profile_batches, "profile_state", 1), (stored.replay_history_batches, "profile_history", 3)])
def test_a_day_stores_only_what_it_changes(spark, replay, name, most):
    # Made-up changes: 10 new users a day, so a copy of the table for each day would hold 15 times as many rows.
    rows = [(i, i, "upsert", at, at, "app", None, None, None, None, None, None)
            for i in range(DAYS * 10) for at in [dt.datetime(2025, 3, 1) + dt.timedelta(days=i // 10)]]
    work = tempfile.mkdtemp(prefix="run-")
    assert replay(spark.createDataFrame(rows, schemas.PROFILE_CHANGES), work).count() == len(rows)
    assert spark.read.parquet(f"{work}/{name}").count() <= most * len(rows)


def test_latest_changes_are_found_without_sorting_profiles(spark, feed):
    for merged in (stored.profile_upserts(None, feed), stored.profile_upserts(feed, feed)):
        steps = merged._jdf.queryExecution().optimizedPlan().toString().splitlines()
        ordering = [step for step in steps if "Aggregate" in step or "Window" in step]
        assert ordering and not any("email" in step for step in ordering)
    upserts = feed.filter("op = 'upsert'")
    assert _rows(stored.latest_stored_changes(upserts)) == _rows(profiles.latest_changes(upserts))
