"""Refunds, snapshots, persons, interests and device use against their expected-result SQL, and the layout of the access export."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import TABLES, _norm, assert_matches_sql
from userlens import jobs
from userlens.operators.trailing import trailing_sums
from userlens.plans import access, activity, devices, interests, persons, profiles, refunds, snapshots
from userlens.session import job_dir

CASES = [
    (jobs.refund_abuse, refunds.REFUND_ABUSE_SQL),
    (jobs.monthly_user_snapshots, snapshots.MONTHLY_USER_SNAPSHOTS_SQL),
    (jobs.user_section_interests, interests.USER_SECTION_INTERESTS_SQL),
    (jobs.simultaneous_device_use, devices.SIMULTANEOUS_DEVICE_USE_SQL),
    (jobs.subject_access_export, access.SUBJECT_ACCESS_EXPORT_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, query):
    base = request.getfixturevalue(folder)
    assert assert_matches_sql(job(spark, base), query, base) > 0


@pytest.mark.parametrize("job,query", [(jobs.person_profiles, persons.PERSON_PROFILES_SQL),
                                       (jobs.cluster_profile_conflicts, persons.CLUSTER_PROFILE_CONFLICTS_SQL)])
def test_persons_match_sql_over_clusters(spark, odd, job, query):
    """Every third user gets one of 37 made-up addresses, so that there are clusters."""
    base = tempfile.mkdtemp(prefix="run-")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        change = "REPLACE (CASE WHEN user_id % 3 = 0 THEN (user_id % 37) || '@example.org' ELSE email END AS email)" if table == "profile_changes" else ""
        con.execute(f"COPY (SELECT * {change} FROM '{odd}/{table}.parquet') TO '{base}/{table}.parquet'")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    con.execute(f"CREATE TABLE normalize_profiles AS {profiles.NORMALIZE_PROFILES_SQL}")
    con.execute(f"CREATE TABLE user_activity_summary AS {activity.USER_ACTIVITY_SUMMARY_SQL}")
    clusters = jobs.identity_clusters(spark, base).toPandas()
    con.execute("CREATE TABLE identity_clusters AS SELECT * FROM clusters")
    want = con.sql(query)
    got = job(spark, base)
    assert got.columns == want.columns
    rows = lambda found: sorted((_norm(r, 6) for r in found), key=repr)
    assert rows(got.collect()) == rows(want.fetchall()) and len(clusters)


def test_trailing_sums_at_the_ends_of_the_span(spark):
    """Made-up rows lie exactly on both ends of the span, a microsecond beyond them, and at the same time."""
    start = dt.datetime(2025, 1, 10, 12)
    tick, span = dt.timedelta(microseconds=1), dt.timedelta(days=2)
    times = [start, start + tick, start + span, start + span + tick, start + span, start + dt.timedelta(days=1), start - tick,
             start + dt.timedelta(days=9), dt.datetime(2025, 1, 12), dt.datetime(2025, 1, 14)]
    rows = [(k, i, t, 3**i) for k in (1, 2) for i, t in enumerate(times)] + [(None, 90, start, 5), (1, 91, None, 7)]
    df = spark.createDataFrame(rows, "k long, i long, t timestamp, v long")
    got = {(r.k, r.i): r.total for r in trailing_sums(df, "k", "t", 2, {"total": F.col("v")}, F.col("i") != 1).collect()}
    assert got == {(k, i): sum(3**j for j, u in enumerate(times) if t - span <= u <= t) for k in (1, 2) for i, t in enumerate(times) if i != 1}


def test_one_users_records_are_read_alone(spark, sf001):
    whole = jobs.subject_access_export(spark, sf001)
    user = whole.groupBy("user_id").count().orderBy("count", "user_id").first().user_id
    own = access.records_of(spark, job_dir(spark, "subject_access_export", sf001), user)
    assert own.count() == whole.filter(F.col("user_id") == user).count() > 0
    plan = own._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(user_folder" in plan and "EqualTo(user_id" in plan
    files = lambda df: df.select("_metadata.file_path").distinct().count()
    assert files(own) == 1 < files(whole)
