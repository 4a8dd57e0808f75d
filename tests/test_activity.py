"""Activity, session and engagement plans against their expected-result SQL."""

import pytest

from tests.compare import assert_matches_sql
from userlens import jobs
from userlens.plans import activity, engagement, ingest, sessions

CASES = [
    (jobs.ingest_activity_table, ingest.INGEST_ACTIVITY_SQL),
    (jobs.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL),
    (jobs.daily_kind_counts, activity.DAILY_KIND_COUNTS_SQL),
    (jobs.purchase_revenue_daily, activity.PURCHASE_REVENUE_DAILY_SQL),
    (jobs.top_spenders, activity.TOP_SPENDERS_SQL),
    (jobs.top_sections, activity.TOP_SECTIONS_SQL),
    (jobs.error_rate_by_device, activity.ERROR_RATE_BY_DEVICE_SQL),
    (jobs.clock_skew_report, activity.CLOCK_SKEW_REPORT_SQL),
    (jobs.late_activity_report, activity.LATE_ACTIVITY_REPORT_SQL),
    (jobs.bot_suspects, activity.BOT_SUSPECTS_SQL),
    (jobs.hot_users, activity.HOT_USERS_SQL),
    (jobs.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    (jobs.device_mix, activity.DEVICE_MIX_SQL),
    (jobs.sessionize_by_id, sessions.SESSIONIZE_BY_ID_SQL),
    (jobs.sessionize_by_gap, sessions.SESSIONIZE_BY_GAP_SQL),
    (jobs.inter_session_gaps, sessions.INTER_SESSION_GAPS_SQL),
    (jobs.session_funnel, sessions.SESSION_FUNNEL_SQL),
    (jobs.anonymous_session_stitching, sessions.ANONYMOUS_SESSION_STITCHING_SQL),
    (jobs.rolling_active_users, engagement.ROLLING_ACTIVE_USERS_SQL),
    (jobs.first_seen_cohort_retention, engagement.FIRST_SEEN_COHORT_RETENTION_SQL),
    (jobs.activity_streaks, engagement.ACTIVITY_STREAKS_SQL),
    (jobs.section_transitions, sessions.SECTION_TRANSITIONS_SQL),
    (jobs.session_paths, sessions.SESSION_PATHS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, query):
    base = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, base), query, base)


def test_bot_suspects_on_made_up_minutes(spark):
    import datetime as dt

    # Made-up events: user 1 has 60 events in one minute and 59 in the next; user 2 has 61 spread
    # over a minute boundary; user 3 has two busy minutes.
    base = dt.datetime(2025, 3, 1, 10, 0)
    rows = [(1, base + dt.timedelta(seconds=i % 60, microseconds=i)) for i in range(60)]
    rows += [(1, base + dt.timedelta(minutes=1, seconds=i % 60, microseconds=i)) for i in range(59)]
    rows += [(2, base + dt.timedelta(seconds=30 + i)) for i in range(61)]
    rows += [(3, base + dt.timedelta(minutes=m, microseconds=i)) for m in (5, 9) for i in range(70)]
    events = spark.createDataFrame(rows, "user_id long, ts timestamp")
    got = {r.user_id: (r.n_busy_minutes, r.max_per_minute, r.first_busy) for r in activity.bot_suspects(events).collect()}
    assert got == {1: (1, 60, base), 3: (2, 70, base + dt.timedelta(minutes=5))}


@pytest.mark.parametrize("job,query", [(jobs.bot_suspects, activity.BOT_SUSPECTS_SQL)], ids=["bot_suspects"])
def test_sparse_reports_on_largest_table(spark, job, query):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_matches_sql(job(spark, base), query, base)


def test_reports_read_only_their_columns(spark, sf001):
    plan = jobs.daily_active_users(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<activity_id:bigint,user_id:bigint,ts:timestamp>" in plan
