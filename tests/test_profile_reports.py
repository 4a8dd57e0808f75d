"""Profile quality and change reports against their expected-result SQL."""

import re

import pytest

from tests.compare import assert_matches_sql
from userlens import jobs
from userlens.plans import profile_reports as R

CASES = [
    (jobs.profile_completeness, R.PROFILE_COMPLETENESS_SQL),
    (jobs.profile_rule_violations, R.PROFILE_RULE_VIOLATIONS_SQL),
    (jobs.shared_emails, R.SHARED_EMAILS_SQL),
    (jobs.tag_popularity, R.TAG_POPULARITY_SQL),
    (jobs.age_bands, R.AGE_BANDS_SQL),
    (jobs.profiles_by_country, R.PROFILES_BY_COUNTRY_SQL),
    (jobs.email_change_log, R.EMAIL_CHANGE_LOG_SQL),
    (jobs.country_moves, R.COUNTRY_MOVES_SQL),
    (jobs.profile_changes_daily, R.PROFILE_CHANGES_DAILY_SQL),
    (jobs.change_latency_report, R.CHANGE_LATENCY_REPORT_SQL),
    (jobs.frequent_profile_changers, R.FREQUENT_PROFILE_CHANGERS_SQL),
    (jobs.pseudonymize_profiles, R.PSEUDONYMIZE_PROFILES_SQL),
    (jobs.change_source_quality, R.CHANGE_SOURCE_QUALITY_SQL),
    (jobs.profile_field_churn, R.PROFILE_FIELD_CHURN_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, query):
    base = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, base), query, base)


@pytest.mark.parametrize("job,query", [(jobs.shared_emails, R.SHARED_EMAILS_SQL),
                                       (jobs.frequent_profile_changers, R.FREQUENT_PROFILE_CHANGERS_SQL)],
                         ids=["shared_emails", "frequent_profile_changers"])
def test_reports_that_need_the_largest_table(spark, job, query):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert assert_matches_sql(job(spark, base), query, base) > 0


@pytest.mark.parametrize("job,field", [(jobs.age_bands, "birth_date"), (jobs.tag_popularity, "tags"), (jobs.shared_emails, "email")],
                         ids=["age_bands", "tag_popularity", "shared_emails"])
def test_reports_read_only_the_field_they_need(spark, sf001, capsys, job, field):
    job(spark, sf001).explain("formatted")
    scans = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    assert scans and all({column.split(":")[0] for column in scan.split(",")} <= {"change_id", "user_id", "op", "changed_at", field}
                         for scan in scans)
