"""Profile state plans against their expected-result SQL, on a scale table and the odd table."""

import pytest

from tests.compare import assert_matches_sql
from userlens import jobs
from userlens.plans import ingest, profiles

CASES = [
    (jobs.current_profiles, profiles.CURRENT_PROFILES_SQL),
    (jobs.profile_history, profiles.PROFILE_HISTORY_SQL),
    (jobs.profiles_as_of, profiles.PROFILES_AS_OF_SQL),
    (jobs.profile_snapshot_diff, profiles.PROFILE_SNAPSHOT_DIFF_SQL),
    (jobs.normalize_profiles, profiles.NORMALIZE_PROFILES_SQL),
    (jobs.deleted_profiles, profiles.DELETED_PROFILES_SQL),
    (jobs.orphan_profile_users, profiles.ORPHAN_PROFILE_USERS_SQL),
    (jobs.accounts_without_profile, profiles.ACCOUNTS_WITHOUT_PROFILE_SQL),
    (jobs.ingest_profile_changes_table, ingest.INGEST_PROFILE_CHANGES_SQL),
    (jobs.quarantine_profile_changes, ingest.QUARANTINE_PROFILE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, query):
    base = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, base), query, base)
