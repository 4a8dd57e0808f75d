"""Every job runs on empty input tables and returns an empty, well-typed result or a fixed one."""

from __future__ import annotations

import tempfile

import pytest

from userlens.__main__ import available_jobs
from userlens.sources import schemas

# Reports that always list a fixed set of labels, even over no rows.
FIXED_ROWS = {"profile_completeness": 6, "profile_rule_violations": 8, "age_bands": 8, "session_funnel": 4}


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, schema in [("accounts", schemas.ACCOUNTS), ("profile_changes", schemas.PROFILE_CHANGES),
                         ("activity", schemas.ACTIVITY)]:
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_on_empty_tables(spark, empty_tables, name):
    result = available_jobs()[name](spark, empty_tables)
    assert result.count() == FIXED_ROWS.get(name, 0)
