"""Approximate reports checked against exact answers and their error bounds."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tests.compare import duck_rows
from userlens import jobs
from userlens.plans import activity, approx, sessions
from userlens.plans.sql import CLEAN_ACTIVITY


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_distinct_within_two_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    _, exact = duck_rows(activity.DAILY_ACTIVE_USERS_SQL, base)
    exact = {r[0]: r[1] for r in exact if r[1] > 0}
    got = {r.date: r.users_est for r in jobs.approx_daily_distinct_users(spark, base).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_duration_quantiles_within_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    _, rows = duck_rows(sessions.SESSIONIZE_BY_ID_SQL, base)
    frame = pd.DataFrame(rows, columns=[c for c in jobs.sessionize_by_id(spark, base).columns])
    frame["device"] = frame["device"].fillna("unknown")
    got = {r.device: r for r in jobs.approx_session_duration_quantiles(spark, base).collect()}
    assert got.keys() == set(frame["device"])
    for device, group in frame.groupby("device"):
        values = sorted(group["duration_s"])
        n = len(values)
        assert got[device].n_sessions == n
        for q, name in zip(approx.QUANTILES, ["p50", "p90", "p99"]):
            lo = values[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= getattr(got[device], name) <= hi


def test_misra_gries_keeps_heavy_paths():
    # Made-up page paths: one path at 30%, one at 2%, the rest unique.
    paths = ["/a"] * 300 + ["/b"] * 20 + [f"/u/{i}" for i in range(680)]
    batches = [pd.DataFrame({"path": paths[i:i + 97]}) for i in range(0, len(paths), 97)]
    kept = set(next(approx._misra_gries(iter(batches), 40))["path"])
    assert {"/a", "/b"} <= kept
    assert len(kept) <= 40


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_paths_match_exact_heavy_hitters(spark, request, folder):
    base = request.getfixturevalue(folder)
    query = f"""WITH {CLEAN_ACTIVITY},
    v AS (SELECT split_part(path, '?', 1) AS path FROM clean WHERE kind = 'page_view')
    SELECT path, count(*) AS n, count(*) / (SELECT count(*) FROM v) AS share FROM v GROUP BY path"""
    _, rows = duck_rows(query, base)
    total = sum(r[1] for r in rows)
    got = {r.path: r.views_est for r in jobs.approx_top_paths(spark, base).collect()}
    exact = {r[0]: r[1] for r in rows}
    for path, share in ((r[0], r[2]) for r in rows):
        if share >= 0.01:
            assert path in got
        if share < 0.005:
            assert path not in got
    for path, est in got.items():
        assert abs(est - exact[path]) <= 0.001 * total


def test_top_paths_finds_a_planted_heavy_path(spark):
    # Made-up events: a heavy path spread thinly over many partitions.
    rows = [(i, "page_view", "/hot/1?ref=x" if i % 20 == 0 else f"/cold/{i}") for i in range(20000)]
    events = spark.createDataFrame(rows, "activity_id long, kind string, path string").repartition(16)
    got = {r.path: r.views_est for r in approx.approx_top_paths(events).collect()}
    assert got == {"/hot/1": 1000}


def test_top_paths_with_a_small_share(spark):
    # Made-up page views: 300 paths, each with a third of a percent of all views.
    rows = [(i, "page_view", f"/p{i % 300}") for i in range(3000)]
    events = spark.createDataFrame(rows, "activity_id long, kind string, path string")
    assert approx.approx_top_paths(events, share=1 / 400).count() == 300
