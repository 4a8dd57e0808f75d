"""Referral graph and identity clusters: expected-result SQL and brute-force checks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from userlens import jobs
from userlens.operators import graph
from userlens.plans import referrals
from userlens.plans.identity import identity_clusters
from userlens.sources.schemas import ACCOUNTS


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_referral_roots_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches_sql(jobs.referral_roots(spark, base), referrals.REFERRAL_ROOTS_SQL, base)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_referral_reach_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches_sql(jobs.referral_reach(spark, base), referrals.REFERRAL_REACH_SQL, base)


# Hand-built referral graph with every awkward shape: a self-referral, a
# two-cycle with a tail, a three-cycle, a referrer without an account,
# a long chain and a plain tree.
EDGES = {
    1: None, 2: 1, 3: 1, 4: 2, 5: 4,            # tree under 1
    10: 10,                                     # self-referral
    20: 21, 21: 20, 22: 20, 23: 22,             # two-cycle 20<->21 with tail 23 -> 22 -> 20
    30: 31, 31: 32, 32: 30, 33: 31,             # three-cycle with one tail
    40: 999,                                    # referrer without an account
    **{100 + i: 100 + i + 1 for i in range(40)}, 140: None,   # chain of 40 steps
}


def _walk(start):
    path = [start]
    while True:
        nxt = EDGES.get(path[-1])
        if nxt is None or nxt not in EDGES:
            return path, False
        if nxt in path:
            return path, True
        path.append(nxt)


def _accounts(spark):
    created = dt.datetime(2024, 1, 1)
    rows = [(u, created, "active", "free", None, r) for u, r in EDGES.items()]
    return spark.createDataFrame(rows, ACCOUNTS)


def test_roots_and_reach_on_awkward_graph(spark):
    accounts = _accounts(spark)
    got = {r.user_id: (r.root_id, r.depth, r.in_cycle) for r in referrals.referral_roots(accounts).collect()}
    want = {}
    for u in EDGES:
        path, cyc = _walk(u)
        want[u] = (path[-1], len(path) - 1, cyc)
    assert got == want

    reach = {r.user_id: (r.n_direct, r.n_total) for r in referrals.referral_reach(accounts).collect()}
    paths = {u: _walk(u)[0] for u in EDGES}
    want_reach = {}
    for r in EDGES:
        direct = sum(1 for u, ref in EDGES.items() if ref == r and u != r)
        if direct:
            want_reach[r] = (direct, sum(1 for u, p in paths.items() if u != r and r in p))
    assert reach == want_reach


def _pagerank_dense(ids, referrer, damping=0.85):
    index = {u: i for i, u in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for u, r in referrer.items():
        if r is not None and r in index and r != u:
            m[index[r], index[u]] = 1.0
    dangling = m.sum(axis=0) == 0
    m[:, dangling] = 1.0 / n
    # Solve (I - d M) x = (1 - d) / n exactly.
    x = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))
    return {u: x[index[u]] for u in ids}


def test_pagerank_matches_linear_solve_on_awkward_graph(spark):
    got = {r.user_id: r.score for r in referrals.referral_influence(_accounts(spark)).collect()}
    want = _pagerank_dense(list(EDGES), EDGES)
    assert got.keys() == want.keys()
    for u in want:
        assert got[u] == pytest.approx(want[u], rel=1e-9, abs=1e-15)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-12)


def test_pagerank_matches_linear_solve_on_table(spark, sf001):
    table = pq.read_table(f"{sf001}/accounts.parquet", columns=["user_id", "referrer_id"]).to_pylist()
    referrer = {r["user_id"]: r["referrer_id"] for r in table}
    want = _pagerank_dense(list(referrer), referrer)
    got = {r.user_id: r.score for r in jobs.referral_influence(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for u in want:
        assert got[u] == pytest.approx(want[u], rel=1e-9)


def test_identity_clusters_against_union_find(spark, odd):
    normalized = jobs.normalize_profiles(spark, odd)
    events = jobs.ingest_activity_table(spark, odd)
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in identity_clusters(normalized, events).collect()}

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = {}
    for r in normalized.select("user_id", "email").collect():
        if r.email is not None:
            groups.setdefault(("e", r.email), []).append(r.user_id)
    for r in events.select("session_id", "user_id").collect():
        if r.session_id is not None and r.user_id is not None:
            groups.setdefault(("s", r.session_id), []).append(r.user_id)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), set()).add(x)
    want = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                want[m] = (min(members), len(members))
    assert got == want


def test_identity_clusters_on_made_up_links(spark):
    # Made-up profiles and sessions: 1-2 share an e-mail, 2-3 a session, 3-4 an e-mail,
    # 10..59 all share one e-mail (a hot group), 70 and 71 are alone.
    profiles = [(1, "a@x.test"), (2, "a@x.test"), (3, "b@x.test"), (4, "b@x.test"), (70, "solo@x.test"),
                (71, None)] + [(u, "shared@x.test") for u in range(10, 60)]
    events = [("s1", 2), ("s1", 3), ("s1", None), ("s2", 70), ("s3", 59), ("s3", 80), (None, 71)]
    normalized = spark.createDataFrame(profiles, "user_id long, email string")
    clean = spark.createDataFrame(events, "session_id string, user_id long")
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in identity_clusters(normalized, clean).collect()}
    want = {u: (1, 4) for u in (1, 2, 3, 4)}
    want.update({u: (10, 51) for u in list(range(10, 60)) + [80]})
    assert got == want


def test_identity_clusters_on_linked_table(spark):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    test_identity_clusters_against_union_find(spark, base)


def test_long_chains_take_few_rounds(spark, monkeypatch):
    """A made-up chain of 5,000 accounts, each referred by the one before, with one more account beside its middle."""
    n, written = 5_000, []
    anchors = spark.range(n).selectExpr("id", "int(id) AS dist", "nullif(id, 0) - 1 AS parent").unionByName(
        spark.createDataFrame([(n, n // 2, n // 2 - 1)], "id long, dist int, parent long"))
    materialize = graph._materialize
    monkeypatch.setattr(graph, "_materialize", lambda df: written.append(1) or materialize(df))
    got = {r.id: r.value for r in graph.accumulate_up(anchors).collect()}
    assert got == {i: n - i + (i < n // 2) for i in range(n)} | {n: 1}
    assert len(written) == 25  # 13 rounds write the sums, and all but the last one the pointers
