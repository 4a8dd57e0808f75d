"""Tag similarity against brute force over all pairs (fine at test size)."""

from __future__ import annotations

import random

import pytest

from userlens import jobs
from userlens.plans import similarity


def _brute(rows, k=5):
    sets = {u: set(t) for u, t in rows if len(t) >= 3}
    out = {}
    for u, a in sets.items():
        cands = []
        for v, b in sets.items():
            if v == u:
                continue
            inter = len(a & b)
            if inter:
                cands.append((-inter / len(a | b), v))
        cands.sort()
        out[u] = [(v, -s) for s, v in cands[:k]]
    return out


def _check(result, rows):
    got = {}
    for r in result.collect():
        got.setdefault(r.user_id, []).append((r.neighbour_rank, r.neighbour_id, r.similarity))
    want = _brute(rows)
    want = {u: v for u, v in want.items() if v}
    assert got.keys() == want.keys()
    for u, lst in got.items():
        lst.sort()
        assert [x[0] for x in lst] == list(range(1, len(lst) + 1))
        assert [x[1] for x in lst] == [v for v, _ in want[u]], u
        for (_, _, s), (_, ws) in zip(lst, want[u]):
            assert s == pytest.approx(ws)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_brute_force_on_tables(spark, request, folder):
    base = request.getfixturevalue(folder)
    normalized = jobs.normalize_profiles(spark, base)
    rows = [(r.user_id, r.tags) for r in normalized.select("user_id", "tags").collect()]
    _check(jobs.similar_users_by_tags(spark, base), rows)


def test_hot_identical_sets_and_ties(spark):
    # Made-up profiles: 40 users share one set, others tie at equal similarity.
    rows = [(i, ["a", "b", "c"]) for i in range(1, 41)]
    rows += [(100 + i, ["a", "b", "x" + str(i)]) for i in range(10)]
    rows += [(200, ["a", "d", "e", "f"]), (201, ["d", "e", "f"]), (202, ["q", "r", "s"]), (203, ["q", "r"])]
    normalized = spark.createDataFrame(rows, "user_id long, tags array<string>")
    _check(similarity.similar_users_by_tags(normalized), rows)


def test_sets_of_three_to_sixty_tags(spark):
    # Made-up profiles: groups that share most tags, common tags that everybody may have, and lone large sets.
    draw = random.Random(3)
    tags = [f"t{i:03}" for i in range(400)]
    rows = []
    for group in range(30):
        core = draw.sample(tags, draw.choice([3, 7, 8, 9, 12, 32, 60]))
        for _ in range(draw.choice([1, 3, 9])):
            own = set(draw.sample(core, max(3, len(core) - draw.randrange(4)))) | set(draw.sample(tags[:10], draw.randrange(3)))
            rows.append((len(rows) * 7 % 1009, sorted(own)))
    rows += [(2000 + i, rows[5][1]) for i in range(20)] + [(3000, ["u1", "u2", "u3"]), (3001, [f"v{i:02}" for i in range(40)])]
    _check(similarity.similar_users_by_tags(spark.createDataFrame(rows, "user_id long, tags array<string>")), rows)


def test_profiles_are_put_together_once(spark, sf001):
    assert jobs.similar_users_by_tags(spark, sf001).inputFiles() == []      # they are read from a stored copy, not from the feed
