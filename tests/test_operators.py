"""Generic operators against straightforward Python versions, on awkward made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from userlens.functions.time import  utc_date
from userlens.operators.intervals import events_to_intervals, merge_intervals
from userlens.operators.median import exact_median
from userlens.operators.ordered import ordered_within_key

BASE = dt.datetime(2025, 1, 1)


def _events(seed: int, n: int, keys: int, hot_share: float):
    """Rows (key, ts, id) where key 0 is hot; times repeat to create ties."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < hot_share else rnd.randint(1, keys)
        ts = BASE + dt.timedelta(seconds=rnd.choice([0, 1800, 3600]) + rnd.randint(0, 40) * 86400 // 4)
        rows.append((key, ts, i))
    return rows


def test_ordered_within_key_matches_sorted_lists(spark):
    rows = _events(1, 3000, 20, 0.4)
    df = spark.createDataFrame(rows, "k long, ts timestamp, id long").withColumn("v", F.col("id") * 10)
    out = ordered_within_key(df, "k", ["ts", "id"], utc_date("ts"), position="pos",
                             previous={"prev_v": "v"}, following={"next_ts": "ts"}).collect()
    by_key = {}
    for k, ts, i in rows:
        by_key.setdefault(k, []).append((ts, i))
    want = {}
    for k, items in by_key.items():
        items.sort()
        for p, (ts, i) in enumerate(items):
            want[i] = (p + 1, items[p - 1][1] * 10 if p else None, items[p + 1][0] if p + 1 < len(items) else None)
    got = {r.id: (r.pos, r.prev_v, r.next_ts) for r in out}
    assert got == want


@pytest.mark.parametrize("seed", [3, 4])
def test_exact_median_matches_statistics(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in range(30):
        size = rnd.choice([1, 2, 3, 4, 7, 50, 400, 3000])
        for _ in range(size):
            value = float(rnd.choice([rnd.randint(0, 5), rnd.gauss(100, 30)])) if g % 3 else float(rnd.randint(0, 2))
            rows.append((g, value))
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert got[g] == pytest.approx(statistics.median(values), abs=1e-9)


def test_merge_intervals_matches_gap_rule(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(2000):
        key = 0 if rnd.random() < 0.5 else rnd.randint(1, 5)
        rows.append((key, BASE + dt.timedelta(seconds=rnd.randint(0, 86400 * 3)), i))
    rows.append((9, BASE, 10_000))
    rows.append((9, BASE + dt.timedelta(minutes=30), 10_001))
    rows.append((9, BASE + dt.timedelta(minutes=60, microseconds=1), 10_002))
    df = spark.createDataFrame(rows, "k long, ts timestamp, id long")
    got = sorted((r.k, r.session_index, r.start_ts, r.end_ts, r.n_events)
                 for r in merge_intervals(events_to_intervals(df, "k", "ts", 1800), "k", 1800).collect())
    want = []
    by_key = {}
    for k, ts, i in rows:
        by_key.setdefault(k, []).append(ts)
    for k, times in by_key.items():
        times.sort()
        index, start, prev, count = 0, None, None, 0
        for t in times:
            if prev is None or (t - prev).total_seconds() > 1800:
                if prev is not None:
                    want.append((k, index, start, prev, count))
                index, start, count = index + 1, t, 0
            prev, count = t, count + 1
        want.append((k, index, start, prev, count))
    assert got == sorted(want)
    assert [w for w in want if w[0] == 9] == [(9, 1, BASE, BASE + dt.timedelta(minutes=30), 2),
                                              (9, 2, BASE + dt.timedelta(minutes=60, microseconds=1),
                                               BASE + dt.timedelta(minutes=60, microseconds=1), 1)]
