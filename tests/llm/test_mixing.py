"""The mix against a budget worked out node by node, and its prefixes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.cases import SCHEMA, no_documents, odd_documents
from userlens.llm.mixing import leaf_budgets, mix


def share(budget: float, children: dict) -> dict:
    """Splits a budget by weight; what a full child (weight, capacity) leaves is split again."""
    out, open_ = {}, dict(children)
    while open_:
        total = sum(w for w, _ in open_.values())
        full = {k: c for k, (w, c) in open_.items() if total and c <= budget * w / total}
        if not full:
            return out | {k: budget * w / total if total else 0.0 for k, (w, _) in open_.items()}
        out, budget = out | full, budget - sum(full.values())
        open_ = {k: v for k, v in open_.items() if k not in full}
    return out


@pytest.mark.parametrize("total", [None, 500, 5_000, 10**9])
def test_budgets_match_repeated_splitting(spark, total):
    draw = random.Random(total or 0)
    leaves = {(d, l, s): draw.choice([0, 3, 40, 500]) for d in "xy" for l in ("en", "de", "fr") for s in "abcd"}
    weights = {"x": 3.0, "x/en": 2.0, "y/de": 0.0, "y/fr/a": 5.0, "x/en/b": 0.5}
    weight = lambda *path: weights.get("/".join(path), 1.0)
    room = lambda *path: 2.0 * sum(n for leaf, n in leaves.items() if leaf[:len(path)] == path)
    want = {}
    for d, at_d in share(min(total or sum(leaves.values()), room()), {d: (weight(d), room(d)) for d in "xy"}).items():
        for l, at_l in share(at_d, {l: (weight(d, l), room(d, l)) for l in ("en", "de", "fr")}).items():
            want |= {(d, l, s): b for s, b in share(at_l, {s: (weight(d, l, s), room(d, l, s)) for s in "abcd"}).items()}
    table = spark.createDataFrame([(*k, n, 1) for k, n in leaves.items()], "l0 string, l1 string, l2 string, tokens long, rows long")
    got = {(r.l0, r.l1, r.l2): r.budget for r in leaf_budgets(table, weights, total, 2.0).collect()}
    assert got == pytest.approx(want, rel=1e-9, abs=1e-6)


def test_leaves_meet_their_budget_within_one_document(spark):
    draw = random.Random(5)
    docs = spark.createDataFrame([(i, "w " * draw.randint(1, 30), "en", "hot" if i % 10 else "rare", 0) for i in range(20_000)], SCHEMA)
    one_domain = lambda text: F.lit("d")
    picked = mix(docs, {"d/en/hot": 1.0, "d/en/rare": 1.0}, domain=one_domain, max_epochs=3)
    spent = {r.source: (r.tokens, r.low, r.high) for r in picked.groupBy("source").agg(
        F.sum(F.col("tokens") * F.col("copies")).alias("tokens"), F.min("copies").alias("low"), F.max("copies").alias("high")).collect()}
    words = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(F.length("text") / 2).alias("n")).collect()}
    assert spent["rare"] == (3 * words["rare"], 3, 3)
    assert 0 <= spent["hot"][0] - (sum(words.values()) - 3 * words["rare"]) < 30
    assert sorted(picked.collect()) == sorted(mix(docs.repartition(7), {"d/en/hot": 1.0, "d/en/rare": 1.0}, domain=one_domain, max_epochs=3).collect())
    other = mix(docs, {}, domain=one_domain, max_epochs=3, seed=1, total_tokens=1000)
    assert other.join(mix(docs, {}, domain=one_domain, max_epochs=3, seed=2, total_tokens=1000), "doc_id").count() < other.count() / 2


def test_odd_rows_and_empty_table(spark):
    rows = mix(odd_documents(spark), {}).collect()
    assert {r.source for r in rows} <= {"", "a", "b", "c"} and all(r.copies > 0 for r in rows)
    assert mix(odd_documents(spark), {"long": 0.0, "short": 0.0}).collect() == []
    assert mix(no_documents(spark), {}).collect() == []
