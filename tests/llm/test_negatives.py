"""Hard negatives against a brute-force search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.cases import with_clashing_columns
from userlens.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, is_anchor) -> list[tuple]:
    """All pairs, sorted by score and id."""
    usable = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("labels", [2, 60])
def test_matches_brute_force(spark, monkeypatch, labels):
    """Coarse vectors give many ties; odd rows are short, long, huge, null, not finite, or repeat an id."""
    monkeypatch.setattr(negatives, "TASK_ANCHORS", 40)
    draw = np.random.default_rng(3)
    rows = [(i, (np.round(draw.normal(0.05, 0.2, 13) * 8) / 8).tolist(), int(draw.integers(labels))) for i in range(700)]
    rows += [(1000, [0.5] * 5, 0), (1001, [0.1] * 20, 1), (1005, [3000.0, -70000.5] * 6, 1), (1006, [], 0), (1010, [0.0] * 13, 0),
             (1015, None, 1), (1020, [None] + [0.1] * 12, 0), (1025, [float("nan")] * 13, 0), (1030, [float("inf")] * 13, 1),
             (1035, [0.2] * 13, None), (None, [0.2] * 13, 1), (703, [0.3] * 13, 0), (703, [0.3] * 13, 0)]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = sorted(map(tuple, negatives.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()))
    assert got == brute_force(rows, lambda i: i % 5 == 0) and len(got) > 100


def test_scores_are_inner_products():
    draw = np.random.default_rng(4)
    for largest in (0, 1, 200, 2**20):
        anchors, rows = (draw.integers(-largest, largest + 1, (n, 24)) for n in (9, 70))
        assert (negatives.scores(negatives.subset_sums(anchors), negatives.bit_planes(rows)) == anchors @ rows.T).all()


def test_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []
