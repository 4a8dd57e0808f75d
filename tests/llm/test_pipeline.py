"""The corpus pipeline on a small corpus, and each stage on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.cases import SCHEMA, no_documents, odd_documents


def test_stages_drop_what_they_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        counts.append(docs.count())
    assert all(a >= b for a, b in zip(counts, counts[1:])) and counts[0] > counts[1] > counts[2] > counts[4] and counts[-1] > counts[0] / 2
    left = [r.text.split() for r in docs.select("text").collect()]
    assert len({"".join(t) for t in left}) == len(left)


def test_run_returns_the_mix(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001)
    assert {"doc_id", "text", "lang", "source", "n_chars", "copies"} <= set(rows.columns) and rows.count() > 0


@pytest.mark.parametrize("place", range(len(corpus_pipeline.STAGES)))
def test_stages_on_odd_rows_and_empty_tables(spark, sf001, place):
    stage = corpus_pipeline.STAGES[place][1]
    docs = odd_documents(spark).withColumns({c: F.lit("clash") for c in ("domain", "kept_id", "found_id", "picked_id", "component_id")})
    kept = stage(spark, docs, sf001)
    assert kept.count() > 0 and set(docs.columns) == set(kept.columns)
    assert stage(spark, no_documents(spark), sf001).collect() == []
