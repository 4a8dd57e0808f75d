"""Benchmark items planted in documents, copied and with words replaced."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tests.llm.cases import documents, no_documents, odd_documents
from userlens.llm.contamination import SHORTEST, aligned_share, contaminated, document_contamination, item_masks, masked_hashes


def words(draw: random.Random, n: int) -> list[str]:
    return [f"w{draw.randrange(10**5)}" for _ in range(n)]


def test_items_are_found_with_every_fifth_word_replaced(spark):
    draw = random.Random(1)
    items = [words(draw, n) for n in (7, 15, 24, 60, 400, 6, 0)]
    replaced = [[w if i % 5 != 4 else "other" for i, w in enumerate(item)] for item in items]
    half = [item[:len(item) // 2 - 1] for item in items]
    texts = [" ".join(words(draw, 50) + part + words(draw, 50)) for group in (items, replaced, half) for part in group]
    texts[0] = texts[0].upper().replace(" ", ", ")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated(documents(spark, *texts), bench).collect()}
    # Half of the two longest items is still more than a full window of words.
    assert got == {(i + 1, i) for i in range(6)} | {(i + 8, i) for i in range(6)} | {(18, 3), (19, 4)}


@pytest.mark.parametrize("n", range(SHORTEST, 17))
def test_masks_find_items_whichever_fifth_of_the_words_is_replaced(n):
    item = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    known = set(zip(*(x.tolist() for x in masked_hashes(item, item_masks(n)))))
    for places in itertools.combinations(range(n), n // 5):
        changed = item.copy()
        changed[list(places)] += np.uint64(1)
        assert known & set(zip(*(x.tolist() for x in masked_hashes(changed, item_masks(n))))), places


def test_corpus_matches_a_search_for_whole_items(spark, sf001):
    plain = lambda t: " ".join("".join(c if ord(c) > 127 or c.isalnum() else " " for c in t).lower().split())
    bench = [f" {plain(r.text)} " for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    docs = {r.doc_id: f" {plain(r.text)} " for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    want = {i for i, t in docs.items() if any(b in t for b in bench)}
    rows = document_contamination(spark, sf001).collect()
    assert {r.doc_id for r in rows if not r.kept} == want and want and len(rows) == len(docs)


def test_alignment():
    item = np.arange(10)
    assert aligned_share(np.arange(-3, 20), item, 3) == 1.0
    assert aligned_share(np.arange(5), item, 0) == 0.0


def test_odd_rows_and_empty_tables(spark):
    bench = spark.createDataFrame([(1, None), (2, ""), (3, "word3 and3 word4 and4 word5 and5 word6 and6"), (None, "x"), (3, None)],
                                  "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(odd_documents(spark), bench).collect()} == {(6, 3), (7, 3)}
    assert contaminated(no_documents(spark), bench).collect() == []
    assert contaminated(odd_documents(spark), bench.limit(0)).collect() == []
