"""Exact duplicates against grouping in plain Python."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.cases import documents, no_documents, odd_documents
from userlens.llm.exact import document_exact_duplicates, exact_duplicates


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_match_plain_grouping(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    groups = {}
    for i, text in docs.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append(i)
    want = {i: (keep, len(ids), i == keep, hashlib.sha256(plain.encode()).hexdigest())
            for plain, ids in groups.items() for keep in [min(ids, key=lambda i: (-len(docs[i]), i))] for i in ids}
    got = {r.doc_id: tuple(r)[1:] for r in document_exact_duplicates(spark, base).collect()}
    assert got == want and len(groups) < len(docs)


def test_colliding_digests_are_told_apart(spark):
    docs = documents(spark, "a", "b", "a", "c", "b", None, "")
    one_bit = lambda text: F.unhex(F.lit("00"))
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(docs, digest=one_bit).collect()}
    assert got == {1: (1, 2), 3: (1, 2), 2: (2, 2), 5: (2, 2), 4: (4, 1), 6: (6, 2), 7: (6, 2)}


def test_odd_rows_and_empty_table(spark):
    rows = exact_duplicates(odd_documents(spark)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (5, 4, False), (5, 4, False), (6, 6, True),
        (7, 7, True), (8, 8, True), (9, 9, True)]
    assert exact_duplicates(no_documents(spark)).collect() == []
