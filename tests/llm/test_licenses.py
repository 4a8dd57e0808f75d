"""Licence scan against a search word by word, and the expression parser on worked examples."""

from __future__ import annotations

import re

import pytest

from tests.llm.cases import documents, no_documents, odd_documents
from userlens.llm.licenses import PHRASES, document_licenses, evaluate_expression, scan_licenses


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_phrases_match_a_search_word_by_word(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r.doc_id: r for r in document_licenses(spark, base).collect()}
    found = 0
    for doc in spark.read.parquet(f"{base}/documents.parquet").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), doc.text or ""))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts, row = [i for i, _ in places], got[doc.doc_id]
        found += len(places)
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in places})))
        assert {x for _, x in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert found


@pytest.mark.parametrize("text, labels, score", [
    ("MIT", {"mit"}, 1.0), ("MIT OR GPL-3.0-only", {"mit", "gpl-3.0-only"}, 1.0), ("MIT AND GPL-3.0", {"mit", "gpl-3.0"}, 0.3),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl-2.0"}, 0.3),
    ("(MIT OR GPL-3.0) AND (LGPL-2.1)", {"mit", "gpl-3.0", "lgpl-2.1"}, 0.5),
    ("GPL-3.0 AND MIT OR ISC", {"gpl-3.0", "mit", "isc"}, 1.0), ("MIT */ int main", {"mit"}, 1.0), ("MIT AND", {"mit"}, 1.0),
    ("((MIT OR GPL-3.0", {"mit", "gpl-3.0"}, 1.0), ("MIT AND (", {"mit"}, 1.0)])
def test_expressions(text, labels, score):
    assert evaluate_expression(text) == (labels, score)


def test_expressions_without_a_licence():
    assert evaluate_expression("") is evaluate_expression(") OR") is evaluate_expression("(") is None


def test_tags_overlaps_and_odd_rows(spark):
    docs = documents(spark, "x\n// SPDX-License-Identifier: Apache-2.0 OR MIT\ncode", "CC BY NC CC-BY-NC cc by ncx",
                     "under the mit license under the mit license")
    one, two, three = scan_licenses(docs).orderBy("doc_id").collect()
    assert (one.n_base, one.labels, one.score) == (0, "apache-2.0,mit", 1.0)
    assert (two.n_base, two.first_word, two.last_word, two.labels) == (2, 0, 3, "cc-by-nc")
    assert (three.n_base, three.first_word, three.last_word) == (2, 0, 4)
    rows = {r.doc_id: r for r in scan_licenses(odd_documents(spark)).collect()}
    assert rows[1].n_words == 0 and rows[1].first_word is None and rows[6].n_words == 80_000
    assert scan_licenses(no_documents(spark)).collect() == []


def test_names_and_notices(spark):
    want = {"Released under the MIT License.": "mit", "Text: CC BY 4.0": "cc-by", "Licensed under the GNU GPL v2": "gpl",
            "GNU Affero General Public License": "agpl", "ISC License": "isc", "Boost Software License - Version 1.0": "boost",
            "This work is CC BY-SA 3.0": "cc-by-sa", "BSD 3-Clause License": "bsd", "LGPLv3 or later": "lgpl",
            "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa", "Mozilla Public License, v. 2.0": "mpl-2.0",
            "This program is free software: you can redistribute it under the terms of the\nGNU General Public License": "gpl",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc",
            "We commit to the public; his general license was mit.": "", "The gnu ran past a boost of rain.": ""}
    got = {r.doc_id: r.labels for r in scan_licenses(documents(spark, *want)).collect()}
    assert [got[i] for i in range(1, len(want) + 1)] == list(want.values())
