"""The language model against the textbook formula, and the classifier on held-out labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.cases import SCHEMA, documents, no_documents, odd_documents
from userlens.llm import quality
from userlens.llm.quality import document_quality, kneser_ney, packed_model, pairs_of, perplexities, rings, text_costs

WORD = re.compile(r"\w+|[^\w\s]+")


def _formula(texts: list[str]):
    """p(following | word) of interpolated Kneser-Ney with the discounts used for small tables, from plain counts."""
    off = lambda n: {0: 0.0, 1: 0.5, 2: 0.75}.get(n, 0.9)
    pairs = Counter()
    for text in texts:
        words = ["", *WORD.findall(text)]
        pairs.update(zip(words, [*words[1:], ""]))
    before, after = Counter(b for _, b in pairs), defaultdict(dict)
    for (a, b), n in pairs.items():
        after[a][b] = n
    alone = lambda b: (before[b] - off(before[b]) + sum(map(off, before.values())) / (len(before) + 1)) / len(pairs)

    def p(a, b):
        if a not in after:
            return alone(b)
        seen = after[a]
        return (seen.get(b, 0) - off(seen.get(b, 0)) + sum(map(off, seen.values())) * alone(b)) / sum(seen.values())
    return p, ["", *before]


def test_text_costs_match_the_formula(spark, tmp_path):
    trusted = ["the cat sat.", "the cat ran, the dog sat.", "a dog ran.", ""]
    words = rings(pa.array(trusted))[1].view(np.int64)
    pairs = Counter(zip(words.tolist(), np.roll(words, -1).tolist()))
    table = spark.createDataFrame([(a, b, n) for (a, b), n in pairs.items()], "word long, following long, n long")
    model, unknown = kneser_ney(table, str(tmp_path))
    cost = {r.entry: r.cost for r in model.collect()}
    p, vocabulary = _formula(trusted)
    for word in ("", "the", "dog"):
        assert math.isclose(sum(p(word, b) for b in {*vocabulary, "unknown"}), 1)
    texts = [*trusted, "the dog ran", "a bird sat, the cat flew!", "Unknown words only", "the the the", None]
    scored = text_costs(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), *packed_model(model, str(tmp_path)), str(tmp_path))
    by_shards = {r.id: r for r in scored.collect()}
    for i, text in enumerate(texts):
        words = ["", *WORD.findall(text or "")]
        want = -sum(math.log(p(a, b)) for a, b in zip(words, [*words[1:], ""]))
        hashed = rings(pa.array([text], pa.string()))[1]
        got = sum(cost.get(e, 0.0) for e in np.concatenate([hashed, pairs_of(hashed)]).view(np.int64).tolist())
        assert math.isclose(got + unknown * len(words), want, rel_tol=1e-9)
        assert by_shards[i].n == len(words) and abs(by_shards[i].cost - got) < 1e-3 * len(words)


def test_words_hash_alike_wherever_they_stand():
    texts = ["", "naïve cat,  cat_1 \u4e2d\u6587!?", None, "cat", " \t", "x" * 9000 + " cat", ""]
    text, words = rings(pa.array(texts).slice(0))
    names = [w for t in texts for w in ["", *WORD.findall(t or "")]]
    assert text.tolist() == [i for i, t in enumerate(texts) for _ in ["", *WORD.findall(t or "")]]
    assert len(set(words.tolist())) == len(set(names)) == len(set(zip(words.tolist(), names)))
    assert rings(pa.array(texts).slice(3, 2))[1].tolist() == rings(pa.array(texts[3:5]))[1].tolist()
    assert [len(a) for a in rings(pa.array([], pa.string()))] == [0, 0]


def test_blocks_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_BYTES", 10)
    monkeypatch.setattr(quality, "BLOCK_TEXTS", 3)
    texts = ["", None, "", "", "a" * 30, "bb", "cc", "", "d" * 9, "e", ""]
    batches = [pa.RecordBatch.from_arrays([pa.array(range(a, b), pa.int64()), pa.array(texts[a:b], pa.string())], ["id", "text"])
               for a, b in ((0, 5), (5, 5), (5, 9), (9, 11))]
    blocks = [(ids.to_pylist(), of.to_pylist()) for ids, of in quality._blocks(iter(batches))]
    assert sum((ids for ids, _ in blocks), []) == list(range(11)) and sum((of for _, of in blocks), []) == texts
    assert all(len(of) <= 3 and (sum(len(t or "") for t in of) <= 10 or sum(map(bool, of)) == 1) for _, of in blocks)


def test_the_model_grows_with_the_trusted_text(spark, tmp_path):
    sizes = []
    for n in (50, 500):
        rows = [(i, i + 1, 1) for i in range(1, n)] + [(n, 1, 1)]
        sizes.append(kneser_ney(spark.createDataFrame(rows, "word long, following long, n long"),
                                str(tmp_path / str(n)))[0].count())
    assert sizes == [100, 1000]


def test_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    trusted = labels.filter("quality = 1 and doc_id % 2 = 0").select("doc_id")
    judged = perplexities(docs, trusted).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    shares = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.97 and shares[0] < 0.3


def _two_languages(spark):
    """300 documents in one language, then 100 in another and 20 of words that neither has; all made up for the test."""
    draw = random.Random(5)
    text = lambda word, kinds: " ".join(f"{word}{draw.randrange(kinds)}" for _ in range(80))
    texts = [("en", text("a", 200)) for _ in range(300)] + [("es", text("b", 200)) for _ in range(100)] + [("es", text("c", 10**6)) for _ in range(20)]
    return spark.createDataFrame([(i, t, lang, "a", len(t)) for i, (lang, t) in enumerate(texts)], SCHEMA)


def test_languages_with_little_or_no_trusted_text(spark):
    docs = _two_languages(spark)
    without = perplexities(docs, docs.filter("lang = 'en'").select("doc_id")).filter("lang = 'es'").collect()
    assert len(without) == 120 and all(r.kept and r.threshold is None for r in without)
    little = perplexities(docs, docs.filter("doc_id < 340").select("doc_id")).filter("lang = 'es'").collect()
    assert sum(r.kept for r in little if r.doc_id < 400) >= 95 and not any(r.kept for r in little if r.doc_id >= 400)


def test_the_threshold_is_a_trusted_perplexity(spark):
    docs = _two_languages(spark).filter("lang = 'en'")
    rows = perplexities(docs, docs.select("doc_id")).collect()
    assert {r.threshold for r in rows} <= {r.perplexity for r in rows}


def test_every_document_is_judged(spark, odd):
    rows = document_quality(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count() and all(r.perplexity > 1 for r in rows)


def test_odd_rows_and_empty_tables(spark):
    trusted = documents(spark, "x").select("doc_id")
    rows = perplexities(odd_documents(spark), trusted).collect()
    assert len(rows) == 11 and {r.doc_id: r.kept for r in rows}[1]
    untrained = perplexities(odd_documents(spark), trusted.limit(0)).collect()
    assert len(untrained) == 11 and all(r.kept and r.threshold is None for r in untrained)
    assert perplexities(no_documents(spark), trusted).collect() == []
