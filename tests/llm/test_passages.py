"""Repeated passages: planted ones go, everything else stays."""

from __future__ import annotations

import numpy as np
import random

from tests.llm.cases import documents, no_documents, odd_documents
from userlens.llm import passages
from userlens.llm.passages import documents_without_repeated_passages, remove_repeated_passages, runs, sentences


def prose(draw: random.Random, words: int) -> str:
    out = []
    while words > 0:
        n = min(words, draw.randint(1, 40))
        out.append(" ".join(f"w{draw.randrange(10**6)}" for _ in range(n)) + draw.choice([". ", "!\n", "? "]))
        words -= n
    return "".join(out)


def test_planted_passages_go_from_all_but_the_first(spark):
    draw = random.Random(3)
    shared, own = [prose(draw, n) for n in (51, 60, 200, 900)], [prose(draw, 120) for _ in range(12)]
    texts = [own[i] + shared[i % 4] + own[i][::-1].replace("w", "v") for i in range(12)]
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, *texts)).collect()}
    for i, text in enumerate(texts):
        row = rows[i + 1]
        if i < 4:
            assert (row.text, row.removed_sentences) == (text, 0)
        else:
            assert row.text.split() == text.replace(shared[i % 4], "").split()


def test_passages_inside_running_text(spark):
    draw = random.Random(5)
    words = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    plain, marked = words(200), ". ".join(words(18) for _ in range(3))
    texts = [f"{words(30 + i)} {passage} {words(49 - i)}" for passage in (plain, marked) for i in range(20)]
    rows = {r.doc_id: r.text.split() for r in remove_repeated_passages(documents(spark, *texts)).collect()}
    for i, text in enumerate(texts):
        passage = (plain, marked)[i // 20].split()
        left, own = set(rows[i + 1]), set(text.split()) - set(passage)
        assert own <= left
        assert len(left & set(passage)) == len(passage) if i % 20 == 0 else len(left & set(passage)) < 25


def test_repeats_within_a_text_and_short_repeats(spark):
    draw = random.Random(4)
    passage, line = prose(draw, 80), "A short line that many share. "
    texts = [line + prose(draw, 40) + "\n" + passage + passage + prose(draw, 40), line + prose(draw, 40)]
    one, two = remove_repeated_passages(documents(spark, *texts)).orderBy("doc_id").collect()
    assert one.text.count(passage.split()[0]) == 1 and two.text == texts[1]


def test_pieces_and_runs():
    text = " \n Lead. " + "word " * 45 + "end.\n\n...\nTail"
    pieces, sizes = sentences(text, 20)
    assert "".join(pieces) == text and sizes == [0, 1, 20, 20, 6, 1, 1]
    for sizes in ([5] * 20, [1, 19, 1, 1, 20, 7, 3, 20, 20], [30]):
        for a, b in runs(sizes, 25):
            assert b - a >= 2 and 25 <= sum(sizes[a:b])


def test_corpus_keeps_documents_without_repeats(spark, sf001):
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    after = {r.doc_id: r for r in documents_without_repeated_passages(spark, sf001).collect()}
    assert after.keys() == before.keys()
    assert all(after[i].text == t for i, t in before.items() if not after[i].removed_sentences)
    again = remove_repeated_passages(spark.createDataFrame([(i, r.text) for i, r in after.items()], "doc_id long, text string"))
    assert 0 < sum(r.removed_sentences > 0 for r in after.values()) < len(before) / 2
    assert again.filter("removed_sentences > 0").count() <= len(before) / 50


def test_odd_rows_and_empty_table(spark):
    rows = {r.doc_id: r for r in remove_repeated_passages(odd_documents(spark)).collect()}
    assert rows[1].text is None and rows[2].text == "" and len(rows) == 10
    assert rows[6].removed_sentences == 0 and rows[7].text.strip() == "More."
    assert remove_repeated_passages(no_documents(spark)).collect() == []


def test_filter_lets_all_repeated_hashes_through(spark):
    draw = np.random.default_rng(6)
    hashes = draw.integers(-2**63, 2**63, (3000, 2))
    repeated = spark.createDataFrame(hashes[:1000].tolist(), "h1 long, h2 long")
    maybe = passages.maybe_in(passages.bits_of(repeated), hashes.view(np.uint64))
    assert maybe[:1000].all() and maybe[1000:].mean() < 0.05
    assert not passages.maybe_in(passages.bits_of(repeated.limit(0)), hashes.view(np.uint64)).any()
