"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from tests.llm.cases import documents, no_documents, odd_documents
from userlens.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts, least_length, least_count) -> dict:
    lower = str.maketrans(spellings.UPPER, spellings.LOWER)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    out, form = {}, {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_edit(w, v))
        form[w] = near[0][1] if near and -near[0][0] >= 2 * n else None
        out[w] = [n, len(near)]
    for w, row in out.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (w, form[w], root, *row, counts.get(form[w]))
    return out


def made_up_words(seed: int, n: int, letters: str, longest: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, longest))) for _ in range(n)]


def test_scan_finds_all_neighbours():
    words = sorted({*made_up_words(1, 600, "ab", 9), *made_up_words(2, 300, "abcÿ", 6)})
    alike = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
    for word in [*words, "a", "zz"]:
        assert [words[i] for i in spellings.one_edit_away(word, words, alike)] == [w for w in words if one_edit(word, w)]


@pytest.mark.parametrize("part_words", [50_000, 20])
def test_matches_all_pairs(spark, monkeypatch, part_words):
    """Words from few letters have many neighbours, ties and chains; small parts split the groups."""
    monkeypatch.setattr(spellings, "PART_WORDS", part_words)
    draw = random.Random(5)
    words = made_up_words(3, 500, "abC", 8) + made_up_words(4, 300, "eéÉ", 7)
    texts = [" ".join(draw.choices(words, weights=[1 / (i % 97 + 1) for i in range(len(words))], k=900)) for _ in range(8)] + [None, "", "é1a, ÄÖÜ×÷"]
    got = {r.word: tuple(r) for r in spellings.spelling_variants(documents(spark, *texts)).collect()}
    want = brute_force(texts, 5, 3)
    assert got == want and sum(r[1] is not None for r in want.values()) > 50


def test_odd_rows_and_empty_table(spark):
    odd = odd_documents(spark)
    got = {r.word: tuple(r) for r in spellings.spelling_variants(odd, least_length=2, least_count=1).collect()}
    assert got == brute_force([r.text for r in odd.collect()], 2, 1)
    assert spellings.spelling_variants(no_documents(spark)).collect() == []
