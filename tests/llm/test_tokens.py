"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.cases import documents, no_documents, odd_documents
from userlens.llm import tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, encoding="utf-8") as file:
        return tokens.WordEncoder(file.read())


def _ids(encoder, text):
    return tokens.np.frombuffer(encoder.encode(text), "<u4").tolist()


def test_every_settled_character_is_split_like_in_the_library(encoder, library):
    characters = [c for c in map(chr, range(0x10000)) if not 0xD800 <= ord(c) < 0xE000 and tokens.SETTLED.fullmatch(c)]
    texts = [f"a{c}b {c}1.{c} a{c}́" for c in characters]
    want = library.encode_batch(texts, add_special_tokens=False)
    assert [t for t, w in zip(texts, want) if _ids(encoder, t) != w.ids] == []


def test_random_and_long_texts(encoder, library):
    """The texts are made up from fragments that meet every rule."""
    draw = random.Random(1)
    parts = ["It's", "ΣΑΣ", "İx", "é", "Å", " ", "\n\t", "12", "...", "<|endoftext|>", "<|end", "😀", "\U0001e900", "Ɤ", "naïve", "日本語", "\x00", "\x1c", "​",
             "internationalization", "'ll", "’s", "a" * 30]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)]
    texts += ["ab" * 5000, "".join(draw.choices("etaoinshr", k=3000)), "x" * 199, "x" * 200, "x" * 201]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert _ids(encoder, text) == want.ids, text[:200]


def test_scans_and_heap_agree(encoder):
    draw = random.Random(2)
    for _ in range(500):
        word = "".join(draw.choices("theranding", k=draw.randint(1, 60)))
        bounds = list(range(len(word) + 1))
        assert encoder.join(word, list(bounds)) == encoder.join_long(word, list(bounds))


def test_table_equals_library(spark, sf001, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = tokens.document_tokens(spark, sf001).collect()
    assert len(rows) == len(docs)
    sha = lambda data: tokens.hashlib.sha256(data).hexdigest()
    for r in rows:
        ids = library.encode(docs[r.doc_id], add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert tuple(r)[1:] == (len(ids), sha(tokens.np.array(ids, "<u4").tobytes()), sha(text.encode()))


def test_odd_rows_and_unknown_ids(spark):
    odd = odd_documents(spark)
    rows = tokens.decoded(tokens.encoded(odd, FILE), FILE).collect()
    assert len(rows) == odd.count()
    assert all(r.ids == [] and r.text == "" for r in rows if r.doc_id in (1, 2, 3))
    assert tokens.encoded(no_documents(spark), FILE).collect() == []
    assert tokens.decoded(tokens.encoded(documents(spark, "Same Text"), FILE), FILE).first().text == "same</w> text</w>"
    given = spark.createDataFrame([(None,), ([10**8],), ([],)], "ids array<int>")
    assert [r.text for r in tokens.decoded(given, FILE).collect()] == [None, "", ""]
