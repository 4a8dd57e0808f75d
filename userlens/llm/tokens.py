"""Byte-pair encoding of texts, and decoding, with a public tokenizer's vocabulary.

A word starts as one part per byte.  Its boundaries and the rank of joining each
two neighbours lie in two short arrays: the smallest rank is looked up, the
boundary there is deleted, and the ranks on both sides are refreshed, until no
neighbours can be joined.  Words too long for such scans keep their ranks in a heap.

Most words recur, so each task remembers the words that it met last.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from tokenizers import Tokenizer

from userlens.llm.tables import read

# Words with more bytes are joined by a heap.
LONG_WORD = 200
# A task forgets its words when it has so many.
REMEMBERED_WORDS = 200_000
# Texts are put out in blocks of about so many characters.
BLOCK_CHARS = 4_000_000
# Characters that all Unicode versions in use split and lower-case alike: Latin to Cyrillic, punctuation, kana, CJK and Hangul.
SETTLED = regex.compile(r"[\x00-\u0500\u2010-\u2027\u2030-\u205E\u3001-\u3029\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3]*")
LOWERED = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes with the vocabulary and merges of a tokenizer file whose words are byte letters with a mark at the end."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        self.library = Tokenizer.from_str(definition)
        self.packed_ids = {text: np.array([i], "<u4").tobytes() for text, i in model["vocab"].items()}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.mark = model["end_of_word_suffix"] or ""
        self.letters = str.maketrans({chr(b): letter for b, letter in enumerate(byte_letters())})
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in settings["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word_pattern = regex.compile(split) if settings["normalizer"] == {"type": "Sequence", "normalizers": LOWERED} else None
        self.texts = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens, normalized."""
        if self.word_pattern and SETTLED.fullmatch(text):
            plain = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
            return self.word_pattern.findall(plain.lower())
        # The library's tables decide about rarer characters.
        plain = self.library.normalizer.normalize_str(text)
        return [plain[start:end] for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(plain)]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if self.special_pattern and self.special_pattern.search(text):
            return b"".join(self.special.get(part) or self.encode(part) for part in self.special_pattern.split(text) if part)
        out, known = [], self.known
        for word in self.words(text):
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                if len(word) <= LONG_WORD:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode_word(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self.letters)
        bounds = [*range(len(letters)), len(letters) + len(self.mark)]
        letters += self.mark
        bounds = (self.join_long if len(bounds) > LONG_WORD else self.join)(letters, bounds)
        return b"".join([self.packed_ids[letters[a:b]] for a, b in zip(bounds, bounds[1:])])

    def join(self, word: str, bounds: list[int]) -> list[int]:
        """The boundaries that stay once all possible parts are joined, lowest rank first."""
        rank_of, never = self.ranks.get, len(self.ranks)
        parts = [word[a:b] for a, b in zip(bounds, bounds[1:])]
        # Of joining the parts on both sides of each inner boundary; ranks[i] belongs to boundary i + 1.
        ranks = [rank_of(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < never:
            i = ranks.index(lowest)
            del ranks[i], bounds[i + 1]
            first, end = bounds[i], bounds[i + 1]
            joined = word[first:end]
            if i:
                ranks[i - 1] = rank_of((word[bounds[i - 1]:first], joined), never)
            if i < len(ranks):
                ranks[i] = rank_of((joined, word[end:bounds[i + 2]]), never)
        return bounds

    def join_long(self, word: str, bounds: list[int]) -> list[int]:
        """As :meth:`join`, in time n log n: boundaries are linked, and a heap holds their ranks; outdated ones are skipped."""
        before, after = [0, *range(len(bounds) - 1)], [*range(1, len(bounds)), len(bounds) - 1]
        ranks: dict[int, int] = {}
        heap: list[tuple[int, int]] = []

        def refresh(i: int) -> None:
            if 0 < i < len(bounds) - 1:
                ranks[i] = self.ranks.get((word[bounds[before[i]]:bounds[i]], word[bounds[i]:bounds[after[i]]]), -1)
                if ranks[i] >= 0:
                    heapq.heappush(heap, (ranks[i], i))

        for i in range(1, len(bounds) - 1):
            refresh(i)
        while heap:
            rank, i = heapq.heappop(heap)
            if ranks.get(i) == rank:
                del ranks[i]
                after[before[i]], before[after[i]] = after[i], before[i]
                refresh(before[i])
                refresh(after[i])
        return [bounds[0], *(bounds[i] for i in sorted(ranks)), bounds[-1]]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts, a space between each two; unknown ids have none."""
        texts = list(map(self.texts.get, ids.tolist()))
        return " ".join(filter(None, texts) if None in texts else texts)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(first, end) of consecutive texts with a bounded number of characters; a longer text is a block of its own."""
    first, size = 0, 0
    for i, length in enumerate(pa.compute.binary_length(texts).fill_null(0).to_pylist()):
        if size and size + length > BLOCK_CHARS:
            yield first, i
            first, size = i, 0
        size += length
    if len(texts):
        yield first, len(texts)


def encoded(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, ids), one row per row of ``docs``: the token ids of each text.

    ``tokenizer`` is the path of a tokenizer file, which every task gets (a few MB).
    Its special tokens count where a text spells them out; none are added.
    Null and empty texts have no ids.  Repeated rows are encoded each for itself,
    other columns are ignored, and an empty table gives an empty result.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for first, end in _blocks(batch.column(1)):
                found = [encoder.encode(t.as_py() or "") for t in batch.column(1)[first:end]]
                ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], ids], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col))


def decoded(tokens: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with one more column: the text that the ids in ``ids_col`` stand for.

    As the vocabulary's words are lower-cased and carry a mark at the end, this is not the text that was encoded.
    Null ids give a null text, no ids an empty one, and ids that the vocabulary lacks are skipped.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = tokens.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(StringType())
    def decode(ids: pd.Series) -> pd.Series:
        encoder = _encoder(definition.value)
        return ids.map(encoder.decode, na_action="ignore").astype(object)

    return tokens.withColumn(text_col, decode(F.col(ids_col)))


@F.pandas_udf(StringType())
def ids_digest(ids: pd.Series) -> pd.Series:
    """SHA-256 of ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda own: hashlib.sha256(own.astype("<u4").tobytes()).hexdigest())


def document_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of their ids and of the text decoded from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = decoded(encoded(read(spark, base_dir, "documents"), tokenizer), tokenizer, text_col="decoded")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
