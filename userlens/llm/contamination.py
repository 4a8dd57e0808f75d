"""Documents that contain benchmark items.

Spaced seeds find the places: a fixed mask picks some of a few consecutive
words and ignores the others, so a word that was replaced does not hide a
copied item.  Masked hashes of the benchmark and of the documents are joined,
and around every hit the aligned words of item and document are compared.

Nearly all document hashes belong to no item.  A bit set of fixed size over
the benchmark's hashes drops them before the shuffle; what it lets pass by
chance is dropped by the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.llm.tables import read
from userlens.session import work_dir

# Together they find every item of 7 words or more, whichever fifth of its words is replaced.
MASKS = ("11111", "110111", "111011", "11001011")
# The same for items of SHORTEST to 6 words; only used if the benchmark has such items.
SHORT_MASKS = ("1111", "11101", "11011", "10111")
LONG_ITEM, SHORTEST = 7, 4
# Words compared around a hit, at most, and the share of them that must agree.
OVERLAP_WORDS = 24
OVERLAP_SHARE = 0.8
# The bit set over the benchmark's hashes has 2^BIT_SET_WORDS words of 64 bits: 2 MB.
BIT_SET_WORDS = 18
# Words hashed at a time, which bounds memory for very long texts.
WORDS_AT_ONCE = 500_000
_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_FACTORS = np.array([0x9E3779B97F4A7C15 * (2 * k + 1) % 2**64 | 1 for k in range(max(map(len, MASKS)))], np.uint64)


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def masked_hashes(words: np.ndarray, masks: Sequence[str] = MASKS) -> tuple[np.ndarray, np.ndarray]:
    """(hash, position) under every mask at every position."""
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    scaled = [words * factor for factor in _FACTORS[:max(map(len, masks))]]
    for mask in masks:
        n = len(words) - len(mask) + 1
        if n > 0:
            h = sum((scaled[k][k:k + n] for k, use in enumerate(mask) if use == "1"), np.full(n, int(mask, 2), np.uint64))
            h ^= h >> np.uint64(29)
            hashes.append(h * np.uint64(0xBF58476D1CE4E5B9))
            places.append(np.arange(n))
    return np.concatenate(hashes), np.concatenate(places)


def item_masks(n_words: int) -> Sequence[str]:
    return MASKS if n_words >= LONG_ITEM else SHORT_MASKS


def _probes(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(word, bit) in the bit set; every hash has two places."""
    return [((hashes >> np.uint64(64 - BIT_SET_WORDS)).astype(np.int64), hashes & np.uint64(63)),
            ((hashes >> np.uint64(20) & np.uint64((1 << BIT_SET_WORDS) - 1)).astype(np.int64),
             hashes >> np.uint64(6) & np.uint64(63))]


def _item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch.column(0), batch.column(1)):
            words = word_hashes(text.as_py())
            if len(words) >= SHORTEST:
                hashes, at = masked_hashes(words, item_masks(len(words)))
                yield pa.RecordBatch.from_pylist(
                    [{"item": item.as_py(), "words": words.astype(np.uint32).tobytes(),
                      "hashes": hashes.view(np.int64), "places": at.astype(np.int32)}],
                    pa.schema([("item", batch.schema.field(0).type), ("words", pa.binary()),
                               ("hashes", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))]))


def _bit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for word, bit in _probes(batch.column(0).to_numpy().view(np.uint64)):
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array((np.uint64(1) << bit).view(np.int64))],
                                             ["word", "bits"])


def _region_batches(batches: Iterator[pa.RecordBatch], bit_set: np.ndarray, masks: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Stretches of documents around possible hits, with the words' hashes."""
    for batch in batches:
        out = []
        for doc, text in zip(batch.column(0), batch.column(1)):
            words = word_hashes(text.as_py())
            for base in range(0, len(words), WORDS_AT_ONCE):
                hashes, at = masked_hashes(words[base:base + WORDS_AT_ONCE + len(_FACTORS) - 1], masks)
                hit = at < WORDS_AT_ONCE
                for word, bit in _probes(hashes):
                    hit &= (bit_set[word] >> bit & np.uint64(1)).astype(bool)
                if not hit.any():
                    continue
                hashes, at = hashes[hit], at[hit] + base
                order = np.argsort(at, kind="stable")
                hashes, at = hashes[order], at[order]
                for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > 2 * OVERLAP_WORDS) + 1):
                    start = max(int(at[part[0]]) - OVERLAP_WORDS, 0)
                    out.append({"id": doc.as_py(), "start": start,
                                "region": words[start:at[part[-1]] + len(_FACTORS) + OVERLAP_WORDS].astype(np.uint32).tobytes(),
                                "hits": hashes[part].view(np.int64), "at": at[part]})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("id", batch.schema.field(0).type), ("start", pa.int64()), ("region", pa.binary()),
            ("hits", pa.list_(pa.int64())), ("at", pa.list_(pa.int64()))]))


def aligned_share(region: np.ndarray, item: np.ndarray, shift: int) -> float:
    """The best share of equal words over a full window of the item, laid ``shift`` words into the region."""
    low, high = max(0, -shift), min(len(item), len(region) - shift)
    window = min(len(item), OVERLAP_WORDS)
    if high - low < window:
        return 0.0
    equal = np.concatenate([[0], np.cumsum(item[low:high] == region[low + shift:high + shift])])
    return float((equal[window:] - equal[:-window]).max() / window)


def _verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shares = [aligned_share(np.frombuffer(r.as_py(), np.uint32), np.frombuffer(w.as_py(), np.uint32), s.as_py())
                  for r, w, s in zip(*(batch.column(c) for c in ("region", "words", "shift")))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("item"), pa.array(shares, pa.float64())],
                                         ["id", "item", "share"])


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", share: float = OVERLAP_SHARE) -> DataFrame:
    """(id_col, item_col, share): documents that hold a benchmark item, with the share of agreeing words.

    Compared are runs of letters, digits and non-ASCII characters, A-Z in
    lower case.  An item is held if 24 aligned consecutive words of it, or all words of a shorter one,
    agree to at least ``share``; a share under 0.8 may miss some.  Items of up to 3 words, null and empty ones
    among them, are too short to tell and match nothing; null and empty
    documents hold nothing.  Rows that repeat an id are one document, with one row
    per item.  Other columns are ignored, and empty tables give an empty result.
    """
    spark = docs.sparkSession
    work_dir(spark)
    id_kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    items = (benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
             .filter("item is not null").distinct()
             .mapInArrow(_item_batches, f"item {item_kind}, words binary, hashes array<long>, places array<int>")
             .checkpoint())
    seeds = items.select("item", F.explode(F.arrays_zip("hashes", "places")).alias("s")).select(
        F.col("s.hashes").alias("hash"), "item", F.col("s.places").alias("place"))
    bit_set = np.zeros(1 << BIT_SET_WORDS, np.uint64)
    for word, bits in (seeds.select("hash").mapInArrow(_bit_batches, "word long, bits long")
                       .groupBy("word").agg(F.bit_or("bits")).toLocalIterator()):
        bit_set[word] = np.uint64(bits % 2**64)
    has_short = not items.filter(F.length("words") < 4 * LONG_ITEM).isEmpty()
    masks = MASKS + SHORT_MASKS if has_short else MASKS
    regions = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
               .mapInArrow(partial(_region_batches, bit_set=bit_set, masks=masks),
                           f"id {id_kind}, start long, region binary, hits array<long>, at array<long>").checkpoint())
    hits = regions.select("id", "start", F.explode(F.arrays_zip("hits", "at")).alias("h"))
    places = (hits.select("id", "start", F.col("h.hits").alias("hash"), F.col("h.at").alias("at")).join(seeds, "hash")
              .select("id", "start", "item", (F.col("at") - F.col("place") - F.col("start")).alias("shift")).distinct())
    aligned = (places.join(items.select("item", "words"), "item").alias("p")
               .join(regions.select("id", "start", "region").alias("r"),
                     F.col("p.id").eqNullSafe(F.col("r.id")) & (F.col("p.start") == F.col("r.start")))
               .select("p.id", "item", "region", "words", "shift"))
    checked = aligned.mapInArrow(_verify_batches, f"id {id_kind}, item {item_kind}, share double")
    return checked.filter(F.col("share") >= share).groupBy("id", "item").agg(F.max("share").alias("share")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "share")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per document: the benchmark items that it holds, and whether it is clean (``kept``)."""
    docs = read(spark, base_dir, "documents")
    found = contaminated(docs, read(spark, base_dir, "benchmark")).groupBy("doc_id").agg(
        F.array_sort(F.collect_list("item_id")).alias("item_ids"), F.max("share").alias("share"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        F.coalesce("share", F.lit(0.0)).alias("share"), F.col("item_ids").isNull().alias("kept"))
