"""Near-duplicate documents by SimHash.

A document's fingerprint holds, per bit, the majority over the XXH64 hashes
of its word shingles, so texts that share most shingles differ in few bits.

Fingerprints at most ``max_distance`` bits apart are found by meeting in the
middle.  Every distinct fingerprint emits all variants within half that
distance, and two near fingerprints always share a variant.  An odd distance
leaves one bit over after halving it; the variants are then taken with one
third of the bits masked out, for each third in turn, because one of the
three masks always hides at least one differing bit.  Variants are shuffled, and
each colliding pair is checked once, under one agreed variant.

A variant shared by very many fingerprints would give too many pairs.  Its
members are linked through a hub instead: for variant v, the hub is the
smallest fingerprint within half the distance, and every fingerprint within
the other half links to it.  Such links are at most ``max_distance`` bits
long by the triangle inequality, and they connect whatever the pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.llm.tables import read
from userlens.operators.graph import connected_components
from userlens.session import work_dir

BITS = 64
# Fingerprints that may share a variant before they are linked through a hub.
CROWD = 64
# Shingles hashed at a time, which bounds memory for very long texts.
SHINGLES_AT_ONCE = 200_000
_LOWER = bytes(range(256)).lower()


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned 64-bit number; 0 for a text without words."""
    joined = b" ".join((text or "").encode("utf-8", "replace").translate(_LOWER).split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.concatenate([spaces, [len(joined)]])[min(shingle_words, len(starts)) - 1:]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), SHINGLES_AT_ONCE):
        shingles = (joined[a:b] for a, b in zip(starts[i:i + SHINGLES_AT_ONCE].tolist(),
                                                ends[i:i + SHINGLES_AT_ONCE].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view(np.uint64)[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                             np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) per row; the fingerprint's 64 bits are held in a signed long."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), f"id {kind}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _masks(max_distance: int) -> list[tuple[int, int]]:
    """(bits kept, tag in the hidden bits) of each mask; an even distance needs no mask."""
    if max_distance % 2 == 0:
        return [((1 << BITS) - 1, 0)]
    edges = [0, 21, 42, BITS]
    return [(((1 << BITS) - 1) ^ ((1 << b) - (1 << a)), 1 << a) for a, b in zip(edges, edges[1:])]


def _flips(kept: int, radius: int) -> list[int]:
    bits = [1 << i for i in range(BITS) if kept >> i & 1]
    return [sum(c) for r in range(radius + 1) for c in combinations(bits, r)]


def _variants(prints: DataFrame, masks: list[tuple[int, int]], radius: int) -> DataFrame:
    """(variant, fingerprint) for every way to flip up to ``radius`` kept bits, under each mask."""
    def numbers(values: list[int]) -> Column:
        return F.split(F.lit(",".join(str(_signed(v)) for v in values)), ",").cast("array<long>")

    ways = F.array(*[F.struct(F.lit(_signed(kept)).cast("long").alias("kept"), F.lit(_signed(tag)).cast("long").alias("tag"),
                              numbers(_flips(kept, radius)).alias("flips")) for kept, tag in masks])
    return (prints.select("fingerprint", F.explode(ways).alias("w"))
            .select("fingerprint", "w.kept", "w.tag", F.explode("w.flips").alias("flip"))
            .select(F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("kept")).bitwiseOR(F.col("tag"))
                    .alias("variant"), "fingerprint"))


def _agreed_variant(a: np.ndarray, b: np.ndarray, max_distance: int) -> np.ndarray:
    """The one variant under which the pair (a, b), a < b, is reported."""
    half = max_distance // 2
    out, found = np.zeros_like(a), np.zeros(len(a), bool)
    for kept, tag in _masks(max_distance):
        differ = (a ^ b) & np.uint64(kept)
        count = np.bitwise_count(differ)
        variant = a & np.uint64(kept)
        for step in range(half):
            lowest = differ & (~differ + np.uint64(1))
            move = step < count // 2
            variant = np.where(move, variant ^ lowest, variant)
            differ = np.where(move, differ ^ lowest, differ)
        use = ~found & (count <= 2 * half)
        out[use], found = variant[use] | np.uint64(tag), found | use
    return out


def _check_collisions(batches: Iterator[pa.RecordBatch], max_distance: int, crowd: int) -> Iterator[pa.RecordBatch]:
    """Pairs within the distance, from rows sorted by variant; (f, f) marks a member of a crowded variant."""
    keys = prints = np.empty(0, np.uint64)
    for batch in chain(batches, [None]):
        if batch is None:
            cut = len(keys)
        else:
            keys = np.concatenate([keys, batch.column(0).to_numpy().view(np.uint64)])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            cut = int(np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[-1]) if len(keys) else 0
            if len(keys) - cut > crowd:
                cut = len(keys)
        k, p = keys[:cut], prints[:cut]
        crowded = np.zeros(len(k), bool)
        if len(k) > crowd:
            for at in np.flatnonzero(k[crowd:] == k[:-crowd]):
                crowded[at:at + crowd + 1] = True
        left, right = [p[crowded]], [p[crowded]]
        for lag in range(1, min(crowd, len(k) - 1) + 1):
            at = np.flatnonzero(k[lag:] == k[:-lag])
            if not len(at):
                break
            a, b, key = p[at], p[at + lag], k[at]
            near = (np.bitwise_count(a ^ b) <= max_distance) & ~crowded[at]
            a, b, key = np.minimum(a, b)[near], np.maximum(a, b)[near], key[near]
            once = _agreed_variant(a, b, max_distance) == key
            left.append(a[once])
            right.append(b[once])
        # A crowded variant that goes on in the next batch stays recognisable by its last rows.
        keep = max(cut - crowd - 1, 0) if batch is not None and cut == len(keys) else cut
        keys, prints = keys[keep:], prints[keep:]
        if sum(map(len, left)):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)],
                                             ["a", "b"])


def fingerprint_links(prints: DataFrame, max_distance: int, crowd: int = CROWD) -> DataFrame:
    """(a, b) links between distinct fingerprints that connect all pairs at most ``max_distance`` bits apart."""
    half = max_distance // 2
    found = (_variants(prints, _masks(max_distance), half)
             .repartition("variant").sortWithinPartitions("variant")
             .mapInArrow(partial(_check_collisions, max_distance=max_distance, crowd=crowd), "a long, b long")
             .checkpoint())
    links, crowded = found.filter("a != b"), found.filter("a = b").select(F.col("a").alias("fingerprint")).distinct()
    if crowded.isEmpty():
        return links
    every_bit = [((1 << BITS) - 1, 0)]
    hubs = _variants(crowded, every_bit, half).groupBy("variant").agg(F.min("fingerprint").alias("b"))
    through_hubs = (_variants(crowded, every_bit, max_distance - half).join(hubs, "variant")
                    .select(F.col("fingerprint").alias("a"), "b").filter("a != b").distinct())
    return links.unionByName(through_hubs)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 3, crowd: int = CROWD) -> DataFrame:
    """One row per row of ``docs``: (id_col, fingerprint as 16 hex digits, component_id).

    ``component_id`` is the smallest id that can be reached over links
    between fingerprints at most ``max_distance`` bits apart; a document
    without near copies has its own.  Null and empty texts, and texts
    without words, have fingerprint zero and are linked like any other.
    Rows that repeat an id are fingerprinted each for itself.  A row without
    an id gets a component like any other, whose id is null only if no member has
    one.  An empty table gives an empty result.  Other columns are ignored.
    """
    work_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    smallest = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    parts = connected_components(fingerprint_links(smallest.select("fingerprint"), max_distance, crowd))
    grouped = (smallest.join(parts.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (rows.join(grouped.join(firsts, "component").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read(spark, base_dir, "documents"), shingle_words=3, max_distance=3)
