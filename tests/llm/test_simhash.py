"""Near-duplicate groups against an all-pairs search."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tests.llm.cases import components, documents, no_documents, odd_documents
from userlens.llm.simhash import BITS, document_near_duplicates, fingerprint_links, near_duplicates, text_fingerprint


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_match_all_pairs(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    prints = {i: slow_fingerprint(t) for i, t in docs.items()}
    reach = components(sorted(docs), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in document_near_duplicates(spark, base).collect()}
    assert got == {i: (f"{prints[i]:016x}", reach[i]) for i in docs}
    assert len(set(reach.values())) < len(docs)


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
@pytest.mark.parametrize("crowd", [2, 64])
def test_links_connect_what_all_pairs_connect(spark, distance, crowd):
    draw = random.Random(distance)
    centres = [draw.getrandbits(BITS) for _ in range(12)]
    prints = sorted({c ^ sum(1 << b for b in draw.sample(range(BITS), draw.randint(0, 3))) for c in centres for _ in range(15)})
    signed = {p - (p >> 63 << 64): p for p in prints}
    links = fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), distance, crowd).collect()
    pairs = {frozenset((signed[r.a], signed[r.b])) for r in links}
    assert all((a ^ b).bit_count() <= distance for a, b in map(tuple, pairs))
    assert components(prints, lambda a, b: frozenset((a, b)) in pairs) == components(
        prints, lambda a, b: (a ^ b).bit_count() <= distance)


def test_odd_rows_and_empty_table(spark):
    rows = near_duplicates(odd_documents(spark)).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == 11
    assert by_id[1].fingerprint == by_id[3].fingerprint == "0" * 16 and by_id[3].component_id == 1
    assert by_id[5].component_id == 4 and by_id[7].component_id == 6 and by_id[None].component_id is None
    assert near_duplicates(no_documents(spark)).collect() == []


def test_short_texts_hash_all_their_words(spark):
    assert text_fingerprint("Two words", 3) == xxhash.xxh64(b"two words", seed=42).intdigest()
    assert near_duplicates(documents(spark, "Two words", "two\nWORDS")).filter("component_id = 1").count() == 2
