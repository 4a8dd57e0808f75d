"""Removal of passages that repeat across documents.

Texts are cut into sentences, and runs of consecutive sentences are hashed.
From every sentence, the shortest run of at least two sentences and
``run_words`` words is taken forwards and backwards.  A run has fewer than
``run_words + sentence_words`` words, so every sentence of a repeated passage of
``2 * run_words`` words or more lies in a run inside it.

Sentences longer than ``sentence_words`` are cut at places that the words there
choose, so equal text is cut alike whatever stands before it.  A passage that
starts or ends inside longer sentences is found by the parts that lie in it, and
a few words at its edges stay.  Where it starts or ends inside a sentence of at
most ``sentence_words`` words, that whole sentence differs and stays.

Runs meet by hash over the whole corpus.  The document with the smallest id
keeps a repeated run; everywhere else its sentences are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.llm.tables import read
from userlens.session import work_dir

RUN_WORDS = 25
SENTENCE_WORDS = 20
# Bits of the largest filter of repeated hashes.
MOST_BITS = 1 << 27
# Odd numbers, one per hash.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
INVERSES = tuple(pow(factor, -1, 1 << 64) for factor in FACTORS)
_SENTENCE_END = re.compile(r"[.!?]+\s+|\n\s*")
_WORD = re.compile(r"\S+\s*")
# A long sentence is cut after words whose hash is smaller than those of so many words on either side.
CUT_REACH = 2


def cuts(long_sentences: list[list[str]], most: int) -> list[list[int]]:
    """Where the parts of each long sentence start: places that the words around them choose, or after ``most`` words without one."""
    between = [-1] * CUT_REACH
    hashes, firsts = [*between], []
    for words in long_sentences:
        firsts.append(len(hashes))
        hashes += map(xxhash.xxh32_intdigest, map(str.lower, words))
        hashes += between
    order = np.array(hashes, np.int64)
    n = len(order) - 2 * CUT_REACH
    smallest = np.ones(max(n, 0), bool)
    for k in range(2 * CUT_REACH + 1):
        if k != CUT_REACH:
            smallest &= order[CUT_REACH:CUT_REACH + n] < order[k:k + n]
    chosen = np.flatnonzero(smallest) + CUT_REACH + 1
    out = []
    for first, end in zip(firsts, [*firsts[1:], len(order)]):
        starts = [0]
        places = chosen[slice(*np.searchsorted(chosen, (first + 1, end)))] - first
        for place in (*places.tolist(), end - CUT_REACH - first):
            starts += [*range(starts[-1] + most, place, most), place]
        out.append(starts[:-1])
    return out


def sentences(text: str, sentence_words: int, plain: bool = False) -> tuple[list[str], list[int]]:
    """The consecutive pieces of a text, which joined give it back, and their numbers of words.

    ``plain`` pieces hold their words only, a space between two.
    """
    ends = [0, *[m.end() for m in _SENTENCE_END.finditer(text)], len(text)]
    whole = [text[a:b] for a, b in zip(ends, ends[1:])]
    split = [piece.split() for piece in whole]
    parts_of = iter(cuts([words for words in split if len(words) > sentence_words], sentence_words))
    pieces, sizes = [], []
    for piece, words in zip(whole, split):
        if len(words) > sentence_words:
            starts = next(parts_of)
            spans = [*zip(starts, [*starts[1:], len(words)])]
            sizes += [b - a for a, b in spans]
            if plain:
                pieces += [" ".join(words[a:b]) for a, b in spans]
            else:
                spaced = _WORD.findall(piece)
                spaced[0] = piece[:len(piece) - sum(map(len, spaced))] + spaced[0]
                pieces += ["".join(spaced[a:b]) for a, b in spans]
        elif words:
            pieces.append(" ".join(words) if plain else piece)
            sizes.append(len(words))
        elif piece and not pieces:
            pieces.append("" if plain else piece)
            sizes.append(0)
        elif piece and not plain:
            pieces[-1] += piece
    return pieces, sizes


def runs(sizes: list[int], run_words: int) -> np.ndarray:
    """(first, end) of the shortest long enough runs from each sentence forwards and backwards."""
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    n = len(sizes)
    first = np.arange(n)
    end = np.maximum(np.searchsorted(total, total[:-1] + run_words), first + 2)
    ends = np.arange(1, n + 1)
    begin = np.minimum(np.searchsorted(total, total[1:] - run_words, side="right") - 1, ends - 2)
    forwards, backwards = end <= n, begin >= 0
    both = np.concatenate([first[forwards] * (n + 1) + end[forwards], begin[backwards] * (n + 1) + ends[backwards]])
    return np.stack(np.divmod(np.unique(both), n + 1), axis=1)


@lru_cache
def _power_table(factor: int, size: int) -> np.ndarray:
    out = np.full(size, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _powers(factor: int, n: int) -> np.ndarray:
    """1, factor, factor^2, ..., factor^n modulo 2^64."""
    return _power_table(factor, 1 << n.bit_length())[:n + 1]


def run_hashes(pieces: list[str], spans: np.ndarray) -> np.ndarray:
    """Two 64-bit hashes per run, each a polynomial over the hashes of the run's plain sentences.

    Sums from the start of the text give every run's polynomial by one
    subtraction; letter case does not count.
    """
    plain = "\n".join(pieces).lower().encode("utf-8", "replace").split(b"\n")
    single = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, plain)), np.uint64).reshape(-1, 2)
    out = np.empty((len(spans), 2), np.uint64)
    for lane, (factor, inverse) in enumerate(zip(FACTORS, INVERSES)):
        sums = np.zeros(len(pieces) + 1, np.uint64)
        np.cumsum(single[:, lane] * _powers(factor, len(pieces))[:-1], out=sums[1:])
        back = _powers(inverse, len(pieces))
        out[:, lane] = (sums[spans[:, 1]] - sums[spans[:, 0]]) * back[spans[:, 0]]
    return out


def repeated_inside(hashes: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Marks runs that an earlier run of the same text, ending before them, equals."""
    again = np.zeros(len(spans), bool)
    seen: dict[int, int] = {}
    if len(np.unique(hashes[:, 0])) < len(hashes):
        for i, (h, (first, end)) in enumerate(zip(hashes[:, 0].tolist(), spans.tolist())):
            again[i] = first >= seen.setdefault(h, end)
    return again


def bits_of(repeated: DataFrame) -> np.ndarray:
    """A Bloom filter of the hashes in ``repeated``: 16 bits for each of them, of which it sets two, and 16 MB at most.

    A filter of that size still rules most runs out at 100 million hashes; beyond, it rules out fewer, but never a repeated one.
    """
    bits = min(max(1 << (16 * repeated.count() - 1).bit_length(), 64), MOST_BITS)
    place = F.explode(F.array(*[F.col(c).bitwiseAND(F.lit(bits - 1)) for c in ("h1", "h2")]))
    words = (repeated.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(63)).cast("int"))).alias("set"))).toArrow()
    out = np.zeros(bits // 64, np.uint64)
    out[words.column("word").to_numpy()] = words.column("set").to_numpy().view(np.uint64)
    return out


def maybe_in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks the hashes that the filter doesn't rule out."""
    places = hashes & np.uint64(64 * len(bits) - 1)
    return ((bits[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=1)


def _run_batches(batches: Iterator[pa.RecordBatch], run_words: int, sentence_words: int,
                 wanted: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """(id, h1, h2, first, end, again) of the runs; ``again`` marks repeats inside a text.

    With a filter, only those are returned that it lets through, and repeats inside a text.
    """
    for batch in batches:
        rows, parts, size = [], [], 0
        for i, text in enumerate(batch.column(1)):
            pieces, sizes = sentences(text.as_py() or "", sentence_words, plain=True)
            spans = runs(sizes, run_words) if len(sizes) > 1 else np.empty((0, 2), np.int64)
            if len(spans):
                hashes = run_hashes(pieces, spans)
                again = repeated_inside(hashes, spans)
                if wanted is not None:
                    kept = again | maybe_in(wanted.value, hashes)
                    hashes, spans, again = hashes[kept], spans[kept], again[kept]
                rows.append(np.full(len(spans), i))
                parts.append((*(np.ascontiguousarray(h).view(np.int64) for h in hashes.T), *spans.T.astype(np.int32), again))
                size += len(spans)
            if parts and (size > 50_000 or i == batch.num_rows - 1):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))), *(pa.array(np.concatenate(c)) for c in zip(*parts))],
                    ["id", "h1", "h2", "first", "end", "again"])
                rows, parts, size = [], [], 0


def _clean_batches(batches: Iterator[pa.RecordBatch], sentence_words: int) -> Iterator[pa.RecordBatch]:
    """Texts without the sentences that repeated runs cover."""
    for batch in batches:
        texts, removed = [], []
        for text, repeated in zip(batch.column(1), batch.column(2)):
            text, repeated = text.as_py(), repeated.as_py()
            if repeated:
                pieces, _ = sentences(text, sentence_words)
                keep = np.ones(len(pieces), bool)
                for span in repeated:
                    keep[span["first"]:span["end"]] = False
                text = "".join(p for p, k in zip(pieces, keep) if k).rstrip()
            texts.append(text)
            removed.append(int((~keep).sum()) if repeated else 0)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                                         ["id", "text", "removed_sentences"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             run_words: int = RUN_WORDS, sentence_words: int = SENTENCE_WORDS) -> DataFrame:
    """One row per row of ``docs``: (id_col, text without repeated passages, removed_sentences).

    Letter case and white space don't matter for the comparison.  A null
    text stays null and an empty one empty.  Rows that share an id count as
    one document; a row without an id keeps nothing that another document
    has.  An empty table gives an empty result; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(partial(_run_batches, run_words=run_words, sentence_words=sentence_words),
                            f"id {kind}, h1 long, h2 long, first int, end int, again boolean")
    work_dir(docs.sparkSession)
    repeated = (found.filter("not again").groupBy("h1", "h2").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1 and keep_id is not null").select("h1", "h2", "keep_id").checkpoint())
    # Under a tenth of all runs repeat: the others are ruled out before anything is shuffled.
    wanted = docs.sparkSession.sparkContext.broadcast(bits_of(repeated))
    maybe = rows.mapInArrow(partial(_run_batches, run_words=run_words, sentence_words=sentence_words, wanted=wanted), found.schema)
    covered = (maybe.join(repeated, ["h1", "h2"], "left").filter("again or id > keep_id or (id is null and keep_id is not null)")
               .groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("repeated")))
    joined = rows.alias("d").join(covered.alias("c"), F.col("d.id").eqNullSafe(F.col("c.id")), "left").select(
        "d.id", "d.text", "c.repeated")
    return (joined.mapInArrow(partial(_clean_batches, sentence_words=sentence_words),
                              f"id {kind}, text string, removed_sentences long")
            .withColumnsRenamed({"id": id_col, "text": text_col}))


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document already has."""
    return remove_repeated_passages(read(spark, base_dir, "documents"))
