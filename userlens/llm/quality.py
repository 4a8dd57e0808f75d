"""Quality classifier by perplexity under a language model of trusted text.

The model is an interpolated Kneser-Ney model of word pairs with three
discounts per order.  Its tables hold every word and pair of the trusted text.
They are split by hash over the cluster, and so is the scoring: documents meet
the model shard by shard and nothing is sent to all tasks.

One lookup serves both orders, because the cost of a text (its negative
log-likelihood) is a sum over its words and pairs:

* every word first costs what an unknown word does;
* a known word changes that to its own cost, and adds the cost of backing off
  from it to the word behind it;
* a known pair takes off what knowing the pair saves.

Words and pairs that the model lacks have no entry and change nothing.  Texts
are read as rings that a start mark closes, so each word is followed by one word.

Between tasks, entries travel in sorted blocks of 64-bit numbers: 48 bits of
the entry's hash, then 16 bits for what belongs to it (the document within its
block, or the cost as a half-precision number).

A document is rejected if its perplexity lies above a high quantile of that
of trusted documents in the same language which the model has not seen.  Where a
language has none, nothing tells its good text from bad, and all of it is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType
from xxhash import xxh64_intdigest

from userlens.llm.tables import read
from userlens.session import run_dir

# Trusted documents of a language with a perplexity beyond this quantile are unusual.
KEPT_QUANTILE = 0.995
# One in so many trusted documents is kept from the model, to set the thresholds.
HELD_OUT = 5
# A document's mean starts from so many words at the average of held-out text, which steadies short texts.
PRIOR_WORDS = 30.0
# Languages with fewer held-out documents take from all languages how far good text scatters around their own average.
LEAST_TRUSTED = 30
# Pairs are weighed and documents scored in so many parts, one after the other, so that only one part is shuffled at a time.
PARTS = 5
# Up to so many trusted ids (16 MB) go to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
# Texts are hashed in blocks of about so many bytes, and of no more documents than 16 bits can number.
BLOCK_BYTES, BLOCK_TEXTS = 4_000_000, 1 << 16
# A shard of the model holds at most about so many entries (4 MB).
SHARD_ENTRIES = 1 << 19

LOW_BITS = np.uint64(0xFFFF)
# What a byte counts in a word's hash, and by what each place in the word multiplies it (places repeat in longer words).
BYTE_VALUES = np.array([xxh64_intdigest(f"byte {i}") for i in range(256)], np.uint64)
PLACE_FACTORS = np.array([xxh64_intdigest(f"place {i}") | 1 for i in range(4096)], np.uint64)
START = np.uint64(xxh64_intdigest("start"))
# White space parts words; so does a change between letters or digits (1) and ASCII punctuation (2).
BYTE_KINDS = np.array([0 if chr(i).isspace() and i < 128 else 1 if i > 127 or chr(i).isalnum() or chr(i) == "_" else 2
                       for i in range(256)], np.uint8)


def rings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(number of the text, hashed word) for all words of all texts, each text behind a start mark."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kinds = BYTE_KINDS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = kinds[1:] != kinds[:-1]
    edge[ends] = True
    edges = np.flatnonzero(edge)
    first = edges[:-1]
    words, text = np.empty(0, np.uint64), np.empty(0, np.int64)
    if len(first):
        place = np.arange(len(data), dtype=np.int32) - np.repeat(first.astype(np.int32), np.diff(edges))
        is_word = kinds[first] > 0
        words = np.add.reduceat(BYTE_VALUES[data] * PLACE_FACTORS[place & 4095], first)[is_word]
        text = np.searchsorted(ends, first[is_word], "right") - 1
    numbers = np.arange(len(texts))
    starts = np.searchsorted(text, numbers)
    return np.insert(text, starts, numbers), np.insert(words, starts, START)


def pairs_of(words: np.ndarray) -> np.ndarray:
    """The entries of all words of :func:`rings` with the word behind each; the next text's start mark closes a ring."""
    return (words << np.uint64(1)) ^ (words >> np.uint64(63)) ^ np.roll(words, -1)


def pair_entry(word: str, following: str) -> Column:
    """The entry of a pair of hashed words, as in :func:`pairs_of`."""
    return F.shiftleft(word, 1).bitwiseXOR(F.shiftrightunsigned(word, 63)).bitwiseXOR(F.col(following))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """(ids, texts) in blocks of bounded size; a longer text is a block of its own."""
    held, size = [], 0
    joined = lambda: tuple(pa.concat_arrays([b.column(i) for b in held]) for i in (0, 1))
    for batch in batches:
        first, lengths = 0, pa.compute.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)
        for i, length in enumerate(lengths.tolist()):
            if size and size + length > BLOCK_BYTES or sum(map(len, held)) + i - first == BLOCK_TEXTS:
                held.append(batch.slice(first, i - first))
                yield joined()
                held, size, first = [], 0, i
            size += length
        held.append(batch.slice(first))
    if sum(map(len, held)):
        yield joined()


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, following, n) of each block of (id, text)."""
    for _, texts in _blocks(batches):
        words = rings(texts)[1]
        _, first, n = np.unique(pairs_of(words), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)) for a in (words[first], np.roll(words, -1)[first], n)],
                                         ["word", "following", "n"])


def _shards(entries: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorts entries and cuts them into ranges of equal width; ``shards`` is a power of two."""
    entries = np.sort(entries)
    width = 2**64 // shards
    cuts = np.searchsorted(entries, np.array([k * width for k in range(shards)], np.uint64)).tolist()
    return ((k, entries[a:b]) for k, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(entries)])))


def _packed_model(shards: int):
    """Packs (entry, cost) into (shard, block)."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry, cost = (c.to_numpy() for c in batch.columns)
            rows = [(k, part.tobytes()) for k, part in _shards(
                entry.view(np.uint64) & ~LOW_BITS | cost.astype(np.float16).view(np.uint16), shards) if len(part)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary()))], ["shard", "block"])
    return packed


def _packed_texts(shards: int):
    """Packs the words and pairs of (id, text) into (shard, block, texts); the first shard also gets the ids and numbers of words.

    ``texts`` numbers the blocks of texts.  A task that runs again numbers its blocks as before.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(_blocks(batches), first):
            text, words = rings(texts)
            n = pa.array(np.bincount(text, minlength=len(ids)))
            entries = np.concatenate([words, pairs_of(words)]) & ~LOW_BITS | np.tile(text.astype(np.uint64), 2)
            for k, part in _shards(entries, shards):
                if len(part) or k == 0:
                    lists = [pa.ListArray.from_arrays([0, len(a)], a) if k == 0 else pa.nulls(1, pa.list_(a.type)) for a in (ids, n)]
                    yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part.tobytes()]), pa.array([number]), *lists],
                                                     ["shard", "block", "texts", "ids", "n"])
    return packed


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of (texts, ids, n, costs) per block of texts, from the rows of one shard: first the model's blocks, then those of texts."""
    model, entries, costs = [], None, None
    for batch in batches:
        for i, (block, texts) in enumerate(zip(batch.column("block"), batch.column("texts"))):
            part = np.frombuffer(block.as_buffer(), np.uint64)
            if not texts.is_valid:
                model.append(part.copy())
                continue
            if entries is None:
                whole = np.sort(np.concatenate([*model, [~np.uint64(0)]]))
                entries, costs = whole >> np.uint64(16), (whole & LOW_BITS).astype(np.uint16).view(np.float16).astype(float)
                costs[-1], model = 0.0, []
            wanted = part >> np.uint64(16)
            at = np.searchsorted(entries, wanted)
            cost = np.bincount((part & LOW_BITS).astype(np.int64), np.where(entries[at] == wanted, costs[at], 0.0)).astype(float)
            row = batch.slice(i, 1)
            yield pa.RecordBatch.from_arrays([*(row.column(c) for c in ("texts", "ids", "n")), pa.ListArray.from_arrays([0, len(cost)], cost)],
                                             ["texts", "ids", "n", "costs"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, cost, n) per text from the rows of :func:`_looked_up`, sorted by block and with the one that has the ids first."""
    ids, n, total = None, None, None
    for batch in batches:
        for own_ids, own_n, costs in zip(*(batch.column(c) for c in ("ids", "n", "costs"))):
            if own_ids.is_valid:
                if ids is not None:
                    yield pa.RecordBatch.from_arrays([ids, pa.array(total), n], ["id", "cost", "n"])
                ids, n, total = own_ids.values, own_n.values, np.zeros(len(own_ids.values))
            total[:len(costs.values)] += costs.values.to_numpy()
    if ids is not None:
        yield pa.RecordBatch.from_arrays([ids, pa.array(total), n], ["id", "cost", "n"])


def _discounts(counts: DataFrame) -> Column:
    """The amount taken off a count of ``n``, estimated from how many entries occur once to four times."""
    seen = counts.agg(*[F.count(F.when(F.col("n") == k, 1)).alias(f"n{k}") for k in range(1, 5)]).first()
    n1, n2, n3, n4 = (float(x) for x in seen)
    if min(n1, n2, n3, n4) == 0:  # small tables: one usual discount
        off = [0.5, 0.75, 0.9]
    else:
        y = n1 / (n1 + 2 * n2)
        off = [min(max(x, 0.1), k) for k, x in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), 1)]
    return F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def kneser_ney(pairs: DataFrame, folder: str) -> tuple[DataFrame, float]:
    """(entry, cost) of the model with these counts: (word, following, n), one row per pair, rings closed.

    Also returns the cost of an unknown word, to which the entries add.  The model and the tables on the way to it are written to ``folder``.
    """
    spared = pairs.withColumn("off", _discounts(pairs))
    before = _stored(pairs.groupBy(F.col("following").alias("word")).agg(F.count(F.lit(1)).alias("n")), f"{folder}/before")
    # How many different words come before a word says how likely it is where the pair is unknown.
    alone = before.withColumn("off", _discounts(before))
    size, kinds, left = alone.agg(F.sum("n"), F.count(F.lit(1)), F.sum("off")).first()
    if not size:
        return pairs.select(F.col("word").alias("entry"), F.lit(0.0).alias("cost")), 0.0
    unknown = left / size / (kinds + 1)
    base = -math.log(unknown)
    behind = spared.groupBy("word").agg(F.sum("n").alias("all"), F.sum("off").alias("spared"))
    words = _stored(alone.select("word", ((F.col("n") - F.col("off")) / size + unknown).alias("p")).join(behind, "word"), f"{folder}/words")
    known_word = words.select(F.col("word").alias("entry"), (-F.log("p") - F.log(F.col("spared") / F.col("all")) - base).alias("cost"))
    model = _stored(known_word, f"{folder}/model/part=words")
    for k in range(PARTS):
        weighed = (spared.filter(F.pmod("word", F.lit(PARTS)) == k).join(words.select("word", "spared").hint("shuffle_hash"), "word")
                   .select("following", pair_entry("word", "following").alias("entry"),
                           ((F.col("n") - F.col("off")) / F.col("spared")).alias("weight")))
        _stored(weighed.join(words.select(F.col("word").alias("following"), "p").hint("shuffle_hash"), "following")
                .select("entry", (-F.log1p(F.col("weight") / F.col("p"))).alias("cost")), f"{folder}/model/part={k}")
    return pairs.sparkSession.read.schema(model.schema).parquet(f"{folder}/model").select("entry", "cost"), base


def _delete(spark: SparkSession, path: str) -> None:
    """Deletes a table that this run wrote and no longer needs."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def _settings(spark: SparkSession, **settings: str):
    """Sets these for the queries run inside, by their names with ``__`` for each dot."""
    names = {name.replace("__", "."): value for name, value in settings.items()}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def packed_model(model: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """(shard, block) of a model of (entry, cost), and the number of shards: a power of two that depends on the model's size alone."""
    shards = 1 << (model.count() // SHARD_ENTRIES).bit_length()
    with _settings(model.sparkSession, spark__sql__execution__arrow__maxRecordsPerBatch=str(SHARD_ENTRIES)):
        return _stored(model.mapInArrow(_packed_model(shards), "shard int, block binary"), f"{folder}/packed"), shards


def text_costs(texts: DataFrame, packed: DataFrame, shards: int, folder: str) -> DataFrame:
    """(id, cost, n) of (id, text): what the model's entries add to the cost of a text, and its number of words."""
    spark, kind = texts.sparkSession, texts.schema["id"].dataType.simpleString()
    lists = f"ids array<{kind}>, n array<long>"
    packed = packed.select("shard", "block", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("texts", "long"), ("ids", f"array<{kind}>"), ("n", "array<long>"))])
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS))
    with _settings(spark, spark__sql__execution__arrow__maxRecordsPerBatch="64"):
        for k in range(PARTS):
            wanted = texts.filter(part == k).mapInArrow(_packed_texts(shards), f"shard int, block binary, texts long, {lists}")
            _stored(packed.unionByName(wanted).repartitionById(shards, "shard").sortWithinPartitions(F.col("texts").isNotNull())
                    .mapInArrow(_looked_up, f"texts long, {lists}, costs array<double>")
                    .repartition("texts").sortWithinPartitions("texts", F.col("ids").isNull())
                    .mapInArrow(_summed, f"id {kind}, cost double, n long")
                    .groupBy("id").agg(F.sum("cost").alias("cost"), F.sum("n").alias("n")), f"{folder}/scores/part={k}")
    return spark.read.schema(f"id {kind}, cost double, n long").parquet(f"{folder}/scores")


def perplexities(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang", quantile: float = KEPT_QUANTILE) -> DataFrame:
    """(id_col, lang_col, perplexity, threshold, kept), one row per row of ``docs``.

    ``trusted`` lists in ``id_col`` the documents whose text is trusted: four
    fifths of them train the model, the others set the thresholds.  A null
    language counts as the language ``""``.  Null and empty texts consist of the start
    mark alone, so they read like average text and are kept.  Rows that repeat an id share the mean of
    their texts.  Documents of a language without held-out trusted text are all kept and
    their threshold is null; an empty table gives an empty result.
    A lost task must find its rows in the same order again, as when ``docs`` is read from files.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "quality")

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    good = trusted.select(F.col(id_col).alias("id")).distinct()
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "id"), F.lit(HELD_OUT)) == 0
    # All results are written and read again, so Spark may delete the shuffle files of each query as it ends.
    with _settings(spark, spark__sql__classic__shuffleDependency__fileCleanup__enabled="true"):
        training = _stored(good.filter(~held_out), f"{folder}/training")
        few = training.count() <= BROADCAST_IDS and isinstance(training.schema["id"].dataType, IntegralType)
        pairs = _stored(texts.join(F.broadcast(training) if few else training, "id", "left_semi")
                        .mapInArrow(_pair_counts, "word long, following long, n long")
                        .groupBy("word", "following").agg(F.sum("n").alias("n")), f"{folder}/pairs")
        model, unknown = kneser_ney(pairs, folder)
        packed, shards = packed_model(model, folder)
        for table in ("pairs", "before", "words", "model"):
            _delete(spark, f"{folder}/{table}")
        scores = text_costs(texts, packed, shards, folder).withColumn("cost", F.col("cost") + F.col("n") * unknown)
        unseen = scores.join(good.filter(held_out), "id", "left_semi")
        average = unseen.agg(F.sum("cost") / F.sum("n")).first()[0] or 0.0
        perplexity = F.exp((F.coalesce("cost", F.lit(0.0)) + PRIOR_WORDS * average) / (F.coalesce("n", F.lit(0)) + PRIOR_WORDS))
        judged = _stored(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"))
                       .join(scores.select(F.col("id").alias("scored_id"), "cost", "n"), F.col("id").eqNullSafe(F.col("scored_id")), "left")
                       .select("id", "lang", perplexity.alias("perplexity")), f"{folder}/judged")
        known = judged.join(good.filter(held_out), "id", "left_semi")
        read_as = F.log("perplexity")
        limits = _stored(known.groupBy("lang").agg(F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)).alias("own"), F.avg(read_as).alias("average"),
                                                   (F.var_pop(read_as) * F.count(F.lit(1))).alias("squares"), F.count(F.lit(1)).alias("n")), f"{folder}/limits")
        scatter = limits.agg(F.sqrt(F.try_divide(F.sum("squares"), F.sum("n") - F.count(F.lit(1))))).first()[0]
    # A handful of documents has no such quantile in it: it is estimated as that of a normal distribution of the logarithms.
    reach = NormalDist().inv_cdf(min(quantile, 1 - 1e-9)) * F.lit(scatter).cast("double") * F.sqrt(1 + 1 / F.col("n"))
    threshold = F.when(F.col("n") >= LEAST_TRUSTED, F.col("own")).otherwise(F.greatest("own", F.exp(F.col("average") + reach)))
    return (judged.join(limits.select("lang", threshold.alias("threshold")), "lang", "left")
            .select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), "perplexity", "threshold",
                    F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept")))


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of all documents, and whether each is kept."""
    return perplexities(read(spark, base_dir, "documents"), trusted_documents(spark, base_dir))
