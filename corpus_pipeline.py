"""The corpus pipeline: documents in, the training mix out.

Each stage gets the documents that the stage before kept, written as Parquet
and read again, so a lost executor never costs more than one stage.

Every stage keeps the columns that it gets, whatever their names.  A null text counts as an
empty one, and rows with the same id, or without one, share a fate.
An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.llm.contamination import contaminated
from userlens.llm.exact import exact_duplicates, without_white_space
from userlens.llm.mixing import CORPUS_WEIGHTS, mix
from userlens.llm.quality import perplexities, trusted_documents
from userlens.llm.simhash import near_duplicates
from userlens.llm.tables import read
from userlens.session import run_dir


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``; rows without an id can't be told apart and go if one of them does."""
    return docs.alias("d").join(kept.select("doc_id").distinct().alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")), "left_semi")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that read unlike trusted text of their language."""
    return _only(docs, perplexities(docs, trusted_documents(spark, sf_dir)).filter("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of those with the same text but for white space: the longest, then the first."""
    found = exact_duplicates(docs, normalize=without_white_space, prefer=[-F.length(F.coalesce(F.col("text"), F.lit("")))])
    return _only(docs, found.filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return _only(docs, near_duplicates(docs, shingle_words=3, max_distance=3).filter("doc_id <=> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = contaminated(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.alias("d").join(found.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings text forms, languages and sources to their target weights; ``copies`` says how often to read a document.

    Where ``docs`` has a ``domain`` or ``copies`` of its own, as the output of an earlier run has, the new ones replace them.
    """
    picked = mix(docs, CORPUS_WEIGHTS).groupBy("doc_id").agg(F.first("domain").alias("domain"), F.max("copies").alias("copies"))
    own = docs.drop("domain", "copies")
    return (own.alias("d").join(picked.alias("p"), F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")))
            .select("d.*", "p.domain", "p.copies"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark contamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs, folder = read(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
