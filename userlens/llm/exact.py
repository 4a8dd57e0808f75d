"""Exact duplicates of documents.

Documents are grouped by a 128-bit digest of their text.  Each group is
reduced to one row, first inside the map tasks and then across them, so a
text with very many copies never gathers in one place.  The reduction also
keeps the smallest and the largest text of the group: if those two are the
same bytes, so are all between them.  If a digest ever covers
different texts, its rows are grouped again by the text itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.llm.tables import read
from userlens.session import work_dir

WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    return F.translate(text, WHITE_SPACE, "")


def content_digest(text: Column) -> Column:
    """128 bits in 16 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     normalize: Callable[[Column], Column] = lambda text: text,
                     prefer: Sequence[Column] = (),
                     digest: Callable[[Column], Column] = content_digest) -> DataFrame:
    """One row per row of ``docs``: (id_col, keep_id, group_size, kept, text_sha256).

    Texts are equal when their normalized forms are the same bytes; a null
    text counts as empty.  Of equal texts the row that comes first by the
    ``prefer`` columns, ascending, and then by id stays.  A row without an
    id comes after all others.  Rows that repeat an id with the same text
    are one document: they share the decision, and each counts in
    ``group_size``.  An empty table gives an empty result.
    """
    work_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), normalize(F.coalesce(F.col(text_col), F.lit(""))).alias("content"),
                       F.struct(*[c.alias(f"p{i}") for i, c in enumerate(prefer)], F.col(id_col).isNull().alias("no_id"),
                                F.col(id_col).alias("id")).alias("rank"))
    rows = rows.withColumn("digest", digest(F.col("content")))

    def reduced(part: DataFrame, *keys: str) -> DataFrame:
        return part.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"), F.min("rank").alias("first"),
                                       F.min("content").alias("low"), F.max("content").alias("high"))

    def labelled(part: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
        return part.join(groups, list(keys)).select(
            F.col("id").alias(id_col), F.col("keep_id"), F.col("group_size"),
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("text_sha256"))

    groups = reduced(rows, "digest").select(
        "digest", "group_size", F.col("first.id").alias("keep_id"), (F.col("low") != F.col("high")).alias("mixed"),
        F.sha2("low", 256).alias("text_sha256")).checkpoint()
    clean = labelled(rows.select("id", "digest"), groups.filter("not mixed"), "digest")
    mixed = groups.filter("mixed").select("digest")
    if mixed.isEmpty():
        return clean
    apart = rows.join(mixed, "digest", "left_semi")
    exact = reduced(apart, "content").select("content", "group_size", F.col("first.id").alias("keep_id"),
                                             F.sha2("content", 256).alias("text_sha256"))
    return clean.unionByName(labelled(apart, exact, "content"))


def document_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the same text but for white space; the longest original stays, then the smallest id."""
    docs = read(spark, base_dir, "documents")
    return exact_duplicates(docs, normalize=without_white_space,
                            prefer=[-F.length(F.coalesce(F.col("text"), F.lit("")))])
