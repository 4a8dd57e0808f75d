"""Small tables for the tests: documents with odd rows, and columns whose names clash with internal ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ("id", "hash", "variant", "fingerprint", "digest", "content", "rank", "words", "region", "share", "tokens", "copies",
            "bucket", "draw", "gram", "n", "perplexity", "host", "path", "best", "kept", "first", "end", "role", "place", "item")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.lit("clash") for c in CLASHING if c not in df.columns})


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, blank, tied, repeated and very long texts, null columns and a null id."""
    long_text = " ".join(f"word{i} and{i}." for i in range(40_000))
    rows = [(1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t ", None, None), (4, "Same text here.", "en", "b"),
            (5, "Same text here.", "de", "b"), (5, "Same text here.", "de", "b"), (6, long_text, "en", None),
            (7, long_text + " More.", "fr", "c"), (8, "é😀 naïve \u0000 text", "fr", "c"), (None, "No id at all.", "en", "a"),
            (9, "x", None, "c")]
    return with_clashing_columns(spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA).repartition(3))


def no_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(spark.createDataFrame([], SCHEMA))


def documents(spark: SparkSession, *texts: str | None, **same: str) -> DataFrame:
    """Documents 1, 2, ... with these texts."""
    return spark.createDataFrame([(i, t, same.get("lang", "en"), same.get("source", "a"), len(t or ""))
                                  for i, t in enumerate(texts, 1)], SCHEMA)


def components(nodes: list, linked) -> dict:
    """The smallest member that each node reaches, by trying all pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}
