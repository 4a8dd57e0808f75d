"""Search index over names, cities and e-mail addresses, to find a user by any word.

The index is laid out by term: terms are dealt into folders by a hash, and inside a folder
the files hold ranges of terms.  A lookup opens one folder and there skips what the files' statistics rule out.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userlens.operators.store import VersionedTable

FOLDER = "term_folder"
FOLDERS = 64
INDEX_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("field", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("n_occurrences", T.LongType()), T.StructField("n_users", T.LongType()), T.StructField(FOLDER, T.IntegerType())])


@F.pandas_udf(T.StringType())
def _decomposed(values: pd.Series) -> pd.Series:
    """Unicode NFKD form: letters and their accents as characters of their own."""
    return values.str.normalize("NFKD")


def words(text: Column) -> Column:
    """The runs of letters and digits of a text, without accents and in lower case."""
    # ASCII text is in that form already; only the rest goes to Python.
    decomposed = F.coalesce(_decomposed(F.when(~text.rlike(r"^[\x00-\x7F]*$"), text)), text)
    plain = F.lower(F.regexp_replace(decomposed, r"\p{M}+", ""))
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _folder(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(FOLDERS)).cast("int")


def profile_terms(normalized: DataFrame) -> DataFrame:
    """(term, field, user_id, n_occurrences, n_users) of normalized profiles; an e-mail address is one term."""
    def in_field(name: str, terms: Column) -> Column:
        return F.transform(F.coalesce(terms, F.array().cast("array<string>")), lambda t: F.struct(t.alias("term"), F.lit(name).alias("field")))

    terms = F.concat(in_field("name", words(F.col("display_name"))), in_field("city", words(F.col("address.city"))),
                     in_field("email", F.array("email")))
    postings = (normalized.select("user_id", F.explode(terms).alias("t")).select("t.term", "t.field", "user_id").filter("term is not null")
                .groupBy("term", "field", "user_id").agg(F.count(F.lit(1)).alias("n_occurrences")))
    # A join, not a window: Spark can split the many users of a common term over several tasks.
    n_users = postings.groupBy("term", "field").agg(F.count(F.lit(1)).alias("n_users"))
    return postings.join(n_users, ["term", "field"]).select("term", "field", "user_id", "n_occurrences", "n_users")


def write_search_index(terms: DataFrame, root: str) -> DataFrame:
    """Write the terms as the next version of the index and return it as read back."""
    order = [FOLDER, "term", "field", "user_id"]
    store = VersionedTable(terms.sparkSession, root, schema=INDEX_SCHEMA, partition_by=[FOLDER])
    laid_out = terms.withColumn(FOLDER, _folder(F.col("term"))).repartitionByRange(*order).sortWithinPartitions(*order)
    return store.read(store.commit(laid_out)).select(*terms.columns)


def users_with_term(spark: SparkSession, root: str, term: str) -> DataFrame:
    """The newest index's rows of one term, read from that term's folder alone."""
    index = VersionedTable(spark, root, schema=INDEX_SCHEMA, partition_by=[FOLDER]).read()
    return index.filter((F.col(FOLDER) == _folder(F.lit(term))) & (F.col("term") == term)).drop(FOLDER)
