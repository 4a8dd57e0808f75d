"""Mixing sources to target weights.

The corpus is a tree, for example domain, language, source.  A token budget
enters at the root and is split among the children of each node by their
weights.  A child can take no more than its documents give in ``max_epochs``
passes; what it leaves over goes to its siblings by weight, and only what all
siblings together cannot take is left to the parent's siblings.  That is
water-filling, level by level from the root, with each node's capacity the
sum of its leaves'.

A leaf's share is whole passes over its documents plus a token-prefix of the
next pass, whose order is drawn from the seed.  The prefix is found without
ordering a whole leaf in one place: documents fall into small buckets by the
leading part of their random position, bucket totals give each bucket's
offset, and only rows of one bucket are ordered together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userlens.llm.tables import read

# Documents ordered together when a prefix is cut.
BUCKET_ROWS = 4096
SEPARATOR = "/"

# Shares of the corpus mix.  A node that is not named weighs 1 among its siblings.
CORPUS_WEIGHTS = {
    "long": 3.0, "short": 1.0,
    "long/en": 3.0, "long/de": 1.0, "long/es": 1.0, "long/fr": 1.0,
    "short/en": 3.0, "short/de": 1.0, "short/es": 1.0, "short/fr": 1.0,
}
# Texts of at least so many characters belong to the domain "long".
LONG_TEXT = 2000


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long")


def form_domain(text: Column) -> Column:
    return F.when(F.length(text) >= LONG_TEXT, "long").otherwise("short")


def _weight(path: Column, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.try_element_at(table, path), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, float], total_tokens: int | None,
                 max_epochs: float) -> DataFrame:
    """(leaf columns l0.., tokens, rows, budget) from leaves (l0.., tokens, rows).

    ``total_tokens`` None spends as many tokens as the leaves hold.
    """
    depth = len([c for c in leaves.columns if c.startswith("l")])
    names = [f"l{i}" for i in range(depth)]
    nodes = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    parents = None
    for level in range(1, depth + 1):
        above, own = names[:level - 1], names[:level]
        siblings = Window.partitionBy(*(above or [F.lit(0)]))
        children = nodes.groupBy(*own).agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("held"))
        if parents is None:
            wanted = F.sum("held").over(siblings) if total_tokens is None else F.lit(total_tokens)
            children = children.withColumn("budget", F.least(F.sum("capacity").over(siblings), wanted.cast("double")))
        else:
            children = children.join(parents, above)
        children = children.withColumn("weight", _weight(F.concat_ws(SEPARATOR, *own), weights))
        # The child that fills up first comes first; the rest share what it leaves.
        fills = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
        order = siblings.orderBy(fills, *own)
        before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        per_weight = F.when(weight_left > 0, F.greatest(F.col("budget") - before, F.lit(0.0)) / weight_left).otherwise(0.0)
        children = (children.withColumn("per_weight", per_weight)
                    .withColumn("full", F.col("capacity") <= F.col("per_weight") * F.col("weight"))
                    .withColumn("level", F.max(F.when(~F.col("full"), F.col("per_weight"))).over(siblings)))
        parents = children.select(*own, F.when(F.col("full"), F.col("capacity")).otherwise(
            F.least(F.col("capacity"), F.coalesce("level", F.lit(0.0)) * F.col("weight"))).alias("budget"))
    return leaves.join(parents, names)


def mix(docs: DataFrame, weights: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text",
        domain: Callable[[Column], Column] = form_domain, lang_col: str = "lang", source_col: str = "source",
        tokens: Callable[[Column], Column] = count_words, total_tokens: int | None = None,
        max_epochs: float = 4.0, seed: int = 0) -> DataFrame:
    """The documents of the mix: (id_col, domain, lang, source, tokens, copies), one row per selected row.

    ``copies`` says how many times the document is to be read.  ``weights``
    maps node paths such as ``"long/en"`` to weights; a node that is not named
    weighs 1, and weight 0 leaves a node out.  The last document of a prefix is
    taken whole, so a leaf exceeds its budget by less than one document.

    A null language or source counts as the node ``""``.  Null and empty
    texts have no tokens and are selected with the pass they fall into; a
    leaf without tokens gives nothing.  Rows that repeat an id are selected
    each for itself, in one order.  An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(domain(F.coalesce(text_col, F.lit(""))), F.lit("")).alias("l0"),
        F.coalesce(lang_col, F.lit("")).alias("l1"), F.coalesce(source_col, F.lit("")).alias("l2"),
        F.coalesce(tokens(F.col(text_col)), F.lit(0)).alias("tokens"))
    names = ["l0", "l1", "l2"]
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    plan = leaf_budgets(leaves, weights, total_tokens, max_epochs).filter("tokens > 0").select(
        *names, F.floor(F.col("budget") / F.col("tokens") + F.lit(1e-9)).alias("passes"),
        (F.col("budget") - F.floor(F.col("budget") / F.col("tokens") + F.lit(1e-9)) * F.col("tokens")).alias("rest"),
        F.ceil(F.col("rows") / F.lit(BUCKET_ROWS)).alias("buckets"))
    # The order of the last, partial pass: every pass has its own.
    drawn = rows.join(plan, names).withColumn("draw", F.xxhash64("id", F.lit(seed), "passes"))
    drawn = drawn.withColumn("bucket", F.floor(
        F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53)) * F.col("buckets")))
    keys = [*names, "bucket"]
    totals = drawn.groupBy(*keys).agg(F.sum("tokens").alias("in_bucket"))
    earlier = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("offset"))
    inside = (Window.partitionBy(*keys).orderBy(F.shiftrightunsigned("draw", 11), "id", "tokens")
              .rowsBetween(Window.unboundedPreceding, -1))
    picked = (drawn.join(offsets, keys)
              .withColumn("before", F.col("offset") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
              .withColumn("copies", F.col("passes") + F.when(F.col("before") < F.col("rest") - F.lit(1e-3), 1).otherwise(0)))
    return picked.filter("copies > 0").select(
        F.col("id").alias(id_col), F.col("l0").alias("domain"), F.col("l1").alias(lang_col), F.col("l2").alias(source_col),
        "tokens", "copies")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus mix by text form, language and source, as many words as the corpus holds."""
    return mix(read(spark, base_dir, "documents"), CORPUS_WEIGHTS)
