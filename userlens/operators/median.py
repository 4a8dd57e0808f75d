"""Exact per-group median without holding a whole group in one buffer.

Spark's exact ``median``/``percentile`` keep every distinct value of a
group in one aggregation buffer.  Here an approximate quantile sketch
(bounded memory, mergeable) first brackets the middle ranks of each group,
then only the rows inside the bracket are ranked exactly.  A group whose
bracket turns out not to contain the middle ranks is ranked in full, so
the result is exact in every case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank accuracy of the bracketing sketch and the half-width of the bracket.
SKETCH_ACCURACY = 1000
BRACKET = 0.004


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """One row per group of ``keys`` with ``out`` = exact median of non-null ``value``.

    With an even count the median is the mean of the two middle values.
    """
    keys = list(keys)
    values = df.select(*keys, value).filter(F.col(value).isNotNull())
    bounds = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_md_n"),
        F.percentile_approx(value, [0.5 - BRACKET, 0.5 + BRACKET], SKETCH_ACCURACY).alias("_md_q"))
    bounds = bounds.select(*keys, "_md_n", F.col("_md_q")[0].alias("_md_lo"), F.col("_md_q")[1].alias("_md_hi"))

    tagged = values.join(bounds, keys)
    below = F.col(value) < F.col("_md_lo")
    inside = (F.col(value) >= F.col("_md_lo")) & (F.col(value) <= F.col("_md_hi"))
    counts = tagged.groupBy(*keys).agg(
        F.first("_md_n").alias("_md_n"),
        F.sum(below.cast("long")).alias("_md_below"),
        F.sum(inside.cast("long")).alias("_md_inside"))
    # 1-based ranks of the middle values: equal for odd counts.
    k_low = F.floor((F.col("_md_n") + 1) / 2)
    k_high = F.floor(F.col("_md_n") / 2) + 1
    counts = counts.withColumn("_md_k_low", k_low.cast("long")).withColumn("_md_k_high", k_high.cast("long"))
    counts = counts.withColumn(
        "_md_ok", (F.col("_md_below") < F.col("_md_k_low"))
        & (F.col("_md_below") + F.col("_md_inside") >= F.col("_md_k_high")))

    candidates = tagged.join(counts.select(*keys, "_md_ok", "_md_below", "_md_k_low", "_md_k_high"), keys)
    candidates = candidates.filter(~F.col("_md_ok") | inside)
    offset = F.when(F.col("_md_ok"), F.col("_md_below")).otherwise(F.lit(0))
    ranked = candidates.withColumn(
        "_md_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(value)) + offset)
    middle = ranked.filter((F.col("_md_rank") == F.col("_md_k_low")) | (F.col("_md_rank") == F.col("_md_k_high")))
    return middle.groupBy(*keys).agg(F.avg(value).alias(out))
