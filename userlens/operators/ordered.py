"""Positions and neighbour values of rows ordered within a key.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key
to one task.  When one key owns a large share of the rows that task
becomes the whole job.  ``ordered_within_key`` instead splits each key by
a bucket column that grows with the sort order (for example the UTC day
of the time column), runs the window per (key, bucket), and stitches the
buckets together through a small per-(key, bucket) summary whose size is
bounded by the number of buckets, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_oq_bucket"


def ordered_within_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    *,
    position: str | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add row positions and previous/next values within each key.

    ``order`` lists ascending sort columns that make the order total within
    a key.  ``bucket`` must be non-decreasing along that order within a key.
    ``position`` names a 1-based position column; ``previous`` and
    ``following`` map output names to the column whose value is taken from
    the preceding or following row of the same key (null at the ends).
    """
    previous = dict(previous or {})
    following = dict(following or {})
    data = df.withColumn(_BUCKET, bucket)
    local = Window.partitionBy(key, _BUCKET).orderBy(*order)
    order_key = F.struct(*[F.col(c) for c in order])

    data = data.withColumn("_oq_n_local", F.row_number().over(local))
    for name, source in previous.items():
        data = data.withColumn(f"_oq_prev_{name}", F.lag(source).over(local))
    for name, source in following.items():
        data = data.withColumn(f"_oq_next_{name}", F.lead(source).over(local))

    aggs = [F.count(F.lit(1)).alias("_oq_count")]
    if previous:
        last = F.struct(*[F.col(src).alias(name) for name, src in previous.items()])
        aggs.append(F.max_by(last, order_key).alias("_oq_last"))
    if following:
        first = F.struct(*[F.col(src).alias(name) for name, src in following.items()])
        aggs.append(F.min_by(first, order_key).alias("_oq_first"))
    # ``data`` is already partitioned by (key, bucket), so this aggregation needs no exchange.
    summary = data.groupBy(key, _BUCKET).agg(*aggs)

    across = Window.partitionBy(key).orderBy(_BUCKET)
    summary = summary.withColumn(
        "_oq_offset",
        F.coalesce(F.sum("_oq_count").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if previous:
        summary = summary.withColumn("_oq_prev_bucket", F.lag("_oq_last").over(across))
    if following:
        summary = summary.withColumn("_oq_next_bucket", F.lead("_oq_first").over(across))
    summary = summary.drop("_oq_last", "_oq_first")

    out = data.join(summary, [key, _BUCKET])
    first_in_bucket = F.col("_oq_n_local") == 1
    last_in_bucket = F.col("_oq_n_local") == F.col("_oq_count")
    if position:
        out = out.withColumn(position, (F.col("_oq_offset") + F.col("_oq_n_local")).cast("int"))
    for name in previous:
        out = out.withColumn(name, F.when(first_in_bucket, F.col("_oq_prev_bucket")[name])
                             .otherwise(F.col(f"_oq_prev_{name}")))
    for name in following:
        out = out.withColumn(name, F.when(last_in_bucket, F.col("_oq_next_bucket")[name])
                             .otherwise(F.col(f"_oq_next_{name}")))
    helper = [c for c in out.columns if c.startswith("_oq_")]
    return out.drop(*helper)
