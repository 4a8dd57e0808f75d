"""Orders of site sections that many sessions go through, of any length.

The sequences come from Spark's PrefixSpan, which takes a session as one row.  No frequent
sequence is longer than the longest sessions of which there are enough, and with that
length known, very long sessions are shortened without losing any sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import ceil

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlens.functions import normalize as N
from userlens.functions.time import MICROS_PER_SECOND
from userlens.session import work_dir

# A sequence is frequent if this share of the sessions, and at least so many, contain it.
MIN_SHARE = Decimal("0.01")
MIN_SESSIONS = 10
# Long sessions are shortened in parts of this length, by different tasks.
PART_SECONDS = 3600

RESULT = "sequence string, length int, n_sessions long, support double"


def _needed_views(longest: int):
    """Keep the views of sorted parts of sessions that some sequence of up to ``longest`` sections needs.

    A sequence is matched by taking the next view of each of its sections in turn.  A view's
    depth is the length of the shortest sequence whose match ends there: one more than the
    least depth since the section's previous view.  Deeper views than ``longest`` are never reached.
    """
    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, least = None, {}
        for batch in batches:
            keep = []
            for session, period, section in zip(batch.session_id, batch.part, batch.section):
                if (session, period) != part:
                    part, least = (session, period), {}
                depth = least.get(section, 0) + 1
                for other, value in least.items():
                    if value > depth:
                        least[other] = depth
                least[section] = depth
                keep.append(depth <= longest)
            yield batch[keep]
    return needed


def shortened_sessions(views: DataFrame, longest: int) -> DataFrame:
    """``views`` (session_id, micros, activity_id, section) without those that no sequence of up to ``longest`` sections needs."""
    parts = views.withColumn("part", F.floor(F.col("micros") / F.lit(PART_SECONDS * MICROS_PER_SECOND)))
    order = ["session_id", "part", "micros", "activity_id"]
    return (parts.repartition("session_id", "part").sortWithinPartitions(*order)
            .mapInPandas(_needed_views(longest), parts.schema).select(*views.columns))


def frequent_section_sequences(events: DataFrame, min_share: Decimal = MIN_SHARE, min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """Sequences of two or more sections that many sessions view in this order, whatever they view in between.

    Returns (sequence, length, n_sessions, support).  A section may occur more than once in a
    sequence; a session counts once.  ``events``: one row per activity_id.
    """
    spark = events.sparkSession
    work_dir(spark)
    views = (events.filter((F.col("kind") == "page_view") & F.col("session_id").isNotNull())
             .select("session_id", F.unix_micros("ts").alias("micros"), "activity_id", N.section("path").alias("section"))).checkpoint()
    lengths = views.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_views"))
    by_length = lengths.groupBy("n_views").agg(F.count(F.lit(1)).alias("n"))
    n_sessions = by_length.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    enough = max(min_sessions, ceil(min_share * n_sessions))
    # One row per length of a session, not per session.
    as_long = by_length.withColumn("n", F.sum("n").over(Window.orderBy(F.desc("n_views"))))
    longest = as_long.filter(F.col("n") >= enough).agg(F.max("n_views")).first()[0] or 0
    if longest < 2:
        return spark.createDataFrame([], RESULT)

    long = lengths.filter(F.col("n_views") > longest).select("session_id")
    kept = views.join(long, "session_id", "left_anti").unionByName(shortened_sessions(views.join(long, "session_id", "left_semi"), longest))
    in_order = F.array_sort(F.collect_list(F.struct("micros", "activity_id", "section")))
    sessions = kept.groupBy("session_id").agg(F.transform(in_order, lambda v: F.array(v.section)).alias("sequence"))
    # Half a session less, so that rounding never raises the number of sessions asked for.
    miner = PrefixSpan(minSupport=(enough - 0.5) / n_sessions, maxPatternLength=longest, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sessions.select("sequence")).withColumn("sequence", F.flatten("sequence"))
    return found.filter(F.size("sequence") > 1).select(
        F.array_join("sequence", "/").alias("sequence"), F.size("sequence").alias("length"), F.col("freq").alias("n_sessions"),
        (F.col("freq") / F.lit(n_sessions)).alias("support"))
