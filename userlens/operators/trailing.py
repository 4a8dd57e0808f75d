"""Sums over a trailing span of whole days, exact to the microsecond.

A window over all rows of a key would send a busy key's rows to one task.  Here
rows are grouped by key and day.  The span before a row consists of the
rows of its own day up to it, all of the days between, and the rows
of the first day from the same time of day on.  The first and the last part are
running sums within one day, for which each row also visits the day on which it leaves
the span.  The days between are summed from one total per key and day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlens.functions.time import MICROS_PER_SECOND, SECONDS_PER_DAY

DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def trailing_sums(df: DataFrame, key: str, ts: str, days: int, values: Mapping[str, Column], wanted: Column) -> DataFrame:
    """The rows of ``df`` that ``wanted`` picks, with sums over the rows of their key in [ts - days, ts].

    ``values`` maps the names of the new columns to what they add up: exact
    numbers, such as decimals, so that sums can be taken apart again.  Rows
    without a key or time are left out; rows at both ends of the span count.
    """
    micros = F.unix_micros(F.col(ts))
    rows = (df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .withColumns({f"_t_{name}": F.coalesce(value, F.lit(0)) for name, value in values.items()})
            .withColumns({"_t_day": F.floor(micros / F.lit(DAY)).cast("long"), "_t_time": F.pmod(micros, F.lit(DAY)), "_t_wanted": wanted}))
    totals = rows.groupBy(key, "_t_day").agg(*[F.sum(f"_t_{name}").alias(f"_t_{name}") for name in values])

    # A day's total visits the next days up to the last one that still has it in its span.
    later = F.explode(F.sequence(F.lit(1), F.lit(days)))
    before = (totals.withColumn("_t_later", later).withColumn("_t_day", F.col("_t_day") + F.col("_t_later"))
              .groupBy(key, "_t_day").agg(*[F.sum(f"_t_{name}").alias(f"_t_before_{name}") for name in values]))

    visits = F.explode(F.array(F.lit(0), F.lit(days)))
    visiting = rows.withColumn("_t_visit", visits).withColumn("_t_day", F.col("_t_day") + F.col("_t_visit"))
    day = Window.partitionBy(key, "_t_day").orderBy("_t_time")
    so_far, gone = (day.rangeBetween(Window.unboundedPreceding, end) for end in (0, -1))
    own, left = F.col("_t_visit") == 0, F.col("_t_visit") > 0
    for name in values:
        value = F.col(f"_t_{name}")
        visiting = visiting.withColumn(f"_t_in_{name}", F.coalesce(F.sum(F.when(own, value)).over(so_far), F.lit(0))
                                       - F.coalesce(F.sum(F.when(left, value)).over(gone), F.lit(0)))
    found = visiting.filter(own & F.col("_t_wanted")).join(before, [key, "_t_day"], "left")
    return found.select(*df.columns, *[(F.col(f"_t_in_{name}") + F.coalesce(f"_t_before_{name}", F.lit(0))).alias(name) for name in values])
