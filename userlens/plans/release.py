"""Figures on users for publication, in groups too large to single anybody out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlens.plans import activity, profiles
from userlens.plans.activity import MONEY

SMALLEST_GROUP = 10
UNKNOWN, ANY = "unknown", "any"


def demographics_release(normalized: DataFrame, summary: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Profiles and their purchases by country and birth, in groups of at least ``smallest`` profiles.

    Members of too small groups go on from year to decade of birth, then to the whole country, then to all countries; what is
    then still too small is withheld.  Figures on purchases are null with fewer than ``smallest`` buyers.  The profiles
    are added up once per country and year of birth; the stages only regroup these few sums.
    """
    buyer = F.col("n_purchases") > 0
    year = F.year("birth_date")
    cells = (normalized.select("user_id", "country", "birth_date").join(summary.select("user_id", "n_purchases", "purchase_amount"), "user_id", "left")
             .groupBy(F.coalesce("country", F.lit(UNKNOWN)).alias("country"), F.coalesce(year.cast("string"), F.lit(UNKNOWN)).alias("year"),
                      F.coalesce(F.concat((F.floor(year / 10) * 10).cast("string"), F.lit("s")), F.lit(UNKNOWN)).alias("decade"))
             .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(buyer, 1)).alias("buyers"),
                  F.sum(F.when(buyer, F.col("purchase_amount").cast(MONEY))).alias("amount"))
             .withColumn("stage", F.lit(None).cast("int")))
    for stage, group in enumerate([["country", "year"], ["country", "decade"], ["country"], []], start=1):
        left = F.sum(F.when(F.col("stage").isNull(), F.col("n"))).over(Window.partitionBy(*group))
        cells = cells.withColumn("_left", left).withColumn(
            "stage", F.coalesce("stage", F.when(F.col("_left") >= smallest, F.lit(stage)))).drop("_left")
    birth = F.when(F.col("stage") == 1, F.col("year")).when(F.col("stage") == 2, F.col("decade")).otherwise(ANY)
    released = (cells.filter(F.col("stage").isNotNull())
                .groupBy("stage", F.when(F.col("stage") < 4, F.col("country")).otherwise(ANY).alias("country"), birth.alias("birth"))
                .agg(F.sum("n").alias("n_profiles"), F.sum("buyers").alias("n_buyers"), F.sum("amount").cast("double").alias("purchase_amount")))
    shown = F.col("n_buyers") >= smallest
    return released.select("stage", "country", "birth", "n_profiles", F.when(shown, F.col("n_buyers")).alias("n_buyers"),
                           F.when(shown, F.col("purchase_amount")).alias("purchase_amount"))


_FIGURES = """count(*) AS n_profiles, count(*) FILTER (WHERE n_purchases > 0) AS b,
       sum(CAST(purchase_amount AS DECIMAL(18, 2))) FILTER (WHERE n_purchases > 0) AS a"""
DEMOGRAPHICS_RELEASE_SQL = f"""WITH p AS (
  SELECT coalesce(n.country, 'unknown') AS country, coalesce(CAST(year(birth_date) AS VARCHAR), 'unknown') AS y,
         coalesce(CAST(year(birth_date) // 10 * 10 AS VARCHAR) || 's', 'unknown') AS d, n_purchases, purchase_amount
  FROM ({profiles.NORMALIZE_PROFILES_SQL}) n LEFT JOIN ({activity.USER_ACTIVITY_SUMMARY_SQL}) s USING (user_id)),
p1 AS (SELECT *, count(*) OVER (PARTITION BY country, y) AS n1 FROM p),
p2 AS (SELECT *, count(*) OVER (PARTITION BY country, d) AS n2 FROM p1 WHERE n1 < 10),
p3 AS (SELECT *, count(*) OVER (PARTITION BY country) AS n3 FROM p2 WHERE n2 < 10),
p4 AS (SELECT *, count(*) OVER () AS n4 FROM p3 WHERE n3 < 10),
r AS (SELECT 1 AS stage, country, y AS birth, {_FIGURES} FROM p1 WHERE n1 >= 10 GROUP BY ALL
      UNION ALL SELECT 2, country, d, {_FIGURES} FROM p2 WHERE n2 >= 10 GROUP BY ALL
      UNION ALL SELECT 3, country, 'any', {_FIGURES} FROM p3 WHERE n3 >= 10 GROUP BY ALL
      UNION ALL SELECT 4, 'any', 'any', {_FIGURES} FROM p4 WHERE n4 >= 10 GROUP BY ALL)
SELECT stage, country, birth, n_profiles, CASE WHEN b >= 10 THEN b END AS n_buyers,
       CASE WHEN b >= 10 THEN CAST(a AS DOUBLE) END AS purchase_amount FROM r"""
