"""Purchase revenue credited to the site sections that buyers viewed before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlens.functions import normalize as N
from userlens.functions.time import SECONDS_PER_DAY, period_index
from userlens.operators.trailing import trailing_sums
from userlens.plans import sql
from userlens.plans.refunds import AMOUNT

# Views earn from purchases up to so many days later.
CREDIT_DAYS = 7


def section_revenue_attribution(events: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """Per section: purchases with a view of it in the ``days`` before, and the revenue credited to these views.

    A purchase is split equally among all of the buyer's page views in that time.  Views are counted per
    purchase and section in running sums, so a busy user's purchases and views are never
    paired.  ``events``: one row per activity_id.
    """
    known = events.filter(F.col("user_id").isNotNull())
    views = known.filter(F.col("kind") == "page_view").select("user_id", "ts", N.section("path").alias("section"))
    purchases = (known.filter((F.col("kind") == "purchase") & (F.col("amount") > 0))
                 .select("user_id", "ts", "activity_id", F.col("amount").cast(AMOUNT).alias("amount")))

    # The sections in question are those viewed on the purchase's day or one of the days before it.
    day = period_index("ts", SECONDS_PER_DAY)
    seen = (views.select("user_id", "section", day.alias("day")).distinct()
            .withColumn("day", F.explode(F.sequence(F.col("day"), F.col("day") + days))).distinct())
    asked = purchases.withColumn("day", day).join(seen, ["user_id", "day"]).drop("day")
    rows = (views.unionByName(asked, allowMissingColumns=True)
            .select(F.struct("user_id", "section").alias("viewer"), "ts", "activity_id", "amount"))
    counted = (trailing_sums(rows, "viewer", "ts", days, wanted=F.col("amount").isNotNull(),
                             values={"n_views": F.when(F.col("amount").isNull(), F.lit(1).cast("long"))})
               .filter("n_views > 0"))

    # A purchase has one row per section here.
    all_views = F.sum("n_views").over(Window.partitionBy("activity_id"))
    part = F.col("amount").cast("double") * F.col("n_views") / F.col("all_views")
    sections = (counted.withColumn("all_views", all_views).groupBy(F.col("viewer.section").alias("section"))
                .agg(F.count(F.lit(1)).alias("n_purchases"), F.sum(part).alias("credited_amount")))
    # One row per section is left here.
    return sections.withColumn("share", F.col("credited_amount") / F.sum("credited_amount").over(Window.partitionBy()))


SECTION_REVENUE_ATTRIBUTION_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
v AS (SELECT user_id, ts, regexp_extract(path, '^/*([^/?]*)', 1) AS section FROM clean WHERE kind = 'page_view'),
x AS (SELECT p.activity_id, p.amount, v.section, count(*) OVER (PARTITION BY p.activity_id) AS n
      FROM clean p JOIN v ON v.user_id = p.user_id AND v.ts BETWEEN p.ts - INTERVAL 168 HOUR AND p.ts
      WHERE p.kind = 'purchase' AND p.amount > 0),
s AS (SELECT section, count(DISTINCT activity_id) AS n_purchases, sum(amount / n) AS credited_amount FROM x GROUP BY section)
SELECT *, credited_amount / sum(credited_amount) OVER () AS share FROM s"""
