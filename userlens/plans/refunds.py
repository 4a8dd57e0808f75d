"""Refund abuse: users who take back much of what they buy."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlens.operators.trailing import trailing_sums
from userlens.plans import sql

# A refund is in breach if refunds exceed this share of the purchases in so many days up to it.
REFUND_SHARE = Decimal("0.5")
REFUND_DAYS = 30
# Finer than cents, so that no amount is changed before it is added.
AMOUNT = "decimal(20,6)"


def refund_abuse(events: DataFrame, share: Decimal = REFUND_SHARE, days: int = REFUND_DAYS) -> DataFrame:
    """Users with a refund in breach: (user_id, n_breaches, first_breach, max_refunded).

    ``events`` must hold one row per activity_id.  A refund without any purchase in its window is always in breach.
    """
    amount = F.col("amount").cast(AMOUNT)
    paid = events.filter((F.col("kind") == "purchase") & F.col("amount").isNotNull()).select("user_id", "ts", "amount")
    sums = trailing_sums(paid, "user_id", "ts", days, wanted=F.col("amount") < 0, values={
        "refunded": F.when(amount < 0, -amount), "purchased": F.when(amount > 0, amount)})
    return (sums.filter(F.col("refunded") > F.col("purchased") * F.lit(share))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_breaches"), F.min("ts").alias("first_breach"),
                                    F.max("refunded").cast("double").alias("max_refunded")))


REFUND_ABUSE_SQL = f"""WITH {sql.CLEAN_ACTIVITY},
paid AS (SELECT user_id, ts, CAST(amount AS DECIMAL(18, 6)) AS amount FROM clean
         WHERE kind = 'purchase' AND user_id IS NOT NULL AND amount IS NOT NULL),
sums AS (SELECT *, coalesce(sum(-amount) FILTER (WHERE amount < 0) OVER w, 0) AS refunded,
                coalesce(sum(amount) FILTER (WHERE amount > 0) OVER w, 0) AS purchased
         FROM paid WINDOW w AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND CURRENT ROW))
SELECT user_id, count(*) AS n_breaches, min(ts) AS first_breach, CAST(max(refunded) AS DOUBLE) AS max_refunded
FROM sums WHERE amount < 0 AND 2 * refunded > purchased GROUP BY user_id"""
