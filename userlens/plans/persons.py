"""Persons: the user ids of one identity cluster taken together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlens.plans.activity import MONEY

ADDRESS_FIELDS = ("street", "city", "postcode")


def _latest_filled(field: str, filled: Column) -> Column:
    """The field of the newest member profile that fills it; ties go to the smaller user id."""
    return F.max_by(field, F.when(filled, F.struct("updated_at", -F.col("user_id")))).alias(field)


def person_profiles(clusters: DataFrame, normalized: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per person: a cluster, or a user outside all clusters with a profile or activity.

    ``clusters``, ``normalized`` and ``summary`` are the results of identity
    clustering, profile normalization and the activity summary.
    """
    members = (normalized.join(summary.select("user_id", "n_events", "purchase_amount", "first_seen", "last_seen"), "user_id", "full_outer")
               .join(clusters.select("user_id", "cluster_id"), "user_id", "full_outer")
               .withColumn("person_id", F.coalesce("cluster_id", "user_id")))
    address = F.coalesce(*[F.col(f"address.{f}") for f in ADDRESS_FIELDS]).isNotNull()
    merged = members.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_users"),
        *[_latest_filled(f, F.col(f).isNotNull()) for f in ("email", "display_name", "country", "birth_date")],
        _latest_filled("address", address),
        F.coalesce(F.sum("n_events"), F.lit(0)).alias("n_events"),
        F.coalesce(F.sum(F.col("purchase_amount").cast(MONEY)), F.lit(0)).cast("double").alias("purchase_amount"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    # Tags are made distinct before they are listed, so a large cluster never gathers its members' lists.
    tags = (members.select("person_id", F.explode("tags").alias("tag")).distinct()
            .groupBy("person_id").agg(F.array_sort(F.collect_list("tag")).alias("tags")))
    return merged.join(tags, "person_id", "left").select(
        "person_id", "n_users", "email", "display_name", "country", "birth_date", "address",
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"), "n_events", "purchase_amount", "first_seen", "last_seen")


def cluster_profile_conflicts(clusters: DataFrame, normalized: DataFrame) -> DataFrame:
    """Cluster members with a country or birth date that another member's current profile contradicts.

    A value has an opponent exactly if its cluster holds two different values, so
    the least and greatest of a cluster are compared and no members are paired.
    """
    fields = ("country", "birth_date")
    members = normalized.select("user_id", *fields).join(clusters.select("user_id", "cluster_id"), "user_id")
    ends = members.groupBy("cluster_id").agg(*[(F.min(f) < F.max(f)).alias(f"{f}_differs") for f in fields]).filter(
        "country_differs or birth_date_differs")
    flags = {f"{f}_conflict": F.coalesce(F.col(f).isNotNull() & F.col(f"{f}_differs"), F.lit(False)) for f in fields}
    return (members.join(ends, "cluster_id").withColumns(flags).filter("country_conflict or birth_date_conflict")
            .select("user_id", "cluster_id", *fields, *flags))


# Both queries read the clusters as a table ``identity_clusters``, since SQL cannot state transitive links briefly.
PERSON_PROFILES_SQL = """
WITH m AS (SELECT coalesce(c.cluster_id, n.user_id, s.user_id) AS person_id, coalesce(c.user_id, n.user_id, s.user_id) AS user_id,
                  n.* EXCLUDE (user_id), s.n_events, s.purchase_amount, s.first_seen, s.last_seen
           FROM normalize_profiles n FULL JOIN user_activity_summary s ON s.user_id = n.user_id
           FULL JOIN identity_clusters c ON c.user_id = coalesce(n.user_id, s.user_id)),
t AS (SELECT person_id, list_sort(list(DISTINCT tag)) AS tags FROM (SELECT person_id, unnest(tags) AS tag FROM m) GROUP BY 1)
SELECT person_id, count(*) AS n_users,
       first(email ORDER BY updated_at DESC, user_id) FILTER (WHERE email IS NOT NULL) AS email,
       first(display_name ORDER BY updated_at DESC, user_id) FILTER (WHERE display_name IS NOT NULL) AS display_name,
       first(country ORDER BY updated_at DESC, user_id) FILTER (WHERE country IS NOT NULL) AS country,
       first(birth_date ORDER BY updated_at DESC, user_id) FILTER (WHERE birth_date IS NOT NULL) AS birth_date,
       first(address ORDER BY updated_at DESC, user_id)
         FILTER (WHERE coalesce(address.street, address.city, address.postcode) IS NOT NULL) AS address,
       coalesce(any_value(t.tags), []) AS tags, CAST(coalesce(sum(n_events), 0) AS BIGINT) AS n_events,
       CAST(coalesce(sum(CAST(purchase_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS purchase_amount,
       min(first_seen) AS first_seen, max(last_seen) AS last_seen
FROM m LEFT JOIN t USING (person_id) GROUP BY person_id"""

CLUSTER_PROFILE_CONFLICTS_SQL = """
WITH m AS (SELECT user_id, cluster_id, country, birth_date FROM normalize_profiles JOIN identity_clusters USING (user_id)),
f AS (SELECT *, EXISTS (SELECT 1 FROM m o WHERE o.cluster_id = m.cluster_id AND o.country <> m.country) AS country_conflict,
             EXISTS (SELECT 1 FROM m o WHERE o.cluster_id = m.cluster_id AND o.birth_date <> m.birth_date) AS birth_date_conflict
      FROM m)
SELECT * FROM f WHERE country_conflict OR birth_date_conflict"""
