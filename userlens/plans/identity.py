"""Identity resolution: user ids that likely belong to one person.

Two ids are linked when their normalized e-mails are equal or when both
appear in one client session.  Instead of linking every pair inside an
e-mail or session group, each member is linked to the group's smallest id
(a star), which keeps the link count linear in the group size; the
connected components are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlens.operators.graph import connected_components


def _star_links(members: DataFrame, group: str) -> DataFrame:
    hub = members.groupBy(group).agg(F.min("user_id").alias("_hub"))
    return (members.join(hub, group).filter(F.col("user_id") != F.col("_hub"))
            .select(F.col("user_id").alias("a"), F.col("_hub").alias("b")))


def identity_clusters(normalized: DataFrame, events: DataFrame) -> DataFrame:
    """Users in clusters of two or more: cluster_id = smallest member id, cluster_size.

    ``events`` may keep redelivered copies: only distinct (session, user) pairs are used.
    """
    by_email = normalized.filter(F.col("email").isNotNull()).select("email", "user_id")
    by_session = (events.filter(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
                  .select("session_id", "user_id").distinct())
    links = _star_links(by_email, "email").unionByName(_star_links(by_session, "session_id"))
    components = connected_components(links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component").filter(F.col("cluster_size") >= 2)
            .select(F.col("id").alias("user_id"), F.col("component").alias("cluster_id"), "cluster_size"))
