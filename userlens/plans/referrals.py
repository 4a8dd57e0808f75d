"""The referral graph: chains to the founding account, reach, and influence.

Each account points to at most one referrer, so the referral graph is a
functional graph: trees of referrals whose roots are accounts without a
usable referrer, plus possible referral cycles.  All three reports rest
on :func:`userlens.operators.graph.chain_ends`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlens.operators.graph import accumulate_up, chain_ends, cycle_series

PAGERANK_DAMPING = 0.85


def referral_edges(accounts: DataFrame, allow_self: bool = True) -> DataFrame:
    """(id, next) for accounts whose referrer has an accounts row."""
    known = accounts.select(F.col("user_id").alias("next"))
    edges = (accounts.filter(F.col("referrer_id").isNotNull())
             .select(F.col("user_id").alias("id"), F.col("referrer_id").alias("next"))
             .join(known, "next", "left_semi"))
    if not allow_self:
        edges = edges.filter(F.col("id") != F.col("next"))
    return edges.select("id", "next")


def _nodes(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("user_id").alias("id"))


def referral_roots(accounts: DataFrame) -> DataFrame:
    """Per account: the account that started its referral chain, the depth, and whether a cycle stopped it.

    A chain that runs into a cycle stops at the cycle node just before the
    one it entered by, after walking the tail and the whole cycle.
    """
    anchors, cycles = chain_ends(_nodes(accounts), referral_edges(accounts))
    info = cycles.select(F.col("id").alias("anchor"), "pred", "cycle_len")
    joined = anchors.join(info, "anchor", "left")
    on_cycle = F.col("pred").isNotNull()
    return joined.select(
        F.col("id").alias("user_id"),
        F.when(on_cycle, F.col("pred")).otherwise(F.col("anchor")).alias("root_id"),
        (F.col("dist") + F.when(on_cycle, F.col("cycle_len") - 1).otherwise(0)).cast("int").alias("depth"),
        on_cycle.alias("in_cycle"))


def referral_reach(accounts: DataFrame) -> DataFrame:
    """Per referring account: direct referrals and all accounts whose chain passes through it."""
    anchors, cycles = chain_ends(_nodes(accounts), referral_edges(accounts))
    sizes = accumulate_up(anchors, 1.0)
    ring = cycles.join(sizes, "id")
    ring_totals = ring.groupBy("cycle_id").agg(F.sum("value").alias("_ring"))
    ring_reach = ring.join(ring_totals, "cycle_id").select("id", (F.col("_ring") - 1).alias("_ring_reach"))
    reach = (sizes.join(ring_reach, "id", "left")
             .select(F.col("id").alias("user_id"),
                     F.coalesce("_ring_reach", F.col("value") - 1).cast("long").alias("n_total")))
    direct = (accounts.filter(F.col("referrer_id").isNotNull() & (F.col("referrer_id") != F.col("user_id")))
              .groupBy(F.col("referrer_id").alias("user_id")).agg(F.count(F.lit(1)).alias("n_direct")))
    return direct.join(reach, "user_id").select("user_id", "n_direct", "n_total")


def referral_influence(accounts: DataFrame, damping: float = PAGERANK_DAMPING) -> DataFrame:
    """PageRank of every account, edges pointing from an account to its referrer.

    On a functional graph the PageRank fixed point has a closed form: every
    account's score is c * g, where g sums damping^k over the accounts k
    referral steps below it (around cycles, an infinite geometric series),
    and c normalizes the scores to sum to 1.  Dangling accounts and uniform
    teleport only shift c.  This replaces a hundred power-iteration rounds
    by doubling rounds up the trees and around the cycles.
    """
    anchors, cycles = chain_ends(_nodes(accounts), referral_edges(accounts, allow_self=False))
    masses = accumulate_up(anchors, damping)
    rings = cycle_series(cycles, masses, damping)
    mass = (masses.join(rings.select("id", F.col("value").alias("_ring")), "id", "left")
            .select("id", F.coalesce("_ring", "value").alias("mass")))
    total = mass.agg(F.sum("mass")).scalar()
    return mass.select(F.col("id").alias("user_id"), (F.col("mass") / total).alias("score"))


# Expected-result SQL: walks every chain explicitly, keeping the visited path.
REFERRAL_WALK = """e AS (SELECT user_id AS id, referrer_id AS nxt FROM accounts
      WHERE referrer_id IN (SELECT user_id FROM accounts)),
walk(start, cur, path, depth) AS (
  SELECT user_id, user_id, [user_id], 0 FROM accounts
  UNION ALL
  SELECT w.start, e.nxt, list_append(w.path, e.nxt), w.depth + 1
  FROM walk w JOIN e ON e.id = w.cur WHERE NOT list_contains(w.path, e.nxt))"""

REFERRAL_ROOTS_SQL = f"""WITH RECURSIVE {REFERRAL_WALK},
last AS (SELECT start, arg_max(cur, depth) AS root_id, max(depth) AS depth, arg_max(path, depth) AS path
         FROM walk GROUP BY start)
SELECT l.start AS user_id, l.root_id, CAST(l.depth AS INTEGER) AS depth,
       coalesce(list_contains(l.path, e.nxt), false) AS in_cycle
FROM last l LEFT JOIN e ON e.id = l.root_id"""

REFERRAL_REACH_SQL = f"""WITH RECURSIVE {REFERRAL_WALK},
d AS (SELECT referrer_id AS user_id, count(*) AS n_direct FROM accounts
      WHERE referrer_id IS NOT NULL AND referrer_id <> user_id GROUP BY 1),
t AS (SELECT cur AS user_id, count(DISTINCT start) AS n_total FROM walk WHERE start <> cur GROUP BY 1)
SELECT d.user_id, d.n_direct, coalesce(t.n_total, 0) AS n_total
FROM d JOIN accounts a ON a.user_id = d.user_id LEFT JOIN t ON t.user_id = d.user_id"""
