"""Iterative graph algorithms on DataFrames.

Two graph shapes occur in user data:

* a *functional graph*, where every node points to at most one other node
  (an account and its referrer).  Chains are followed by pointer doubling,
  so a chain of length n takes log2(n) join rounds, and cycles are found
  without walking them.
* an undirected *link graph* (users sharing an e-mail or a session), whose
  connected components are found by min-label propagation with pointer
  jumping.

Each round is a join plus an aggregation on the node table.  Rounds cut
their lineage with reliable checkpoints in the session's checkpoint folder,
so a lost executor only recomputes the current round.  A node that many
others point to becomes a hot join key; adaptive execution's skew-join
handling splits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlens.session import work_dir


def _materialize(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _jump(ptrs: DataFrame) -> DataFrame:
    """One doubling round on (id, ptr): ptr moves to ptr's ptr when that exists."""
    a, b = ptrs.alias("a"), ptrs.alias("b")
    return a.join(b, F.col("a.ptr") == F.col("b.id"), "left").select(
        F.col("a.id").alias("id"), F.coalesce(F.col("b.ptr"), F.col("a.ptr")).alias("ptr"),
        F.col("b.id").isNotNull().alias("moved"))


def _double(edges: DataFrame) -> tuple[DataFrame, int]:
    """Pointer doubling on (id, next) edges: (id, ptr, dist) and the number of live pointers left.

    Round k moves every pointer 2^k steps, adding up the steps in ``dist``.
    The pointers that still sit on a node with an edge form a shrinking
    set; once a round leaves it the same size, the 2^k-th successor maps
    the set onto itself, which only cycle nodes allow, so the set is
    exactly the cycle nodes.  Without cycles the rounds stop as soon as
    every chain has ended, and ``ptr``/``dist`` are then each chain's end
    and length.
    """
    with_edge = edges.select(F.col("id").alias("ptr"))
    state = _materialize(edges.select("id", F.col("next").alias("ptr"), F.lit(1).alias("dist")))
    live = state.join(with_edge, "ptr", "left_semi").select("ptr").distinct().count()
    while live:
        a, b = state.alias("a"), state.alias("b")
        state = _materialize(a.join(b, F.col("a.ptr") == F.col("b.id"), "left").select(
            F.col("a.id").alias("id"), F.coalesce(F.col("b.ptr"), F.col("a.ptr")).alias("ptr"),
            (F.col("a.dist") + F.coalesce(F.col("b.dist"), F.lit(0))).alias("dist")))
        shrunk = state.join(with_edge, "ptr", "left_semi").select("ptr").distinct().count()
        if shrunk == live:
            break
        live = shrunk
    return state, live


def cycle_nodes(edges: DataFrame) -> DataFrame:
    """Nodes lying on a cycle of a functional graph given as (id, next) edges."""
    state, _ = _double(edges)
    with_edge = edges.select(F.col("id").alias("ptr"))
    return state.join(with_edge, "ptr", "left_semi").select(F.col("ptr").alias("id")).distinct()


def cycle_members(edges: DataFrame, on_cycle: DataFrame) -> DataFrame:
    """For cycle nodes: (id, cycle_id = smallest id of its cycle, cycle_len, pred = node pointing to it)."""
    ring = edges.join(on_cycle, "id", "left_semi").select("id", "next")
    state = _materialize(ring.select("id", F.col("next").alias("ptr"), F.least("id", "next").alias("label")))
    while True:
        a, b = state.alias("a"), state.alias("b")
        nxt = _materialize(a.join(b, F.col("a.ptr") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.col("b.ptr").alias("ptr"),
            F.least(F.col("a.label"), F.col("b.label")).alias("label"),
            (F.col("b.label") < F.col("a.label")).alias("changed")))
        state = nxt.select("id", "ptr", "label")
        if nxt.filter("changed").limit(1).count() == 0:
            break
    sizes = state.groupBy("label").agg(F.count(F.lit(1)).alias("cycle_len"))
    preds = ring.select(F.col("next").alias("id"), F.col("id").alias("pred"))
    return (state.select("id", F.col("label").alias("cycle_id"))
            .join(sizes, F.col("cycle_id") == F.col("label")).drop("label")
            .join(preds, "id"))


def forest_anchors(edges: DataFrame) -> DataFrame:
    """(id, anchor, dist) for an acyclic functional graph given as (id, next) edges.

    ``anchor`` is the end of the node's chain and ``dist`` the number of
    steps to it.  Only nodes with an edge appear.
    """
    state = _materialize(edges.select("id", F.col("next").alias("ptr"), F.lit(1).alias("dist")))
    while True:
        a, b = state.alias("a"), state.alias("b")
        nxt = _materialize(a.join(b, F.col("a.ptr") == F.col("b.id"), "left").select(
            F.col("a.id").alias("id"), F.coalesce(F.col("b.ptr"), F.col("a.ptr")).alias("ptr"),
            (F.col("a.dist") + F.coalesce(F.col("b.dist"), F.lit(0))).alias("dist"),
            F.col("b.id").isNotNull().alias("moved")))
        state = nxt.select("id", "ptr", "dist")
        if nxt.filter("moved").limit(1).count() == 0:
            break
    return state.select("id", F.col("ptr").alias("anchor"), "dist")


def chain_ends(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow every node's chain in a functional graph.

    ``nodes`` holds ``id``; ``edges`` holds (id, next) with both ends in
    ``nodes``.  Returns (anchors, cycles): anchors has one row per node
    with (id, anchor, dist, parent), where the chain is cut where it
    enters a cycle, so ``anchor`` is either a node without an edge or a
    cycle node, ``dist`` the steps to it and ``parent`` the next node
    before the cut; cycles is the result of :func:`cycle_members`.
    """
    state, live = _double(edges)
    parents = edges.select("id", F.col("next").alias("parent"))
    if live == 0:
        cycles = edges.sparkSession.createDataFrame([], "id long, cycle_id long, cycle_len long, pred long")
        reached = state.select("id", F.col("ptr").alias("anchor"), "dist")
        tree_parents = parents
    else:
        with_edge = edges.select(F.col("id").alias("ptr"))
        on_cycle = _materialize(state.join(with_edge, "ptr", "left_semi")
                                .select(F.col("ptr").alias("id")).distinct())
        cycles = _materialize(cycle_members(edges, on_cycle))
        tree_edges = edges.join(on_cycle, "id", "left_anti")
        reached = forest_anchors(tree_edges)
        tree_parents = tree_edges.select("id", F.col("next").alias("parent"))
    anchors = (nodes.select("id").join(reached, "id", "left").join(tree_parents, "id", "left")
               .select("id", F.coalesce("anchor", "id").alias("anchor"),
                       F.coalesce("dist", F.lit(0)).alias("dist"), "parent"))
    return _materialize(anchors), cycles


def accumulate_up(anchors: DataFrame, factor: float = 1.0) -> DataFrame:
    """(id, value) with value(v) = 1 + factor * sum of value over v's children, in the cut forest.

    Doubling: after k rounds a node holds what lies fewer than 2^k steps below it, and passes that on
    to the node 2^k steps above.  A tree of depth n takes log2(n) rounds, and
    nodes whose chain has ended send nothing more.
    """
    depth = anchors.agg(F.max("dist")).first()[0] or 0
    values = anchors.select("id", F.lit(1.0).alias("value"))
    above = anchors.filter(F.col("parent").isNotNull()).select("id", F.col("parent").alias("ptr"))
    rounds = depth.bit_length()
    for k in range(rounds):
        passed = above.join(values, "id").groupBy(F.col("ptr").alias("id")).agg(F.sum("value").alias("_passed"))
        values = _materialize(values.join(passed, "id", "left").select(
            "id", (F.col("value") + F.lit(factor ** 2**k) * F.coalesce("_passed", F.lit(0.0))).alias("value")))
        if k < rounds - 1:
            a, b = above.alias("a"), above.alias("b")
            above = _materialize(a.join(b, F.col("a.ptr") == F.col("b.id")).select("a.id", "b.ptr"))
    return values


def cycle_series(cycles: DataFrame, local: DataFrame, damping: float, tolerance: float = 1e-18) -> DataFrame:
    """(id, value) with value(c) = sum over j >= 0 of damping^j * local(pred^j(c)) around c's cycle.

    Doubling: after k rounds each node holds the first 2^k terms, and the
    rounds stop once damping^(2^k) is below ``tolerance``.
    """
    if cycles.isEmpty():
        return cycles.select("id", F.lit(0.0).alias("value"))
    state = _materialize(cycles.select("id", F.col("pred").alias("ptr")).join(
        local.select("id", F.col("value").alias("acc")), "id"))
    weight = damping
    while True:
        a, b = state.alias("a"), state.alias("b")
        state = _materialize(a.join(b, F.col("a.ptr") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.col("b.ptr").alias("ptr"),
            (F.col("a.acc") + F.lit(weight) * F.col("b.acc")).alias("acc")))
        weight = weight * weight
        if weight < tolerance:
            break
    return state.select("id", F.col("acc").alias("value"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component = smallest id in its component) for undirected (a, b) links.

    Min-label propagation with pointer jumping: each round every node takes
    the smallest label among itself and its neighbours, then jumps to its
    label's label.  Rounds stop when no label changes.
    """
    both = (links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst")))
            .filter(F.col("src") != F.col("dst")).distinct())
    both = _materialize(both)
    labels = _materialize(both.select(F.col("src").alias("id")).distinct().withColumn("label", F.col("id")))
    while True:
        offered = (both.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("l")), "dst")
                   .groupBy(F.col("src").alias("id")).agg(F.min("l").alias("offer")))
        improved = (labels.join(offered, "id", "left")
                    .select("id", F.least("label", F.coalesce("offer", "label")).alias("label")))
        jumped = (improved.alias("a").join(improved.alias("b"), F.col("a.label") == F.col("b.id"), "left")
                  .select(F.col("a.id").alias("id"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        compared = _materialize(jumped.join(labels.select("id", F.col("label").alias("old")), "id")
                                .withColumn("changed", F.col("label") != F.col("old")))
        labels = compared.select("id", "label")
        if compared.filter("changed").limit(1).count() == 0:
            break
    return labels.select("id", F.col("label").alias("component"))
