"""Undirected graphs as edge tables: degrees and connected components.

Components use the alternating large-star / small-star rounds of Kiveris
et al. ("Connected Components in MapReduce and Beyond", 2014): every round
is a groupBy (minimum neighbour per node) and a join, and the number of
rounds grows with the logarithm of the component size, not its diameter.
Each round's edge table is checkpointed to the shared folder, so the plan
stays short and a lost executor only repeats the current round.  Joins in loops
carry a merge hint: a broadcast would take the table through Spark's driver in
every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewell.operators.sequences import nearest_known, split_in_order
from tidewell.session import cut_step

#: A key with more rows than this is joined where its rows are.
TASK_ROWS = 1_000_000


def undirected_edges(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct unordered pairs (a, b), a < b, without self-loops."""
    return links.where(F.col(src) != F.col(dst)).select(
        F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct()


def nodes_of(links: DataFrame, src: str, dst: str) -> DataFrame:
    return links.select(F.col(src).alias("node")).union(links.select(F.col(dst).alias("node"))).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Number of distinct neighbours per node (edges as distinct a < b pairs)."""
    both = edges.select(F.col("a").alias("node")).unionAll(edges.select(F.col("b").alias("node")))
    return both.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))


def spread_join(rows: DataFrame, facts: DataFrame, key: str, weight: str, total: int) -> DataFrame:
    """Join ``facts``, one row per ``key``, to ``rows`` without sending a frequent key to one task.

    ``weight`` is a column of ``facts`` with the number of rows of its key.  The
    facts of keys that would fill a task are broadcast: at ``TASK_ROWS`` rows
    each, a hundred billion rows have a hundred thousand of them at most.  Only
    the other keys are shuffled.  ``total`` is the number of ``rows``, or more:
    if one task can hold them all, no key is frequent.
    """
    if total <= TASK_ROWS:
        return rows.join(facts.hint("merge"), key)
    frequent = F.col(weight) > TASK_ROWS
    often = F.broadcast(facts.where(frequent))
    rest = rows.join(often.select(key), key, "left_anti").join(facts.where(~frequent).hint("merge"), key)
    return rows.join(often, key).unionByName(rest)


def _large_star(e: DataFrame, total: int) -> DataFrame:
    adj = _both_ways(e)
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n"))
    out = spread_join(adj.where(F.col("v") > F.col("u")), m, "u", "n", total).select(F.col("v").alias("x"), F.col("m").alias("y"))
    return out.where(F.col("x") != F.col("y")).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _small_star(e: DataFrame, total: int) -> DataFrame:
    # Orient every edge from the larger to the smaller endpoint.
    down = e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    m = down.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    linked = spread_join(down, m, "u", "n", total).select(F.col("v").alias("x"), F.col("m").alias("y")) \
        .unionAll(m.select(F.col("u").alias("x"), F.col("m").alias("y")))
    return linked.where(F.col("x") != F.col("y")).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _stars_only(e: DataFrame) -> bool:
    """Whether each edge leads from a centre to a node that has no other edge."""
    ends = e.select(F.col("b").alias("node"), F.lit(1).alias("outer"), F.lit(0).alias("centre")).unionAll(
        e.select(F.col("a").alias("node"), F.lit(0).alias("outer"), F.lit(1).alias("centre")))
    roles = ends.groupBy("node").agg(F.sum("outer").alias("outer"), F.max("centre").alias("centre"))
    return roles.where(F.col("outer") + F.col("centre") > 1).isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, component): component = smallest node id of its component."""
    e = cut_step(edges.select("a", "b"))
    # Neither step adds edges.
    total = e.count()
    while not _stars_only(e):
        e = cut_step(_small_star(_large_star(e, total), total))
    owner = e.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.join(owner.hint("merge"), "node", "left").withColumn(
        "component", F.coalesce(F.col("component"), F.col("node")))


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) that connect what ``edges`` connects, without a cycle.

    In each round every component takes its smallest edge to another one, so
    their number halves at least.
    """
    across = cut_step(edges.select("a", "b", F.col("a").alias("ca"), F.col("b").alias("cb")))
    chosen, total = edges.select("a", "b").limit(0), across.count()
    while not across.isEmpty():
        edge = F.struct("a", "b", "ca", "cb").alias("edge")
        ends = across.select(F.col("ca").alias("c"), edge).unionAll(across.select(F.col("cb").alias("c"), edge))
        picks = cut_step(ends.groupBy("c").agg(F.min("edge").alias("edge"), F.count(F.lit(1)).alias("n")))
        new = picks.select("edge.*").distinct()
        chosen = chosen.unionByName(new.select("a", "b"))
        merged = connected_components(new.select(F.least("ca", "cb").alias("a"), F.greatest("ca", "cb").alias("b")).distinct(), picks.select(F.col("c").alias("node")))
        labels = cut_step(merged.join(picks.select(F.col("c").alias("node"), "n").hint("merge"), "node"))
        for end in ("ca", "cb"):
            label = labels.select(F.col("node").alias(end), F.col("component").alias("label"), "n")
            across = spread_join(across, label, end, "n", total).select("a", "b", *[F.col("label" if c == end else c).alias(c) for c in ("ca", "cb")])
        across = cut_step(across.where(F.col("ca") != F.col("cb")))
    return cut_step(chosen)


def _tour(forest: DataFrame, roots: DataFrame, marks: DataFrame) -> DataFrame:
    """A walk around each tree: arcs (s, t) of all edges in both directions, each with the arc after it.

    From an arc into a node the walk goes on to the node's next neighbour, so
    that what lies below an edge is passed between its two arcs.  The walk ends
    where it comes back to the root.  The first arc out of each node carries
    the node: ``nodes`` is 1 there, and ``mark`` its value in ``marks``.
    """
    around = split_in_order(_both_ways(forest), ["u"], ["v"])
    near = cut_step(nearest_known(around, ["u"], ["v"], {"v": F.col("v")}))
    # One row per node.
    firsts = near.where(F.col("v_before").isNull()).select("u", F.col("v").alias("first")).join(marks.withColumnRenamed("node", "u"), "u", "left")
    again = firsts.join(roots.withColumnRenamed("node", "u"), "u", "left_anti").select("u", "first")
    onward = near.where(F.col("v_after").isNotNull()).select("u", "v", F.col("v_after").alias("w")).unionByName(
        near.where(F.col("v_after").isNull()).join(again, "u", "left").select("u", "v", F.col("first").alias("w")))
    carried = firsts.select(F.col("u").alias("s"), F.col("first").alias("t"), F.lit(1).cast("long").alias("nodes"), F.coalesce("mark", F.lit(0)).alias("mark"))
    arcs = onward.select(F.col("v").alias("s"), F.col("u").alias("t"), F.when(F.col("w").isNotNull(), F.col("u")).alias("next_s"), F.col("w").alias("next_t"))
    return arcs.join(carried, ["s", "t"], "left").fillna(0, ["nodes", "mark"])


def _sums_to_the_end(arcs: DataFrame) -> DataFrame:
    """Add ``left``, ``nodes_left`` and ``mark_left``: arcs, nodes and marks after each arc of a walk.

    Each round doubles how far an arc sees, so a walk of n arcs takes log2(n).
    """
    seen = cut_step(arcs.select("s", "t", "next_s", "next_t", F.lit(1).cast("long").alias("left"), F.col("nodes").alias("nodes_left"), F.col("mark").alias("mark_left")))
    while not (going := seen.where(F.col("next_s").isNotNull())).isEmpty():
        ahead = seen.select(F.col("s").alias("next_s"), F.col("t").alias("next_t"), F.col("next_s").alias("far_s"), F.col("next_t").alias("far_t"),
                            F.col("left").alias("l"), F.col("nodes_left").alias("n"), F.col("mark_left").alias("m"))
        jumped = going.join(ahead.hint("merge"), ["next_s", "next_t"]).select(
            "s", "t", F.col("far_s").alias("next_s"), F.col("far_t").alias("next_t"), (F.col("left") + F.col("l")).alias("left"),
            (F.col("nodes_left") + F.col("n")).alias("nodes_left"), F.col("mark_left").bitwiseXOR(F.col("m")).alias("mark_left"))
        seen = cut_step(seen.where(F.col("next_s").isNull()).unionByName(jumped))
    own = arcs.select("s", "t", "nodes", "mark")
    return seen.join(own, ["s", "t"]).select("s", "t", "left", (F.col("nodes_left") - F.col("nodes")).alias("nodes_left"),
                                             F.col("mark_left").bitwiseXOR(F.col("mark")).alias("mark_left"))


def bridges(edges: DataFrame) -> DataFrame:
    """Edges (a, b) on no cycle, and ``cut_off``: nodes in the smaller part that remains without one.

    ``edges`` are distinct pairs a < b.  Only edges of a spanning forest can be
    bridges.  Every other edge puts the same random number on both of its ends;
    below a bridge, each number occurs twice or not at all, so that all of them
    cancel out.  (Others cancel out by chance in one of 2^64 cases.)
    """
    edges = cut_step(edges.select("a", "b"))
    total = edges.count()
    forest = spanning_forest(edges)
    nodes = nodes_of(edges, "a", "b")
    owners = cut_step(connected_components(forest, nodes))
    others = edges.join(forest, ["a", "b"], "left_anti").select("a", "b", F.xxhash64("a", "b", F.lit(7)).alias("mark"))
    marks = others.select(F.col("a").alias("node"), "mark").unionAll(others.select(F.col("b").alias("node"), "mark")).groupBy("node").agg(F.bit_xor("mark").alias("mark"))
    roots = owners.where(F.col("node") == F.col("component")).select("node")
    walk = cut_step(_sums_to_the_end(cut_step(_tour(forest, roots, marks))))
    # An edge's arc towards the root comes second: fewer arcs are left after it.
    back = walk.select(F.col("t").alias("s"), F.col("s").alias("t"), *[F.col(c).alias(f"back_{c}") for c in ("left", "nodes_left", "mark_left")])
    down = walk.join(back, ["s", "t"]).where((F.col("left") > F.col("back_left")) & (F.col("mark_left") == F.col("back_mark_left")))
    below = down.select(F.col("t").alias("node"), F.least("s", "t").alias("a"), F.greatest("s", "t").alias("b"), (F.col("nodes_left") - F.col("back_nodes_left")).alias("below"))
    sizes = owners.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    # Each node lies below one edge, so neither join meets a frequent node.
    placed = spread_join(below.join(owners, "node"), sizes, "component", "size", total)
    return placed.select("a", "b", F.least("below", F.col("size") - F.col("below")).alias("cut_off"))
