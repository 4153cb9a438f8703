"""Edges and vertices whose loss splits an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.graph import Graph
from graphloom.operators.components import weakly_connected_components
from graphloom.operators.spanning import minimum_spanning_forest

NEIGHBOUR_PARTS = 1024  # parts of a vertex's neighbours that are put in order apart


def weak_points(graph: Graph) -> DataFrame:
    """``(id, neighbour, cut_off)``: what splits its component when it is lost.

    An edge has its smaller end as ``id``; a vertex has a NULL ``neighbour``.  ``cut_off``
    counts the vertices left outside the largest remaining part.  Direction, repeats and
    self-loops don't matter.

    Tarjan and Vishkin's method (1985), whose rounds grow with the logarithm of the graph and
    not with its diameter: a walk around a spanning forest numbers the vertices so that each
    subtree is one range.  Edges outside the forest tell which tree edges lie on a common
    ring; those form a block.  An edge alone in its block is weak, and so is a vertex
    where blocks meet.
    """
    spark = graph.vertices.sparkSession
    work = storage.new_work_dir(spark, "weak-points")
    links = storage.materialize(spark, graph.undirected_simple().where("src < dst").select("src", "dst"), "links", work)
    groups = storage.materialize(spark, weakly_connected_components(Graph(graph.vertices.select("id"), links)), "groups", work)
    forest = minimum_spanning_forest(links.select(F.struct("src", "dst").alias("edge"), "src", "dst", F.lit(0).alias("weight"))).select("edge.*")
    tree = storage.materialize(spark, _numbered(forest, groups, storage.RoundStore(spark, f"{work}/walk")), "tree", work)

    ends = tree.select("id", "enter", "exit")
    others = links.join(forest, ["src", "dst"], "left_anti")
    for end in ("src", "dst"):
        others = others.join(ends.select(F.col("id").alias(end), F.struct("enter", "exit").alias(f"{end}_at")), end)
    others = storage.materialize(spark, others, "other-links", work)
    blocks = storage.materialize(spark, _blocks(tree, others), "blocks", work)

    below = ((F.col("enter") - F.col("exit") + 1) / 2).cast("bigint").alias("below")
    sides = tree.join(blocks, "id").select("id", "parent", "size", "block", "edges", below)
    edge = sides.where("edges = 1").select(
        F.least("id", "parent").alias("id"), F.greatest("id", "parent").alias("neighbour"), F.least("below", F.col("size") - F.col("below")).alias("cut_off")
    )
    own = blocks.select(F.col("id").alias("parent"), F.col("block").alias("own"))
    parts = sides.groupBy("parent", "block").agg(F.sum("below").alias("part"), F.first("size").alias("size")).join(own, "parent", "left")
    parted = parts.where("NOT (block <=> own)").groupBy("parent").agg(F.max("part").alias("largest"), F.sum("part").alias("all"), F.first("size").alias("size"))
    rest = F.col("size") - 1 - F.col("all")
    vertex = parted.select(
        F.col("parent").alias("id"), F.lit(None).cast(dict(edge.dtypes)["neighbour"]).alias("neighbour"), (F.col("size") - 1 - F.greatest("largest", rest)).alias("cut_off")
    )
    return edge.unionByName(vertex.where("cut_off > 0"))


def _numbered(forest: DataFrame, groups: DataFrame, store: storage.RoundStore) -> DataFrame:
    """``(id, parent, component, size, enter, exit)``: the vertices numbered along a walk.

    The walk passes every tree edge once each way, and counts its steps down to 0.  What is
    below a vertex is entered at steps in ``(exit, enter]``.
    """
    spark = forest.sparkSession
    both = forest.unionByName(forest.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    # The neighbours of a vertex in a ring. They are ordered in parts, which bounds what one task sorts.
    both = both.withColumn("part", F.pmod(F.hash("dst"), F.lit(NEIGHBOUR_PARTS)))
    around = Window.partitionBy("src").orderBy("part")
    firsts = both.groupBy("src", "part").agg(F.min("dst").alias("first")).select("src", "part", F.lead("first").over(around).alias("first_after"), F.min(F.struct("part", "first")).over(Window.partitionBy("src")).alias("start"))
    ring = both.select("*", F.lead("dst").over(Window.partitionBy("src", "part").orderBy("dst")).alias("after")).join(firsts, ["src", "part"])
    ring = ring.join(groups.select(F.col("id").alias("src"), "component"), "src")
    # A walk that comes from "dst" leaves "src" for the next neighbour in its ring; it ends where the root's ring closes.
    closing = F.when(F.col("src") != F.col("component"), F.col("start.first"))
    turns = ring.select(F.col("dst").alias("came"), F.col("src").alias("at"), F.coalesce("after", "first_after", closing).alias("to"))
    turns = storage.materialize(spark, turns.withColumn("step", F.monotonically_increasing_id()), "turns", store.folder)
    following = turns.select(F.col("came").alias("at"), F.col("at").alias("to"), F.col("step").alias("next"))
    walk = turns.join(following, ["at", "to"], "left").select("step", "next", F.when(F.col("next").isNull(), 0).otherwise(1).cast("bigint").alias("left"))
    walk, step = store.save(walk, 0), 0
    while not walk.where("next IS NOT NULL").isEmpty():
        further = walk.select(F.col("step").alias("next"), F.col("next").alias("after"), F.col("left").alias("more"))
        step += 1
        walk = store.save(walk.join(further, "next", "left").select("step", F.col("after").alias("next"), (F.col("left") + F.coalesce("more", F.lit(0))).alias("left")), step)
    passed = turns.join(walk, "step").groupBy(F.least("came", "at").alias("a"), F.greatest("came", "at").alias("b"))
    down = passed.agg(F.max(F.struct("left", "came", "at")).alias("down"), F.min("left").alias("exit"))
    entered = down.select(F.col("down.at").alias("id"), F.col("down.came").alias("parent"), F.col("down.left").alias("enter"), "exit")
    whole = groups.join(entered, "id", "left")
    return whole.select("id", "parent", "component", "size", F.coalesce("enter", 2 * F.col("size") - 2).alias("enter"), F.coalesce("exit", F.lit(-1)).alias("exit"))


def _blocks(tree: DataFrame, others: DataFrame) -> DataFrame:
    """``(id, block, edges)``: the block of the tree edge above each vertex, with its number of tree edges."""
    inner = tree.where("parent IS NOT NULL")
    unrelated = others.where("NOT (dst_at.enter > src_at.exit AND dst_at.enter <= src_at.enter) AND NOT (src_at.enter > dst_at.exit AND src_at.enter <= dst_at.enter)")
    above = inner.select(F.col("id").alias("parent"), F.col("enter").alias("parent_enter"), F.col("exit").alias("parent_exit"))
    leaving = inner.join(_farthest_below(tree, others), "id").join(above, "parent").where("low < parent_exit OR high > parent_enter")
    joined = unrelated.select("src", "dst").unionByName(leaving.select(F.col("id").alias("src"), F.col("parent").alias("dst")))
    found = weakly_connected_components(Graph(inner.select("id"), joined))
    return found.select("id", F.col("component").alias("block"), F.col("size").alias("edges"))


def _farthest_below(tree: DataFrame, others: DataFrame) -> DataFrame:
    """``(id, low, high)``: the first and last number that links outside the forest reach from below each vertex.

    The extremes are kept for ranges of 1, 2, 4, ... numbers; two of each size at most make up
    any range.
    """
    reached = others.select(F.col("src").alias("id"), F.col("dst_at.enter").alias("to")).unionByName(others.select(F.col("dst").alias("id"), F.col("src_at.enter").alias("to")))
    extremes = reached.groupBy("id").agg(F.min("to").alias("low"), F.max("to").alias("high"))
    levels = F.explode(F.sequence(F.lit(0), F.ceil(F.log2(2 * F.col("size"))).cast("int"))).alias("level")
    ranges = (
        tree.join(extremes, "id").select("component", "enter", "low", "high", levels)
        .groupBy("component", "level", F.expr("shiftright(enter, level)").alias("range")).agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    spans = tree.where("parent IS NOT NULL").select("id", "component", "enter", "exit", levels)
    spans = spans.select("id", "component", "level", F.expr("shiftright(exit + shiftleft(1L, level) - 1, level)").alias("a"), F.expr("shiftright(enter + 1, level)").alias("b")).where("a < b")
    wanted = spans.select("id", "component", "level", F.explode(F.array(F.when(F.col("a") % 2 == 1, F.col("a")), F.when(F.col("b") % 2 == 1, F.col("b") - 1))).alias("range"))
    return wanted.where("range IS NOT NULL").join(ranges, ["component", "level", "range"]).groupBy("id").agg(F.min("low").alias("low"), F.max("high").alias("high"))
