"""Minimum spanning forests by contraction of components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom import storage


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """``(edge,)``: the edges that keep all connected vertices connected at the least total weight.

    ``edges`` has ``(edge, src, dst, weight)``, used in both directions.  ``edge`` is unique,
    and of equal weights the smaller one comes first, so the result is unique too.

    Borůvka's method: in every round each component takes its first edge to another one,
    and components joined by these edges become one.  That at least halves them, so the
    rounds grow with the logarithm of the vertices.  Of parallel edges between two
    components only the first goes on, and each component's choice is a ``min`` that
    combines before the shuffle, so a hub is no task's load.
    """
    spark = edges.sparkSession
    work = storage.new_work_dir(spark, "spanning-forest")
    chosen = storage.RoundStore(spark, f"{work}/chosen", keep=None)
    rounds = storage.RoundStore(spark, f"{work}/edges")
    cost = F.struct("weight", "edge").alias("cost")
    left, step = rounds.save(_first_between(edges.select("src", "dst", cost)), 0), 0
    chosen.save(left.limit(0).select("cost.edge"), 0)
    while not left.isEmpty():
        step += 1
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "cost"))
        picked = both.groupBy("src").agg(F.min(F.struct("cost", "dst")).alias("pick")).select("src", F.col("pick.dst").alias("next"), "pick.cost.edge")
        picked = storage.materialize(spark, picked, "picked", work)
        chosen.save(picked.select("edge").distinct(), step)
        roots = _roots(picked.select("src", "next"), storage.RoundStore(spark, f"{work}/roots-{step}"))
        moved = left.join(roots.select("src", F.col("next").alias("a")), "src").join(roots.select(F.col("src").alias("dst"), F.col("next").alias("b")), "dst")
        left = rounds.save(_first_between(moved.select(F.col("a").alias("src"), F.col("b").alias("dst"), "cost")), step)
    return chosen.read_all()


def _first_between(edges: DataFrame) -> DataFrame:
    """The first edge between each two different vertices, with the smaller one as ``src``."""
    ends = edges.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), "cost")
    return ends.groupBy("src", "dst").agg(F.min("cost").alias("cost"))


def _roots(pointers: DataFrame, store: storage.RoundStore) -> DataFrame:
    """``(src, next)`` with ``next`` followed to the end of its chain.

    Chains of picks end in two components that picked the same edge; the smaller is the
    root.  Each round doubles how far a pointer leads.
    """
    back = pointers.select(F.col("src").alias("next"), F.col("next").alias("after"))
    root = (F.col("after") == F.col("src")) & (F.col("src") < F.col("next"))
    pointers, step = store.save(pointers.join(back, "next").select("src", F.when(root, F.col("src")).otherwise(F.col("next")).alias("next")), 0), 0
    while True:
        further = pointers.select(F.col("src").alias("next"), F.col("next").alias("after"))
        step += 1
        jumped = store.save(pointers.join(further, "next").select("src", F.col("after").alias("next"), (F.col("after") != F.col("next")).alias("moved")), step)
        pointers = jumped.select("src", "next")
        if jumped.where("moved").isEmpty():
            return pointers
