"""Choosing sites one after another, so that each serves the most that is not served yet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.graph import Graph

LEVELS = 2048  # steps in which costs are told apart when gains are estimated from above


@dataclass(frozen=True)
class Reach:
    """What each site serves, without listing all pairs that meet over a busy junction.

    ``near`` has ``(site, id, cost)`` for the routes that pass no junction on their way, and
    ``beyond`` has ``(junction, id, cost)`` for all that each junction reaches.  A site also
    serves what lies beyond its near junctions, as far as ``reach`` allows.
    """

    near: DataFrame
    beyond: DataFrame
    reach: int

    def served(self, sites: DataFrame) -> DataFrame:
        """``(site, id)``: all that the given ``sites`` serve."""
        near = self.near.join(sites.select("site"), "site", "left_semi")
        over = near.select("site", F.col("id").alias("junction"), F.col("cost").alias("first")).join(self.beyond, "junction")
        return near.select("site", "id").unionByName(over.where(F.col("first") + F.col("cost") <= self.reach).select("site", "id")).distinct()


def _search(starts: DataFrame, edges: DataFrame, reach: int, folder: str) -> DataFrame:
    """``(site, id, cost)``: the cheapest routes within ``reach`` from each start, for all starts at once."""
    rounds, step = storage.RoundStore(edges.sparkSession, folder), 0
    none = F.lit(None).cast("bigint")
    state = rounds.save(starts.select(F.col("id").alias("site"), "id", F.lit(0).cast("bigint").alias("cost"), none.alias("before")), 0)
    while True:
        better = state.where("before IS NULL OR cost < before").select("site", F.col("id").alias("src"), "cost")
        if better.isEmpty():
            return state.select("site", "id", "cost")
        further = better.join(edges, "src").select("site", F.col("dst").alias("id"), (F.col("cost") + F.col("w")).alias("cost"), none.alias("before"))
        state = state.select("site", "id", "cost", F.col("cost").alias("before")).unionByName(further.where(F.col("cost") <= reach))
        step += 1
        state = rounds.save(state.groupBy("site", "id").agg(F.min("cost").alias("cost"), F.min("before").alias("before")), step)


def within_reach(graph: Graph, reach: int, weight: str = "weight", busy: int = 10_000) -> Reach:
    """For every vertex as a site, all vertices whose cheapest route from it costs at most ``reach``.

    All sites search at once, and only over routes within reach.  A junction that joins more
    than ``busy`` pairs of neighbours is searched from once, for all sites near it, so the rows
    grow with the neighbourhoods and not with the square of a junction's edges.
    """
    spark = graph.vertices.sparkSession
    work = storage.new_work_dir(spark, "reach")
    near = graph.edges.where((F.col("src") != F.col("dst")) & (F.col(weight) <= reach))
    near = near.groupBy("src", "dst").agg(F.min(F.col(weight)).cast("bigint").alias("w"))
    edges = storage.materialize(spark, near, "edges", work)
    ends = edges.select(F.col("src").alias("id"), F.lit(1).alias("outs"), F.lit(0).alias("ins"))
    ends = ends.unionByName(edges.select(F.col("dst").alias("id"), F.lit(0).alias("outs"), F.lit(1).alias("ins")))
    junctions = ends.groupBy("id").agg(F.sum("outs").alias("outs"), F.sum("ins").alias("ins")).where(F.col("outs") * F.col("ins") > busy)
    junctions = storage.materialize(spark, junctions.select("id"), "junctions", work)
    quiet = storage.materialize(spark, edges.join(junctions.withColumnRenamed("id", "src"), "src", "left_anti"), "quiet-edges", work)
    beyond = _search(junctions, edges, reach, f"{work}/beyond").withColumnRenamed("site", "junction")
    return Reach(_search(graph.vertices.select("id"), quiet, reach, f"{work}/near"), beyond, reach)


def _at_most(served: Reach, left: DataFrame) -> DataFrame:
    """``(site, most)``: no site adds more than ``most`` of the worth in ``left``.

    What a site reaches over several ways counts several times, so that sums per junction will do.
    """
    spark, level = left.sparkSession, lambda cost: F.floor(cost * LEVELS / (served.reach + 1)).cast("int").alias("level")
    direct = served.near.join(left, "id").select("site", F.col("worth").alias("most"))
    sums = served.beyond.where("junction <> id").join(left, "id").groupBy("junction", level(F.col("cost"))).agg(F.sum("worth").alias("worth"))
    every = served.beyond.select("junction").distinct().crossJoin(spark.range(LEVELS).select(F.col("id").cast("int").alias("level")))
    so_far = Window.partitionBy("junction").orderBy("level")
    sums = every.join(sums, ["junction", "level"], "left").select("junction", "level", F.sum(F.coalesce("worth", F.lit(0))).over(so_far).alias("most"))
    over = served.near.select("site", F.col("id").alias("junction"), level(served.reach - F.col("cost"))).join(sums, ["junction", "level"])
    return direct.unionByName(over.select("site", "most")).groupBy("site").agg(F.sum("most").alias("most")).where("most > 0")


def best_sites(served: DataFrame | Reach, worth: DataFrame, sites: int) -> DataFrame:
    """``(rank, id, added, total)``: up to ``sites`` sites, each adding the most worth to those before it.

    ``served`` comes from :func:`within_reach` or has ``(site, id)``, what each site would serve,
    and ``worth`` has ``(id, worth)`` in whole numbers.  Ties go to the smaller site.  Choosing
    stops when no site adds anything.

    Each time, all sites get an upper limit of what they add.  Exact sums are taken from the
    highest limit down, until no limit left can beat the best sum.
    """
    spark = worth.sparkSession
    if isinstance(served, DataFrame):
        near = served.select("site", "id", F.lit(0).cast("bigint").alias("cost"))
        served = Reach(near, near.where("false").withColumnRenamed("site", "junction"), 0)
    work = storage.new_work_dir(spark, "best-sites")
    lefts, picks = storage.RoundStore(spark, f"{work}/left"), storage.RoundStore(spark, f"{work}/picks")
    left = lefts.save(worth.where("worth > 0").select("id", F.col("worth").cast("bigint").alias("worth")), 0)
    order, chosen, total = F.struct((-F.col("most")).alias("x"), "site"), [], 0
    for rank in range(1, sites + 1):
        limits, best, some = _at_most(served, left), None, 16
        while True:
            pick = picks.save(limits.orderBy(order).limit(some), rank)
            gains = served.served(pick).join(left, "id").groupBy("site").agg(F.sum("worth").alias("added"))
            exact = F.when(F.col("added").isNotNull(), F.struct((-F.col("added")).alias("x"), "site"))
            row = pick.join(gains, "site", "left").agg(F.min(exact).alias("best"), F.max(order).alias("last")).first()
            best = min((tuple(x) for x in (best, row["best"]) if x is not None), default=None)
            if row["last"] is None or (best is not None and tuple(row["last"]) >= best):
                break
            last = F.struct(F.lit(row["last"]["x"]).alias("x"), F.lit(row["last"]["site"]).alias("site"))
            limits, some = limits.where(order > last), 4 * some
        if best is None:
            break
        added, site = -best[0], best[1]
        total += added
        chosen.append((rank, site, added, total))
        if rank < sites:
            now_served = served.served(served.near.select("site").where(F.col("site") == site)).select("id")
            left = lefts.save(left.join(now_served, "id", "left_anti"), rank)
    id_type = served.near.schema["site"].dataType.simpleString()
    return spark.createDataFrame(chosen, f"rank int, id {id_type}, added bigint, total bigint")
