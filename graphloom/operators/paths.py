"""Single-source and multi-source shortest paths over weighted directed edges.

All loops are frontier Bellman-Ford written as :func:`pregel` programs: only
vertices whose distance just improved send, messages are merged by ``min`` on
the map side, and a destination keeps a message only if it improves on its
state.  Costs are 64-bit; NULL means unreachable.  Weights must be non-NULL and
non-negative (zero is allowed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom import storage
from graphloom.graph import Graph
from graphloom.operators.messaging import pregel

# Lexicographic (cost, hops) pairs are packed into one decimal so the merge is a
# plain min that Spark hash-aggregates (a struct min would need a sort).
_HOPS_SPAN = 10**12
_PACKED = T.DecimalType(38, 0)


def require_vertex(vertices: DataFrame, source) -> None:
    """Raise if ``source`` is not a vertex id."""
    if vertices.where(F.col("id") == F.lit(source)).limit(1).count() == 0:
        raise ValueError(f"source {source!r} is not a vertex")


def _check_weights(edges: DataFrame, weight: str) -> None:
    bad = edges.where(F.col(weight).isNull() | (F.col(weight) < 0)).limit(1).collect()
    if bad:
        raise ValueError(f"edge weights must be non-negative and not NULL; found {bad[0][weight]!r}")


def init_distances(vertices: DataFrame, source) -> DataFrame:
    """``(id, cost)``: 0 at the source, NULL (unknown) elsewhere."""
    return vertices.select("id", F.when(F.col("id") == F.lit(source), F.lit(0).cast("bigint")).alias("cost"))


def _weighted(graph: Graph, weight: str) -> Graph:
    edges = graph.edges.select("src", "dst", F.col(weight).cast("bigint").alias("w"))
    return Graph(graph.vertices.select("id"), edges)


def shortest_path_costs(graph: Graph, source, weight: str = "weight", check: bool = True, store: storage.RoundStore | None = None) -> DataFrame:
    """``(id, cost)`` for every vertex: the cheapest directed route from ``source``."""
    require_vertex(graph.vertices, source)
    if check:
        _check_weights(graph.edges, weight)
    g = _weighted(graph, weight)
    state = pregel(
        g,
        init=F.when(F.col("id") == F.lit(source), F.lit(0).cast("bigint")),
        send=F.col("src.state") + F.col("edge.w"),
        merge=F.min,
        update=lambda s, m: F.least(s, m),
        dst_state=False,
        store=store,
    )
    return state.select("id", F.col("state").alias("cost"))


def shortest_path_tree(
    graph: Graph, source, weight: str = "weight", check: bool = True, store: storage.RoundStore | None = None, start: DataFrame | None = None
) -> DataFrame:
    """``(id, cost, hops, predecessor)``.

    ``hops`` is the fewest edges among cheapest routes (found by minimising
    the pair (cost, hops), which also keeps zero-weight cycles out of the
    tree); ``predecessor`` is the smallest id one hop nearer on such a route.
    ``start`` may give ``(id, cost, hops)`` of routes that are known to exist, so that only
    what is still to improve takes rounds.
    """
    require_vertex(graph.vertices, source)
    if check:
        _check_weights(graph.edges, weight)
    g = _weighted(graph, weight)
    span = F.lit(_HOPS_SPAN).cast(_PACKED)
    vertices, init = g.vertices, F.when(F.col("id") == F.lit(source), F.lit(0).cast(_PACKED))
    if start is not None:
        known = (F.col("cost").cast(_PACKED) * span + F.col("hops").cast(_PACKED)).cast(_PACKED)
        vertices, init = vertices.join(start.select("id", known.alias("known")), "id", "left"), F.coalesce(init, "known")
    state = pregel(
        Graph(vertices, g.edges),
        init=init,
        send=F.col("src.state") + F.col("edge.w").cast(_PACKED) * span + F.lit(1).cast(_PACKED),
        merge=F.min,
        update=lambda s, m: F.least(s, m),
        dst_state=False,
        store=store,
    )
    dist = state.select(
        "id",
        F.floor(F.col("state") / span).cast("bigint").alias("cost"),
        F.pmod(F.col("state"), span).cast("int").alias("hops"),
    )
    reached = dist.where(F.col("cost").isNotNull())
    tight = (
        g.edges.join(reached.select(F.col("id").alias("src"), F.col("cost").alias("sc"), F.col("hops").alias("sh")), "src")
        .join(reached.select(F.col("id").alias("dst"), F.col("cost").alias("dc"), F.col("hops").alias("dh")), "dst")
        .where((F.col("sc") + F.col("w") == F.col("dc")) & (F.col("sh") + 1 == F.col("dh")))
        .groupBy("dst")
        .agg(F.min("src").alias("predecessor"))
    )
    return dist.join(tight.withColumnRenamed("dst", "id"), "id", "left").select("id", "cost", "hops", "predecessor")


def intact_routes(tree: DataFrame, graph: Graph, weight: str = "weight") -> DataFrame:
    """``(id, cost, hops)`` of the routes in ``tree`` that ``graph`` still has at the same cost.

    ``tree`` comes from :func:`shortest_path_tree` on an earlier state of the graph.  A route
    is lost if any of its steps is; looking twice as far up the tree each round finds that
    out in few rounds.
    """
    spark = tree.sparkSession
    store = storage.RoundStore(spark, storage.new_work_dir(spark, "intact-routes"))
    reached = tree.where(F.col("cost").isNotNull())
    above = reached.select(F.col("id").alias("predecessor"), F.col("cost").alias("above"))
    last = reached.join(above, "predecessor").select(F.col("predecessor").alias("src"), F.col("id").alias("dst"), (F.col("cost") - F.col("above")).alias("w"))
    edges = graph.edges.select("src", "dst", F.col(weight).cast("bigint").alias("w"))
    kept = last.join(edges, ["src", "dst", "w"], "left_semi").select(F.col("dst").alias("id"), F.lit(True).alias("kept"))
    state = reached.join(kept, "id", "left").select(
        "id", "cost", "hops", F.col("predecessor").alias("up"), (F.col("predecessor").isNull() | F.col("kept").isNotNull()).alias("intact")
    )
    state, step = store.save(state, 0), 0
    while not state.where("intact AND up IS NOT NULL").isEmpty():
        further = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("intact").alias("up_intact"))
        step += 1
        joined = state.join(further, "up", "left")
        state = store.save(joined.select("id", "cost", "hops", F.col("next").alias("up"), (F.col("intact") & F.coalesce("up_intact", F.lit(True))).alias("intact")), step)
    return state.where("intact").select("id", "cost", "hops")


def paths_from_tree(tree: DataFrame, names: DataFrame | None = None, store: storage.RoundStore | None = None) -> DataFrame:
    """``(id, path[, path_names])`` from a predecessor tree by pointer doubling.

    Each row holds the route from (but excluding) its ``anc`` to itself; every
    round replaces ``anc`` by the ancestor's ``anc`` and prepends its route, so
    the longest route of h hops is complete after about log2(h) rounds.
    Unreachable vertices (NULL cost) get NULL paths.  A ``store`` of a stopped run on the
    same tree resumes after its last completed round.
    """
    spark = tree.sparkSession
    store = store or storage.RoundStore(spark, storage.new_work_dir(spark, "paths"))
    reached = tree.where(F.col("cost").isNotNull())
    cols = [F.col("id"), F.col("predecessor").alias("anc"), F.array("id").alias("path")]
    if names is not None:
        reached = reached.join(names.select("id", "name"), "id", "left")
        cols.append(F.array(F.col("name")).alias("path_names"))
    step, state = store.latest() or (0, None)
    if state is None:
        state = store.save(reached.select(*cols), 0)
    while state.where(F.col("anc").isNotNull()).limit(1).count() > 0:
        up_cols = [F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("path").alias("up")]
        if names is not None:
            up_cols.append(F.col("path_names").alias("up_names"))
        up = state.select(*up_cols)
        joined = state.join(up, "anc", "left")
        linked = F.col("anc").isNotNull()
        out = [
            F.col("id"),
            F.when(linked, F.col("anc2")).alias("anc"),
            F.when(linked, F.concat("up", "path")).otherwise(F.col("path")).alias("path"),
        ]
        if names is not None:
            out.append(F.when(linked, F.concat("up_names", "path_names")).otherwise(F.col("path_names")).alias("path_names"))
        step += 1
        state = store.save(joined.select(*out), step)
    keep = ["id", "path"] + (["path_names"] if names is not None else [])
    return tree.select("id").join(state.select(*keep), "id", "left")


def shortest_paths(graph: Graph, source, weight: str = "weight", names: DataFrame | None = None) -> DataFrame:
    """``(id, cost, path[, path_names])``: whole cheapest routes, source first."""
    tree = shortest_path_tree(graph, source, weight)
    spark = graph.vertices.sparkSession
    tree = storage.materialize(spark, tree, "tree")
    return tree.select("id", "cost").join(paths_from_tree(tree, names), "id")


def bfs_hops(graph: Graph, source, store: storage.RoundStore | None = None) -> DataFrame:
    """``(id, hops)``: fewest edges from ``source`` (NULL if unreachable)."""
    require_vertex(graph.vertices, source)
    g = Graph(graph.vertices.select("id"), graph.edges.select("src", "dst"))
    state = pregel(
        g,
        init=F.when(F.col("id") == F.lit(source), F.lit(0)),
        send=F.col("src.state") + F.lit(1),
        merge=F.min,
        update=lambda s, m: F.least(s, m),
        dst_state=False,
        store=store,
    )
    return state.select("id", F.col("state").alias("hops"))


def nearest_source(graph: Graph, sources: DataFrame, weight: str = "weight", store: storage.RoundStore | None = None) -> DataFrame:
    """``(id, source, cost)``: the cheapest of several sources to reach each vertex.

    Ties go to the smaller source id.  State is the pair (cost, source),
    minimised lexicographically; one loop serves all sources at once.
    """
    _check_weights(graph.edges, weight)
    g = _weighted(graph, weight)
    seeds = sources.select(F.col("id").alias("_seed"))
    vertices = g.vertices.join(seeds, g.vertices["id"] == seeds["_seed"], "left")
    init = F.when(F.col("_seed").isNotNull(), F.struct(F.lit(0).cast("bigint").alias("cost"), F.col("_seed").alias("source")))
    state = pregel(
        Graph(vertices, g.edges),
        init=init,
        send=F.when(
            F.col("src.state").isNotNull(),
            F.struct((F.col("src.state.cost") + F.col("edge.w")).alias("cost"), F.col("src.state.source").alias("source")),
        ),
        merge=F.min,
        update=lambda s, m: F.least(s, m),
        dst_state=False,
        store=store,
    )
    return state.select("id", F.col("state.source").alias("source"), F.col("state.cost").alias("cost"))
