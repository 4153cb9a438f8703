"""Connected components: weak (direction ignored) and strong (mutual reachability).

Component ids are the smallest vertex id of the component, so results do not
depend on partitioning or run order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.graph import Graph
from graphloom.operators.messaging import pregel


def _min_label(vertices: DataFrame, edges: DataFrame, store: storage.RoundStore | None = None) -> DataFrame:
    """``(id, label)``: the smallest id with a directed route to each vertex (itself included)."""
    state = pregel(
        Graph(vertices.select("id"), edges.select("src", "dst")),
        init=F.col("id"),
        send=F.col("src.state"),
        merge=F.min,
        update=lambda s, m: F.least(s, m),
        dst_state=False,
        store=store,
    )
    return state.select("id", F.col("state").alias("label"))


def weakly_connected_components(graph: Graph) -> DataFrame:
    """``(id, component, size)`` with edge direction ignored.

    Alternating large-star and small-star rounds (Kiveris et al., SoCC 2014)
    over canonical pairs ``(lo, hi)``, ``lo < hi``.  Both steps first take,
    per vertex, the smallest neighbour below it (one hash aggregate), then
    rewire every pair to that minimum with one join:

    - large-star replaces each pair (lo, hi) by (m(lo), hi);
    - small-star replaces each pair (lo, hi) by (m(hi), lo) and adds
      (m(hi), hi).

    The pairs collapse into one star per component, centred on its smallest
    id, within O(log^2 n) rounds whatever the diameter, where label
    propagation needs one round per hop of the longest shortest path.
    """
    spark = graph.vertices.sparkSession
    store = storage.RoundStore(spark, storage.new_work_dir(spark, "wcc"))
    ends = graph.edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    pairs = store.save(
        ends.select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).distinct(), 0
    )
    step = 0
    while True:
        m = pairs.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("m"))
        large = pairs.join(m, "lo", "left").select(F.coalesce("m", "lo").alias("lo"), "hi").distinct()
        m = large.groupBy("hi").agg(F.min("lo").alias("m"))
        joined = large.join(m, "hi")
        small = (
            joined.where(F.col("m") < F.col("lo")).select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
            .unionByName(joined.select(F.col("m").alias("lo"), "hi"))
            .distinct()
        )
        step += 1
        pairs = store.save(small, step)
        if _is_star_forest(pairs):
            break
    centre = pairs.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("c"))
    labels = graph.vertices.select("id").join(centre, "id", "left").select("id", F.coalesce("c", "id").alias("component"))
    return with_sizes(labels)


def _is_star_forest(pairs: DataFrame) -> bool:
    """True when every pair hangs off a centre: no centre is itself a leaf and
    no leaf has two centres, which is the fixed point of both star steps."""
    leaf_twice = pairs.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(F.col("hi").alias("v"))
    centre_is_leaf = pairs.select(F.col("lo").alias("v")).join(pairs.select(F.col("hi").alias("v")), "v", "left_semi")
    return leaf_twice.unionByName(centre_is_leaf).limit(1).count() == 0


def with_sizes(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("id", "component", "size")


def strongly_connected_components(graph: Graph) -> DataFrame:
    """``(id, component, size)``: vertices that reach each other share a component.

    Forward-backward colouring: propagate the smallest id along edges (each
    vertex's colour is the smallest id reaching it); a vertex whose colour is
    its own id is a root, and the vertices of its colour that reach it
    (backward propagation within the colour) form its component, whose
    smallest id is the root.  Found components are removed and the rest
    recoloured until no vertex is left.  Vertices without an in-edge or
    out-edge among the remaining ones are single-vertex components and are
    peeled off first.

    Colours are compared by codes in random order.  With ids that ascend along a one-way
    chain, each pass would find one root only; so each splits what is left of the chain,
    and the passes grow with the logarithm of its length.
    """
    spark = graph.vertices.sparkSession
    work = storage.new_work_dir(spark, "scc")
    rounds = storage.RoundStore(spark, f"{work}/remaining", keep=None)
    found = storage.RoundStore(spark, f"{work}/found", keep=None)
    shuffled = graph.vertices.select("id").repartition("id").sortWithinPartitions(F.xxhash64("id"))
    codes = storage.materialize(spark, shuffled.withColumn("code", F.monotonically_increasing_id()), "codes", work)
    edges = graph.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    for end in ("src", "dst"):
        edges = edges.join(codes.withColumnsRenamed({"id": end, "code": f"{end}_code"}), end)
    edges = edges.select(F.col("src_code").alias("src"), F.col("dst_code").alias("dst"))
    remaining = rounds.save(codes.select(F.col("code").alias("id")), 0)
    redges = storage.materialize(spark, edges, "edges", work)
    step = 0
    while remaining.limit(1).count() > 0:
        step += 1
        has_out = redges.select(F.col("src").alias("id")).distinct()
        has_in = redges.select(F.col("dst").alias("id")).distinct()
        trivial = remaining.join(has_out.join(has_in, "id"), "id", "left_anti")
        found.save(trivial.select("id", F.col("id").alias("component")), 2 * step)
        core = rounds.save(remaining.join(trivial, "id", "left_anti"), 2 * step - 1)
        core_edges = redges.join(core.withColumnRenamed("id", "src"), "src", "left_semi").join(
            core.withColumnRenamed("id", "dst"), "dst", "left_semi"
        )
        if core.limit(1).count() > 0:
            colored = storage.materialize(spark, _min_label(core, core_edges), "color", work)
            same = (
                core_edges.join(colored.select(F.col("id").alias("src"), F.col("label").alias("sl")), "src")
                .join(colored.select(F.col("id").alias("dst"), F.col("label").alias("dl")), "dst")
                .where(F.col("sl") == F.col("dl"))
                .select(F.col("dst").alias("src"), F.col("src").alias("dst"))
            )
            back = pregel(
                Graph(colored, same),
                init=F.when(F.col("label") == F.col("id"), F.col("id")),
                send=F.col("src.state"),
                merge=F.min,
                update=lambda s, m: F.coalesce(s, m),
                dst_state=False,
            )
            assigned = found.save(
                back.where(F.col("state").isNotNull()).select("id", F.col("state").alias("component")), 2 * step + 1
            )
            core = core.join(assigned.select("id"), "id", "left_anti")
        remaining = rounds.save(core, 2 * step)
        redges = storage.materialize(
            spark,
            redges.join(remaining.withColumnRenamed("id", "src"), "src", "left_semi").join(
                remaining.withColumnRenamed("id", "dst"), "dst", "left_semi"
            ),
            "edges",
            work,
        )
    members = codes.join(found.read_all().withColumnsRenamed({"id": "code", "component": "root"}), "code")
    named = members.groupBy("root").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("size"))
    return members.join(named, "root").select("id", "component", "size")


