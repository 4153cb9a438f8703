"""PageRank and rankings over it.

Scores follow the unnormalised recurrence with reset probability ``p`` and
``n`` iterations::

    r0(v)       = 1
    r[i+1](v)   = p + (1 - p) * sum over edges u->v of r[i](u) / outdeg(u)
    pagerank(v) = r[n](v) * |V| / sum of r[n]

``outdeg`` counts every edge, parallel edges and self-loops included; rank
held by a vertex without out-edges is lost each round and restored only by
the final rescale.  Edges to or from unknown ids are dropped first.

Plan per round: the edge shares ``(src, dst, share)`` are computed once and
stay where they are, dealt by ``src``.  Each round's ranks are written as
Parquet and travel to them.
Contributions are summed by ``dst`` with map-side combining, so an article
receiving a tenth of all links costs one partial sum per partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.graph import Graph

# Decimal places scores are rounded to before ordering, so ties have one answer.
RANK_DECIMALS = 9


def ranking_order(score: str = "pagerank", id_col: str = "id") -> list[Column]:
    return [F.round(F.col(score), RANK_DECIMALS).desc(), F.col(id_col).asc()]


def top_k(scored: DataFrame, k: int, score: str = "pagerank", id_col: str = "id", order: list[Column] | None = None) -> DataFrame:
    """The first ``k`` rows in ranking order, numbered by a ``rank`` column.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best k); the row numbers are then assigned over those k rows only.
    """
    order = order or ranking_order(score, id_col)
    best = scored.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, spread_by: list[str], spread: int = 32) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered by ``rank``.

    Two stages so no group is sorted whole in one task: rows are first
    ranked within (group, bucket), the bucket a hash of ``spread_by`` in
    ``spread`` ways, keeping k per bucket; the final ranking per group then
    sees at most ``k * spread`` rows.  The answer is exact: a row in the
    group's top k is in its bucket's top k.
    """
    bucket = F.pmod(F.hash(*[F.col(c) for c in spread_by]), F.lit(spread))
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    kept = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group).orderBy(*order)
    return kept.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


@contextmanager
def edge_shares(graph: Graph) -> Iterator[DataFrame]:
    """``(src, dst, share)`` with share = parallel edges / out-degree, kept for the rounds inside the block.

    Edges with unknown ends are dropped.  The shares stay on the executors' disks, dealt by
    ``src``, so a round only shuffles ranks and what they contribute, never the edges.
    Counting edges and degrees needs no other shuffle than this one either.
    """
    partitions = int(graph.vertices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = graph.vertices.select("id")
    known = graph.edges.select("src", "dst").join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    known = known.select("src", "dst").repartition(partitions, "src").join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    pairs = known.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    deg = known.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    shares = pairs.join(deg, "src").select("src", "dst", (F.col("n") / F.col("deg")).alias("share")).persist(StorageLevel.DISK_ONLY)
    try:
        yield shares
    finally:
        shares.unpersist()


def _step(ranks: DataFrame, shares: DataFrame, reset: float) -> DataFrame:
    """One round: contributions along the edges plus a zero row per vertex, summed by id.

    The zero rows keep vertices without in-edges; a union followed by one
    aggregate needs a single exchange, where a left join would sort both sides.
    """
    contrib = shares.join(ranks.select(F.col("id").alias("src"), "r"), "src").select(
        F.col("dst").alias("id"), (F.col("r") * F.col("share")).alias("c")
    )
    zero = ranks.select("id", F.lit(0.0).alias("c"))
    return (
        contrib.unionByName(zero)
        .groupBy("id")
        .agg(F.sum("c").alias("s"))
        .select("id", (F.lit(reset) + F.lit(1.0 - reset) * F.col("s")).alias("r"))
    )


@dataclass
class PageRankRun:
    """Raw per-round ranks ``(id, r)`` written to a shared folder."""

    graph: Graph
    reset: float = 0.15
    store: storage.RoundStore | None = None
    initial: DataFrame | None = None
    ids: DataFrame = field(init=False)

    def __post_init__(self) -> None:
        spark: SparkSession = self.graph.vertices.sparkSession
        if self.store is None:
            self.store = storage.RoundStore(spark, storage.new_work_dir(spark, "pagerank"))
        self.ids = self.graph.vertices.select("id")

    def rounds(self, max_iter: int) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(n, ranks after n rounds)`` for n = 1..max_iter, resuming if possible."""
        resumed = self.store.latest()
        if resumed is None:
            start = self.ids.select("id", F.lit(1.0).alias("r"))
            if self.initial is not None:
                start = (
                    self.ids.join(self.initial.select("id", F.col("pagerank").alias("r0")), "id", "left")
                    .select("id", F.coalesce("r0", F.lit(1.0)).alias("r"))
                )
            n, ranks = 0, self.store.save(start, 0)
        else:
            n, ranks = resumed
        if resumed is not None:
            for done in range(1, n + 1):
                previous = self.store.load(done)
                if previous is not None:
                    yield done, previous
        with edge_shares(self.graph) as shares:
            while n < max_iter:
                ranks = self.store.save(_step(ranks, shares, self.reset), n + 1)
                n += 1
                yield n, ranks


def rescale(ranks: DataFrame, vertex_count: int | None = None) -> DataFrame:
    """``(id, pagerank)`` with scores summing to the vertex count."""
    totals = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("r").alias("total")).first()
    count = vertex_count if vertex_count is not None else totals["n"]
    total = totals["total"] or 0.0
    if count == 0 or total == 0:
        return ranks.select("id", F.col("r").alias("pagerank"))
    return ranks.select("id", (F.col("r") * F.lit(float(count)) / F.lit(total)).alias("pagerank"))


def pagerank(graph: Graph, max_iter: int = 10, reset_probability: float = 0.15, store: storage.RoundStore | None = None) -> DataFrame:
    """Vertex columns plus ``pagerank`` after ``max_iter`` rounds."""
    run = PageRankRun(graph, reset_probability, store)
    ranks = run.ids.select("id", F.lit(1.0).alias("r"))
    for _, ranks in run.rounds(max_iter):
        pass
    return graph.vertices.join(rescale(ranks), "id")


def pagerank_of_versions(vertices: DataFrame, edges: DataFrame, versions: int, max_iter: int = 10, reset_probability: float = 0.15) -> DataFrame:
    """``(version, id, pagerank)``: :func:`pagerank` of up to 63 versions of one graph, in one run.

    ``vertices`` has ``(id, versions)`` and ``edges`` ``(src, dst, versions)``; bit i of
    ``versions`` tells whether version i has the row.  The ends of an edge must be vertices in
    each version that has it.  An edge travels once a round for all versions, with one sum
    for each, so the rounds shuffle as many rows as those of a single version.
    """
    spark = vertices.sparkSession
    store = storage.RoundStore(spark, storage.new_work_dir(spark, "pagerank-of-versions"))
    every = range(versions)
    has = lambda i: F.col("versions").bitwiseAND(F.lit(1 << i)) != 0
    edges = storage.materialize(spark, edges.select("src", "dst", "versions"), "edges", store.folder)
    degrees = edges.groupBy(F.col("src").alias("id")).agg(*[F.count_if(has(i)).alias(f"d{i}") for i in every])
    part = lambda i: F.when(F.col(f"d{i}") > 0, F.lit(1.0) / F.col(f"d{i}")).otherwise(0.0).alias(f"part{i}")
    nodes = vertices.join(degrees, "id", "left").select("id", "versions", *[part(i) for i in every])
    nodes = storage.materialize(spark, nodes, "nodes", store.folder)
    ranks = nodes.select("*", *[F.lit(1.0).alias(f"r{i}") for i in every])
    for step in range(1, max_iter + 1):
        sent = store.save(ranks.select(F.col("id").alias("src"), *[(F.col(f"r{i}") * F.col(f"part{i}")).alias(f"s{i}") for i in every]), step)
        heard = edges.join(sent, "src").groupBy(F.col("dst").alias("id")).agg(*[F.sum(F.when(has(i), F.col(f"s{i}"))).alias(f"h{i}") for i in every])
        rank = lambda i: (F.lit(reset_probability) + F.lit(1.0 - reset_probability) * F.coalesce(f"h{i}", F.lit(0.0))).alias(f"r{i}")
        ranks = nodes.join(heard, "id", "left").select(*nodes.columns, *[rank(i) for i in every])
    ranks = store.save(ranks.select("id", "versions", *[f"r{i}" for i in every]), max_iter + 1)
    counted = [F.struct(F.lit(i).alias("version"), has(i).alias("present"), F.col(f"r{i}").alias("r")) for i in every]
    scores = ranks.select("id", F.explode(F.array(*counted)).alias("score")).where("score.present").select("score.version", "id", "score.r")
    scale = scores.groupBy("version").agg((F.count(F.lit(1)) / F.sum("r")).alias("scale"))
    return scores.join(F.broadcast(scale), "version").select("version", "id", (F.col("r") * F.col("scale")).alias("pagerank"))


def top_k_ranked(graph: Graph, max_iter: int = 10, k: int = 10, reset_probability: float = 0.15) -> DataFrame:
    """``(rank, id)`` of the k best vertices after ``max_iter`` rounds."""
    scores = pagerank(graph, max_iter, reset_probability).select("id", "pagerank")
    return top_k(scores, k).select("rank", "id")


@dataclass
class StableRanking:
    iterations: int
    converged: bool
    scores: DataFrame  # (id, pagerank) at ``iterations`` rounds, rescaled
    trace: list[list[tuple[str, float]]]  # ordered top k (id, score) after rounds 1, 2, ...


def _top_ids(ranks: DataFrame, k: int) -> tuple[DataFrame, list[tuple[object, float]]]:
    scores = rescale(ranks)
    rows = top_k(scores, k).select("id", "pagerank").collect()
    return scores, [(r["id"], r["pagerank"]) for r in rows]


def stable_rank_iterations(
    graph: Graph,
    k: int = 10,
    max_iter: int = 100,
    reset_probability: float = 0.15,
    store: storage.RoundStore | None = None,
) -> StableRanking:
    """The smallest n whose ordered top k equals that of n + 1, in one PageRank pass.

    Only the k best ids of each round reach the driver.  If no n below
    ``max_iter`` qualifies, the result is ``max_iter`` with ``converged=False``.
    A resumed ``store`` has only some of the earlier rounds; those next to a gap
    were compared before the gap arose.
    """
    run = PageRankRun(graph, reset_probability, store)
    trace: list[list[tuple[object, float]]] = []
    previous, previous_scores = 0, None
    for n, ranks in run.rounds(max_iter):
        scores, top = _top_ids(ranks, k)
        if trace and n == previous + 1 and [i for i, _ in trace[-1]] == [i for i, _ in top]:
            trace.append(top)
            return StableRanking(n - 1, True, previous_scores, trace)
        trace.append(top)
        previous, previous_scores = n, scores
    return StableRanking(max_iter, False, previous_scores, trace)


def stable_ranking(graph: Graph, k: int = 10, max_iter: int = 100, reset_probability: float = 0.15) -> DataFrame:
    """The top k vertices with their properties and scores at the stable round count."""
    found = stable_rank_iterations(graph, k, max_iter, reset_probability)
    return top_k(graph.vertices.join(found.scores, "id"), k)


def personalized_pagerank(
    graph: Graph,
    source,
    max_iter: int = 20,
    reset_probability: float = 0.15,
    store: storage.RoundStore | None = None,
) -> DataFrame:
    """``(id, score)`` for vertices with positive score; every reset returns to ``source``.

    r0 is 1 at the source and 0 elsewhere, and there is no rescale.  The state
    holds only vertices with positive score, so early rounds touch only the
    source's neighbourhood.
    """
    spark = graph.vertices.sparkSession
    if graph.vertices.where(F.col("id") == F.lit(source)).limit(1).count() == 0:
        raise ValueError(f"source {source!r} is not a vertex")
    store = store or storage.RoundStore(spark, storage.new_work_dir(spark, "ppr"))
    id_type = graph.vertices.schema["id"].dataType
    seed = spark.range(1).select(F.lit(source).cast(id_type).alias("id"), F.lit(1.0).alias("r"))
    resumed = store.latest()
    n, ranks = resumed if resumed else (0, store.save(seed, 0))
    p = reset_probability
    with edge_shares(graph) as shares:
        while n < max_iter:
            contrib = (
                shares.join(ranks.select(F.col("id").alias("src"), "r"), "src")
                .groupBy("dst")
                .agg(F.sum(F.col("r") * F.col("share")).alias("s"))
                .select(F.col("dst").alias("id"), (F.lit(1.0 - p) * F.col("s")).alias("r"))
            )
            reset = seed.select("id", (F.col("r") * F.lit(p)).alias("r"))
            nxt = contrib.unionByName(reset).groupBy("id").agg(F.sum("r").alias("r")).where(F.col("r") > 0)
            ranks = store.save(nxt, n + 1)
            n += 1
    return ranks.select("id", F.col("r").alias("score"))


def approx_pagerank(
    graph: Graph,
    max_iter: int = 10,
    reset_probability: float = 0.15,
    tolerance: float = 1e-4,
    store: storage.RoundStore | None = None,
) -> DataFrame:
    """Estimate of :func:`pagerank` that stops propagating negligible changes.

    The recurrence is linear, so r[n] = r[0] + sum of per-round changes, and
    each change is the previous one pushed along the edges times (1 - p).
    Changes smaller than ``tolerance`` (relative to the mean score of 1) are
    dropped instead of pushed, so later rounds only touch the few vertices
    whose score still moves.  The changes are added up once, at the end.  Returns ``(id, pagerank)`` rescaled to sum to
    the vertex count.
    """
    spark = graph.vertices.sparkSession
    store = store or storage.RoundStore(spark, storage.new_work_dir(spark, "approx-pr"))
    ids = storage.materialize(spark, graph.vertices.select("id"), "ids", store.folder)
    p = reset_probability
    with edge_shares(graph) as shares:
        first = store.save(_step(ids.select("id", F.lit(1.0).alias("r")), shares, p), 1)
        delta = first.select("id", (F.col("r") - F.lit(1.0)).alias("d")).where(F.abs("d") >= tolerance)
        changes = storage.RoundStore(spark, storage.new_work_dir(spark, "approx-pr-changes"), keep=None)
        delta = changes.save(delta, 1)
        for n in range(2, max_iter + 1):
            pushed = (
                shares.join(delta.select(F.col("id").alias("src"), "d"), "src")
                .groupBy("dst")
                .agg(F.sum(F.col("d") * F.col("share")).alias("d"))
                .select(F.col("dst").alias("id"), (F.lit(1.0 - p) * F.col("d")).alias("d"))
            )
            delta = changes.save(pushed.where(F.abs("d") >= tolerance), n)
            if delta.isEmpty():
                break
    start = ids.select("id", F.lit(1.0).alias("r"))
    small = first.where(F.abs(F.col("r") - 1.0) < tolerance).select("id", (F.col("r") - 1.0).alias("r"))
    moved = changes.read_all().select("id", F.col("d").alias("r"))
    total = start.unionByName(small).unionByName(moved).groupBy("id").agg(F.sum("r").alias("r"))
    return rescale(store.save(total, max_iter + 1))


def hits(graph: Graph, max_iter: int = 20, store: storage.RoundStore | None = None) -> DataFrame:
    """``(id, hub, authority)``: Kleinberg's hubs and authorities after ``max_iter`` rounds.

    A page's authority is the sum of the hub scores of the pages linking to
    it; its hub score is the sum of the authorities it links to.  Each round
    computes authorities from the previous hubs, then hubs from those
    authorities, and scales both vectors to unit length.  Hubs computed from
    unscaled authorities differ only by a constant factor, so each round
    writes both raw vectors once and takes both lengths in one aggregate.  The link structure
    counts each (src, dst) pair once and ignores self-links; starting hubs
    are all 1.  Sums are aggregated by key with map-side combining, and the
    two vector lengths are one small aggregate per round.
    """
    spark = graph.vertices.sparkSession
    store = store or storage.RoundStore(spark, storage.new_work_dir(spark, "hits"))
    ids = graph.vertices.select("id")
    links = storage.materialize(
        spark,
        graph.known_edges().where(F.col("src") != F.col("dst")).select("src", "dst").distinct(),
        "links",
        store.folder,
    )
    state = store.save(ids.select("id", F.lit(1.0).alias("hub"), F.lit(0.0).alias("authority")), 0)
    h_len, a_len = 1.0, 1.0
    for n in range(1, max_iter + 1):
        hub_now = state.select(F.col("id").alias("src"), (F.col("hub") / F.lit(h_len)).alias("hub"))
        auth = (
            links.join(hub_now, "src")
            .select(F.col("dst").alias("id"), F.col("hub").alias("x"))
            .unionByName(ids.select("id", F.lit(0.0).alias("x")))
            .groupBy("id")
            .agg(F.sum("x").alias("authority"))
        )
        hub = (
            links.join(auth.select(F.col("id").alias("dst"), "authority"), "dst")
            .select(F.col("src").alias("id"), F.col("authority").alias("x"))
            .unionByName(ids.select("id", F.lit(0.0).alias("x")))
            .groupBy("id")
            .agg(F.sum("x").alias("hub"))
        )
        state = store.save(hub.join(auth, "id"), n)
        lengths = state.agg(
            F.sqrt(F.sum(F.col("hub") * F.col("hub"))).alias("h"),
            F.sqrt(F.sum(F.col("authority") * F.col("authority"))).alias("a"),
        ).first()
        h_len, a_len = lengths["h"] or 1.0, lengths["a"] or 1.0
    state = state.select("id", (F.col("hub") / F.lit(h_len)).alias("hub"), (F.col("authority") / F.lit(a_len)).alias("authority"))
    return state
