"""Message passing: one round (``aggregate_messages``) and the loop (``pregel``).

Users write the vertex program as Column expressions, so no Python runs per
row.  In ``send`` the columns ``src``, ``dst`` and ``edge`` are structs: the
endpoint vertices hold ``id`` and ``state`` (or the vertex columns for a
single round) and ``edge`` holds the edge columns.  ``send`` evaluates to the
message, or NULL for none.  ``merge`` turns a message Column into an
aggregate (``F.min``, ``F.max``, ``F.sum``...), which Spark combines on the
map side before the shuffle, so a vertex with millions of in-edges costs one
row per partition, not one row per edge.  ``update(state, msg)`` gives the new
state of a vertex that received a message.

Rounds are synchronous: round 1 evaluates every edge, later rounds only the
out-edges of vertices whose state changed in the round before, and the loop
ends when a round changes nothing or after ``max_iter`` rounds.  A vertex
that receives a message which leaves its state as it was stays quiet, so a
program may send unconditionally and let ``update`` discard what does not
improve (``dst_state=False``), saving the join of the destination state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.graph import Graph

Merge = Callable[[Column], Column]
Update = Callable[[Column, Column], Column]


def aggregate_messages(graph: Graph, send: Column, merge: Merge) -> DataFrame:
    """One round of messages: ``(id, msg)`` for every vertex that receives one.

    ``src`` and ``dst`` expose all vertex columns; edges whose endpoints are
    not vertices send nothing.
    """
    vcols = graph.vertices.columns
    src_side = graph.vertices.select(F.col("id").alias("_sid"), F.struct(*vcols).alias("src"))
    dst_side = graph.vertices.select(F.col("id").alias("_did"), F.struct(*vcols).alias("dst"))
    e = graph.edges.select(F.col("src").alias("_esrc"), F.col("dst").alias("_edst"), F.struct(*graph.edges.columns).alias("edge"))
    trip = e.join(src_side, F.col("_esrc") == F.col("_sid")).join(dst_side, F.col("_edst") == F.col("_did"))
    msgs = trip.select(F.col("_did").alias("id"), send.alias("msg")).where(F.col("msg").isNotNull())
    return msgs.groupBy("id").agg(merge(F.col("msg")).alias("msg"))


def pregel(
    graph: Graph,
    init: Column,
    send: Column,
    merge: Merge,
    update: Update,
    max_iter: int | None = None,
    store: storage.RoundStore | None = None,
    dst_state: bool = True,
    on_round: Callable[[int, DataFrame], None] | None = None,
) -> DataFrame:
    """Run a vertex program to convergence; returns ``(id, state)``.

    ``init`` is an expression over the vertex columns giving each vertex's
    first state.  With ``dst_state=False`` the destination's state is not
    joined in (``send`` may then use only ``src`` and ``edge``), which saves a
    join per round when the program only compares after merging.

    Each round's state is written through ``store`` (a fresh folder under the
    shared checkpoint root by default), and Spark chooses and splits each
    join by the measured size of the files.  Pointing ``store`` at the folder
    of a stopped run resumes after its last completed round with the same result.
    """
    spark: SparkSession = graph.vertices.sparkSession
    if store is None:
        store = storage.RoundStore(spark, storage.new_work_dir(spark, "pregel"))
    resumed = store.latest()
    if resumed is None:
        step = 0
        state = store.save(
            graph.vertices.select("id", init.alias("state"), F.lit(True).alias("active")), 0
        )
    else:
        step, state = resumed
    edge_cols = graph.edges.columns
    edges = storage.materialize(
        spark,
        graph.edges.select(
            F.col("src").alias("_esrc"), F.col("dst").alias("_edst"), F.struct(*edge_cols).alias("edge")
        ),
        "edges",
        store.folder,
    )
    while max_iter is None or step < max_iter:
        if state.where("active").limit(1).count() == 0:
            break
        state = store.save(_round(state, edges, send, merge, update, dst_state), step + 1)
        step += 1
        if on_round is not None:
            on_round(step, state)
    return state.select("id", "state")


def _round(state: DataFrame, edges: DataFrame, send: Column, merge: Merge, update: Update, dst_state: bool) -> DataFrame:
    src_side = state.where("active").select(F.col("id").alias("_sid"), F.struct("id", "state").alias("src"))
    trip = edges.join(src_side, F.col("_esrc") == F.col("_sid"))
    if dst_state:
        dst_side = state.select(F.col("id").alias("_did"), F.struct("id", "state").alias("dst"))
        trip = trip.join(dst_side, F.col("_edst") == F.col("_did"))
    msgs = (
        trip.select(F.col("_edst").alias("id"), send.alias("msg"))
        .where(F.col("msg").isNotNull())
        .groupBy("id")
        .agg(merge(F.col("msg")).alias("msg"))
    )
    joined = state.select("id", "state").join(msgs, "id", "left")
    received = F.col("msg").isNotNull()
    new_state = F.when(received, update(F.col("state"), F.col("msg"))).otherwise(F.col("state"))
    return joined.select("id", new_state.alias("state"), F.col("state").alias("_old")).select(
        "id", "state", (~F.col("state").eqNullSafe(F.col("_old"))).alias("active")
    )
