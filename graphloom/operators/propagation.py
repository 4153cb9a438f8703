"""Spreading the largest value along directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.graph import Graph
from graphloom.operators.messaging import aggregate_messages, pregel


def larger_value_messages(graph: Graph, value: str = "value") -> DataFrame:
    """One round: each edge sends its source's value when it beats the destination's.

    A NULL value never sends; a NULL destination value is beaten by any value.
    Returns ``(id, msg)`` with the largest message per recipient.
    """
    src_v, dst_v = F.col(f"src.{value}"), F.col(f"dst.{value}")
    send = F.when(src_v.isNotNull() & (dst_v.isNull() | (src_v > dst_v)), src_v)
    return aggregate_messages(Graph(graph.vertices.select("id", value), graph.edges.select("src", "dst")), send, F.max)


def propagate_max(graph: Graph, value: str = "value", store: storage.RoundStore | None = None) -> DataFrame:
    """``(id, value)``: the largest value over each vertex and every vertex that reaches it.

    NULL is smaller than any value; there is no sentinel, so the largest int
    spreads like any other value.
    """
    g = Graph(graph.vertices.select("id", value), graph.edges.select("src", "dst"))
    state = pregel(
        g,
        init=F.col(value),
        send=F.col("src.state"),
        merge=F.max,
        update=lambda s, m: F.greatest(s, m),
        dst_state=False,
        store=store,
    )
    return state.select("id", F.col("state").alias(value))


def graph_max_value(vertices: DataFrame, value: str = "value") -> DataFrame:
    """One row: ``max_value`` and the line ``<max> is the maximum value in the graph``."""
    return vertices.agg(F.max(value).alias("max_value")).select(
        "max_value", F.concat(F.col("max_value").cast("string"), F.lit(" is the maximum value in the graph")).alias("report")
    )
