"""The graph abstraction: two DataFrames and the operations that build them.

``vertices`` has an ``id`` column plus any properties; ``edges`` has ``src``
and ``dst`` plus any properties.  Parallel edges and self-loops are legal.
Nothing here collects data to the driver; validation runs as one aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    def known_edges(self) -> DataFrame:
        """Edges whose two endpoints are vertex ids (the rest name nothing)."""
        return known_edges(self.vertices, self.edges)

    def undirected_simple(self) -> DataFrame:
        """Distinct unordered neighbour pairs, both directions, self-loops dropped."""
        return undirected_simple_edges(self.known_edges())


def _select_as(df: DataFrame, mapping: Mapping[str, str | Column], casts: Mapping[str, str]) -> DataFrame:
    cols = []
    for name, expr in mapping.items():
        col = F.col(expr) if isinstance(expr, str) else expr
        if name in casts:
            col = col.cast(casts[name])
        cols.append(col.alias(name))
    return df.select(*cols)


def vertex_table(
    df: DataFrame,
    id: str | Column,
    props: Mapping[str, str | Column] | None = None,
    id_type: str | None = None,
    prop_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """A typed vertex table ``(id, props...)`` from any DataFrame."""
    mapping: dict[str, str | Column] = {"id": id}
    mapping.update(props or {})
    casts = dict(prop_types or {})
    if id_type:
        casts["id"] = id_type
    return _select_as(df, mapping, casts)


def edge_table(
    df: DataFrame,
    src: str | Column,
    dst: str | Column,
    props: Mapping[str, str | Column] | None = None,
    id_type: str | None = None,
    prop_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """A typed, directed edge table ``(src, dst, props...)``; duplicates are kept."""
    mapping: dict[str, str | Column] = {"src": src, "dst": dst}
    mapping.update(props or {})
    casts = dict(prop_types or {})
    if id_type:
        casts["src"] = id_type
        casts["dst"] = id_type
    return _select_as(df, mapping, casts)


def check_vertex_ids(vertices: DataFrame) -> None:
    """Raise if a vertex id is NULL or occurs twice (one distributed aggregate)."""
    row = vertices.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("id").alias("ids"),
        F.countDistinct("id").alias("distinct_ids"),
    ).first()
    if row["ids"] != row["rows"]:
        raise ValueError(f"{row['rows'] - row['ids']} vertex rows have a NULL id")
    if row["distinct_ids"] != row["ids"]:
        raise ValueError(f"{row['ids'] - row['distinct_ids']} vertex ids occur more than once")


def property_graph(vertices: DataFrame, edges: DataFrame, validate: bool = False) -> Graph:
    """Pair a vertex and an edge table into a :class:`Graph`."""
    if "id" not in vertices.columns:
        raise ValueError("vertex table needs an 'id' column")
    missing = {"src", "dst"} - set(edges.columns)
    if missing:
        raise ValueError(f"edge table lacks {sorted(missing)}")
    if validate:
        check_vertex_ids(vertices)
    return Graph(vertices, edges)


def known_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose ``src`` and ``dst`` are both vertex ids, as two semi-joins.

    A hot destination makes the second join skewed; adaptive execution splits
    the skewed partition of the streamed side of a semi-join.
    """
    ids = vertices.select("id")
    return (
        edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .select(*edges.columns)
    )


def undirected_simple_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` in both directions for every linked pair, once, no loops."""
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def fill_missing_vertices(graph: Graph, defaults: Mapping[str, object] | None = None, flag: str | None = None) -> Graph:
    """Add every edge endpoint absent from the vertex table, with default properties.

    ``defaults`` gives literal values for vertex columns (others become NULL);
    ``flag`` names a boolean column marking the added vertices.
    """
    defaults = dict(defaults or {})
    ends = graph.edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    missing = ends.join(graph.vertices.select("id"), "id", "left_anti")
    id_type = graph.vertices.schema["id"].dataType
    cols = [F.col("id").cast(id_type).alias("id")]
    for field in graph.vertices.schema.fields:
        if field.name == "id":
            continue
        value = defaults.get(field.name)
        cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    added = missing.select(*cols)
    base = graph.vertices
    if flag:
        base = base.withColumn(flag, F.lit(False))
        added = added.withColumn(flag, F.lit(True))
    return Graph(base.unionByName(added), graph.edges)


def triplets(graph: Graph, vertex_props: Iterable[str] | None = None) -> DataFrame:
    """Each edge with both endpoints, as ``src``, ``edge`` and ``dst`` struct columns.

    Only edges whose endpoints are both vertices appear (inner joins).
    """
    props = [c for c in (vertex_props or graph.vertices.columns)]
    if "id" not in props:
        props = ["id", *props]
    v = graph.vertices.select(*props)
    src_side = v.select(F.col("id").alias("_src_id"), F.struct(*[F.col(c) for c in props]).alias("src"))
    dst_side = v.select(F.col("id").alias("_dst_id"), F.struct(*[F.col(c) for c in props]).alias("dst"))
    e = graph.edges.select(
        F.col("src").alias("_e_src"), F.col("dst").alias("_e_dst"), F.struct(*graph.edges.columns).alias("edge")
    )
    return (
        e.join(src_side, F.col("_e_src") == F.col("_src_id"))
        .join(dst_side, F.col("_e_dst") == F.col("_dst_id"))
        .select("src", "edge", "dst")
    )


def attach_labels(df: DataFrame, labels: DataFrame, on: str, label: str = "label", as_name: str | None = None) -> DataFrame:
    """Left-join a label table ``(id, label)`` onto ``df[on]``; unknown ids give NULL.

    The label table is one row per vertex; Catalyst broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    lab = labels.select(F.col("id").alias(on), F.col(label).alias(as_name or label))
    return df.join(lab, on, "left")


def preview_graph(graph: Graph, n: int = 20) -> tuple[DataFrame, DataFrame]:
    """The first ``n`` vertices and edges in a total order of all their columns.

    ``orderBy(...).limit(n)`` plans as a distributed top-n, so only ``n`` rows
    per partition travel.
    """
    v = graph.vertices.orderBy(*[F.col(c).asc_nulls_first() for c in graph.vertices.columns]).limit(n)
    e = graph.edges.orderBy(*[F.col(c).asc_nulls_first() for c in graph.edges.columns]).limit(n)
    return v, e
