"""graphloom: graph analytics on Spark DataFrames.

A directed graph is a pair of ordinary DataFrames, ``vertices(id, ...)`` and
``edges(src, dst, ...)``.  Every algorithm is a plan of Spark SQL joins and
aggregations; iterative ones write their per-round state as Parquet under the
session's checkpoint folder, which cuts lineage, keeps size estimates honest
and lets a stopped job resume.
"""

from graphloom.graph import Graph, property_graph

__all__ = ["Graph", "property_graph"]
