import random

import pytest

from graphloom.graph import Graph
from graphloom.operators import ranking


def test_versions_rank_as_if_each_were_alone(spark):
    rng = random.Random(5)
    nodes = [(i, rng.randrange(8) | (i < 3) * 7) for i in range(20)]
    held = dict(nodes)
    links = [(a, b, held[a] & held[b] & rng.randrange(8)) for a, b in ((rng.randrange(20), rng.randrange(20)) for _ in range(90))]
    vertices = spark.createDataFrame(nodes, "id long, versions long")
    edges = spark.createDataFrame(links, "src long, dst long, versions long")
    found = {(r.version, r.id): r.pagerank for r in ranking.pagerank_of_versions(vertices, edges, 3, 4).collect()}
    alone = {}
    for i in range(3):
        graph = Graph(vertices.where(f"versions & {1 << i} <> 0").select("id"), edges.where(f"versions & {1 << i} <> 0").select("src", "dst"))
        alone |= {(i, r.id): r.pagerank for r in ranking.pagerank(graph, 4).collect()}
    assert found == pytest.approx(alone)
