"""Weak edges and vertices against removing each one in turn."""

import random
from collections import defaultdict

import pytest

import brute
from graphloom.graph import Graph
from graphloom.operators.weak_points import weak_points
from graphloom.plans import roads


def outside_largest(vertices, near, start):
    """What is left of ``start``'s component, minus its largest part."""
    left, parts = set(start) & vertices, []
    while left:
        stack, part = [left.pop()], 1
        while stack:
            for v in near[stack.pop()] & left:
                left.remove(v)
                stack.append(v)
                part += 1
        parts.append(part)
    return sum(parts) - max(parts, default=0)


def remove_each(vertices, edges):
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    group = {}
    for v in vertices:
        if v not in group:
            stack, seen = [v], {v}
            while stack:
                new = near[stack.pop()] - seen
                seen |= new
                stack.extend(new)
            group.update(dict.fromkeys(seen, seen))
    found = set()
    for v in vertices:
        found.add((v, None, outside_largest(vertices - {v}, near, group[v])))
        for u in [u for u in near[v] if v < u]:
            near[v].remove(u)
            near[u].remove(v)
            found.add((v, u, outside_largest(vertices, near, group[v])))
            near[v].add(u)
            near[u].add(v)
    return {row for row in found if row[2]}


def found(spark, vertices, edges):
    graph = Graph(spark.createDataFrame([(v,) for v in vertices], "id long"), spark.createDataFrame(edges, "src long, dst long"))
    rows = [tuple(r) for r in weak_points(graph).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_random_sparse_graphs(spark):
    pick = random.Random(5)
    vertices, edges = set(range(400)), []
    for first in range(0, 400, 40):  # ten graphs of 40 vertices, from nearly empty to dense
        edges += [(pick.randrange(first, first + 40), pick.randrange(first, first + 40)) for _ in range(15 + first // 6)]
    assert found(spark, vertices, edges) == remove_each(vertices, edges)


def test_chain_ring_and_star(spark):
    chain = [(i, i + 1) for i in range(1, 30)]
    ring = [(100 + i, 100 + (i + 1) % 9) for i in range(9)] + [(104, 200), (200, 104)]
    star = [(300, 300 + i) for i in range(1, 20)] + [(301, 302)]
    vertices = {v for edge in chain + ring + star for v in edge} | {999}
    assert found(spark, vertices, chain + ring + star) == remove_each(vertices, chain + ring + star)


def test_without_edges(spark):
    assert found(spark, {1, 2}, []) == set()


@pytest.mark.parametrize("table", ["medium", "odd"])
def test_roads_and_places(spark, request, table):
    folder = request.getfixturevalue(table)
    places = {r["place_id"] for r in brute.table(folder, "places")}
    edges = [(r["src"], r["dst"]) for r in brute.table(folder, "roads") if {r["src"], r["dst"]} <= places and r["length_m"] is not None and r["length_m"] >= 0]
    rows = {(r["kind"], r["place"], r["neighbour"], r["cut_off"]) for r in roads.network_weak_points(spark, folder).collect()}
    assert rows == {("place" if u is None else "road", v, u, n) for v, u, n in remove_each(places, edges)} and rows
