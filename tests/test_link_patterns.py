"""Spanning forests, patterns of ties, related items and link periods, on made-up rows and whole tables."""

import datetime
import itertools
import math
import random

import pytest

import brute
from graphloom.operators.motifs import find_motif, join_order
from graphloom.operators.spanning import minimum_spanning_forest
from graphloom.plans import roads, social
from graphloom.sources import tables
from sql_rows import sorted_rows, sql_rows


def kruskal(edges):
    """Edges ``(weight, edge, src, dst)`` that join two groups when taken in order."""
    group, kept = {}, set()

    def find(v):
        while group.setdefault(v, v) != v:
            v = group[v]
        return v

    for _, edge, src, dst in sorted(edges):
        a, b = find(src), find(dst)
        if a != b:
            group[a] = b
            kept.add(edge)
    return kept


@pytest.mark.parametrize("n_edges", [0, 1, 40, 400])
def test_forest_equals_kruskal(spark, n_edges):
    pick = random.Random(n_edges)
    edges = [(pick.randint(0, 5), i, pick.randint(0, 90), pick.randint(0, 90)) for i in range(n_edges)]
    edges += [(1, 1000 + i, 200 + i, 201 + i) for i in range(n_edges)]  # a long chain of equal weights
    rows = spark.createDataFrame(edges, "weight long, edge long, src long, dst long").repartition(3)
    assert {r["edge"] for r in minimum_spanning_forest(rows).collect()} == kruskal(edges)


@pytest.mark.parametrize("table", ["small", "odd"])
def test_road_forest_equals_kruskal(spark, request, table):
    folder = request.getfixturevalue(table)
    places = {r["place_id"] for r in brute.table(folder, "places")}
    valid = {r["road_id"]: r for r in brute.table(folder, "roads") if {r["src"], r["dst"]} <= places and (r["length_m"] or 0) >= 0 and r["length_m"] is not None}
    want = kruskal((r["length_m"], i, r["src"], r["dst"]) for i, r in valid.items())
    got = roads.road_spanning_forest(spark, folder).collect()
    assert {tuple(r) for r in got} == {tuple(valid[i][c] for c in ("road_id", "src", "dst", "length_m")) for i in want} and len(got) == len(want)


def matches(ties, wanted, forbidden):
    names = list(dict.fromkeys(n for t in wanted for n in t))
    people = {p for t in ties for p in t}
    for chosen in itertools.permutations(people, len(names)):
        at = dict(zip(names, chosen, strict=True))
        if all((at[a], at[b]) in ties for a, b in wanted) and not any((at[a], at[b]) in ties for a, b in forbidden):
            yield chosen


@pytest.mark.parametrize(
    "wanted, forbidden",
    [
        social.FOLLOW_RING,
        ([("a", "b")], []),
        ([("a", "b"), ("b", "a")], []),
        ([("a", "hub"), ("b", "hub"), ("hub", "c")], [("a", "b"), ("c", "a")]),
        ([("a", "b"), ("b", "c"), ("c", "d")], [("a", "c"), ("d", "a"), ("b", "a")]),
    ],
)
def test_patterns_equal_brute_force(spark, wanted, forbidden):
    pick = random.Random(3)
    ties = [(pick.randint(0, 11), pick.randint(0, 11)) for _ in range(45)] + [(i, 12) for i in range(9)]
    found = find_motif(spark.createDataFrame(ties * 2, "src long, dst long"), wanted, forbidden).collect()
    assert sorted(map(tuple, found)) == sorted(matches({t for t in ties if t[0] != t[1]}, wanted, forbidden))


def test_patterns_that_make_no_sense_are_refused(spark):
    ties = spark.createDataFrame([(1, 2)], "src long, dst long")
    for wanted, forbidden in ([], []), ([("a", "a")], []), ([("a", "b")], [("a", "b")]), ([("a", "b")], [("a", "c")]), ([("a", "b"), ("c", "d")], []):
        with pytest.raises(ValueError):
            find_motif(ties, wanted, forbidden)
    assert join_order([("c", "d"), ("a", "b"), ("b", "c"), ("c", "a")])[-1] in [("c", "d"), ("c", "a"), ("a", "b"), ("b", "c")]


@pytest.mark.parametrize("table", ["small", "odd"])
def test_rings_equal_their_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    assert sorted_rows(social.follow_motifs(spark, folder).collect()) == sql_rows(folder, social.FOLLOW_RING_SQL)


def related(links, k=10):
    citers = {}
    for src, dst in links:
        if src != dst:
            citers.setdefault(dst, set()).add(src)
    rows = []
    for a, own in citers.items():
        near = [(-round(len(own & other) / math.sqrt(len(own) * len(other)), 9), b) for b, other in citers.items() if b != a and own & other]
        rows += [(a, rank, b, round(-s, 6)) for rank, (s, b) in enumerate(sorted(near)[:k], 1)]
    return sorted(rows)
