"""Properties on small random graphs, and round times that stay flat on a long chain."""

import time
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from graphloom.graph import Graph
from graphloom.operators import paths

EDGE = st.tuples(st.integers(0, 7), st.integers(0, 7), st.integers(0, 9))


def _graph(spark, n, edges, partitions=None):
    e = spark.createDataFrame(edges, "src long, dst long, weight long")
    if partitions:
        e = e.repartition(partitions)
    return Graph(spark.createDataFrame([(i,) for i in range(n)], "id long"), e)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=st.lists(EDGE, min_size=1, max_size=20))
def test_costs_equal_dijkstra_and_paths_sum_to_costs(spark, edges):
    adj = defaultdict(list)
    best = {}
    for s, d, w in edges:
        adj[s].append((d, w))
        best[(s, d)] = min(w, best.get((s, d), w))
    expect = brute.dijkstra(adj, 0)
    routes = {r["id"]: r for r in paths.shortest_paths(_graph(spark, 8, edges), 0).collect()}
    assert {k: r["cost"] for k, r in routes.items() if r["cost"] is not None} == expect
    for k, r in routes.items():
        if r["cost"] is not None:
            assert r["path"][0] == 0 and r["path"][-1] == k
            assert sum(best[(a, b)] for a, b in zip(r["path"], r["path"][1:])) == r["cost"]


def test_round_time_stays_flat_on_a_long_chain(spark):
    n = 40
    g = _graph(spark, n, [(i, i + 1, 1) for i in range(n - 1)])
    stamps = []
    from graphloom import storage

    class TimedStore(storage.RoundStore):
        def save(self, df, step):
            out = super().save(df, step)
            stamps.append(time.perf_counter())
            return out

    store = TimedStore(spark, storage.new_work_dir(spark, "chain"))
    costs = {r["id"]: r["cost"] for r in paths.shortest_path_costs(g, 0, store=store).collect()}
    assert costs == {i: i for i in range(n)}
    gaps = [b - a for a, b in zip(stamps, stamps[1:])]
    early, late = sorted(gaps[2:12])[5], sorted(gaps[-10:])[5]
    assert late < 3 * early + 0.5


def test_components_of_a_long_shuffled_chain(spark):
    import random

    from graphloom.operators import components

    order = list(range(60))
    random.Random(4).shuffle(order)
    edges = [(order[i], order[i + 1], 1) for i in range(59)] + [(100, 101, 1)]
    vertices = spark.createDataFrame([(i,) for i in order + [100, 101, 102]], "id long")
    g = Graph(vertices, spark.createDataFrame(edges, "src long, dst long, weight long"))
    got = {r["id"]: (r["component"], r["size"]) for r in components.weakly_connected_components(g).collect()}
    assert all(got[i] == (0, 60) for i in order)
    assert got[100] == got[101] == (100, 2) and got[102] == (102, 1)
