"""Route costs from the index against Dijkstra's method in plain Python."""

import random
from collections import defaultdict

import pytest

import brute
from graphloom import storage
from graphloom.plans import roads


def all_costs(vertices, edges):
    out = defaultdict(list)
    for a, b, w in edges:
        out[a].append((b, w))
    return {a: brute.dijkstra(out, a) for a in vertices}


@pytest.mark.parametrize("table", ["medium", "odd"])
def test_ways_back_along_roads(spark, request, table):
    folder = request.getfixturevalue(table)
    places = {r["place_id"] for r in brute.table(folder, "places")}
    edges = [(r["src"], r["dst"], r["length_m"]) for r in brute.table(folder, "roads") if {r["src"], r["dst"]} <= places and r["length_m"] is not None and r["length_m"] >= 0]
    want, index = all_costs(places, edges), storage.new_work_dir(spark, "index")
    rows = roads.distance_index(spark, folder, index_dir=index).collect()
    assert {(r["from_id"], r["to_id"]): r["cost"] for r in rows} == {(b, a): want[b].get(a) for a, b, _ in edges}
    pick = random.Random(3)
    pairs = {(pick.choice(sorted(places)), pick.choice(sorted(places))) for _ in range(500)}
    further = roads.distance_index(spark, "no-such-folder", spark.createDataFrame(sorted(pairs), "from_id long, to_id long"), index)
    assert {tuple(r) for r in further.collect()} == {(a, b, want[a].get(b)) for a, b in pairs}
