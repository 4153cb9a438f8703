"""Regions against an independent one-vertex-at-a-time method in plain Python."""

import random
from collections import defaultdict

import pytest

import brute
from graphloom.plans import roads


def modularity(adj, region):
    ends = sum(map(len, adj.values()))
    degrees = defaultdict(int)
    for v in adj:
        degrees[region[v]] += len(adj[v])
    inside = sum(region[u] == region[v] for v in adj for u in adj[v])
    return inside / ends - sum(d * d for d in degrees.values()) / ends**2


def greedy_regions(adj, seed, tries=6):
    """The best of several starts; each moves vertices, one after another, while that helps."""
    pick, best = random.Random(seed), None
    ends = sum(map(len, adj.values()))
    for parts in range(2, 2 + tries * 3, 3):
        region = {v: pick.randrange(parts) for v in adj}
        total = defaultdict(int)
        for v in adj:
            total[region[v]] += len(adj[v])
        moved = True
        while moved:
            moved = False
            for v in pick.sample(sorted(adj), len(adj)):
                ties = defaultdict(int)
                for u in adj[v]:
                    ties[region[u]] += 1
                total[region[v]] -= len(adj[v])
                gain = lambda r: ties[r] - len(adj[v]) * total[r] / ends
                new = max(sorted(ties), key=gain)
                if gain(new) > gain(region[v]) + 1e-9:
                    region[v], moved = new, True
                total[region[v]] += len(adj[v])
        best = max(best or 0, modularity(adj, region))
    return best


@pytest.mark.parametrize("table", ["small", "odd"])
def test_road_regions_are_near_the_best_found(spark, request, table):
    folder = request.getfixturevalue(table)
    places, adj = {r["place_id"] for r in brute.table(folder, "places")}, defaultdict(set)
    for r in brute.table(folder, "roads"):
        if {r["src"], r["dst"]} <= places and r["src"] != r["dst"] and r["length_m"] is not None and r["length_m"] >= 0:
            adj[r["src"]].add(r["dst"])
            adj[r["dst"]].add(r["src"])
    rows = roads.road_regions(spark, folder).collect()
    region = {r["id"]: r["region"] for r in rows}
    members = defaultdict(list)
    for id, own in region.items():
        members[own].append(id)
    assert set(region) == places and all(r["region"] == min(members[r["region"]]) and r["size"] == len(members[r["region"]]) for r in rows)
    assert modularity(adj, region) >= 0.95 * greedy_regions(adj, 1)
