"""Shares of cheapest routes against plain Python."""

import heapq
import random
from collections import defaultdict

import pytest

import brute
from graphloom.plans import roads


def exact_shares(vertices, edges):
    """Counts best routes by their (cost, number of edges) from every source, one at a time."""
    best = {}
    for u, v, w in edges:
        if u != v:
            best[u, v] = min(w, best.get((u, v), w))
    out, total = defaultdict(list), dict.fromkeys(vertices, 0.0)
    for (u, v), w in best.items():
        out[u].append((v, w))
    for s in vertices:
        cost, routes, before, order, heap = {s: (0, 0)}, defaultdict(float, {s: 1.0}), defaultdict(list), [], [((0, 0), s)]
        while heap:
            at, u = heapq.heappop(heap)
            if at > cost[u] or u in order[-1:]:
                continue
            order.append(u)
            for v, w in out[u]:
                new = (at[0] + w, at[1] + 1)
                if v not in cost or new < cost[v]:
                    cost[v], routes[v], before[v] = new, routes[u], [u]
                    heapq.heappush(heap, (new, v))
                elif new == cost[v]:
                    routes[v] += routes[u]
                    before[v].append(u)
        passing = defaultdict(float)
        for v in reversed(order):
            for u in before[v]:
                passing[u] += routes[u] / routes[v] * (1 + passing[v])
            if v != s:
                total[v] += passing[v]
    n = len(vertices)
    return {v: t / (n * (n - 1)) for v, t in total.items()}


def test_places_are_within_the_allowed_error(spark, medium):
    places = [r["place_id"] for r in brute.table(medium, "places")]
    known = set(places)
    edges = [(r["src"], r["dst"], r["length_m"]) for r in brute.table(medium, "roads") if {r["src"], r["dst"]} <= known and r["length_m"] is not None and r["length_m"] >= 0]
    want = exact_shares(places, edges)
    got = {r["id"]: r["share"] for r in roads.place_betweenness(spark, medium).collect()}
    assert got.keys() == want.keys() and max(abs(got[v] - want[v]) for v in want) <= 0.02
