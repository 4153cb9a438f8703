"""Plain-Python versions of the graph measures, for checking small results."""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow.parquet as pq


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def wiki(folder):
    """(vertices {id: title}, edges [(src, dst)]) exactly as the export rules say."""
    titles = defaultdict(list)
    for row in table(folder, "article_lines"):
        line = row["line"]
        if "\t" in line:
            i, t = line.split("\t", 1)
            titles[i].append(t)
    vertices = {i: min(ts) for i, ts in titles.items()}
    edges = []
    for row in table(folder, "link_lines"):
        line = row["line"]
        if "\t" in line:
            s, d = line.split("\t", 1)
            if s in vertices and d in vertices:
                edges.append((s, d))
    return vertices, edges


def social_simple(folder):
    people = [r["person_id"] for r in table(folder, "people")]
    known = set(people)
    adj = defaultdict(set)
    for r in table(folder, "relations"):
        s, d = r["src"], r["dst"]
        if s in known and d in known and s != d:
            adj[s].add(d)
            adj[d].add(s)
    return people, adj


def triangles(vertices, adj):
    count = {v: 0 for v in vertices}
    for u in vertices:
        for v in adj[u]:
            if v <= u:
                continue
            for w in adj[u] & adj[v]:
                if w > v:
                    count[u] += 1
                    count[v] += 1
                    count[w] += 1
    return count


def core_numbers(vertices, adj):
    deg = {v: len(adj[v]) for v in vertices}
    core = {}
    alive = set(vertices)
    k = 0
    while alive:
        low = [v for v in alive if deg[v] <= k]
        if not low:
            k += 1
            continue
        while low:
            v = low.pop()
            if v not in alive:
                continue
            alive.discard(v)
            core[v] = k
            for u in adj[v]:
                if u in alive:
                    deg[u] -= 1
                    if deg[u] <= k:
                        low.append(u)
    return core


def label_propagation(vertices, adj, rounds):
    label = {v: v for v in vertices}
    for _ in range(rounds):
        nxt = {}
        for v in vertices:
            if not adj[v]:
                nxt[v] = label[v]
                continue
            counts = defaultdict(int)
            for u in adj[v]:
                counts[label[u]] += 1
            best = max(counts.values())
            nxt[v] = min(lab for lab, c in counts.items() if c == best)
        label = nxt
    return label


def components(vertices, adj):
    comp = {}
    for v in sorted(vertices):
        if v in comp:
            continue
        stack, members = [v], []
        comp[v] = v
        while stack:
            x = stack.pop()
            members.append(x)
            for y in adj[x]:
                if y not in comp:
                    comp[y] = v
                    stack.append(y)
    return comp


def dijkstra(adj_w, source):
    dist = {source: 0}
    heap = [(0, source)]
    while heap:
        d, v = heapq.heappop(heap)
        if d > dist.get(v, float("inf")):
            continue
        for u, w in adj_w[v]:
            nd = d + w
            if nd < dist.get(u, float("inf")):
                dist[u] = nd
                heapq.heappush(heap, (nd, u))
    return dist


def reach_sets(vertices, out_adj):
    result = {}
    for v in vertices:
        seen = {v}
        stack = [v]
        while stack:
            x = stack.pop()
            for y in out_adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        result[v] = seen
    return result
