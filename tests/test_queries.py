"""Queries over the tables, checked against plain-Python versions and their laws."""

import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from graphloom import storage
from graphloom.graph import Graph
from graphloom.operators import components, paths
from graphloom.plans import link_log, roads, social, wiki
from graphloom.sources import tsv


# ---------------------------------------------------------------- export files

def test_wiki_graph_matches_the_split_rules(spark, odd):
    vertices, edges = brute.wiki(odd)
    wg = wiki.wiki_graph(spark, odd)
    assert {r["id"]: r["title"] for r in wg.vertices.collect()} == vertices
    assert sorted((r["src"], r["dst"]) for r in wg.edges.collect()) == sorted(edges)


def test_text_reader_keeps_tabs_and_empty_titles(spark, tmp_path):
    # Made-up lines for the test: a title with a tab, an empty title, a quote, then two bad lines.
    path = tmp_path / "articles.txt"
    path.write_bytes('2\tHas\ttab\n3\t\n4\t"Quoted" x\nnotab\n\n'.encode("utf-8"))
    split = tsv.read_vertices_tsv(spark, str(path), on_bad="drop")
    rows = {r["id"]: r["title"] for r in split.rows.collect()}
    assert rows == {"2": "Has\ttab", "3": "", "4": '"Quoted" x'}
    assert split.malformed_count() == 2
    with pytest.raises(tsv.MalformedLinesError):
        tsv.read_vertices_tsv(spark, str(path))


def test_text_reader_keeps_a_trailing_carriage_return(spark, tmp_path):
    path = tmp_path / "links.txt"
    path.write_bytes(b"1\t2\r\n3\t4 \n")
    rows = sorted((r["src"], r["dst"]) for r in tsv.read_edges_tsv(spark, str(path)).rows.collect())
    assert rows == [("1", "2\r"), ("3", "4 ")]


def test_export_round_trip(spark, small):
    lines = wiki.export_graph_tsv(spark, small).collect()
    vertices, edges = brute.wiki(small)
    got_v = {}
    got_e = []
    for r in lines:
        left, right = r["line"].split("\t", 1)
        if r["file"] == "vertices":
            got_v[left] = right
        else:
            got_e.append((left, right))
    assert got_v == vertices
    assert sorted(got_e) == sorted(edges)


def test_export_replaces_the_previous_version(spark, small, tmp_path):
    out = str(tmp_path / "export")
    wiki.export_graph_tsv(spark, small, out)
    first = tsv.latest_version(spark, out + "/vertices")
    wiki.export_graph_tsv(spark, small, out)
    second = tsv.latest_version(spark, out + "/vertices")
    assert first != second
    assert tsv.read_lines(spark, second).count() == len(brute.wiki(small)[0])


def test_duplicate_titles_ignore_case_and_spacing(spark, small):
    rows = wiki.duplicate_titles(spark, small).collect()
    seen = set()
    for r in rows:
        assert r["articles"] == len(r["ids"]) >= 2
        assert not (set(r["ids"]) & seen)
        seen |= set(r["ids"])


# ---------------------------------------------------------------- social structure

def test_triangles_clustering_and_cores(spark, small):
    people, adj = brute.social_simple(small)
    tri = brute.triangles(people, adj)
    got = {r["person_id"]: r for r in social.person_clustering(spark, small).collect()}
    assert {k: v["triangles"] for k, v in got.items()} == tri
    for p in people:
        d = len(adj[p])
        assert got[p]["degree"] == d
        if d >= 2:
            assert got[p]["coefficient"] == pytest.approx(2 * tri[p] / (d * (d - 1)))
    cores = {r["person_id"]: r["core"] for r in social.person_cores(spark, small).collect()}
    assert cores == brute.core_numbers(people, adj)
    total = social.triangle_estimate(spark, small).first()["triangles_est"]
    assert total == sum(tri.values()) / 3


def test_label_propagation_and_components(spark, small):
    people, adj = brute.social_simple(small)
    got = {r["person_id"]: r["community"] for r in social.communities(spark, small).collect()}
    assert got == brute.label_propagation(people, adj, 5)
    comps = {r["person_id"]: r["component"] for r in social.social_components(spark, small).collect()}
    assert comps == brute.components(people, adj)


def test_follow_reach_within_three_steps(spark, small):
    people = {r["person_id"] for r in brute.table(small, "people")}
    followers = defaultdict(set)
    for r in brute.table(small, "relations"):
        rel = (r["relationship"] or "").strip().lower()
        if rel == "follow" and r["src"] in people and r["dst"] in people:
            followers[r["dst"]].add(r["src"])
    expect = {}
    for p in people:
        seen, frontier = set(), {p}
        for _ in range(3):
            frontier = {f for x in frontier for f in followers[x]} - seen
            seen |= frontier
        expect[p] = len(seen - {p})
    got = {r["person_id"]: r["reach"] for r in social.follow_chain_reach(spark, small).collect()}
    assert got == expect


# ---------------------------------------------------------------- roads

def _road_adj(folder):
    places = {r["place_id"] for r in brute.table(folder, "places")}
    adj = defaultdict(list)
    for r in brute.table(folder, "roads"):
        if r["src"] in places and r["dst"] in places and r["length_m"] is not None and r["length_m"] >= 0:
            adj[r["src"]].append((r["dst"], r["length_m"]))
    return places, adj


def test_road_costs_equal_dijkstra(spark, odd):
    places, adj = _road_adj(odd)
    expect = brute.dijkstra(adj, 3)
    got = {r["id"]: r["cost"] for r in roads.road_costs(spark, odd).collect()}
    assert {k: v for k, v in got.items() if v is not None} == expect
    assert set(got) == places


def test_routes_follow_valid_roads_and_sum_to_cost(spark, small):
    places, adj = _road_adj(small)
    best = {}
    for s, outs in adj.items():
        for d, w in outs:
            best[(s, d)] = min(w, best.get((s, d), w))
    for r in roads.road_route_job(spark, small).collect():
        if r["cost"] is None:
            assert r["path"] is None and r["report"].startswith("No path from ")
            continue
        assert r["path"][0] == 3 and r["path"][-1] == r["id"] and len(r["path"]) == r["hops"] + 1
        assert sum(best[(a, b)] for a, b in zip(r["path"], r["path"][1:])) == r["cost"]


def test_strong_components_of_a_long_one_way_chain(spark, monkeypatch):
    passes, label = [], components._min_label
    monkeypatch.setattr(components, "_min_label", lambda *given: passes.append(1) or label(*given))
    rings = [(3 * i + a, 3 * i + b) for i in range(10) for a, b in ((0, 1), (1, 2), (2, 0))]  # ten rings of three, each linked to the next
    edges = rings + [(3 * i + 2, 3 * i + 3) for i in range(9)] + [(29, 80), (5, 5)]
    graph = Graph(spark.createDataFrame([(v,) for v in [*range(30), 80, 90]], "id long"), spark.createDataFrame(edges, "src long, dst long"))
    got = {r["id"]: (r["component"], r["size"]) for r in components.strongly_connected_components(graph).collect()}
    assert got == {v: (v - v % 3, 3) for v in range(30)} | {80: (80, 1), 90: (90, 1)}
    assert len(passes) < 8


def test_strong_components_equal_mutual_reachability(spark, small):
    places, adj = _road_adj(small)
    out = {p: {d for d, _ in adj[p]} for p in places}
    reach = brute.reach_sets(places, defaultdict(set, out))
    expect = {p: min(q for q in places if q in reach[p] and p in reach[q]) for p in places}
    got = {r["id"]: r["component"] for r in roads.road_strong_components(spark, small).collect()}
    assert got == expect


def test_nearest_city_is_the_cheapest_city(spark, small):
    places, adj = _road_adj(small)
    cities = sorted(r["place_id"] for r in brute.table(small, "places") if r["kind"] == "city")
    per_city = {c: brute.dijkstra(adj, c) for c in cities}
    got = {r["id"]: (r["city"], r["cost"]) for r in roads.nearest_city(spark, small).collect()}
    for p in places:
        options = [(per_city[c][p], c) for c in cities if p in per_city[c]]
        expect = (min(options)[1], min(options)[0]) if options else (None, None)
        assert got[p] == expect


def test_a_stopped_cost_loop_resumes_with_the_same_result(spark, small):
    g = roads.valid_road_graph(roads.places_table(spark, small), roads.roads_table(spark, small))
    folder = storage.new_work_dir(spark, "resume-test")
    from graphloom.operators.messaging import pregel

    partial = pregel(
        Graph(g.vertices.select("id"), g.edges.select("src", "dst", F.col("weight").alias("w"))),
        init=F.when(F.col("id") == 3, F.lit(0).cast("bigint")),
        send=F.col("src.state") + F.col("edge.w"),
        merge=F.min,
        update=lambda s, m: F.least(s, m),
        dst_state=False,
        max_iter=2,
        store=storage.RoundStore(spark, folder),
    )
    assert partial.count() == g.vertices.count()
    resumed = paths.shortest_path_costs(g, 3, store=storage.RoundStore(spark, folder))
    fresh = paths.shortest_path_costs(g, 3)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, fresh.collect()))


# ---------------------------------------------------------------- ranking


# ---------------------------------------------------------------- change log

def test_merging_the_log_twice_changes_nothing(spark, small):
    folder = storage.new_work_dir(spark, "merge-test")
    once = link_log.link_event_merge_job(spark, small, folder)
    twice = link_log.link_event_merge_job(spark, small, folder)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_distinct_editor_estimate_within_bounds(spark, medium):
    exact = defaultdict(set)
    first = {}
    for r in brute.table(medium, "link_events"):
        if r["event_id"] not in first or r["ingest_time"] < first[r["event_id"]]["ingest_time"]:
            first[r["event_id"]] = r
    for r in first.values():
        if (r["op"] or "").strip().lower() in ("add", "remove"):
            exact[r["dst"]].add(r["editor"])
    for r in link_log.approx_distinct_editors(spark, medium).collect():
        n = len(exact[r["dst"]])
        assert abs(r["editors_est"] - n) <= (1 if n < 20 else 0.05 * n)


# ---------------------------------------------------------------- learning


def test_duplicate_titles_equal_a_plain_python_grouping(spark, odd):
    import re
    import unicodedata

    vertices, _ = brute.wiki(odd)
    groups = defaultdict(list)
    for ident, title in vertices.items():
        norm = unicodedata.normalize("NFC", re.sub(r"\s+", " ", title.replace("_", " ")).strip()).casefold()
        if norm:
            groups[norm].append(ident)
    expect = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r["norm"]: r["ids"] for r in wiki.duplicate_titles(spark, odd).collect()}
    assert got == expect
