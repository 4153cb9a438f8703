"""Station sites against plain Python, and road jobs that are stopped and run again."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from graphloom import storage
from graphloom.graph import Graph
from graphloom.operators import paths
from graphloom.operators.coverage import best_sites, within_reach
from graphloom.plans import roads
from graphloom.sources import tables


@pytest.mark.parametrize("table", ["small", "odd"])
def test_stations_equal_a_plain_search(spark, request, table):
    folder = request.getfixturevalue(table)
    people = {r["place_id"]: max(r["population"] or 0, 0) for r in brute.table(folder, "places")}
    out = defaultdict(list)
    for r in brute.table(folder, "roads"):
        if {r["src"], r["dst"]} <= people.keys() and r["length_m"] is not None and r["length_m"] >= 0:
            out[r["src"]].append((r["dst"], r["length_m"]))
    serves = {p: {v for v, cost in brute.dijkstra(out, p).items() if cost <= 2000} for p in people}
    want, served = [], set()
    for rank in range(1, 11):
        gains = {p: sum(people[v] for v in places - served) for p, places in serves.items()}
        best = min(gains, key=lambda p: (-gains[p], p))
        if not gains[best]:
            break
        served |= serves[best]
        want.append((rank, best, gains[best], sum(people[v] for v in served)))
    assert [tuple(r) for r in roads.station_sites(spark, folder).orderBy("rank").collect()] == want and want


def test_no_site_without_worth(spark):
    served = spark.createDataFrame([(1, 1), (2, 2), (2, 1)], "site long, id long")
    worth = spark.createDataFrame([(1, 5), (2, 0), (3, None)], "id long, worth long")
    assert [tuple(r) for r in best_sites(served, worth, 3).collect()] == [(1, 1, 5, 5)]


def test_sites_around_a_busy_junction_are_not_paired(spark):
    around = range(1, 201)
    roads_there = [(i, 0, 10 * (i % 7)) for i in around] + [(0, i, 10 * (i % 5)) for i in around] + [(i, i + 1000, 5) for i in around]
    places = spark.createDataFrame([(0,)] + [(i,) for i in around] + [(i + 1000,) for i in around], "id long")
    graph = Graph(places, spark.createDataFrame(roads_there, "src long, dst long, weight long"))
    found, out = within_reach(graph, 30), defaultdict(list)
    for src, dst, length in roads_there:
        out[src].append((dst, length))
    left, want = {i: i % 13 for i in (0, *around, *(i + 1000 for i in around))}, []
    serves = {i: {v for v, cost in brute.dijkstra(out, i).items() if cost <= 30} for i in left}
    assert found.near.count() + found.beyond.count() < 2000 < 10_000 < sum(map(len, serves.values()))
    assert sorted(map(tuple, found.served(places.withColumnRenamed("id", "site")).collect())) == sorted((i, v) for i in serves for v in serves[i])
    worth = places.select("id", (F.col("id") % 13).alias("worth"))
    for rank in (1, 2):
        gains = {site: sum(left[i] for i in ids) for site, ids in serves.items()}
        best = min(gains, key=lambda site: (-gains[site], site))
        want.append((rank, best, gains[best], gains[best] + (want[-1][3] if want else 0)))
        left |= dict.fromkeys(serves[best], 0)
    assert [tuple(r) for r in best_sites(found, worth, 2).collect()] == want


def test_a_stopped_route_job_resumes_its_rounds(spark, small, monkeypatch):
    whole = sorted(map(str, roads.road_route_job(spark, small).collect()))
    work, save, saved = storage.new_work_dir(spark, "stopped-routes"), storage.RoundStore.save, []

    def stops(store, df, step):
        if store.folder.endswith("doubling") and step == 2:
            raise RuntimeError("stopped for the test")
        return save(store, df, step)

    monkeypatch.setattr(storage.RoundStore, "save", stops)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        roads.road_route_job(spark, small, work_dir=work)
    monkeypatch.setattr(storage.RoundStore, "save", lambda store, df, step: saved.append((store.folder.rsplit("/", 1)[1], step)) or save(store, df, step))
    assert sorted(map(str, roads.road_route_job(spark, small, work_dir=work).collect())) == whole
    assert saved[0] == ("doubling", 2) and all(name == "doubling" for name, _ in saved)
    with pytest.raises(ValueError, match="not from 6"):
        roads.road_route_job(spark, small, source=6, work_dir=work)


@pytest.mark.parametrize("table", ["small", "odd"])
def test_updated_routes_equal_a_full_search(spark, request, table):
    folder = request.getfixturevalue(table)
    work = storage.new_work_dir(spark, "updated-routes")
    places, stored = roads.places_table(spark, folder), roads.roads_table(spark, folder)
    before = {r["id"]: r for r in paths.shortest_path_tree(roads.valid_road_graph(places, stored), 3).collect()}
    ids = sorted(r["road_id"] for r in brute.table(folder, "roads"))
    some = {i: (None, 0, 7, 40000)[k % 4] for k, i in enumerate(ids[::9])}  # closed, free, shorter or longer
    changes = spark.createDataFrame(list(some.items()), "road_id long, new_length int")
    changed = stored.join(changes.withColumn("new", F.lit(True)), "road_id", "left").withColumn("length_m", F.when(F.col("new"), F.col("new_length")).otherwise(F.col("length_m")))
    want = {r["id"]: r for r in paths.shortest_path_tree(roads.valid_road_graph(places, changed), 3).collect()}
    if table == "odd":  # one half of the changes after the other
        roads.route_update_job(spark, folder, changes.where("road_id % 2 = 0"), table_dir=work)
        roads.route_update_job(spark, folder, changes.where("road_id % 2 = 1"), table_dir=work)
    else:
        got = {r["id"]: (r["old_cost"], r["new_cost"]) for r in roads.route_update_job(spark, folder, changes, table_dir=work).collect()}
        assert got == {i: (before[i]["cost"], want[i]["cost"]) for i in want if before[i]["cost"] != want[i]["cost"]} and got
    assert {r["id"]: r for r in tables.read_published(spark, work, "routes").collect()} == want


def test_stopped_ferries_never_shorten_a_route(spark, small):
    rows = roads.route_update_job(spark, small).collect()
    assert all(r["old_cost"] is not None and (r["new_cost"] is None or r["new_cost"] > r["old_cost"]) for r in rows)
