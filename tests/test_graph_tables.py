"""Starting distances, labels and previews of graphs against plain Python."""

import pytest

import brute
from graphloom.graph import Graph, attach_labels, preview_graph
from graphloom.operators.paths import init_distances
from graphloom.plans import roads, social


def test_only_the_source_starts_at_zero(spark, odd):
    places = brute.table(odd, "places")
    got = {r["id"]: r["cost"] for r in roads.road_init_distances(spark, odd, source=3).collect()}
    assert got == {r["place_id"]: 0 if r["place_id"] == 3 else None for r in places}
    with pytest.raises(ValueError):
        roads.road_init_distances(spark, odd, source=-5)
    letters = spark.createDataFrame([("A",), ("B",)], "id string")
    assert {r["id"]: r["cost"] for r in init_distances(letters, "A").collect()} == {"A": 0, "B": None}


def test_every_road_has_the_names_of_its_ends(spark, odd):
    names = {r["place_id"]: r["name"] for r in brute.table(odd, "places")}
    want = sorted((r["road_id"], r["src"], str(names.get(r["src"])), r["dst"], str(names.get(r["dst"]))) for r in brute.table(odd, "roads"))
    got = roads.road_labels(spark, odd).collect()
    assert sorted((r["road_id"], r["src"], str(r["src_name"]), r["dst"], str(r["dst_name"])) for r in got) == want


def test_labels_keep_rows_without_one(spark):
    costs = spark.createDataFrame([(1, 10), (2, None), (9, 5), (None, 7)], "id long, cost long")
    labels = spark.createDataFrame([(1, "one"), (2, None), (3, "three")], "id long, label string")
    got = attach_labels(costs, labels, "id").collect()
    assert sorted((str(r["id"]), r["cost"], r["label"]) for r in got) == [("1", 10, "one"), ("2", None, None), ("9", 5, None), ("None", 7, None)]


def test_preview_is_the_start_of_all_rows_in_order(spark, odd):
    first = lambda rows, columns, n: sorted((tuple(r[c] for c in columns) for r in rows), key=lambda r: [(v is not None, v) if v is not None else (False,) for v in r])[:n]
    people, ties = ("person_id", "name", "age", "city", "joined_at"), ("src", "dst", "relationship", "created_at")
    rows = social.social_preview(spark, odd).orderBy("pos").collect()
    assert [r["id"] for r in rows if r["kind"] == "vertex"] == [r[0] for r in first(brute.table(odd, "people"), people, 20)]
    assert [(r["src"], r["dst"], r["relationship"]) for r in rows if r["kind"] == "edge"] == [r[:3] for r in first(brute.table(odd, "relations"), ties, 20)]
    vertices, edges = preview_graph(Graph(spark.range(50), spark.createDataFrame([(2, 1), (1, 9), (1, 2)], "src long, dst long")), 2)
    assert ([r["id"] for r in vertices.collect()], [tuple(r) for r in edges.collect()]) == ([0, 1], [(1, 2), (1, 9)])
