"""Core graph programs on small hand-made graphs, and the edge cases around them."""

import pytest
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.graph import Graph, fill_missing_vertices, property_graph, triplets
from graphloom.operators import messaging, paths, propagation, ranking
from graphloom.plans.roads import cost_report_lines, path_report_lines


def _graph(spark, vertices, edges, vschema="id long, value int", eschema="src long, dst long, weight long"):
    return Graph(spark.createDataFrame(vertices, vschema), spark.createDataFrame(edges, eschema))


def _as_dict(df, key="id"):
    return {r[key]: r for r in df.collect()}


# ---------------------------------------------------------------- maximum value

def test_max_value_graph_ends_at_nine(spark):
    g = _graph(spark, [(1, 9), (2, 1), (3, 6), (4, 8)], [(1, 2, 1), (2, 3, 1), (2, 4, 1), (3, 4, 1), (3, 1, 1)])
    out = _as_dict(propagation.propagate_max(g))
    assert {k: v["value"] for k, v in out.items()} == {1: 9, 2: 9, 3: 9, 4: 9}
    report = propagation.graph_max_value(g.vertices).first()
    assert report["report"] == "9 is the maximum value in the graph"


def test_max_does_not_flow_backwards(spark):
    g = _graph(spark, [(1, 1), (2, 9)], [(1, 2, 1)])
    out = _as_dict(propagation.propagate_max(g))
    assert (out[1]["value"], out[2]["value"]) == (1, 9)
    assert propagation.graph_max_value(g.vertices).first()["max_value"] == 9


def test_largest_int_spreads_like_any_value(spark):
    g = _graph(spark, [(1, 2147483647), (2, 0)], [(1, 2, 1)])
    out = _as_dict(propagation.propagate_max(g))
    assert out[2]["value"] == 2147483647


def test_null_value_is_smallest(spark):
    g = _graph(spark, [(1, None), (2, None), (3, 4)], [(1, 2, 1), (3, 1, 1)])
    out = _as_dict(propagation.propagate_max(g))
    assert (out[1]["value"], out[2]["value"], out[3]["value"]) == (4, 4, 4)


def test_one_round_merges_two_messages(spark):
    g = _graph(spark, [(1, 5), (2, 7), (3, 1)], [(1, 3, 1), (2, 3, 1)])
    msgs = _as_dict(propagation.larger_value_messages(g))
    assert msgs[3]["msg"] == 7 and set(msgs) == {3}


# ---------------------------------------------------------------- shortest paths

F2_VERTICES = [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E"), (6, "F")]
F2_EDGES = [(1, 2, 4), (1, 3, 2), (2, 3, 5), (2, 4, 10), (3, 5, 3), (5, 4, 4), (4, 6, 11)]


def _f2(spark, extra_vertices=()):
    return _graph(spark, F2_VERTICES + list(extra_vertices), F2_EDGES, vschema="id long, name string")


def test_weighted_graph_costs_tree_and_paths(spark):
    g = _f2(spark)
    tree = _as_dict(paths.shortest_path_tree(g, 1))
    expect = {1: (0, 0, None), 2: (4, 1, 1), 3: (2, 1, 1), 4: (9, 3, 5), 5: (5, 2, 3), 6: (20, 4, 4)}
    assert {k: (r["cost"], r["hops"], r["predecessor"]) for k, r in tree.items()} == expect
    routes = _as_dict(paths.shortest_paths(g, 1, names=g.vertices.select("id", "name")))
    assert routes[6]["path_names"] == ["A", "C", "E", "D", "F"]
    assert routes[1]["path"] == [1]
    costs = paths.shortest_path_costs(g, 1)
    names = g.vertices.select("id", "name")
    lines = _as_dict(cost_report_lines(costs, names, F.lit("A")))
    assert lines[6]["report"] == "Minimum cost to get from A to F is 20"
    plines = _as_dict(path_report_lines(paths.shortest_paths(g, 1, names=names), names, F.lit("A")))
    assert plines[6]["report"] == "Minimum path to get from A to F is [A, C, E, D, F] with cost 20"


def test_ties_pick_fewer_hops_then_smaller_predecessor(spark):
    g = _graph(spark, [(i, 0) for i in range(1, 5)], [(1, 2, 1), (1, 3, 1), (2, 4, 1), (3, 4, 1)])
    routes = _as_dict(paths.shortest_paths(g, 1))
    assert routes[4]["cost"] == 2 and routes[4]["path"] == [1, 2, 4]


def test_unreachable_vertex_has_null_cost_and_report(spark):
    g = _f2(spark, [(7, "G")])
    names = g.vertices.select("id", "name")
    routes = _as_dict(paths.shortest_paths(g, 1, names=names))
    assert routes[7]["cost"] is None and routes[7]["path"] is None
    lines = _as_dict(path_report_lines(paths.shortest_paths(g, 1, names=names), names, F.lit("A")))
    assert lines[7]["report"] == "No path from A to G"


def test_zero_weight_cycle_stays_out_of_the_tree(spark):
    g = _graph(spark, [(9, 0), (1, 0), (2, 0)], [(9, 1, 1), (9, 2, 1), (1, 2, 0), (2, 1, 0)])
    tree = _as_dict(paths.shortest_path_tree(g, 9))
    assert (tree[1]["cost"], tree[1]["predecessor"]) == (1, 9)
    assert (tree[2]["cost"], tree[2]["predecessor"]) == (1, 9)


def test_missing_endpoint_never_seeds_a_distance(spark):
    g = _graph(spark, [(1, 0), (2, 0)], [(3, 2, 1)])
    assert _as_dict(paths.shortest_path_costs(g, 1))[2]["cost"] is None
    filled = fill_missing_vertices(g, {"value": 1})
    assert _as_dict(paths.shortest_path_costs(filled, 1))[2]["cost"] is None
    assert filled.vertices.count() == 3


def test_costs_widen_past_32_bits(spark):
    g = _graph(spark, [(1, 0), (2, 0), (3, 0)], [(1, 2, 2000000000), (2, 3, 2000000000)])
    assert _as_dict(paths.shortest_path_costs(g, 1))[3]["cost"] == 4000000000


def test_negative_weight_is_an_error(spark):
    g = _graph(spark, [(1, 0), (2, 0)], [(1, 2, -1)])
    with pytest.raises(ValueError):
        paths.shortest_path_costs(g, 1)


def test_source_must_be_a_vertex(spark):
    with pytest.raises(ValueError):
        paths.shortest_path_costs(_f2(spark), 99)


def test_generic_pregel_matches_the_dedicated_loop(spark):
    g = _f2(spark)
    state = messaging.pregel(
        Graph(g.vertices.select("id"), g.edges),
        init=F.when(F.col("id") == 1, F.lit(0).cast("bigint")),
        send=F.when(
            F.col("src.state").isNotNull()
            & (F.col("dst.state").isNull() | (F.col("src.state") + F.col("edge.weight") < F.col("dst.state"))),
            F.col("src.state") + F.col("edge.weight"),
        ),
        merge=F.min,
        update=lambda s, m: F.least(s, m),
    )
    assert {r["id"]: r["state"] for r in state.collect()} == {1: 0, 2: 4, 3: 2, 4: 9, 5: 5, 6: 20}


def test_bfs_hops_ignore_weights(spark):
    hops = _as_dict(paths.bfs_hops(_f2(spark), 1))
    assert {k: r["hops"] for k, r in hops.items()} == {1: 0, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3}


# ---------------------------------------------------------------- property graph and PageRank

SOCIAL_V = [("a", "Alice", 34), ("b", "Bob", 36), ("c", "Charlie", 30), ("d", "David", 29), ("e", "Esther", 32), ("f", "Fanny", 36), ("g", "Gabby", 60)]
SOCIAL_E = [("a", "b", "friend"), ("b", "c", "follow"), ("c", "b", "follow"), ("f", "c", "follow"), ("e", "f", "follow"), ("e", "d", "friend"), ("d", "a", "friend"), ("a", "e", "friend")]


def _social(spark):
    return property_graph(
        spark.createDataFrame(SOCIAL_V, "id string, name string, age int"),
        spark.createDataFrame(SOCIAL_E, "src string, dst string, relationship string"),
        validate=True,
    )


def test_property_graph_keeps_both_tables(spark):
    g = _social(spark)
    assert g.vertices.count() == 7 and g.edges.count() == 8
    t = triplets(g).select("src.name", "edge.relationship", "dst.name").collect()
    assert ("Alice", "friend", "Bob") in [tuple(r) for r in t]


def test_repeated_vertex_id_is_an_error(spark):
    v = spark.createDataFrame([("a", "x", 1), ("a", "y", 2)], "id string, name string, age int")
    with pytest.raises(ValueError):
        property_graph(v, spark.createDataFrame([], "src string, dst string"), validate=True)


def test_social_ranking_first_stable_at_thirteen(spark):
    found = ranking.stable_rank_iterations(_social(spark), k=10)
    assert (found.iterations, found.converged) == (13, True)
    order = [r["id"] for r in ranking.top_k(found.scores, 10).orderBy("rank").collect()]
    assert order == ["c", "b", "a", "e", "d", "f", "g"]


def test_stable_search_hits_its_cap(spark):
    found = ranking.stable_rank_iterations(_social(spark), k=10, max_iter=5)
    assert (found.iterations, found.converged) == (5, False)


def test_personalized_pagerank_mass_stays_below_one(spark):
    scores = ranking.personalized_pagerank(_social(spark), "a", 20).collect()
    total = sum(r["score"] for r in scores)
    assert 0 < total <= 1 + 1e-12
    assert all(0 < r["score"] <= 1 for r in scores)
    assert "g" not in {r["id"] for r in scores}


def test_stops_between_rounds_do_not_change_the_stable_count(spark, tmp_path):
    for rounds in (2, 5):
        store = storage.RoundStore(spark, str(tmp_path))
        assert len(list(ranking.PageRankRun(_social(spark), store=store).rounds(rounds))) >= 2
    store = storage.RoundStore(spark, str(tmp_path))
    assert ranking.stable_rank_iterations(_social(spark), k=10, store=store).iterations == 13


def test_pagerank_rounds_leave_the_edges_in_place(spark):
    vertices = spark.range(20).select("id")
    edges = vertices.select(F.col("id").alias("src"), F.expr("explode(array((id + 1) % 20, (id + 1) % 20, 0, 99))").alias("dst"))
    with ranking.edge_shares(Graph(vertices, edges)) as shares:
        got = {(r.src, r.dst): r.share for r in shares.collect()}
        ranks = vertices.select(F.col("id").alias("src"), F.lit(1.0).alias("r")).hint("merge")
        plan = shares.join(ranks, "src")._jdf.queryExecution().executedPlan().toString()
    assert got[3, 4] == pytest.approx(2 / 3) and got[3, 0] == pytest.approx(1 / 3) and got[19, 0] == 1.0 and len(got) == 39
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]  # between the join and the edges
