"""Vector search and tool calls on made-up rows, and the pipeline as a whole."""

import json
import random

import corpus_pipeline
from graphloom.llm.tool_calls import link_tool_calls
from graphloom.llm.top_scores import nearest


def test_nearest_equals_brute_force_with_ties_and_odd_rows(spark):
    pick = random.Random(2)
    rows = [(i, [float(pick.randint(-3, 3)) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, [3.0] * 6) for i in range(40)]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [9.0, 9.0]), (None, [9.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").repartition(5)
    got = {}
    for r in nearest(table.where("vec_id % 50 = 0"), table, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q, v in rows:
        if q % 50 == 0:
            scores = sorted((-int(sum(a * b for a, b in zip(v, w, strict=True))), i) for i, w in rows if i != q)
            assert got.pop(q) == [(i, -s) for s, i in scores[:5]]
    assert got == {}
    assert nearest(table.limit(0), table, 5).collect() == []
    assert nearest(table, table.limit(0), 5).collect() == []


def test_nearest_over_many_blocks_and_two_lengths(spark):
    pick = random.Random(4)
    large = 2**30  # products of such numbers are not exact as floats
    rows = {i: [float(pick.randint(-large, large)) for _ in range(3)] for i in range(150)} | {200 + i: [float(i), 1.0] for i in range(3)}
    table = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<double>").repartition(6)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest(table, table, 4).collect()}
    want = {}
    for q, v in rows.items():
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(v, w, strict=True)), i) for i, w in rows.items() if i != q and len(w) == len(v))
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:4], 1)}
    assert got == want


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # The chat is made up for this test.
    calls = [
        (1, 1, "a", "add", '{"y": 2, "x": 1}'), (1, 2, "b", "add", '{"x": "$result:a", "y": 1}'), (1, 3, "c", "add", '{"x": 1'),
        (1, 4, "d", "fly", "{}"), (1, 5, "e", "add", '{"x": 1}'), (1, 1, "a", "add", '{"y": 2, "x": 1}'), (1, 9, None, "add", "{}"),
        (2, 1, "p", "note", '{"t": "$result:q"}'), (2, 2, "q", "note", '{"t": "$result:p"}'), (2, 3, "r", "note", '{"t": "$result:z"}'),
    ]
    results = [(1, 2, i, f"out {i}") for i in "abcd"] + [(2, 4, i, None) for i in "pqr"] + [(3, 1, "a", "nobody asked")]
    tools = [("add", "x", "integer", True), ("add", "y", "integer", True), ("note", "t", "string", True)]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame(tools, "name string, parameter string, type string, required boolean"),
    ).collect()
    got = {r["call_id"]: (r["from_turn"], r["needs"], r["problems"]) for r in linked}
    assert len(linked) == 8 and got == {
        "a": (1, 0, []), "b": (2, 0, ["mistyped x"]), "c": (3, 0, ["broken JSON"]), "d": (4, 0, ["unknown tool"]),
        "e": (5, 0, ["missing y", "no result"]), "p": (1, 2, ["circular use of results"]), "q": (1, 2, ["circular use of results"]), "r": (3, 0, []),
    }
    message = next(r["message"] for r in linked if r["call_id"] == "a")
    assert message == '{"arguments":"{\\"x\\":1,\\"y\\":2}","id":"a","name":"add","result":"out a"}' and json.loads(message)


def test_every_tool_call_follows_those_it_uses(spark):
    # The calls are made up for this test: long chains forwards and backwards, and random uses.
    pick = random.Random(8)
    uses = {(1, n): [n - 1] if n else [] for n in range(1000)} | {(2, n): [n + 1] if n < 99 else [] for n in range(100)}
    for conv in range(3, 9):
        rank = pick.sample(range(40), 40)
        uses |= {(conv, n): [m for m in range(40) if rank[m] < rank[n] and abs(m - n) < 9 and pick.random() < 0.2] for n in range(40)}
    uses |= {(9, 0): [0], (9, 1): [0], (9, 2): [4], (9, 3): [2], (9, 4): [3], (9, 5): [4]}
    rows = [(c, n, f"call {n}", "t", json.dumps([f"$result:call {m}" for m in used])) for (c, n), used in uses.items()]
    calls = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, name string, arguments string").repartition(3)
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("t", "x", "string", False)], "name string, parameter string, type string, required boolean")
    linked = link_tool_calls(calls, results, tools).orderBy("conv_id", "from_turn", "needs", "turn", "call_id").collect()
    place = {(r["conv_id"], r["turn"]): i for i, r in enumerate(linked)}
    circular = {(r["conv_id"], r["turn"]) for r in linked if "circular use of results" in r["problems"]}
    assert len(place) == len(uses) and circular == {(9, 0), (9, 2), (9, 3), (9, 4)}
    for (conv, n), used in uses.items():
        assert (conv, n) in circular or all(place[conv, m] < place[conv, n] for m in used)
    assert link_tool_calls(calls.limit(0), results, tools).collect() == []


def test_pipeline_keeps_whole_documents_until_they_are_packed(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    poor = corpus_pipeline.drop_poor_documents(spark, docs, small)
    assert poor.columns == docs.columns and 0 < poor.count() < docs.count()
    packed = corpus_pipeline.run(spark, small).collect()
    assert packed and sum(r["length"] for r in packed) == sum(len(r["ids"]) for r in packed)
