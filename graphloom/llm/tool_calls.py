"""Chat training rows from tool calls and their results.

Calls and results are joined by identifier, ordered so that a call comes after those
whose results it uses, checked against the tools' parameters, and written as canonical
JSON: object keys in order, no white space.  An argument uses the result of another call
by holding the string ``$result:<call id>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom import storage

CALL = ["conv_id", "call_id"]


def call_order(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, from_turn, needs, circular)`` for calls that turns alone don't put in order.

    Mostly calls use results of earlier calls only, and turns order them.  Where a call
    uses a later one, all calls from the first to the last of the two form a stretch, which
    overlapping stretches extend.  Inside a stretch, calls are ordered by how many others
    they need, directly or not: a call always needs more than each of those it uses.  These
    are found by doubling the length of the known chains each round.
    """
    spark = calls.sparkSession
    work = storage.new_work_dir(spark, "call-order")
    at = F.struct("turn", "call_id").alias("at")
    used = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$result:([^"]+)"'), F.lit(1)))).alias("used")
    known = calls.select("conv_id", F.col("call_id").alias("used"), at.alias("used_at"))
    uses = storage.materialize(spark, calls.select("conv_id", at, used).join(known, ["conv_id", "used"]).drop("used"), "uses", work)

    in_order = Window.partitionBy("conv_id").orderBy("at")
    reached = F.max("used_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    later = uses.where("used_at >= at").withColumn("start", F.when(reached.isNull() | (F.col("at") > reached), F.col("at")))
    later = later.withColumn("start", F.last("start", ignorenulls=True).over(in_order))
    stretches = later.groupBy("conv_id", "start").agg(F.max("used_at").alias("end"))
    marks = stretches.select("conv_id", F.col("start").alias("at"), F.struct("start", "end").alias("stretch"))
    members = calls.join(stretches, "conv_id", "left_semi").select("conv_id", at, "call_id").unionByName(marks, allowMissingColumns=True)
    members = members.withColumn("stretch", F.last("stretch", ignorenulls=True).over(in_order)).where("call_id IS NOT NULL AND at <= stretch.end")
    members = storage.materialize(spark, members, "members", work)

    inside = uses.join(members, ["conv_id", "at"]).where("used_at >= stretch.start AND used_at <= stretch.end")
    store = storage.RoundStore(spark, work)
    needs = store.save(inside.select("conv_id", "at", "used_at").distinct(), 0)
    n, before = needs.count(), 0
    while n > before:
        further = needs.select("conv_id", F.col("at").alias("used_at"), F.col("used_at").alias("next"))
        further = needs.join(further, ["conv_id", "used_at"]).select("conv_id", "at", F.col("next").alias("used_at"))
        needs = store.save(needs.unionByName(further).distinct(), n)
        n, before = needs.count(), n
    counted = needs.groupBy("conv_id", "at").agg(F.count(F.lit(1)).alias("needs"), F.max(F.col("at") == F.col("used_at")).alias("circular"))
    return members.join(counted, ["conv_id", "at"], "left").select(*CALL, F.col("stretch.start.turn").alias("from_turn"), "needs", "circular")


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments (a variant), as sorted phrases.

    ``parameters`` maps each name to a struct of ``type`` (string, integer, number,
    boolean, array or object) and ``required``; NULL means that the tool is unknown.
    """
    given = F.when(F.schema_of_variant(arguments).startswith("OBJECT"), arguments.cast("map<string,variant>"))
    kind = F.transform_values(given, lambda _, v: F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0))
    fits = lambda kind, type: (
        F.when(type == "integer", kind == "BIGINT")
        .when(type == "number", kind.isin("BIGINT", "DOUBLE", "DECIMAL"))
        .otherwise(kind == F.upper(type))
    )
    missing = F.filter(F.map_keys(parameters), lambda p: parameters[p]["required"] & ~F.map_contains_key(given, p))
    unknown = F.filter(F.map_keys(given), lambda p: ~F.map_contains_key(parameters, p))
    wrong = F.filter(F.map_keys(given), lambda p: F.map_contains_key(parameters, p) & ~fits(kind[p], parameters[p]["type"]))
    say = lambda word, names: F.transform(names, lambda p: F.concat(F.lit(f"{word} "), p))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(F.array_sort(F.concat(say("missing", missing), say("unknown", unknown), say("mistyped", wrong))))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """``(conv_id, from_turn, needs, turn, call_id, valid, problems, message)``, one row per call.

    ``calls`` has ``(conv_id, turn, call_id, name, arguments)`` with JSON text as
    arguments, ``results`` has ``(conv_id, turn, call_id, content)``, and ``tools`` has
    ``(name, parameter, type, required)``, one row per parameter.  Within a conversation,
    ``(from_turn, needs, turn, call_id)`` is an order in which every call follows those it uses.

    Of several calls or results with one identifier, the earliest counts (ties: the
    smallest text).  Results without a call have no row.  Rows without an identifier are
    left out.  A call without a result, with broken JSON, an unknown tool, wrong
    arguments or a need for its own result has ``valid`` false and says why.
    """
    first = lambda rows, *columns: (
        rows.dropna(subset=CALL).groupBy(*CALL).agg(F.min(F.struct("turn", *columns)).alias("first")).select(*CALL, "first.*")
    )
    spark = calls.sparkSession
    calls = storage.materialize(spark, first(calls, "name", "arguments"), "calls")
    results = first(results, "content").withColumn("answered", F.lit(True)).drop("turn")
    about = F.struct("parameter", F.struct("type", "required"))
    tools = tools.dropDuplicates(["name", "parameter"]).groupBy("name").agg(F.map_from_entries(F.collect_list(about)).alias("parameters"))
    order = call_order(calls)

    parsed = F.try_parse_json("arguments")
    more = F.array_compact(
        F.array(F.when(F.col("answered").isNull(), "no result"), F.when(F.col("circular"), "circular use of results"))
    )
    own = F.when(F.col("parsed").isNull(), F.array(F.lit("broken JSON"))).otherwise(argument_problems(F.col("parsed"), F.col("parameters")))
    message = F.to_json(F.struct(
        F.coalesce(F.to_json("parsed"), F.col("arguments")).alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")
    ))
    linked = calls.join(results, CALL, "left").join(order, CALL, "left").join(tools, "name", "left").withColumn("parsed", parsed)
    return (
        linked.withColumn("problems", F.concat(own, more))
        .withColumn("from_turn", F.coalesce("from_turn", "turn"))
        .withColumn("needs", F.coalesce("needs", F.lit(0).cast("long")))
        .select("conv_id", "from_turn", "needs", "turn", "call_id", (F.size("problems") == 0).alias("valid"), "problems", message.alias("message"))
    )
