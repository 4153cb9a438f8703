"""The road graph: places as vertices, directed road segments as weighted edges.

A road is *valid* for routing when both ends are places and its length is
neither NULL nor negative (zero lengths, loops and repeated segments are
valid).  Routes start at a source place, by default the hub city 3.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.graph import Graph, attach_labels, edge_table, fill_missing_vertices, vertex_table
from graphloom.operators import betweenness, components, coverage, distances, paths, propagation, regions, spanning, weak_points
from graphloom.operators.messaging import pregel
from graphloom.sources import tables, tsv

log = logging.getLogger(__name__)

DEFAULT_SOURCE = 3


def places_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "places")


def roads_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "roads")


def place_vertices(places: DataFrame) -> DataFrame:
    """``(id, name, value)``: every place, population as its value."""
    return vertex_table(places, "place_id", {"name": "name", "value": "population"}, id_type="bigint", prop_types={"value": "int"})


def road_edges(roads: DataFrame) -> DataFrame:
    """``(road_id, src, dst, weight)``: every road, length widened to 64 bits."""
    return edge_table(roads, "src", "dst", {"road_id": "road_id", "weight": "length_m"}, id_type="bigint", prop_types={"weight": "bigint"}).select(
        "road_id", "src", "dst", "weight"
    )


def road_problems(places: DataFrame, roads: DataFrame) -> DataFrame:
    """Every road unusable for routing with the first reason that rules it out."""
    ids = places.select("place_id")
    flagged = (
        roads.join(ids.select(F.col("place_id").alias("src"), F.lit(True).alias("src_ok")), "src", "left")
        .join(ids.select(F.col("place_id").alias("dst"), F.lit(True).alias("dst_ok")), "dst", "left")
    )
    reason = (
        F.when(F.col("src_ok").isNull(), "unknown_src")
        .when(F.col("dst_ok").isNull(), "unknown_dst")
        .when(F.col("length_m").isNull(), "null_length")
        .when(F.col("length_m") < 0, "negative_length")
    )
    return flagged.select("road_id", "src", "dst", "length_m", reason.alias("reason")).where(F.col("reason").isNotNull())


def valid_road_graph(places: DataFrame, roads: DataFrame) -> Graph:
    """Places and the valid roads between them, ``weight`` = length in metres."""
    known = Graph(place_vertices(places), road_edges(roads)).known_edges()
    valid = known.where(F.col("weight").isNotNull() & (F.col("weight") >= 0))
    return Graph(place_vertices(places), valid)


def _graph(spark: SparkSession, folder: str) -> Graph:
    return valid_road_graph(places_table(spark, folder), roads_table(spark, folder))


_VALID_ROADS_SQL = """
WITH vr AS (
  SELECT r.road_id, r.src, r.dst, CAST(r.length_m AS BIGINT) AS w FROM roads r
  WHERE r.src IN (SELECT place_id FROM places) AND r.dst IN (SELECT place_id FROM places)
    AND r.length_m IS NOT NULL AND r.length_m >= 0
)
"""


# ---------------------------------------------------------------- tables

def road_vertex_table(spark: SparkSession, folder: str) -> DataFrame:
    return place_vertices(places_table(spark, folder))


ROAD_VERTEX_TABLE_SQL = "SELECT place_id AS id, name, population AS value FROM places"


def road_edge_table(spark: SparkSession, folder: str) -> DataFrame:
    return road_edges(roads_table(spark, folder))


ROAD_EDGE_TABLE_SQL = "SELECT road_id, src, dst, CAST(length_m AS BIGINT) AS weight FROM roads"


def road_vertices_filled(spark: SparkSession, folder: str, default: int = 1) -> DataFrame:
    """Places plus every unknown road endpoint as a vertex of value ``default``."""
    g = Graph(place_vertices(places_table(spark, folder)), road_edges(roads_table(spark, folder)))
    return fill_missing_vertices(g, {"value": default}, flag="filled").vertices


ROAD_VERTICES_FILLED_SQL = """
SELECT place_id AS id, name, population AS value, false AS filled FROM places
UNION ALL
SELECT DISTINCT e.id, NULL, 1, true FROM (SELECT src AS id FROM roads UNION SELECT dst FROM roads) e
WHERE e.id NOT IN (SELECT place_id FROM places)
"""


def road_init_distances(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    v = place_vertices(places_table(spark, folder))
    paths.require_vertex(v, source)
    return paths.init_distances(v, source)


ROAD_INIT_DISTANCES_SQL = "SELECT place_id AS id, CASE WHEN place_id = 3 THEN CAST(0 AS BIGINT) END AS cost FROM places"


def road_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each road with the names of both ends (NULL for an unknown place)."""
    names = place_vertices(places_table(spark, folder)).select("id", "name")
    roads = road_edges(roads_table(spark, folder))
    return (
        attach_labels(attach_labels(roads, names, "src", "name", "src_name"), names, "dst", "name", "dst_name")
        .select("road_id", "src", "src_name", "dst", "dst_name")
    )


ROAD_LABELS_SQL = """
SELECT r.road_id, r.src, a.name AS src_name, r.dst, b.name AS dst_name
FROM roads r LEFT JOIN places a ON a.place_id = r.src LEFT JOIN places b ON b.place_id = r.dst
"""


def road_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return road_problems(places_table(spark, folder), roads_table(spark, folder))


ROAD_QUARANTINE_SQL = """
SELECT road_id, src, dst, length_m, reason FROM (
  SELECT road_id, src, dst, length_m,
    CASE WHEN src NOT IN (SELECT place_id FROM places) THEN 'unknown_src'
         WHEN dst NOT IN (SELECT place_id FROM places) THEN 'unknown_dst'
         WHEN length_m IS NULL THEN 'null_length'
         WHEN length_m < 0 THEN 'negative_length' END AS reason
  FROM roads
) WHERE reason IS NOT NULL
"""


# ---------------------------------------------------------------- max values

def population_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One round: each place hears the largest population sent over its in-roads."""
    g = Graph(place_vertices(places_table(spark, folder)), road_edges(roads_table(spark, folder)))
    return propagation.larger_value_messages(Graph(g.vertices, g.known_edges()))


POPULATION_MESSAGES_SQL = """
SELECT r.dst AS id, max(a.population) AS msg
FROM roads r JOIN places a ON a.place_id = r.src JOIN places b ON b.place_id = r.dst
WHERE a.population IS NOT NULL AND (b.population IS NULL OR a.population > b.population)
GROUP BY r.dst
"""


def population_spread(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, value)``: the largest population among each place and all that reach it."""
    g = Graph(place_vertices(places_table(spark, folder)), road_edges(roads_table(spark, folder)))
    return propagation.propagate_max(Graph(g.vertices, g.known_edges()))


POPULATION_SPREAD_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT src, dst FROM roads
  WHERE src IN (SELECT place_id FROM places) AND dst IN (SELECT place_id FROM places)
), reach(origin, id) AS (
  SELECT place_id, place_id FROM places
  UNION
  SELECT reach.origin, e.dst FROM reach JOIN e ON e.src = reach.id
)
SELECT r.id, max(p.population) AS value FROM reach r JOIN places p ON p.place_id = r.origin GROUP BY r.id
"""


def max_population(spark: SparkSession, folder: str) -> DataFrame:
    return propagation.graph_max_value(place_vertices(places_table(spark, folder)))


MAX_POPULATION_SQL = """
SELECT max(population) AS max_value, CAST(max(population) AS VARCHAR) || ' is the maximum value in the graph' AS report
FROM places
"""


def road_max_value_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the road graph, spread values to convergence, write them, report the maximum.

    Roads with an unknown endpoint are set aside (written and counted); the
    report uses the maximum over all final values.
    """
    out_dir = out_dir or storage.new_work_dir(spark, "road-max")
    g = Graph(place_vertices(places_table(spark, folder)), road_edges(roads_table(spark, folder)))
    ids = g.vertices.select("id")
    unknown = (
        g.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_anti")
        .unionByName(g.edges.join(ids.withColumnRenamed("id", "dst"), "dst", "left_anti"))
        .dropDuplicates(["road_id"])
    )
    set_aside = spark.read.parquet(tables.publish_table(spark, unknown, out_dir, "unknown_endpoint_roads"))
    log.info("roads with an unknown endpoint: %d", set_aside.count())
    values = propagation.propagate_max(Graph(g.vertices, g.known_edges()))
    written = spark.read.parquet(tables.publish_table(spark, values, out_dir, "values"))
    report = propagation.graph_max_value(written).first()["report"]
    log.info("%s", report)
    return written


# ---------------------------------------------------------------- routes

def road_costs(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """``(id, cost)``: cheapest route length from ``source`` over valid roads."""
    return paths.shortest_path_costs(_graph(spark, folder), source)


# DuckDB keyed recursion: one row per place, replaced whenever a cheaper cost arrives.
ROAD_COSTS_SQL = _VALID_ROADS_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, d(id, cost) USING KEY (id) AS (
  SELECT CAST(3 AS BIGINT), CAST(0 AS BIGINT)
  UNION
  SELECT vr.dst, min(d.cost + vr.w) FROM d JOIN vr ON vr.src = d.id
  LEFT JOIN recurring.d AS old ON old.id = vr.dst
  GROUP BY vr.dst HAVING min(d.cost + vr.w) < coalesce(min(old.cost), 9223372036854775807)
)
SELECT p.place_id AS id, d.cost FROM places p LEFT JOIN d ON d.id = p.place_id
"""


def road_tree(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    return paths.shortest_path_tree(_graph(spark, folder), source)


# DuckDB: costs, then fewest hops over tight roads, then the smallest tight predecessor.
_TREE_CTES_SQL = ROAD_COSTS_SQL.split("SELECT p.place_id AS id, d.cost FROM places p")[0] + """
, cost AS (SELECT p.place_id AS id, d.cost FROM places p LEFT JOIN d ON d.id = p.place_id)
, tight AS (SELECT vr.src, vr.dst FROM vr JOIN cost a ON a.id = vr.src JOIN cost b ON b.id = vr.dst
            WHERE a.cost + vr.w = b.cost)
, h(id, hops) USING KEY (id) AS (
  SELECT CAST(3 AS BIGINT), 0
  UNION
  SELECT t.dst, min(h.hops + 1) FROM h JOIN tight t ON t.src = h.id
  LEFT JOIN recurring.h AS old ON old.id = t.dst
  GROUP BY t.dst HAVING min(h.hops + 1) < coalesce(min(old.hops), 2147483647)
)
, pred AS (SELECT t.dst AS id, min(t.src) AS predecessor FROM tight t JOIN h a ON a.id = t.src JOIN h b ON b.id = t.dst
           WHERE a.hops + 1 = b.hops GROUP BY t.dst)
, tree AS (SELECT c.id, c.cost, CAST(h.hops AS INTEGER) AS hops, pred.predecessor
           FROM cost c LEFT JOIN h ON h.id = c.id LEFT JOIN pred ON pred.id = c.id)
, walk(id, path, path_names) AS (
  SELECT place_id, [place_id], [name] FROM places WHERE place_id = 3
  UNION ALL
  SELECT t.id, list_append(w.path, t.id), list_append(w.path_names, p.name)
  FROM walk w JOIN tree t ON t.predecessor = w.id JOIN places p ON p.place_id = t.id
)
, routes AS (SELECT t.id, t.cost, t.hops, t.predecessor, w.path, w.path_names FROM tree t LEFT JOIN walk w ON w.id = t.id)
, src_name AS (SELECT name FROM places WHERE place_id = 3)
"""

ROAD_TREE_SQL = _TREE_CTES_SQL + "SELECT id, cost, hops, predecessor FROM tree"

ROAD_ROUTES_SQL = _TREE_CTES_SQL + "SELECT id, cost, path, path_names FROM routes"

_PATH_LINE_SQL = """CASE WHEN r.cost IS NULL THEN 'No path from ' || s.name || ' to ' || p.name
       ELSE 'Minimum path to get from ' || s.name || ' to ' || p.name || ' is [' || array_to_string(r.path_names, ', ')
            || '] with cost ' || CAST(r.cost AS VARCHAR) END"""

ROAD_PATH_REPORT_SQL = _TREE_CTES_SQL + f"""
SELECT r.id, {_PATH_LINE_SQL} AS report
FROM routes r JOIN places p ON p.place_id = r.id JOIN src_name s ON true
"""

ROAD_ROUTE_JOB_SQL = _TREE_CTES_SQL + f"""
SELECT r.id, r.cost, r.hops, r.predecessor, r.path, {_PATH_LINE_SQL} AS report
FROM routes r JOIN places p ON p.place_id = r.id JOIN src_name s ON true
"""


def _route_table(spark: SparkSession, folder: str, source: int) -> DataFrame:
    g = _graph(spark, folder)
    tree = storage.materialize(spark, paths.shortest_path_tree(g, source), "tree")
    names = g.vertices.select("id", "name")
    routes = paths.paths_from_tree(tree, names)
    return tree.join(routes, "id")


def road_routes(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """``(id, cost, path, path_names)``: whole cheapest routes from ``source``."""
    return _route_table(spark, folder, source).select("id", "cost", "path", "path_names")


def _source_name(places: DataFrame, source: int) -> Column:
    return F.lit(places.where(F.col("place_id") == source).select("name").first()["name"])


def cost_report_lines(costs: DataFrame, names: DataFrame, source_name: Column) -> DataFrame:
    """``(id, report)``: the printable cost line for each vertex."""
    v = F.col("name")
    line = F.when(
        F.col("cost").isNull(), F.concat(F.lit("No path from "), source_name, F.lit(" to "), v)
    ).otherwise(
        F.concat(F.lit("Minimum cost to get from "), source_name, F.lit(" to "), v, F.lit(" is "), F.col("cost").cast("string"))
    )
    return costs.join(names.select("id", "name"), "id", "left").select("id", line.alias("report"))


def path_report_lines(routes: DataFrame, names: DataFrame, source_name: Column) -> DataFrame:
    """``(id, report)``: the printable route line for each vertex."""
    v = F.col("name")
    listed = F.concat(F.lit("["), F.array_join("path_names", ", ", "null"), F.lit("]"))
    line = F.when(
        F.col("cost").isNull(), F.concat(F.lit("No path from "), source_name, F.lit(" to "), v)
    ).otherwise(
        F.concat(
            F.lit("Minimum path to get from "), source_name, F.lit(" to "), v, F.lit(" is "), listed,
            F.lit(" with cost "), F.col("cost").cast("string"),
        )
    )
    return routes.join(names.select("id", "name"), "id", "left").select("id", line.alias("report"))


def road_cost_report(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    places = places_table(spark, folder)
    costs = paths.shortest_path_costs(valid_road_graph(places, roads_table(spark, folder)), source)
    return cost_report_lines(costs, place_vertices(places), _source_name(places, source))


ROAD_COST_REPORT_SQL = ROAD_COSTS_SQL.replace(
    "SELECT p.place_id AS id, d.cost FROM places p LEFT JOIN d ON d.id = p.place_id",
    """SELECT p.place_id AS id,
  CASE WHEN d.cost IS NULL THEN 'No path from ' || s.name || ' to ' || p.name
       ELSE 'Minimum cost to get from ' || s.name || ' to ' || p.name || ' is ' || CAST(d.cost AS VARCHAR) END AS report
FROM places p LEFT JOIN d ON d.id = p.place_id JOIN (SELECT name FROM places WHERE place_id = 3) s ON true""",
)


ROAD_COST_JOB_SQL = ROAD_COSTS_SQL.replace(
    "SELECT p.place_id AS id, d.cost FROM places p LEFT JOIN d ON d.id = p.place_id",
    """SELECT p.place_id AS id, p.name, d.cost,
  CASE WHEN d.cost IS NULL THEN 'No path from ' || s.name || ' to ' || p.name
       ELSE 'Minimum cost to get from ' || s.name || ' to ' || p.name || ' is ' || CAST(d.cost AS VARCHAR) END AS report
FROM places p LEFT JOIN d ON d.id = p.place_id JOIN (SELECT name FROM places WHERE place_id = 3) s ON true""",
)


def road_path_report(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    places = places_table(spark, folder)
    routes = _route_table(spark, folder, source)
    return path_report_lines(routes, place_vertices(places), _source_name(places, source))


def _claim_folder(spark: SparkSession, work_dir: str, source: int) -> None:
    """Note the source in a job's folder; a folder with the rounds of another source is refused."""
    path = f"{work_dir}/source"
    before = storage.read_text_file(spark, path)
    if before is not None and before.strip() != str(source):
        raise ValueError(f"{work_dir} holds routes from {before.strip()}, not from {source}")
    storage.write_text_file(spark, path, str(source))


def road_cost_job(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE, work_dir: str | None = None) -> DataFrame:
    """Validate roads, compute costs from ``source``, write the cost table and report lines.

    Invalid roads are written with their reason.  Round state lives under
    ``work_dir``; a rerun with the same folder resumes after the last
    completed round and gives the same rows.
    """
    work_dir = work_dir or storage.new_work_dir(spark, "road-cost")
    _claim_folder(spark, work_dir, source)
    places, roads = places_table(spark, folder), roads_table(spark, folder)
    problems = spark.read.parquet(tables.publish_table(spark, road_problems(places, roads), work_dir, "invalid_roads"))
    log.info("invalid roads set aside: %d", problems.count())
    g = valid_road_graph(places, roads)
    store = storage.RoundStore(spark, f"{work_dir}/rounds")
    costs = paths.shortest_path_costs(g, source, store=store)
    names = place_vertices(places)
    table = costs.join(names.select("id", "name"), "id").join(
        cost_report_lines(costs, names, _source_name(places, source)), "id"
    ).select("id", "name", "cost", "report")
    written = spark.read.parquet(tables.publish_table(spark, table, work_dir, "costs"))
    publish_report(spark, written, f"{work_dir}/report")
    return written


def publish_report(spark: SparkSession, table: DataFrame, folder: str) -> str:
    """Write the report lines as text in ascending id order (a distributed range sort)."""
    return tsv.publish_text(spark, table.orderBy("id").select(F.col("report").alias("line")), folder)


def road_route_job(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE, work_dir: str | None = None) -> DataFrame:
    """Validate roads, find every cheapest route from ``source``, write routes and report lines.

    A rerun with the same folder resumes the search, or the joining of routes, after its
    last completed round.
    """
    work_dir = work_dir or storage.new_work_dir(spark, "road-route")
    _claim_folder(spark, work_dir, source)
    places, roads = places_table(spark, folder), roads_table(spark, folder)
    problems = spark.read.parquet(tables.publish_table(spark, road_problems(places, roads), work_dir, "invalid_roads"))
    log.info("invalid roads set aside: %d", problems.count())
    g = valid_road_graph(places, roads)
    trees = storage.RoundStore(spark, f"{work_dir}/tree")
    _, tree = trees.latest() or (0, None)
    if tree is None:
        tree = trees.save(paths.shortest_path_tree(g, source, store=storage.RoundStore(spark, f"{work_dir}/rounds")), 0)
    names = g.vertices.select("id", "name")
    routes = tree.join(paths.paths_from_tree(tree, names, storage.RoundStore(spark, f"{work_dir}/doubling")), "id")
    lines = path_report_lines(routes, names, _source_name(places, source))
    table = routes.join(lines, "id").select("id", "cost", "hops", "predecessor", "path", "report")
    written = spark.read.parquet(tables.publish_table(spark, table, work_dir, "routes"))
    publish_report(spark, written, f"{work_dir}/report")
    return written


def road_hops(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    return paths.bfs_hops(_graph(spark, folder), source)


ROAD_HOPS_SQL = _VALID_ROADS_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, h(id, hops) USING KEY (id) AS (
  SELECT CAST(3 AS BIGINT), 0
  UNION
  SELECT vr.dst, min(h.hops + 1) FROM h JOIN vr ON vr.src = h.id
  LEFT JOIN recurring.h AS old ON old.id = vr.dst
  GROUP BY vr.dst HAVING min(h.hops + 1) < coalesce(min(old.hops), 2147483647)
)
SELECT p.place_id AS id, CAST(h.hops AS INTEGER) AS hops FROM places p LEFT JOIN h ON h.id = p.place_id
"""


def nearest_city(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, city, cost)``: the city from which each place is cheapest to reach."""
    places = places_table(spark, folder)
    g = valid_road_graph(places, roads_table(spark, folder))
    cities = places.where(F.col("kind") == "city").select(F.col("place_id").cast("bigint").alias("id"))
    found = paths.nearest_source(g, cities)
    return found.select("id", F.col("source").alias("city"), "cost")


def unreachable_places(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    places = places_table(spark, folder)
    costs = paths.shortest_path_costs(valid_road_graph(places, roads_table(spark, folder)), source)
    return (
        costs.where(F.col("cost").isNull())
        .join(places.select(F.col("place_id").alias("id"), "name", "kind"), "id")
        .select("id", "name", "kind")
    )


UNREACHABLE_PLACES_SQL = ROAD_COSTS_SQL.replace(
    "SELECT p.place_id AS id, d.cost FROM places p LEFT JOIN d ON d.id = p.place_id",
    "SELECT p.place_id AS id, p.name, p.kind FROM places p LEFT JOIN d ON d.id = p.place_id WHERE d.cost IS NULL",
)


def route_cost_summary(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """One row: reached and unreached counts, cost sum and maximum, farthest place, max hops."""
    tree = road_tree(spark, folder, source)
    reached = F.col("cost").isNotNull()
    stats = tree.agg(
        F.count(F.when(reached, 1)).alias("reached"),
        F.count(F.when(~reached, 1)).alias("unreached"),
        F.sum("cost").alias("cost_sum"),
        F.max("cost").alias("max_cost"),
        F.min_by("id", F.when(reached, F.struct((-F.col("cost")).alias("c"), F.col("id").alias("i")))).alias("farthest"),
        F.max("hops").alias("max_hops"),
    )
    return stats.select(*[F.col(c).cast("bigint") for c in stats.columns])


ROUTE_COST_SUMMARY_SQL = _TREE_CTES_SQL + """
SELECT CAST(count(cost) AS BIGINT) AS reached, CAST(count(*) - count(cost) AS BIGINT) AS unreached,
  CAST(sum(cost) AS BIGINT) AS cost_sum, CAST(max(cost) AS BIGINT) AS max_cost,
  CAST((SELECT min(id) FROM tree WHERE cost = (SELECT max(cost) FROM tree)) AS BIGINT) AS farthest,
  CAST(max(hops) AS BIGINT) AS max_hops
FROM tree
"""


def road_strong_components(spark: SparkSession, folder: str) -> DataFrame:
    return components.strongly_connected_components(_graph(spark, folder))


# DuckDB: reachability closure over valid roads; a strong component is the set of
# places each reaching the other, named by its smallest id.
ROAD_STRONG_COMPONENTS_SQL = _VALID_ROADS_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, e AS (SELECT DISTINCT src, dst FROM vr)
, reach(origin, id) AS (
  SELECT place_id, place_id FROM places
  UNION
  SELECT reach.origin, e.dst FROM reach JOIN e ON e.src = reach.id
)
, comp AS (SELECT a.origin AS id, min(a.id) AS component FROM reach a JOIN reach b ON b.origin = a.id AND b.id = a.origin
           GROUP BY a.origin)
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""

# DuckDB: cheapest cost from every city at once, keyed by (city, place).
NEAREST_CITY_SQL = _VALID_ROADS_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, d(city, id, cost) USING KEY (city, id) AS (
  SELECT place_id, place_id, CAST(0 AS BIGINT) FROM places WHERE kind = 'city'
  UNION
  SELECT d.city, vr.dst, min(d.cost + vr.w) FROM d JOIN vr ON vr.src = d.id
  LEFT JOIN recurring.d AS old ON old.city = d.city AND old.id = vr.dst
  GROUP BY d.city, vr.dst HAVING min(d.cost + vr.w) < coalesce(min(old.cost), 9223372036854775807)
)
, best AS (SELECT id, arg_min(city, (cost, city)) AS city, min(cost) AS cost FROM d GROUP BY id)
SELECT p.place_id AS id, b.city, b.cost FROM places p LEFT JOIN best b ON b.id = p.place_id
"""


ROAD_PROGRAM_SQL = _TREE_CTES_SQL + "SELECT id, cost, hops FROM tree"


def road_program(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """A vertex program run through the generic loop: hop count and cheapest cost together.

    The state is the struct (cost, hops) minimised lexicographically; the
    destination state is joined in so edges only send strict improvements,
    as a caller-written program would.
    """
    g = _graph(spark, folder)
    paths.require_vertex(g.vertices, source)
    state = pregel(
        Graph(g.vertices.select("id"), g.edges.select("src", "dst", "weight")),
        init=F.when(F.col("id") == F.lit(source), F.struct(F.lit(0).cast("bigint").alias("cost"), F.lit(0).alias("hops"))),
        send=F.when(
            F.col("src.state").isNotNull()
            & (
                F.col("dst.state").isNull()
                | (F.struct((F.col("src.state.cost") + F.col("edge.weight")).alias("cost"), (F.col("src.state.hops") + 1).alias("hops")) < F.col("dst.state"))
            ),
            F.struct((F.col("src.state.cost") + F.col("edge.weight")).alias("cost"), (F.col("src.state.hops") + 1).alias("hops")),
        ),
        merge=F.min,
        update=lambda s, m: F.least(s, m),
    )
    return state.select("id", F.col("state.cost").alias("cost"), F.col("state.hops").alias("hops"))


def road_spanning_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The shortest set of roads that keeps all connected places connected, as stored."""
    roads = roads_table(spark, folder).select("road_id", "src", "dst", "length_m")
    valid = valid_road_graph(places_table(spark, folder), roads).edges
    forest = spanning.minimum_spanning_forest(valid.withColumnRenamed("road_id", "edge"))
    return roads.join(forest.withColumnRenamed("edge", "road_id"), "road_id", "left_semi")


def road_regions(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, region, size)``: regions of places with many roads inside and few between them."""
    return regions.find_regions(_graph(spark, folder))


def place_betweenness(spark: SparkSession, folder: str, error: float = 0.02) -> DataFrame:
    """``(id, share)``: the chokepoints of the road network, by their share of all cheapest routes."""
    return betweenness.route_shares(_graph(spark, folder), error=error)


def network_weak_points(spark: SparkSession, folder: str) -> DataFrame:
    """``(kind, place, neighbour, cut_off)``: the roads and places whose loss splits the network.

    A ``road`` joins ``place`` and ``neighbour``; ``cut_off`` places would lose the largest part left.
    """
    weak = weak_points.weak_points(_graph(spark, folder))
    kind = F.when(F.col("neighbour").isNull(), "place").otherwise("road").alias("kind")
    return weak.select(kind, F.col("id").alias("place"), "neighbour", "cut_off")


def distance_index(spark: SparkSession, folder: str, requests: DataFrame | None = None, index_dir: str | None = None) -> DataFrame:
    """``(from_id, to_id, cost)``: the cheapest route for each request, by default the way back along every road.

    ``requests`` has ``(from_id, to_id)``.  The index is written under ``index_dir``; once it
    is there, requests are answered from it alone.
    """
    index_dir = index_dir or storage.new_work_dir(spark, "distance-index")
    labels = tables.read_published(spark, index_dir, "labels")
    if labels is None:
        built = distances.distance_labels(_graph(spark, folder))
        labels = spark.read.parquet(tables.publish_table(spark, built, index_dir, "labels"))
    if requests is None:
        requests = _graph(spark, folder).edges.select(F.col("dst").alias("from_id"), F.col("src").alias("to_id"))
    return distances.route_costs(labels, requests)


def station_sites(spark: SparkSession, folder: str, stations: int = 10, reach: int = 2000) -> DataFrame:
    """``(rank, id, new_people, served_people)``: where stations put the most further people within ``reach`` metres."""
    graph = _graph(spark, folder)
    people = graph.vertices.select("id", F.col("value").cast("bigint").alias("worth"))
    chosen = coverage.best_sites(coverage.within_reach(graph, reach), people, stations)
    return chosen.withColumnsRenamed({"added": "new_people", "total": "served_people"})


def closed_ferries(roads: DataFrame) -> DataFrame:
    """``(road_id, new_length)`` that closes every ferry."""
    return roads.where("kind = 'ferry'").select("road_id", F.lit(None).cast("int").alias("new_length"))


def route_update_job(
    spark: SparkSession, folder: str, changes: DataFrame | None = None, source: int = DEFAULT_SOURCE, table_dir: str | None = None
) -> DataFrame:
    """``(id, old_cost, new_cost)`` of every place whose cheapest route from ``source`` changes its cost.

    ``changes`` has ``(road_id, new_length)``, NULL for a closed road; by default all ferries
    stop.  The table of routes under ``table_dir`` is brought up to date, or first built if
    there is none.  Changes stay in force in later runs on the same folder, until another
    length is given.  Only routes over a changed road, and those that get cheaper, are
    searched again.
    """
    table_dir = table_dir or storage.new_work_dir(spark, "route-update")
    _claim_folder(spark, table_dir, source)
    places, roads = places_table(spark, folder), roads_table(spark, folder)
    old = tables.read_published(spark, table_dir, "routes")
    if old is None:
        built = paths.shortest_path_tree(valid_road_graph(places, roads), source)
        old = spark.read.parquet(tables.publish_table(spark, built, table_dir, "routes"))
    changes = (closed_ferries(roads) if changes is None else changes).select("road_id", "new_length")
    past = tables.read_published(spark, table_dir, "changes")
    if past is not None:
        changes = changes.unionByName(past.join(changes, "road_id", "left_anti"))
    changes = spark.read.parquet(tables.publish_table(spark, changes, table_dir, "changes")).withColumn("changed", F.lit(True))
    length = F.when(F.col("changed"), F.col("new_length")).otherwise(F.col("length_m")).alias("length_m")
    changed = storage.materialize(spark, roads.join(changes, "road_id", "left").select("road_id", "src", "dst", length), "changed-roads")
    graph = valid_road_graph(places, changed)
    updated = paths.shortest_path_tree(graph, source, start=paths.intact_routes(old, graph))
    new = spark.read.parquet(tables.publish_table(spark, updated, table_dir, "routes"))
    costs = old.select("id", F.col("cost").alias("old_cost")).join(new.select("id", F.col("cost").alias("new_cost")), "id")
    return costs.where("NOT (old_cost <=> new_cost)")
