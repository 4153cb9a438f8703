"""The social graph: people as vertices, directed ties (relations) as edges.

Ids are person handles compared exactly.  Relationship spellings are folded
(trimmed, lower-cased) where a query asks for a type; otherwise they are kept
verbatim.  The *undirected simple graph* joins two different people whenever
a relations row links them either way, any relationship, repeats once, rows
with an unknown endpoint ignored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.functions.text import folded
from graphloom.graph import Graph, check_vertex_ids, known_edges, preview_graph, triplets, undirected_simple_edges
from graphloom.operators import components, motifs, propagation, ranking, shared_contacts, structure
from graphloom.sources import tables

log = logging.getLogger(__name__)


def people_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "people")


def relations_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "relations")


def people_vertices(people: DataFrame) -> DataFrame:
    return people.withColumnRenamed("person_id", "id")


def social_graph(spark: SparkSession, folder: str) -> Graph:
    """People and every relations row (unknown endpoints included)."""
    return Graph(people_vertices(people_table(spark, folder)), relations_table(spark, folder))


def known_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Relations rows whose two endpoints are people, repeats and self-ties kept."""
    g = social_graph(spark, folder)
    return known_edges(g.vertices, g.edges)


def simple_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(vertices(id), edges(src, dst))`` of the undirected simple graph."""
    return people_table(spark, folder).select(F.col("person_id").alias("id")), undirected_simple_edges(known_ties(spark, folder))


# DuckDB: ties with known endpoints (k) and the undirected simple graph (u).
_SIMPLE_SQL = """
WITH k AS (
  SELECT * FROM relations
  WHERE src IN (SELECT person_id FROM people) AND dst IN (SELECT person_id FROM people)
), u AS (
  SELECT DISTINCT src, dst FROM (SELECT src, dst FROM k UNION ALL SELECT dst, src FROM k) WHERE src <> dst
)
"""


# ---------------------------------------------------------------- graph building

def stacked_property_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices and edges of the property graph as one table with a ``kind`` column.

    Raises if a person id is NULL or repeated.
    """
    people = people_table(spark, folder)
    check_vertex_ids(people_vertices(people))
    v = people.select(
        F.lit("vertex").alias("kind"), F.col("person_id").alias("id"), "name", "age",
        F.lit(None).cast("string").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(None).cast("string").alias("relationship"),
    )
    e = relations_table(spark, folder).select(
        F.lit("edge").alias("kind"), F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("int").alias("age"), "src", "dst", "relationship",
    )
    return v.unionByName(e)


STACKED_PROPERTY_GRAPH_SQL = """
SELECT 'vertex' AS kind, person_id AS id, name, age, NULL::VARCHAR AS src, NULL::VARCHAR AS dst, NULL::VARCHAR AS relationship FROM people
UNION ALL
SELECT 'edge', NULL, NULL, NULL, src, dst, relationship FROM relations
"""


def tie_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Each tie between two known people with both people's name and age."""
    g = social_graph(spark, folder)
    t = triplets(Graph(g.vertices.select("id", "name", "age"), g.edges.select("src", "dst", "relationship")))
    return t.select(
        F.col("src.id").alias("src"), F.col("src.name").alias("src_name"), F.col("src.age").alias("src_age"),
        F.col("edge.relationship").alias("relationship"),
        F.col("dst.id").alias("dst"), F.col("dst.name").alias("dst_name"), F.col("dst.age").alias("dst_age"),
    )


TIE_TRIPLETS_SQL = """
SELECT r.src, a.name AS src_name, a.age AS src_age, r.relationship, r.dst, b.name AS dst_name, b.age AS dst_age
FROM relations r JOIN people a ON a.person_id = r.src JOIN people b ON b.person_id = r.dst
"""


def social_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` people and ties in a total order of their columns, numbered by ``pos``."""
    people = people_vertices(people_table(spark, folder)).select("id", "name", "age", "city", "joined_at")
    ties = relations_table(spark, folder).select("src", "dst", "relationship", "created_at")
    v, e = preview_graph(Graph(people, ties), n)
    from pyspark.sql import Window

    v_order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in people.columns])
    e_order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in ties.columns])
    nulls = {c: F.lit(None).cast(t) for c, t in (("id", "string"), ("name", "string"), ("age", "int"), ("src", "string"), ("dst", "string"), ("relationship", "string"))}
    vv = v.select(F.lit("vertex").alias("kind"), F.row_number().over(v_order).cast("int").alias("pos"), "id", "name", "age",
                  nulls["src"].alias("src"), nulls["dst"].alias("dst"), nulls["relationship"].alias("relationship"))
    ee = e.select(F.lit("edge").alias("kind"), F.row_number().over(e_order).cast("int").alias("pos"),
                  nulls["id"].alias("id"), nulls["name"].alias("name"), nulls["age"].alias("age"), "src", "dst", "relationship")
    return vv.unionByName(ee)


SOCIAL_PREVIEW_SQL = """
SELECT * FROM (
  SELECT 'vertex' AS kind, CAST(row_number() OVER (ORDER BY person_id NULLS FIRST, name NULLS FIRST, age NULLS FIRST,
         city NULLS FIRST, joined_at NULLS FIRST) AS INTEGER) AS pos,
         person_id AS id, name, age, NULL::VARCHAR AS src, NULL::VARCHAR AS dst, NULL::VARCHAR AS relationship
  FROM people) WHERE pos <= 20
UNION ALL
SELECT * FROM (
  SELECT 'edge' AS kind, CAST(row_number() OVER (ORDER BY src NULLS FIRST, dst NULLS FIRST, relationship NULLS FIRST,
         created_at NULLS FIRST) AS INTEGER) AS pos, NULL AS id, NULL AS name, NULL AS age, src, dst, relationship
  FROM relations) WHERE pos <= 20
"""


def social_graph_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate people, keep ties between known people, write both tables, preview.

    Raises on a NULL or repeated person id; ties with an unknown endpoint are
    written aside and counted.  Returns the kept edge table.
    """
    out_dir = out_dir or storage.new_work_dir(spark, "social-graph")
    people = people_table(spark, folder)
    vertices = people_vertices(people)
    check_vertex_ids(vertices)
    ties = relations_table(spark, folder).select("src", "dst", "relationship", "created_at")
    kept = known_edges(vertices, ties)
    ids = vertices.select("id")
    aside = ties.join(ids.withColumnRenamed("id", "src"), "src", "left_anti").unionByName(
        ties.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(ids.withColumnRenamed("id", "dst"), "dst", "left_anti").select(*ties.columns)
    )
    aside_path = tables.publish_table(spark, aside, out_dir, "unknown_endpoint_ties")
    log.info("ties with an unknown endpoint: %d", spark.read.parquet(aside_path).count())
    tables.publish_table(spark, vertices, out_dir, "vertices")
    edges = spark.read.parquet(tables.publish_table(spark, kept, out_dir, "edges"))
    v, e = preview_graph(Graph(vertices, edges), 20)
    for row in e.collect():
        log.info("edge %s -> %s (%s)", row["src"], row["dst"], row["relationship"])
    for row in v.collect():
        log.info("vertex %s %s", row["id"], row["name"])
    return edges


SOCIAL_GRAPH_LOAD_SQL = """
SELECT r.src, r.dst, r.relationship, r.created_at FROM relations r
WHERE r.src IN (SELECT person_id FROM people) AND r.dst IN (SELECT person_id FROM people)
"""


# ---------------------------------------------------------------- validation

def tie_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct relations rows that are unusable or suspect, with reason and copy count."""
    people = people_table(spark, folder).select("person_id")
    rows = relations_table(spark, folder).groupBy("src", "dst", "relationship", "created_at").agg(F.count(F.lit(1)).alias("copies"))
    flagged = rows.join(people.select(F.col("person_id").alias("src"), F.lit(True).alias("src_ok")), "src", "left").join(
        people.select(F.col("person_id").alias("dst"), F.lit(True).alias("dst_ok")), "dst", "left"
    )
    reason = (
        F.when(F.col("src_ok").isNull(), "unknown_src")
        .when(F.col("dst_ok").isNull(), "unknown_dst")
        .when(F.col("src") == F.col("dst"), "self_tie")
        .when(F.col("relationship").isNull(), "null_relationship")
        .when(F.col("copies") > 1, "repeated")
    )
    return flagged.select("src", "dst", "relationship", "created_at", reason.alias("reason"), "copies").where(F.col("reason").isNotNull())


TIE_QUARANTINE_SQL = """
SELECT src, dst, relationship, created_at, reason, copies FROM (
  SELECT src, dst, relationship, created_at, count(*) AS copies,
    CASE WHEN src NOT IN (SELECT person_id FROM people) THEN 'unknown_src'
         WHEN dst NOT IN (SELECT person_id FROM people) THEN 'unknown_dst'
         WHEN src = dst THEN 'self_tie'
         WHEN relationship IS NULL THEN 'null_relationship'
         WHEN count(*) > 1 THEN 'repeated' END AS reason
  FROM relations GROUP BY src, dst, relationship, created_at
) WHERE reason IS NOT NULL
"""


def age_validation(spark: SparkSession, folder: str) -> DataFrame:
    issue = F.when(F.col("age").isNull(), "missing").when((F.col("age") < 1) | (F.col("age") > 120), "impossible")
    return people_table(spark, folder).select("person_id", "age", issue.alias("issue")).where(F.col("issue").isNotNull())


AGE_VALIDATION_SQL = """
SELECT person_id, age, CASE WHEN age IS NULL THEN 'missing' ELSE 'impossible' END AS issue
FROM people WHERE age IS NULL OR age < 1 OR age > 120
"""


# ---------------------------------------------------------------- tie statistics

def _follows(spark: SparkSession, folder: str) -> DataFrame:
    return known_ties(spark, folder).where(folded(F.col("relationship")) == "follow")


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(person_id, name, followers)``: distinct people following each person."""
    follows = _follows(spark, folder).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    counts = follows.groupBy(F.col("dst").alias("person_id")).agg(F.count(F.lit(1)).alias("followers"))
    return counts.join(people_table(spark, folder).select("person_id", "name"), "person_id").select("person_id", "name", "followers")


FOLLOWER_COUNTS_SQL = _SIMPLE_SQL + """
SELECT p.person_id, p.name, count(DISTINCT k.src) AS followers
FROM k JOIN people p ON p.person_id = k.dst
WHERE lower(trim(k.relationship)) = 'follow' AND k.src <> k.dst
GROUP BY p.person_id, p.name
"""


def mutual_ties(spark: SparkSession, folder: str) -> DataFrame:
    ties = known_ties(spark, folder).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    back = ties.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return ties.join(back, ["src", "dst"], "left_semi").where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))


MUTUAL_TIES_SQL = _SIMPLE_SQL + """
SELECT DISTINCT x.src AS a, x.dst AS b FROM k x JOIN k y ON y.src = x.dst AND y.dst = x.src
WHERE x.src < x.dst
"""


def relationship_counts(spark: SparkSession, folder: str) -> DataFrame:
    r = relations_table(spark, folder)
    return r.groupBy(folded(F.col("relationship")).alias("relationship_norm")).agg(
        F.count(F.lit(1)).alias("edges"),
        F.countDistinct("relationship").alias("spellings"),
        F.countDistinct("src", "dst").alias("pairs"),
    )


RELATIONSHIP_COUNTS_SQL = """
SELECT lower(trim(relationship)) AS relationship_norm, count(*) AS edges, count(DISTINCT relationship) AS spellings,
       count(DISTINCT (src, dst)) AS pairs
FROM relations GROUP BY 1
"""


def age_gap_by_relationship(spark: SparkSession, folder: str) -> DataFrame:
    t = tie_triplets(spark, folder).where(F.col("src_age").isNotNull() & F.col("dst_age").isNotNull())
    return t.groupBy(folded(F.col("relationship")).alias("relationship_norm")).agg(
        F.count(F.lit(1)).alias("edges"), F.avg(F.abs(F.col("src_age") - F.col("dst_age"))).alias("avg_gap")
    )


AGE_GAP_SQL = """
SELECT lower(trim(r.relationship)) AS relationship_norm, count(*) AS edges, avg(abs(a.age - b.age)) AS avg_gap
FROM relations r JOIN people a ON a.person_id = r.src JOIN people b ON b.person_id = r.dst
WHERE a.age IS NOT NULL AND b.age IS NOT NULL GROUP BY 1
"""


def city_tie_matrix(spark: SparkSession, folder: str) -> DataFrame:
    g = social_graph(spark, folder)
    t = triplets(Graph(g.vertices.select("id", "city"), g.edges.select("src", "dst")))
    return t.groupBy(F.col("src.city").alias("src_city"), F.col("dst.city").alias("dst_city")).agg(F.count(F.lit(1)).alias("ties"))


CITY_TIE_MATRIX_SQL = """
SELECT a.city AS src_city, b.city AS dst_city, count(*) AS ties
FROM relations r JOIN people a ON a.person_id = r.src JOIN people b ON b.person_id = r.dst GROUP BY 1, 2
"""


# ---------------------------------------------------------------- structure

def friend_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each person, the best ``k`` untied people by number of shared friends.

    Any existing tie, of whatever relationship, rules a pair out.
    """
    ties = known_ties(spark, folder)
    friends = undirected_simple_edges(ties.where(folded(F.col("relationship")) == "friend"))
    raw = relations_table(spark, folder).select(F.col("src").alias("id"), F.col("dst").alias("candidate"))
    tied = raw.unionByName(raw.select(F.col("candidate").alias("id"), F.col("id").alias("candidate")))
    best = shared_contacts.most_shared(friends, tied, k)
    return best.select(F.col("id").alias("person_id"), "rank", "candidate", "common")


FRIEND_RECOMMENDATIONS_SQL = _SIMPLE_SQL + """
, f AS (SELECT DISTINCT src, dst FROM (SELECT src, dst FROM k WHERE lower(trim(relationship)) = 'friend'
        UNION ALL SELECT dst, src FROM k WHERE lower(trim(relationship)) = 'friend') WHERE src <> dst)
, tied AS (SELECT src, dst FROM relations UNION SELECT dst, src FROM relations)
, c AS (SELECT a.dst AS person_id, b.dst AS candidate, count(*) AS common FROM f a JOIN f b ON a.src = b.src
        WHERE a.dst <> b.dst GROUP BY 1, 2)
, o AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM tied t WHERE t.src = c.person_id AND t.dst = c.candidate))
SELECT person_id, rank, candidate, common FROM (
  SELECT person_id, CAST(row_number() OVER (PARTITION BY person_id ORDER BY common DESC, candidate) AS INTEGER) AS rank,
         candidate, common FROM o) WHERE rank <= 5
"""


def person_triangles(spark: SparkSession, folder: str) -> DataFrame:
    v, e = simple_graph(spark, folder)
    return structure.triangle_counts(v, e).withColumnRenamed("id", "person_id")


PERSON_TRIANGLES_SQL = _SIMPLE_SQL + """
, t AS (SELECT a.src AS x, a.dst AS y, b.dst AS z FROM u a JOIN u b ON b.src = a.dst JOIN u c ON c.src = a.src AND c.dst = b.dst
        WHERE a.src < a.dst AND a.dst < b.dst)
, per AS (SELECT v, count(*) AS n FROM (SELECT x AS v FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY v)
SELECT p.person_id, CAST(coalesce(per.n, 0) AS BIGINT) AS triangles FROM people p LEFT JOIN per ON per.v = p.person_id
"""


def person_clustering(spark: SparkSession, folder: str) -> DataFrame:
    v, e = simple_graph(spark, folder)
    return structure.local_clustering(v, e).withColumnRenamed("id", "person_id")


PERSON_CLUSTERING_SQL = PERSON_TRIANGLES_SQL.replace(
    "SELECT p.person_id, CAST(coalesce(per.n, 0) AS BIGINT) AS triangles FROM people p LEFT JOIN per ON per.v = p.person_id",
    """, d AS (SELECT src AS v, count(*) AS degree FROM u GROUP BY src)
SELECT p.person_id, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree, CAST(coalesce(per.n, 0) AS BIGINT) AS triangles,
  CASE WHEN coalesce(d.degree, 0) >= 2 THEN 2.0 * coalesce(per.n, 0) / (d.degree * (d.degree - 1)) END AS coefficient
FROM people p LEFT JOIN per ON per.v = p.person_id LEFT JOIN d ON d.v = p.person_id""",
)


def triangle_estimate(spark: SparkSession, folder: str) -> DataFrame:
    _, e = simple_graph(spark, folder)
    return structure.triangle_total(e)


def communities(spark: SparkSession, folder: str, rounds: int = 5) -> DataFrame:
    v, e = simple_graph(spark, folder)
    return structure.label_propagation(v, e, rounds).select(F.col("id").alias("person_id"), F.col("label").alias("community"))


COMMUNITIES_SQL = _SIMPLE_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, lab(i, id, label) AS (
  SELECT 0, person_id, person_id FROM people
  UNION ALL
  SELECT i, id, label FROM (
    SELECT i, id, label, row_number() OVER (PARTITION BY id ORDER BY n DESC, label) AS rk FROM (
      SELECT l.i + 1 AS i, u.src AS id, l.label, count(*) AS n FROM lab l JOIN u ON u.dst = l.id
      WHERE l.i < 5 GROUP BY l.i, u.src, l.label
      UNION ALL
      SELECT l.i + 1, l.id, l.label, 1 FROM lab l WHERE l.i < 5 AND l.id NOT IN (SELECT src FROM u)
    )
  ) WHERE rk = 1
)
SELECT id AS person_id, label AS community FROM lab WHERE i = 5
"""


def person_cores(spark: SparkSession, folder: str) -> DataFrame:
    v, e = simple_graph(spark, folder)
    return structure.core_numbers(v, e).withColumnRenamed("id", "person_id")


def oldest_reachable_age(spark: SparkSession, folder: str) -> DataFrame:
    g = social_graph(spark, folder)
    spread = propagation.propagate_max(Graph(g.vertices.select("id", F.col("age").alias("value")), known_edges(g.vertices, g.edges)))
    return spread.select(F.col("id").alias("person_id"), "value")


OLDEST_REACHABLE_AGE_SQL = _SIMPLE_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, e AS (SELECT DISTINCT src, dst FROM k)
, reach(origin, id) AS (
  SELECT person_id, person_id FROM people
  UNION
  SELECT reach.origin, e.dst FROM reach JOIN e ON e.src = reach.id
)
SELECT r.id AS person_id, max(p.age) AS value FROM reach r JOIN people p ON p.person_id = r.origin GROUP BY r.id
"""


def social_pagerank_top(spark: SparkSession, folder: str, k: int = 20, iterations: int = 10) -> DataFrame:
    g = social_graph(spark, folder)
    scores = ranking.pagerank(Graph(g.vertices.select("id", "name"), g.edges.select("src", "dst")), iterations)
    return ranking.top_k(scores, k).select("rank", F.col("id").alias("person_id"), "name", "pagerank")


SOCIAL_PAGERANK_TOP_SQL = _SIMPLE_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, deg AS (SELECT src, count(*) AS d FROM k GROUP BY src)
, sh AS (SELECT k.src, k.dst, count(*) / any_value(deg.d) AS share FROM k JOIN deg USING (src) GROUP BY k.src, k.dst)
, pr(i, id, r) AS (
  SELECT 0, person_id, 1.0::DOUBLE FROM people
  UNION ALL
  SELECT i + 1, id, 0.15 + 0.85 * sum(c) FROM (
    SELECT pr.i, sh.dst AS id, pr.r * sh.share AS c FROM pr JOIN sh ON pr.id = sh.src WHERE pr.i < 10
    UNION ALL
    SELECT pr.i, pr.id, 0.0 FROM pr WHERE pr.i < 10
  ) GROUP BY i, id
)
, scored AS (
  SELECT pr.id, p.name, pr.r * (SELECT count(*) FROM people) / (SELECT sum(r) FROM pr WHERE i = 10) AS pagerank
  FROM pr JOIN people p ON p.person_id = pr.id WHERE pr.i = 10
)
SELECT CAST(row_number() OVER (ORDER BY round(pagerank, 9) DESC, id) AS INTEGER) AS rank, id AS person_id, name, pagerank
FROM scored ORDER BY round(pagerank, 9) DESC, id LIMIT 20
"""


def social_components(spark: SparkSession, folder: str) -> DataFrame:
    v, e = simple_graph(spark, folder)
    return components.weakly_connected_components(Graph(v, e)).withColumnRenamed("id", "person_id")


SOCIAL_COMPONENTS_SQL = _SIMPLE_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, reach(origin, id) AS (
  SELECT person_id, person_id FROM people
  UNION
  SELECT reach.origin, u.dst FROM reach JOIN u ON u.src = reach.id
)
, comp AS (SELECT origin AS person_id, min(id) AS component FROM reach GROUP BY origin)
SELECT person_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""


def follow_chain_reach(spark: SparkSession, folder: str, hops: int = 3) -> DataFrame:
    follows = _follows(spark, folder).select("src", "dst")
    people = people_table(spark, folder).select(F.col("person_id").alias("id"))
    return structure.reach_within(people, follows, hops).withColumnRenamed("id", "person_id")


FOLLOW_CHAIN_REACH_SQL = _SIMPLE_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, f AS (SELECT DISTINCT src, dst FROM k WHERE lower(trim(relationship)) = 'follow')
, r(id, origin, depth) AS (
  SELECT dst, src, 1 FROM f
  UNION
  SELECT r.id, f.src, r.depth + 1 FROM r JOIN f ON f.dst = r.origin WHERE r.depth < 3
)
, c AS (SELECT id, count(DISTINCT origin) AS reach FROM r WHERE origin <> id GROUP BY id)
SELECT p.person_id, CAST(coalesce(c.reach, 0) AS BIGINT) AS reach FROM people p LEFT JOIN c ON c.id = p.person_id
"""


# Three people who follow each other in a ring, none of them back.
FOLLOW_RING = [("a", "b"), ("b", "c"), ("c", "a")], [("b", "a"), ("c", "b"), ("a", "c")]


def follow_motifs(spark: SparkSession, folder: str, pattern: tuple[list[motifs.Tie], list[motifs.Tie]] = FOLLOW_RING) -> DataFrame:
    """All people who fit a pattern of wanted and forbidden follows."""
    return motifs.find_motif(_follows(spark, folder), *pattern)


FOLLOW_RING_SQL = _SIMPLE_SQL + """
, f AS (SELECT DISTINCT src, dst FROM k WHERE lower(trim(relationship)) = 'follow' AND src <> dst)
SELECT x.src AS a, y.src AS b, z.src AS c FROM f x JOIN f y ON y.src = x.dst JOIN f z ON z.src = y.dst AND z.dst = x.src
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.src = x.dst AND f.dst = x.src)
  AND NOT EXISTS (SELECT 1 FROM f WHERE f.src = y.dst AND f.dst = y.src)
  AND NOT EXISTS (SELECT 1 FROM f WHERE f.src = z.dst AND f.dst = z.src)
"""
