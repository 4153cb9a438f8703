"""The article link graph, built from the two raw export files.

``article_lines`` holds one raw line ``<id> TAB <title>`` per row and
``link_lines`` one raw line ``<src> TAB <dst>``.  A line is usable if it holds
a tab and splits at its first one; nothing is trimmed, so ids compare as exact
strings.  Vertices are the distinct article ids (an id with several titles
keeps the smallest by code point); edges are the usable link lines whose two
ends are vertices, repeats and self-links kept, tagged ``References``.

Every function taking ``(spark, folder)`` reads the tables from ``folder``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.graph import Graph, known_edges, preview_graph
from graphloom.sources import tables, tsv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WikiGraph:
    graph: Graph
    articles: tsv.SplitLines
    links: tsv.SplitLines

    @property
    def vertices(self) -> DataFrame:
        return self.graph.vertices

    @property
    def edges(self) -> DataFrame:
        return self.graph.edges

    @property
    def unchecked(self) -> Graph:
        """The articles with every usable link row, for operators that drop unknown ends themselves."""
        return Graph(self.vertices, self.links.rows.select("src", "dst"))

    def dropped_links(self) -> DataFrame:
        """Usable link rows removed because an endpoint is not an article."""
        ids = self.vertices.select("id")
        rows = self.links.rows.select("src", "dst")
        unknown_src = rows.join(ids.withColumnRenamed("id", "src"), "src", "left_anti")
        unknown_dst = rows.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
            ids.withColumnRenamed("id", "dst"), "dst", "left_anti"
        )
        return unknown_src.unionByName(unknown_dst.select("src", "dst"))


def build_wiki_graph(article_lines: DataFrame, link_lines: DataFrame) -> WikiGraph:
    """The wiki graph from raw line tables (lines without a tab are set aside)."""
    articles = tsv.split_vertex_lines(article_lines, on_bad="drop")
    links = tsv.split_edge_lines(link_lines, on_bad="drop")
    vertices = articles.rows.groupBy("id").agg(F.min("title").alias("title"))
    edges = known_edges(vertices, links.rows)
    return WikiGraph(Graph(vertices, edges), articles, links)


def wiki_graph(spark: SparkSession, folder: str) -> WikiGraph:
    return build_wiki_graph(tables.read_table(spark, folder, "article_lines"), tables.read_table(spark, folder, "link_lines"))


# DuckDB statement prefix defining the wiki graph over the raw tables:
# art/lk = split lines, v = vertices, e = edges.
WIKI_GRAPH_SQL = """
WITH art AS (
  SELECT substr(line, 1, instr(line, chr(9)) - 1) AS id, substr(line, instr(line, chr(9)) + 1) AS title
  FROM article_lines WHERE instr(line, chr(9)) > 0
), v AS (
  SELECT id, min(title) AS title FROM art GROUP BY id
), lk AS (
  SELECT substr(line, 1, instr(line, chr(9)) - 1) AS src, substr(line, instr(line, chr(9)) + 1) AS dst
  FROM link_lines WHERE instr(line, chr(9)) > 0
), e AS (
  SELECT src, dst FROM lk WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
)
"""


# ---------------------------------------------------------------- readers

def read_article_file(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, title)`` per article line holding a tab; lines without one are counted."""
    split = tsv.split_vertex_lines(tables.read_table(spark, folder, "article_lines"), on_bad="drop")
    log.info("article lines without a tab: %d", split.malformed_count())
    return split.rows


READ_ARTICLE_FILE_SQL = """
SELECT substr(line, 1, instr(line, chr(9)) - 1) AS id, substr(line, instr(line, chr(9)) + 1) AS title
FROM article_lines WHERE instr(line, chr(9)) > 0
"""


def read_link_file(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst, relationship)`` per link line holding a tab; others are counted."""
    split = tsv.split_edge_lines(tables.read_table(spark, folder, "link_lines"), on_bad="drop")
    log.info("link lines without a tab: %d", split.malformed_count())
    return split.rows


READ_LINK_FILE_SQL = """
SELECT substr(line, 1, instr(line, chr(9)) - 1) AS src, substr(line, instr(line, chr(9)) + 1) AS dst,
       'References' AS relationship
FROM link_lines WHERE instr(line, chr(9)) > 0
"""


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines without a tab per file, with their reason and copy count."""
    parts = []
    for file, name in (("articles", "article_lines"), ("links", "link_lines")):
        lines = tables.read_table(spark, folder, name)
        parts.append(
            lines.where(~tsv.has_tab(F.col("line")))
            .groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"))
            .select(F.lit(file).alias("file"), "line", tsv.malformed_reason(F.col("line")).alias("reason"), "copies")
        )
    return parts[0].unionByName(parts[1])


MALFORMED_LINES_SQL = """
SELECT 'articles' AS file, line, CASE WHEN line = '' THEN 'blank' ELSE 'no_tab' END AS reason, count(*) AS copies
FROM article_lines WHERE instr(line, chr(9)) = 0 GROUP BY line
UNION ALL
SELECT 'links' AS file, line, CASE WHEN line = '' THEN 'blank' ELSE 'no_tab' END AS reason, count(*) AS copies
FROM link_lines WHERE instr(line, chr(9)) = 0 GROUP BY line
"""


def dangling_links(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoint values of usable link lines that name no article, per side."""
    wg = wiki_graph(spark, folder)
    ids = wg.vertices.select(F.col("id").alias("missing_id"))
    ends = wg.links.rows.select(
        F.explode(F.array(F.struct(F.lit("src").alias("side"), F.col("src").alias("missing_id")),
                          F.struct(F.lit("dst").alias("side"), F.col("dst").alias("missing_id")))).alias("e")
    ).select("e.side", "e.missing_id")
    return ends.join(ids, "missing_id", "left_anti").groupBy("side", "missing_id").agg(F.count(F.lit(1)).alias("links"))


DANGLING_LINKS_SQL = WIKI_GRAPH_SQL + """
, ends AS (SELECT 'src' AS side, src AS missing_id FROM lk UNION ALL SELECT 'dst', dst FROM lk)
SELECT side, missing_id, count(*) AS links FROM ends
WHERE missing_id NOT IN (SELECT id FROM v) GROUP BY side, missing_id
"""


def title_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with two or more distinct titles, their sorted titles and the one kept."""
    rows = tsv.split_vertex_lines(tables.read_table(spark, folder, "article_lines"), on_bad="drop").rows
    return (
        rows.groupBy("id")
        .agg(F.array_sort(F.collect_set("title")).alias("titles"))
        .where(F.size("titles") >= 2)
        .select("id", "titles", F.get("titles", 0).alias("chosen"))
    )


TITLE_REVISIONS_SQL = WIKI_GRAPH_SQL + """
SELECT id, list_sort(list(DISTINCT title)) AS titles, min(title) AS chosen
FROM art GROUP BY id HAVING count(DISTINCT title) >= 2
"""


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of different ids whose titles match once case and spacing are ignored."""
    from graphloom.functions.text import title_key

    v = wiki_graph(spark, folder).vertices
    keyed = v.select("id", title_key(F.col("title")).alias("norm")).where(F.col("norm") != "")
    return (
        keyed.groupBy("norm")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("articles"))
        .where(F.col("articles") >= 2)
    )


def wiki_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the raw files and the parsed graph."""
    wg = wiki_graph(spark, folder)
    art = tables.read_table(spark, folder, "article_lines")
    lnk = tables.read_table(spark, folder, "link_lines")
    tab = tsv.has_tab(F.col("line"))
    art_stats = art.agg(
        F.count(F.lit(1)).alias("article_lines"), F.count(F.when(~tab, 1)).alias("m1")
    )
    link_stats = lnk.agg(
        F.count(F.lit(1)).alias("link_lines"), F.count(F.when(~tab, 1)).alias("m2"), F.count(F.when(tab, 1)).alias("usable")
    )
    # Counted before the joins with the articles, and dealt by both ends: the tasks that join only keep sums per article.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = wg.links.rows.select("src", "dst").repartition(partitions, "src", "dst")
    pairs = known_edges(wg.vertices, links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    edge_stats = pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("edges"),
        F.count(F.lit(1)).alias("pairs"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(0)), F.lit(0)).alias("self_links"),
    )
    ends = lambda rows, id, outs, ins, others: rows.select(F.col(id).alias("id"), outs.alias("outs"), ins.alias("ins"), others.alias("others"))
    none, n = F.lit(0).cast("bigint"), F.col("n")
    rows = ends(wg.vertices, "id", none, none, none).unionByName(ends(pairs, "src", n, none, none))
    rows = rows.unionByName(ends(pairs, "dst", none, n, F.when(F.col("src") != F.col("dst"), n).otherwise(none)))
    per_vertex = rows.groupBy("id").agg(F.sum("outs").alias("out_deg"), F.sum("ins").alias("in_deg"), F.sum("others").alias("in_other"))
    vertex_stats = per_vertex.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(F.col("out_deg") == 0, 1)).alias("dead_ends"),
        F.count(F.when(F.col("in_other") == 0, 1)).alias("orphans"),
        F.coalesce(F.max("in_deg"), F.lit(0)).alias("max_in_degree"),
    )
    # Each side has exactly one row, also for empty tables.
    keyed = [stats.withColumn("k", F.lit(1)) for stats in (art_stats, link_stats, edge_stats, vertex_stats)]
    return (
        keyed[0].join(keyed[1], "k").join(keyed[2], "k").join(keyed[3], "k")
        .select(
            F.col("article_lines").cast("bigint"),
            F.col("link_lines").cast("bigint"),
            (F.col("m1") + F.col("m2")).cast("bigint").alias("malformed"),
            F.col("vertices").cast("bigint"),
            F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
            F.coalesce("self_links", F.lit(0)).cast("bigint").alias("self_links"),
            (F.coalesce("edges", F.lit(0)) - F.coalesce("pairs", F.lit(0))).cast("bigint").alias("repeated_edges"),
            (F.col("usable") - F.coalesce("edges", F.lit(0))).cast("bigint").alias("dangling"),
            F.col("dead_ends").cast("bigint"),
            F.col("orphans").cast("bigint"),
            F.col("max_in_degree").cast("bigint"),
        )
    )


WIKI_GRAPH_SUMMARY_SQL = WIKI_GRAPH_SQL + """
SELECT
  (SELECT count(*) FROM article_lines) AS article_lines,
  (SELECT count(*) FROM link_lines) AS link_lines,
  (SELECT count(*) FROM article_lines WHERE instr(line, chr(9)) = 0)
    + (SELECT count(*) FROM link_lines WHERE instr(line, chr(9)) = 0) AS malformed,
  (SELECT count(*) FROM v) AS vertices,
  (SELECT count(*) FROM e) AS edges,
  (SELECT count(*) FROM e WHERE src = dst) AS self_links,
  (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS repeated_edges,
  (SELECT count(*) FROM lk) - (SELECT count(*) FROM e) AS dangling,
  (SELECT count(*) FROM v WHERE id NOT IN (SELECT src FROM e)) AS dead_ends,
  (SELECT count(*) FROM v WHERE id NOT IN (SELECT dst FROM e WHERE src <> dst)) AS orphans,
  (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM e GROUP BY dst)) AS max_in_degree
"""


# ---------------------------------------------------------------- jobs

def load_wiki_graph(spark: SparkSession, folder: str, out_dir: str | None = None) -> tuple[WikiGraph, dict[str, str]]:
    """Build the wiki graph, publish its tables and the quarantined lines.

    Writes ``vertices``, ``edges`` and ``malformed`` (lines without a tab with
    their file name) under ``out_dir``; the edges are filtered against the
    written vertex table, so the grouping of article lines runs once.  Logs
    the count of link lines dropped for an unknown endpoint.  Returns the
    graph over the written tables.
    """
    out_dir = out_dir or storage.new_work_dir(spark, "wiki-graph")
    wg = wiki_graph(spark, folder)
    malformed = (
        wg.articles.malformed.select(F.lit("articles").alias("file"), "line", "reason")
        .unionByName(wg.links.malformed.select(F.lit("links").alias("file"), "line", "reason"))
    )
    paths = {
        "malformed": tables.publish_table(spark, malformed, out_dir, "malformed"),
        "vertices": tables.publish_table(spark, wg.vertices, out_dir, "vertices"),
    }
    vertices = spark.read.parquet(paths["vertices"])
    paths["edges"] = tables.publish_table(spark, known_edges(vertices, wg.links.rows), out_dir, "edges")
    written = Graph(vertices, spark.read.parquet(paths["edges"]))
    usable = wg.links.rows.count()
    kept = written.edges.count()
    log.info("link lines dropped for an unknown endpoint: %d", usable - kept)
    log.info("lines without a tab: %d", spark.read.parquet(paths["malformed"]).count())
    return WikiGraph(written, wg.articles, wg.links), paths


def wiki_graph_load(spark: SparkSession, folder: str) -> DataFrame:
    """The edge table of the wiki graph as written by :func:`load_wiki_graph`."""
    wg, _ = load_wiki_graph(spark, folder)
    return wg.edges


WIKI_GRAPH_LOAD_SQL = WIKI_GRAPH_SQL + "SELECT src, dst, 'References' AS relationship FROM e"


def export_graph_tsv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the wiki graph as ``vertices`` and ``edges`` export files; return their lines.

    Each file is published as a new version folder with a ``_LATEST``
    pointer, replacing the previous export for readers.
    """
    out_dir = out_dir or storage.new_work_dir(spark, "wiki-export")
    wg = wiki_graph(spark, folder)
    v_path = tsv.publish_text(spark, tsv.tsv_lines(wg.vertices, "id", "title"), f"{out_dir}/vertices")
    e_path = tsv.publish_text(spark, tsv.tsv_lines(wg.edges, "src", "dst"), f"{out_dir}/edges")
    return (
        tsv.read_lines(spark, v_path).select(F.lit("vertices").alias("file"), "line")
        .unionByName(tsv.read_lines(spark, e_path).select(F.lit("edges").alias("file"), "line"))
    )


EXPORT_GRAPH_TSV_SQL = WIKI_GRAPH_SQL + """
SELECT 'vertices' AS file, id || chr(9) || title AS line FROM v
UNION ALL SELECT 'edges', src || chr(9) || dst FROM e
"""


def log_preview(graph: Graph, n: int = 20) -> None:
    """Log the first ``n`` edges and vertices."""
    v, e = preview_graph(graph, n)
    for row in e.collect():
        log.info("edge %s -> %s", row["src"], row["dst"])
    for row in v.collect():
        log.info("vertex %s %s", row["id"], row["title"])
