"""The link change log: edits that add or remove article links over time.

A redelivered event repeats its row with an equal or later ``ingest_time``;
an *event* is the set of rows sharing an ``event_id`` and its row is the
earliest ingested one.  An event is *valid* when its operation, trimmed and
lower-cased, is ``add`` or ``remove``.  For a pair (src, dst) the valid event
latest by (event_time, event_id) decides whether the link exists.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom import storage
from graphloom.functions.text import folded
from graphloom.graph import Graph
from graphloom.operators import ranking
from graphloom.plans.wiki import WIKI_GRAPH_SQL, wiki_graph
from graphloom.sources import tables

log = logging.getLogger(__name__)

OPERATIONS = ("add", "remove")

# Default moment for link snapshots: 2026-07-01 00:00:00 UTC, in epoch microseconds.
SNAPSHOT_AT_MICROS = 1782864000 * 1_000_000


def events_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "link_events")


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: the earliest-ingested one (its copies are identical)."""
    order = Window.partitionBy("event_id").orderBy(F.col("ingest_time").asc())
    return events.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")


def with_op_norm(events: DataFrame) -> DataFrame:
    return events.withColumn("op_norm", folded(F.col("op")))


def valid_events(events: DataFrame) -> DataFrame:
    """First deliveries whose operation reads as add or remove, with ``op_norm``."""
    return with_op_norm(first_deliveries(events)).where(F.col("op_norm").isin(*OPERATIONS))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def deciding_events(valid: DataFrame) -> DataFrame:
    """``(src, dst, op_norm, event_time, event_id, editor)``: the latest valid event per pair."""
    order = F.struct("event_time", "event_id")
    latest = F.max_by(F.struct("op_norm", "event_time", "event_id", "editor"), order)
    return valid.groupBy("src", "dst").agg(latest.alias("d")).select("src", "dst", "d.op_norm", "d.event_time", "d.event_id", "d.editor")


_VALID_EVENTS_SQL = """
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) AS n FROM link_events) WHERE n = 1
), valid AS (
  SELECT *, lower(trim(op)) AS op_norm FROM first WHERE lower(trim(op)) IN ('add', 'remove')
), decide AS (
  SELECT src, dst, arg_max(op_norm, (event_time, event_id)) AS op_norm, max(event_time) AS event_time FROM valid GROUP BY src, dst
)
"""


# ---------------------------------------------------------------- validation

def event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """``(event_id, op, reason)`` for events whose operation cannot be read."""
    first = with_op_norm(first_deliveries(events_table(spark, folder)))
    reason = F.when(F.col("op").isNull(), "null_op").when(~F.col("op_norm").isin(*OPERATIONS), "unknown_op")
    return first.select("event_id", "op", reason.alias("reason")).where(F.col("reason").isNotNull())


EVENT_QUARANTINE_SQL = _VALID_EVENTS_SQL + """
SELECT event_id, op, CASE WHEN op IS NULL THEN 'null_op' ELSE 'unknown_op' END AS reason
FROM first WHERE op IS NULL OR lower(trim(op)) NOT IN ('add', 'remove')
"""


# ---------------------------------------------------------------- current link set

def digit_id(col: Column) -> Column:
    """The id as a 64-bit integer when it is made of decimal digits only, else NULL."""
    return F.when(col.rlike(r"\A[0-9]+\z"), col.try_cast("bigint"))


def export_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``(src, dst)`` of the wiki graph with all-digit ids, as integers."""
    e = wiki_graph(spark, folder).edges
    return (
        e.select(digit_id(F.col("src")).alias("src"), digit_id(F.col("dst")).alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def merge_link_log(current: DataFrame, decisions: DataFrame) -> DataFrame:
    """Upsert deciding events into a link table.

    ``current`` has ``(src, dst, present, decided_time, decided_id, origin)``;
    a decision replaces a row only if it is later by (event_time, event_id)
    than the one already applied, so merging the same log twice changes
    nothing.  Both sides are keyed by (src, dst) in one full outer join.
    """
    d = decisions.select(
        "src", "dst",
        (F.col("op_norm") == "add").alias("n_present"),
        F.col("event_time").alias("n_time"),
        F.col("event_id").alias("n_id"),
    )
    j = current.join(d, ["src", "dst"], "full_outer")
    newer = F.col("n_time").isNotNull() & (
        F.col("decided_time").isNull() | (F.struct("n_time", "n_id") > F.struct("decided_time", "decided_id"))
    )
    return j.select(
        "src", "dst",
        F.when(newer, F.col("n_present")).otherwise(F.col("present")).alias("present"),
        F.when(newer, F.col("n_time")).otherwise(F.col("decided_time")).alias("decided_time"),
        F.when(newer, F.col("n_id")).otherwise(F.col("decided_id")).alias("decided_id"),
        F.when(newer, F.lit("event")).otherwise(F.col("origin")).alias("origin"),
    )


def base_link_table(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "src", "dst", F.lit(True).alias("present"),
        F.lit(None).cast("timestamp").alias("decided_time"), F.lit(None).cast("bigint").alias("decided_id"),
        F.lit("export").alias("origin"),
    )


def link_event_merge_job(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge the change log into the current link table under ``table_dir``.

    The first run seeds the table from the export; later runs merge into the
    latest published version.  Unreadable events are written aside first.
    Returns the present pairs ``(src, dst, origin)``.
    """
    table_dir = table_dir or storage.new_work_dir(spark, "links")
    events = events_table(spark, folder)
    tables.publish_table(spark, event_quarantine(spark, folder), table_dir, "quarantine")
    current = tables.read_published(spark, table_dir, "current")
    if current is None:
        current = base_link_table(export_pairs(spark, folder))
    merged = merge_link_log(current, deciding_events(valid_events(events)))
    written = spark.read.parquet(tables.publish_table(spark, merged, table_dir, "current"))
    return written.where("present").select("src", "dst", "origin")


def link_event_merge(spark: SparkSession, folder: str) -> DataFrame:
    return link_event_merge_job(spark, folder)


LINK_EVENT_MERGE_SQL = WIKI_GRAPH_SQL.replace("WITH", "WITH first AS (SELECT * FROM (SELECT *, row_number() OVER "
                                              "(PARTITION BY event_id ORDER BY ingest_time) AS n FROM link_events) WHERE n = 1),", 1) + """
, valid AS (SELECT *, lower(trim(op)) AS op_norm FROM first WHERE lower(trim(op)) IN ('add', 'remove'))
, decide AS (SELECT src, dst, arg_max(op_norm, (event_time, event_id)) AS op_norm FROM valid GROUP BY src, dst)
, base AS (SELECT DISTINCT CAST(src AS BIGINT) AS src, CAST(dst AS BIGINT) AS dst FROM e
           WHERE regexp_full_match(src, '[0-9]+') AND regexp_full_match(dst, '[0-9]+'))
SELECT src, dst, 'export' AS origin FROM base WHERE NOT EXISTS (SELECT 1 FROM decide d WHERE d.src = base.src AND d.dst = base.dst)
UNION ALL
SELECT src, dst, 'event' FROM decide WHERE op_norm = 'add'
"""


def link_snapshot_as_of(spark: SparkSession, folder: str, at_micros: int = SNAPSHOT_AT_MICROS) -> DataFrame:
    """``(src, dst, since)``: links that existed at edit time ``at`` per the log."""
    at = F.timestamp_micros(F.lit(at_micros))
    valid = valid_events(events_table(spark, folder)).where(F.col("event_time") <= at)
    decided = deciding_events(valid)
    return decided.where(F.col("op_norm") == "add").select("src", "dst", F.col("event_time").alias("since"))


LINK_SNAPSHOT_SQL = _VALID_EVENTS_SQL.replace(
    "FROM valid GROUP BY src, dst", "FROM valid WHERE event_time <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY src, dst"
).replace("max(event_time) AS event_time", "arg_max(event_time, (event_time, event_id)) AS event_time") + """
SELECT src, dst, event_time AS since FROM decide WHERE op_norm = 'add'
"""


# ---------------------------------------------------------------- reports

def daily_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    valid = valid_events(events_table(spark, folder))
    return valid.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.when(F.col("op_norm") == "add", 1)).alias("adds"),
        F.count(F.when(F.col("op_norm") == "remove", 1)).alias("removes"),
        F.countDistinct("editor").alias("editors"),
        F.count(F.when(F.col("editor").startswith("bot-"), 1)).alias("bot_events"),
    )


DAILY_LINK_CHANGES_SQL = _VALID_EVENTS_SQL + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) FILTER (WHERE op_norm = 'add') AS adds,
       count(*) FILTER (WHERE op_norm = 'remove') AS removes, count(DISTINCT editor) AS editors,
       count(*) FILTER (WHERE starts_with(editor, 'bot-')) AS bot_events
FROM valid GROUP BY 1
"""


def editor_activity(spark: SparkSession, folder: str) -> DataFrame:
    valid = valid_events(events_table(spark, folder))
    return valid.groupBy("editor").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("op_norm") == "add", 1)).alias("adds"),
        F.count(F.when(F.col("op_norm") == "remove", 1)).alias("removes"),
        F.countDistinct("src").alias("articles"),
        F.min("event_time").alias("first_edit"),
        F.max("event_time").alias("last_edit"),
    )


EDITOR_ACTIVITY_SQL = _VALID_EVENTS_SQL + """
SELECT editor, count(*) AS events, count(*) FILTER (WHERE op_norm = 'add') AS adds,
       count(*) FILTER (WHERE op_norm = 'remove') AS removes, count(DISTINCT src) AS articles,
       min(event_time) AS first_edit, max(event_time) AS last_edit
FROM valid GROUP BY editor
"""


def approx_distinct_editors(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """``(dst, editors_est)``: estimated distinct editors per target.

    A sketch lists its values while they are few, so the many articles with few editors
    send little through the shuffle.
    """
    valid = valid_events(events_table(spark, folder))
    return valid.groupBy("dst").agg(F.hll_sketch_estimate(F.hll_sketch_agg("editor", lg_k)).cast("double").alias("editors_est"))


def pagerank_after_events(spark: SparkSession, folder: str, k: int = 10, iterations: int = 10) -> DataFrame:
    """``(rank, id, pagerank)``: top k on the link set after merging the log."""
    present = link_event_merge_job(spark, folder).select("src", "dst")
    wiki_ids = wiki_graph(spark, folder).vertices.select(digit_id(F.col("id")).alias("id")).where(F.col("id").isNotNull())
    ends = present.select(F.col("src").alias("id")).unionByName(present.select(F.col("dst").alias("id")))
    vertices = wiki_ids.unionByName(ends).distinct()
    scores = ranking.pagerank(Graph(vertices, present), iterations)
    return ranking.top_k(scores, k).select("rank", "id", "pagerank")


PAGERANK_AFTER_EVENTS_SQL = LINK_EVENT_MERGE_SQL.replace("WITH first AS", "WITH RECURSIVE first AS", 1).replace(
    """SELECT src, dst, 'export' AS origin FROM base""",
    """, present AS (
SELECT src, dst FROM base""",
).replace(
    """SELECT src, dst, 'event' FROM decide WHERE op_norm = 'add'""",
    """SELECT src, dst FROM decide WHERE op_norm = 'add')
, pv AS (SELECT CAST(id AS BIGINT) AS id FROM v WHERE regexp_full_match(id, '[0-9]+')
         UNION SELECT src FROM present UNION SELECT dst FROM present)
, deg AS (SELECT src, count(*) AS d FROM present GROUP BY src)
, sh AS (SELECT p.src, p.dst, 1.0 / deg.d AS share FROM present p JOIN deg USING (src))
, pr(i, id, r) AS (
  SELECT 0, id, 1.0::DOUBLE FROM pv
  UNION ALL
  SELECT i + 1, id, 0.15 + 0.85 * sum(c) FROM (
    SELECT pr.i, sh.dst AS id, pr.r * sh.share AS c FROM pr JOIN sh ON pr.id = sh.src WHERE pr.i < 10
    UNION ALL
    SELECT pr.i, pr.id, 0.0 FROM pr WHERE pr.i < 10
  ) GROUP BY i, id
)
, scored AS (SELECT id, r * (SELECT count(*) FROM pv) / (SELECT sum(r) FROM pr WHERE i = 10) AS pagerank FROM pr WHERE i = 10)
SELECT CAST(row_number() OVER (ORDER BY round(pagerank, 9) DESC, id) AS INTEGER) AS rank, id, pagerank
FROM scored ORDER BY round(pagerank, 9) DESC, id LIMIT 10""",
)
