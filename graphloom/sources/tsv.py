"""Tab-separated export files: one record per line, split at the first tab.

The export format has no header, no quoting and no escaping.  A record's key
is the text before the first tab; everything after it (further tabs, a
trailing carriage return, spaces) is kept verbatim.  The CSV reader is not
used because it would cut a field at a second tab and turn an empty field
into NULL.

Lines come either from a text file (``read_*_tsv`` with a path) or from a
DataFrame that already holds one raw line per row (``split_*``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import storage

TAB = "\t"

# The constant relationship the link export carries on every edge.
REFERENCES = "References"


class MalformedLinesError(ValueError):
    """Raised when a line holds no tab and the reader was not told to drop it."""


def has_tab(line: Column) -> Column:
    return F.instr(line, TAB) > 0


def before_first_tab(line: Column) -> Column:
    return F.get(F.split(line, TAB, 2), 0)


def after_first_tab(line: Column) -> Column:
    return F.get(F.split(line, TAB, 2), 1)


def malformed_reason(line: Column) -> Column:
    return F.when(line == "", F.lit("blank")).otherwise(F.lit("no_tab"))


@dataclass(frozen=True)
class SplitLines:
    """The usable records of a line table and the lines set aside."""

    rows: DataFrame
    malformed: DataFrame

    def malformed_count(self) -> int:
        return self.malformed.count()


def _split(lines: DataFrame, line_col: str, left: str, right: str, extra: dict[str, Column], on_bad: str) -> SplitLines:
    if on_bad not in ("fail", "drop"):
        raise ValueError("on_bad must be 'fail' or 'drop'")
    line = F.col(line_col)
    good = lines.where(has_tab(line)).select(
        before_first_tab(line).alias(left), after_first_tab(line).alias(right), *[c.alias(n) for n, c in extra.items()]
    )
    bad = lines.where(~has_tab(line)).select(line.alias("line"), malformed_reason(line).alias("reason"))
    result = SplitLines(good, bad)
    if on_bad == "fail":
        sample = bad.limit(1).collect()
        if sample:
            raise MalformedLinesError(f"line without a tab: {sample[0]['line']!r}")
    return result


def split_vertex_lines(lines: DataFrame, line_col: str = "line", on_bad: str = "fail") -> SplitLines:
    """``(id, title)`` per line that holds a tab; the title may be empty, never NULL."""
    return _split(lines, line_col, "id", "title", {}, on_bad)


def split_edge_lines(
    lines: DataFrame, line_col: str = "line", on_bad: str = "fail", relationship: str = REFERENCES
) -> SplitLines:
    """``(src, dst, relationship)`` per line that holds a tab, with a constant relationship."""
    return _split(lines, line_col, "src", "dst", {"relationship": F.lit(relationship)}, on_bad)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of a UTF-8 text file (or folder), split on newline only.

    Splitting on ``\\n`` alone keeps a carriage return that ends a line as part
    of the line, as the export format requires.
    """
    return spark.read.option("lineSep", "\n").option("encoding", "UTF-8").text(path).withColumnRenamed("value", "line")


def read_vertices_tsv(spark: SparkSession, path: str, on_bad: str = "fail") -> SplitLines:
    return split_vertex_lines(read_lines(spark, path), on_bad=on_bad)


def read_edges_tsv(spark: SparkSession, path: str, relationship: str = REFERENCES, on_bad: str = "fail") -> SplitLines:
    return split_edge_lines(read_lines(spark, path), on_bad=on_bad, relationship=relationship)


def tsv_lines(df: DataFrame, left: str, right: str) -> DataFrame:
    """One export line per row: ``left``, a tab, ``right``."""
    return df.select(F.concat(F.col(left).cast("string"), F.lit(TAB), F.col(right).cast("string")).alias("line"))


def publish_text(spark: SparkSession, lines: DataFrame, folder: str) -> str:
    """Write ``lines`` as a new version of a text output folder and point readers at it.

    Each call writes ``<folder>/v=<unique>/`` and then rewrites the small
    ``<folder>/_LATEST`` pointer, so the previous output is replaced for every
    reader without deleting any file the caller owns.  Returns the version path.
    """
    version = f"{folder.rstrip('/')}/v={uuid.uuid4().hex[:12]}"
    lines.write.option("lineSep", "\n").text(version)
    storage.write_text_file(spark, f"{folder.rstrip('/')}/_LATEST", version)
    return version


def latest_version(spark: SparkSession, folder: str) -> str | None:
    text = storage.read_text_file(spark, f"{folder.rstrip('/')}/_LATEST")
    return text.strip() if text else None
