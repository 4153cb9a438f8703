"""Parquet tables by name, and versioned result tables.

Inputs are read with ``spark.read.parquet`` so Catalyst prunes columns and
pushes filters into the scan.  Results are published as a new version folder
plus a ``_LATEST`` pointer: rewriting a table replaces what readers see
without deleting the caller's files, and a half-written version is never
visible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import storage


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def publish_table(spark: SparkSession, df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as the new version of table ``name`` under ``folder``."""
    base = f"{folder.rstrip('/')}/{name}"
    version = f"{base}/v={uuid.uuid4().hex[:12]}"
    df.write.parquet(version)
    storage.write_text_file(spark, f"{base}/_LATEST", version)
    return version


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    text = storage.read_text_file(spark, f"{folder.rstrip('/')}/{name}/_LATEST")
    if not text:
        return None
    return spark.read.parquet(text.strip())


def _fingerprint(table: DataFrame) -> tuple:
    """Row count and summed row hashes, which are equal for equal rows in any order."""
    return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())


def publish_if_changed(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish ``df`` as table ``name`` unless the current version has the same rows; returns the current one."""
    current = read_published(spark, folder, name)
    base = f"{folder.rstrip('/')}/{name}"
    version = f"{base}/v={uuid.uuid4().hex[:12]}"
    df.write.parquet(version)
    fresh = spark.read.parquet(version)
    if current is not None and current.dtypes == fresh.dtypes and _fingerprint(current) == _fingerprint(fresh):
        storage.remove_written(spark, version)
        return current
    storage.write_text_file(spark, f"{base}/_LATEST", version)
    return fresh
