"""Rows of a query and of its SQL over the same tables, to compare them."""

from __future__ import annotations

import datetime
import os

import duckdb


def _plain(value):
    if isinstance(value, float):
        return round(value, 6) + 0.0
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def sorted_rows(rows):
    return sorted((tuple(map(_plain, r)) for r in rows), key=repr)


def sql_rows(folder, statement):
    """The rows that ``statement`` gives over the Parquet tables of ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(folder):
        connection.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{os.path.join(folder, file)}')")
    return sorted_rows(connection.sql(statement).fetchall())
