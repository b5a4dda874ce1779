"""Order-insensitive comparison of Spark rows with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["raw_video_snapshots", "channel_registry", "channel_responses", "playlist_pages", "video_responses"]


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df):
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def diff(left: Counter, right: Counter, limit: int = 5):
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return only_left, only_right
