"""Run a job and its reference SQL (DuckDB over the same Parquet tables) and compare."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("locations", "forecast_payloads", "raw_readings", "weather_data", "weather_backup")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - sql_rows).elements())[:limit]
    missing = list((sql_rows - spark_rows).elements())[:limit]
    return f"only in job: {extra}\nonly in SQL: {missing}"


def land_in_chunks(spark, tables_dir: str, landing: str, chunks: int = 3) -> str:
    """Write the payload table into ``landing`` as ``chunks`` files, oldest landing first."""
    from pyspark.sql import functions as F

    payloads = spark.read.parquet(f"{tables_dir}/forecast_payloads.parquet")
    bounds = payloads.select(F.percentile_approx(F.unix_micros("fetched_at"), [i / chunks for i in range(1, chunks)]).alias("q")).first()["q"]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = payloads
        if lo is not None:
            part = part.where(F.unix_micros("fetched_at") > lo)
        if hi is not None:
            part = part.where(F.unix_micros("fetched_at") <= hi)
        part.coalesce(1).write.mode("append").parquet(landing)
    return landing
