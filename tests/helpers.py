"""Builders for small landing and target frames, and comparison of results with SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.schema import LANDING_NAMES, LANDING_SCHEMA, TARGET_NAMES, TARGET_SCHEMA

BASE_LANDING = {
    "AddressInfo_Latitude": 51.5,
    "AddressInfo_Longitude": -0.1,
    "conn_StatusType_Title": "Operational",
    "conn_StatusType_IsOperational": True,
    "AddressInfo_Postcode": "EC1A 1BB",
    "UsageCost": "Free",
}


def landing(spark: SparkSession, rows: list[dict], at_micros: int) -> DataFrame:
    """Landing rows from partial dicts; unspecified fields take BASE_LANDING values or NULL."""
    full = []
    for r in rows:
        merged = {**BASE_LANDING, **r}
        full.append(tuple(merged.get(c) if c != "insert_datetime" else None for c in LANDING_NAMES))
    df = spark.createDataFrame(full, LANDING_SCHEMA)
    return df.withColumn("insert_datetime", F.timestamp_micros(F.lit(at_micros)))


def empty_target(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TARGET_SCHEMA)


def by_key(df: DataFrame) -> dict:
    return {(r["station_id"], r["connection_id"]): r.asDict() for r in df.select(*TARGET_NAMES).collect()}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_as_sql(df, folder: str, sql: str, ordered: bool = False) -> None:
    rel = duck(folder).sql(sql)
    expected = [tuple(norm(x) for x in r) for r in rel.fetchall()]
    assert list(df.columns) == list(rel.columns)
    got = spark_rows(df)
    if ordered:
        assert got == expected
    else:
        only_got = Counter(got) - Counter(expected)
        only_expected = Counter(expected) - Counter(got)
        assert not only_got and not only_expected, (list(only_got.items())[:3], list(only_expected.items())[:3])
