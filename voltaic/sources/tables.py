"""Readers for the pipeline's tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers return lazy DataFrames; filters and projections applied later reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.schema import LANDING_NAMES, TARGET_NAMES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows in declared column order."""
    return read_table(spark, data_dir, "landing_rows").select(*LANDING_NAMES)


def read_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target table in declared column order."""
    return read_table(spark, data_dir, "target_state").select(*TARGET_NAMES)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested station documents with their run date, run instant and arrival instant."""
    return read_table(spark, data_dir, "station_snapshots")


def read_check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "check_rules")


def landing_loads(landing: DataFrame) -> DataFrame:
    """Distinct load instants of landing rows, oldest first."""
    return landing.select("insert_datetime").distinct().orderBy("insert_datetime")


def newest_load(landing: DataFrame) -> DataFrame:
    """Rows of the newest landing load (the greatest insert_datetime)."""
    newest = landing.agg(F.max(F.unix_micros("insert_datetime"))).first()[0]
    # A constant, so that the scan reads only row groups with that instant.
    return landing.where(F.col("insert_datetime") == F.timestamp_micros(F.lit(newest).cast("bigint")))
