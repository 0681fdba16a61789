"""Jobs around one merge of a landing load into the target, and the steps that feed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.columns import is_free, postcode_district, utc_date
from voltaic.operators.dedup import at_latest, latest_per_key
from voltaic.operators.filters import filter_box
from voltaic.operators.merge import (
    DELETE,
    INSERT,
    REVIVE,
    SAME,
    STAYS_DELETED,
    UPDATE,
    landing_source,
    merge_sides,
    merge_snapshot,
    source_join_keys,
)
from voltaic.operators.transform import target_columns
from voltaic.schema import LANDING_KEYS, LANDING_NAMES, TARGET_NAMES
from voltaic.sources.tables import read_landing, read_snapshots, read_target

DEFAULT_LOAD_DATE = "2026-01-01"


def first_load_of(landing: DataFrame, date: str) -> tuple[DataFrame, int]:
    """Rows of the first load on a UTC date and its instant in µs (one small aggregate)."""
    micros = (
        landing.where(utc_date("insert_datetime") == F.lit(date).cast("date"))
        .agg(F.min(F.unix_micros("insert_datetime")))
        .collect()[0][0]
    )
    if micros is None:
        raise ValueError(f"no landing load on {date}")
    return landing.where(F.col("insert_datetime") == F.timestamp_micros(F.lit(micros))), micros


def merge_source(landing: DataFrame) -> DataFrame:
    """Box filter, newest row per (ID, conn_ID), then the target's business columns (plus join columns)."""
    return landing_source(landing)


def landing_to_target(landing: DataFrame, target: DataFrame, now) -> DataFrame:
    """The landing-to-target transform in one plan: box filter, newest row per key, derived columns, merge.

    Returns the next target state (23 columns); ``now`` is the run instant
    (µs since the epoch, a datetime, or a timestamp Column).
    """
    return merge_snapshot(target, merge_source(landing), now).select(*TARGET_NAMES)


def _merge_of_first_load(spark: SparkSession, data_dir: str, date: str) -> DataFrame:
    rows, now = first_load_of(read_landing(spark, data_dir), date)
    return merge_snapshot(read_target(spark, data_dir), merge_source(rows), now)


def landing_to_target_merge(spark: SparkSession, data_dir: str, date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """The whole next target after merging the first load of ``date``."""
    return _merge_of_first_load(spark, data_dir, date).select(*TARGET_NAMES)


def merge_classify(spark: SparkSession, data_dir: str, date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Each key of the merge labelled matched, source_only or target_only."""
    rows, _ = first_load_of(read_landing(spark, data_dir), date)
    return merge_sides(read_target(spark, data_dir), merge_source(rows))


def merge_updated_rows(spark: SparkSession, data_dir: str, date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Matched rows as the merge leaves them."""
    merged = _merge_of_first_load(spark, data_dir, date)
    return merged.where(F.col("run_change").isin(UPDATE, SAME, REVIVE)).select(*TARGET_NAMES)


def merge_inserted_rows(spark: SparkSession, data_dir: str, date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Rows the merge inserts for keys the target lacks."""
    merged = _merge_of_first_load(spark, data_dir, date)
    return merged.where(F.col("run_change") == INSERT).select(*TARGET_NAMES)


def merge_soft_deleted_rows(spark: SparkSession, data_dir: str, date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Target rows the merge flags because the source no longer holds their key."""
    merged = _merge_of_first_load(spark, data_dir, date)
    return merged.where(F.col("run_change").isin(DELETE, STAYS_DELETED)).select(*TARGET_NAMES)


def merge_revived_rows(spark: SparkSession, data_dir: str, date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Deleted rows whose key reappears, as the merge revives them."""
    merged = _merge_of_first_load(spark, data_dir, date)
    return merged.where(F.col("run_change") == REVIVE).select(
        "station_id", "connection_id", "inserted_at", "power_kw", "status"
    )


def box_filter_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows inside the central box, ends included."""
    return filter_box(read_landing(spark, data_dir))


BOX_FILTER_LANDING_SQL = """
SELECT * FROM landing_rows
WHERE AddressInfo_Latitude BETWEEN 51.2 AND 51.7 AND AddressInfo_Longitude BETWEEN -0.5 AND 0.3
"""


def latest_per_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest in-box landing row per (ID, conn_ID)."""
    rows = source_join_keys(filter_box(read_landing(spark, data_dir)), LANDING_KEYS)
    keys = [c for c in rows.columns if c not in LANDING_NAMES]
    tie = [c for c in LANDING_NAMES if c != "insert_datetime"]
    # Loads repeat most connectors, so older rows are left out before any are sorted.
    return latest_per_key(at_latest(rows, keys, "insert_datetime"), keys, "insert_datetime", tie_break=tie).select(*LANDING_NAMES)


def landing_to_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target's business columns derived from every landing row."""
    return target_columns(read_landing(spark, data_dir))


LANDING_TO_TARGET_COLUMNS_SQL = """
SELECT ID AS station_id, conn_ID AS connection_id, UUID AS uuid, conn_ConnectionType_Title AS connection_type,
       CAST(conn_PowerKW AS DOUBLE) AS power_kw,
       CAST(round(conn_Voltage) AS BIGINT) AS voltage, CAST(round(conn_Amps) AS BIGINT) AS amps,
       CASE WHEN conn_PowerKW <= 3.7::DOUBLE THEN 'Slow' WHEN conn_PowerKW <= 22 THEN 'Fast'
            WHEN conn_PowerKW <= 50 THEN 'Rapid' ELSE 'Ultra-Rapid' END AS charger_speed_category,
       conn_StatusType_Title AS status, conn_StatusType_IsOperational AS is_operational,
       AddressInfo_Title AS location_name, AddressInfo_AddressLine1 AS address, AddressInfo_Town AS town,
       AddressInfo_Postcode AS postcode,
       NULLIF(regexp_extract(AddressInfo_Postcode, '^([A-Z]{1,2}[0-9R][0-9A-Z]?)', 1), '') AS postcode_district,
       AddressInfo_Latitude AS latitude, AddressInfo_Longitude AS longitude, UsageType_Title AS usage_type,
       UsageCost AS raw_usage_cost,
       CASE WHEN lower(UsageCost) LIKE '%free%' OR UsageCost = '0' THEN TRUE ELSE FALSE END AS is_free_to_use
FROM landing_rows
"""


def postcode_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district of every distinct postcode text in the landing rows."""
    codes = read_landing(spark, data_dir).select(F.col("AddressInfo_Postcode").alias("postcode")).distinct()
    return codes.withColumn("district", postcode_district("postcode"))


POSTCODE_DISTRICTS_SQL = """
SELECT postcode, NULLIF(regexp_extract(postcode, '^([A-Z]{1,2}[0-9R][0-9A-Z]?)', 1), '') AS district
FROM (SELECT DISTINCT AddressInfo_Postcode AS postcode FROM landing_rows)
"""


def usage_cost_free_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct price text of landing rows and snapshots, classified free or not."""
    texts = (
        read_landing(spark, data_dir)
        .select(F.col("UsageCost").alias("usage_cost"))
        .unionByName(read_snapshots(spark, data_dir).select(F.col("UsageCost").alias("usage_cost")))
        .distinct()
    )
    return texts.withColumn("is_free", is_free("usage_cost"))


USAGE_COST_FREE_FLAGS_SQL = """
SELECT usage_cost, CASE WHEN lower(usage_cost) LIKE '%free%' OR usage_cost = '0' THEN TRUE ELSE FALSE END AS is_free
FROM (SELECT UsageCost AS usage_cost FROM landing_rows UNION SELECT UsageCost FROM station_snapshots)
"""


# Merge of the first 2026-01-01 load, as SQL: the source S (box filter, newest
# row per key with ties broken by every other column descending, NULLs last,
# business columns) and its match against the target.
_LATEST_ORDER_SQL = ", ".join(
    ["insert_datetime DESC"] + [f"{c} DESC NULLS LAST" for c in LANDING_NAMES if c != "insert_datetime"]
)
_BUSINESS_SELECT_SQL = LANDING_TO_TARGET_COLUMNS_SQL.strip().removeprefix("SELECT").rsplit("FROM landing_rows", 1)[0]

LATEST_PER_CONNECTOR_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ID, conn_ID ORDER BY {_LATEST_ORDER_SQL}) AS rn
  FROM landing_rows
  WHERE AddressInfo_Latitude BETWEEN 51.2 AND 51.7 AND AddressInfo_Longitude BETWEEN -0.5 AND 0.3
) WHERE rn = 1
"""

_FIRST_LOAD_MERGE_SQL = f"""
WITH first_load AS (
  SELECT MIN(insert_datetime) AS t FROM landing_rows
  WHERE CAST(timezone('UTC', insert_datetime) AS DATE) = DATE '2026-01-01'
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ID, conn_ID ORDER BY {_LATEST_ORDER_SQL}) AS rn
  FROM landing_rows
  WHERE insert_datetime = (SELECT t FROM first_load)
    AND AddressInfo_Latitude BETWEEN 51.2 AND 51.7 AND AddressInfo_Longitude BETWEEN -0.5 AND 0.3
), S AS (
  SELECT {_BUSINESS_SELECT_SQL}, (SELECT t FROM first_load) AS now FROM ranked WHERE rn = 1
), updated AS (
  SELECT S.station_id, S.connection_id, T.uuid, S.connection_type, S.power_kw, S.voltage, S.amps,
         S.charger_speed_category, COALESCE(S.status, 'Unknown') AS status, S.is_operational, S.location_name,
         S.address, S.town, S.postcode, S.postcode_district, S.latitude, S.longitude, S.usage_type,
         S.raw_usage_cost, S.is_free_to_use, FALSE AS source_deleted_flag, T.inserted_at, S.now AS updated_at,
         T.source_deleted_flag AS was_deleted
  FROM target_state T JOIN S ON T.station_id = S.station_id AND T.connection_id = S.connection_id
), inserted AS (
  SELECT S.station_id, S.connection_id, S.uuid, S.connection_type, S.power_kw, S.voltage, S.amps,
         S.charger_speed_category, S.status, S.is_operational, S.location_name, S.address, S.town, S.postcode,
         S.postcode_district, S.latitude, S.longitude, S.usage_type, S.raw_usage_cost, S.is_free_to_use,
         FALSE AS source_deleted_flag, S.now AS inserted_at, S.now AS updated_at
  FROM S WHERE NOT EXISTS (
    SELECT 1 FROM target_state T WHERE T.station_id = S.station_id AND T.connection_id = S.connection_id)
), deleted AS (
  SELECT T.* EXCLUDE (source_deleted_flag, inserted_at, updated_at), TRUE AS source_deleted_flag,
         T.inserted_at, (SELECT t FROM first_load) AS updated_at
  FROM target_state T WHERE NOT EXISTS (
    SELECT 1 FROM S WHERE T.station_id = S.station_id AND T.connection_id = S.connection_id)
)
"""

MERGE_UPDATED_ROWS_SQL = _FIRST_LOAD_MERGE_SQL + "SELECT * EXCLUDE (was_deleted) FROM updated"
MERGE_INSERTED_ROWS_SQL = _FIRST_LOAD_MERGE_SQL + "SELECT * FROM inserted"
MERGE_SOFT_DELETED_ROWS_SQL = _FIRST_LOAD_MERGE_SQL + "SELECT * FROM deleted"
MERGE_REVIVED_ROWS_SQL = _FIRST_LOAD_MERGE_SQL + (
    "SELECT station_id, connection_id, inserted_at, power_kw, status FROM updated WHERE was_deleted"
)
LANDING_TO_TARGET_MERGE_SQL = _FIRST_LOAD_MERGE_SQL + (
    "SELECT * EXCLUDE (was_deleted) FROM updated UNION ALL SELECT * FROM inserted UNION ALL SELECT * FROM deleted"
)
MERGE_CLASSIFY_SQL = _FIRST_LOAD_MERGE_SQL + """
SELECT station_id, connection_id, 'matched' AS side FROM updated
UNION ALL SELECT station_id, connection_id, 'source_only' FROM inserted
UNION ALL SELECT station_id, connection_id, 'target_only' FROM deleted
"""
