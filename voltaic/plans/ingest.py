"""Ingest jobs: flatten snapshots, export and reload landing rows, archive, and the gated daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.columns import parse_instant
from voltaic.operators.flatten import flatten_snapshot, snapshot_of
from voltaic.plans.reports import operational_by_speed_report
from voltaic.plans.runs import PlannedRun, TargetStore
from voltaic.session import new_work_dir
from voltaic.sources.csv import read_csv_detected, read_landing_csv, write_csv_export
from voltaic.sources.documents import read_responses
from voltaic.sources.layout import archive_days, archive_partition
from voltaic.sources.tables import read_landing, read_snapshots, table_path

DEFAULT_DS = "2026-01-08"


def require_documents(docs: DataFrame, what: str) -> None:
    """Stop before any write when an extract holds no documents."""
    if docs.isEmpty():
        raise RuntimeError(f"{what}: no documents in the extract; stopping the run")


def extract_flatten(spark: SparkSession, data_dir: str, ds: str = DEFAULT_DS, export_dir: str | None = None) -> DataFrame:
    """One day's documents as landing rows, exported as a headed CSV (replacing the previous export).

    Returns the flat rows read back from a Parquet copy written in the same
    pass as the check on DateLastVerified, so a bad text fails the job before
    the export is replaced.
    """
    docs = snapshot_of(read_snapshots(spark, data_dir), ds)
    require_documents(docs, f"snapshot {ds}")
    work = export_dir or new_work_dir(spark, "extract")
    flat = flatten_snapshot(docs)
    flat.write.mode("overwrite").parquet(f"{work}/flat")
    landed = spark.read.parquet(f"{work}/flat")
    write_csv_export(landed, f"{work}/export_csv")
    return landed


def flatten_connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot flattened at once, keeping run date and arrival instant."""
    return flatten_snapshot(read_snapshots(spark, data_dir), carry=("snapshot_ds", "received_at"))


def saved_responses_to_landing(spark: SparkSession, path: str) -> DataFrame:
    """Landing rows of all saved responses in ``snapshot_ds=<date>/fetched_micros=<instant>`` folders under ``path``."""
    docs = read_responses(spark, path).withColumn("fetched_at", F.timestamp_micros(F.col("fetched_micros").cast("bigint")))
    return flatten_snapshot(docs.withColumn("snapshot_ds", F.col("snapshot_ds").cast("date")), carry=("snapshot_ds",))


def load_csv_tables(spark: SparkSession, exports: dict[str, str], work_dir: str) -> DataFrame:
    """Load headed CSV exports (name -> path) as typed tables under ``work_dir``; report each column's type and fill.

    Rows and filled values are counted while a table is written.
    """
    report = []
    for name, path in exports.items():
        table, written = read_csv_detected(spark, path), Observation()
        columns = [(f.name, f.dataType.simpleString()) for f in table.schema]
        values = [F.nullif(F.col(f"`{c}`"), F.lit("")) if dtype == "string" else F.col(f"`{c}`") for c, dtype in columns]
        counts = [F.count(value).alias(f"_{i}") for i, value in enumerate(values)]
        table.observe(written, F.count(F.lit(1)).alias("rows"), *counts).write.parquet(f"{work_dir}/{name}")
        report += [(name, c, dtype, written.get["rows"], written.get[f"_{i}"]) for i, (c, dtype) in enumerate(columns)]
    return spark.createDataFrame(report, "table_name string, column_name string, detected_type string, rows bigint, filled bigint")


def landing_csv_round_trip(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Landing rows -> headed CSV -> landing table with the declared types, replacing earlier contents."""
    work = work_dir or new_work_dir(spark, "csv")
    write_csv_export(read_landing(spark, data_dir), f"{work}/export_csv")
    reloaded = read_landing_csv(spark, f"{work}/export_csv")
    reloaded.write.mode("overwrite").parquet(f"{work}/landing")
    return spark.read.parquet(f"{work}/landing")


def archive_snapshot_partition(spark: SparkSession, data_dir: str, rerun_ds: str = "2026-01-09",
                               work_dir: str | None = None) -> DataFrame:
    """Archive every day's flat rows under its date, then archive one date again; read the archive back."""
    work = work_dir or new_work_dir(spark, "archive")
    docs = read_snapshots(spark, data_dir)
    every_day = flatten_snapshot(docs, carry=("snapshot_ds",)).withColumnRenamed("snapshot_ds", "ds")
    # Rebalancing gives each date few files, and a large date several tasks.
    archive_days(every_day.hint("rebalance", "ds"), f"{work}/archive")
    archive_partition(flatten_snapshot(snapshot_of(docs, rerun_ds)), f"{work}/archive", rerun_ds)
    return spark.read.parquet(f"{work}/archive")


def parse_last_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct last-verified text with the instant it denotes; any unparseable text fails the job."""
    texts = read_snapshots(spark, data_dir).select(F.col("DateLastVerified").alias("text")).where(
        F.col("text").isNotNull()
    ).distinct()
    return texts.withColumn("verified_at", parse_instant("text", "DateLastVerified"))


def extract_scope(docs: DataFrame, radius_km: float | None = None, cap: int | None = None) -> DataFrame:
    """The documents an extract returns: optionally only stations within ``radius_km`` of the extract
    centre, and at most ``cap`` stations, nearest first (lowest id on ties).

    Both are off by default: a station missing from a run is soft-deleted, so
    narrowing the extract flags healthy rows.  The capped id set has at most
    ``cap`` rows, which bounds the broadcast that selects their documents.
    """
    from voltaic.operators.filters import filter_radius
    from voltaic.plans.reports import capped_stations_report

    scoped = docs
    if radius_km is not None:
        scoped = filter_radius(scoped, "AddressInfo.Latitude", "AddressInfo.Longitude", radius_km=radius_km,
                               distance_col=None)
    if cap is not None:
        ds = [r[0] for r in scoped.select("snapshot_ds").distinct().collect()]
        kept = None
        for day in ds:
            part = capped_stations_report(scoped, day.isoformat(), cap).select("ID")
            kept = part if kept is None else kept.unionByName(part)
        scoped = scoped.join(F.broadcast(kept), "ID", "left_semi") if kept is not None else scoped
    return scoped


def snapshot_run(docs: DataFrame, ds: str, radius_km: float | None = None, cap: int | None = None,
                 csv_dir: str | None = None) -> PlannedRun:
    """A daily run for one snapshot date; its instant is the snapshot's fetched_at.

    With ``csv_dir`` the flat rows travel through a headed CSV export and are
    read back by header before landing, as a file hand-off between systems.
    """
    day = snapshot_of(docs, ds)
    row = day.agg(F.min(F.unix_micros("fetched_at")).alias("t")).collect()[0]

    def rows() -> DataFrame:
        flat = flatten_snapshot(extract_scope(day, radius_km, cap))
        if csv_dir is None:
            return flat
        write_csv_export(flat, csv_dir)
        return read_landing_csv(day.sparkSession, csv_dir)

    return PlannedRun(run_id=f"snapshot:{ds}", source="snapshot", run_at_micros=row["t"], rows=rows, ds=ds,
                      archive=True)


def daily_snapshot_run(spark: SparkSession, data_dir: str, ds: str = DEFAULT_DS, work_dir: str | None = None,
                       radius_km: float | None = None, cap: int | None = None, via_csv: bool = False) -> DataFrame:
    """One day's ingest into the target: flatten, land, gate, merge, check, publish, archive.

    A failed gate leaves the published target unchanged and writes no archive.
    A date can be run again, for example with corrected documents: it is merged
    anew and replaces its own archive date only.
    Optional: the extract's radius and result cap, and the CSV hand-off.
    """
    docs = read_snapshots(spark, data_dir)
    require_documents(snapshot_of(docs, ds), f"snapshot {ds}")
    store = TargetStore(spark, work_dir or new_work_dir(spark, "daily"))
    store.initialize(table_path(data_dir, "target_state"))
    csv_dir = f"{store.root}/export_csv" if via_csv else None
    store.apply(snapshot_run(docs, ds, radius_km, cap, csv_dir), again=True)
    return store.current()


def first_run_speed_counts(spark: SparkSession, data_dir: str, ds: str = DEFAULT_DS) -> DataFrame:
    """Smoke run: merge the first snapshot into an empty target (no gates) and count operational connectors by tier."""
    from voltaic.operators.dedup import latest_per_key
    from voltaic.operators.filters import filter_box
    from voltaic.operators.merge import merge_snapshot
    from voltaic.operators.transform import target_columns
    from voltaic.schema import LANDING_KEYS, TARGET_SCHEMA

    day = snapshot_of(read_snapshots(spark, data_dir), ds)
    now = day.agg(F.min(F.unix_micros("fetched_at"))).collect()[0][0]
    empty = spark.createDataFrame([], TARGET_SCHEMA)
    source = target_columns(latest_per_key(filter_box(flatten_snapshot(day)), LANDING_KEYS, "insert_datetime"))
    return operational_by_speed_report(merge_snapshot(empty, source, now))


# Flattening as SQL: one row per connector element, station paths repeated.
_FLAT_COLUMNS_SQL = """
  c.ID AS conn_ID, c.ConnectionTypeID AS conn_ConnectionTypeID, c.Reference AS conn_Reference,
  CAST(c.StatusTypeID AS DOUBLE) AS conn_StatusTypeID, c.LevelID AS conn_LevelID, c.Amps AS conn_Amps,
  c.Voltage AS conn_Voltage, c.PowerKW AS conn_PowerKW, CAST(c.CurrentTypeID AS DOUBLE) AS conn_CurrentTypeID,
  CAST(c.Quantity AS DOUBLE) AS conn_Quantity, c."Comments" AS conn_Comments,
  c.ConnectionType.FormalName AS conn_ConnectionType_FormalName,
  c.ConnectionType.IsDiscontinued AS conn_ConnectionType_IsDiscontinued,
  c.ConnectionType.IsObsolete AS conn_ConnectionType_IsObsolete, c.ConnectionType.ID AS conn_ConnectionType_ID,
  c.ConnectionType.Title AS conn_ConnectionType_Title, c.StatusType.IsOperational AS conn_StatusType_IsOperational,
  c.StatusType.IsUserSelectable AS conn_StatusType_IsUserSelectable,
  CAST(c.StatusType.ID AS DOUBLE) AS conn_StatusType_ID, c.StatusType.Title AS conn_StatusType_Title,
  c."Level"."Comments" AS conn_Level_Comments, c."Level".IsFastChargeCapable AS conn_Level_IsFastChargeCapable,
  c."Level".ID AS conn_Level_ID, c."Level".Title AS conn_Level_Title,
  c.CurrentType.Description AS conn_CurrentType_Description, CAST(c.CurrentType.ID AS DOUBLE) AS conn_CurrentType_ID,
  c.CurrentType.Title AS conn_CurrentType_Title, CAST(NULL AS VARCHAR) AS conn_StatusType,
  CAST(NULL AS VARCHAR) AS conn_CurrentType, ID, UUID, UsageCost, NumberOfPoints,
  OperatorInfo.Title AS OperatorInfo_Title, UsageType.Title AS UsageType_Title, AddressInfo.Title AS AddressInfo_Title,
  AddressInfo.AddressLine1 AS AddressInfo_AddressLine1, AddressInfo.Town AS AddressInfo_Town,
  AddressInfo.Postcode AS AddressInfo_Postcode, AddressInfo.Latitude AS AddressInfo_Latitude,
  AddressInfo.Longitude AS AddressInfo_Longitude, AddressInfo.Country.Title AS AddressInfo_Country_Title,
  CAST(DateLastVerified AS TIMESTAMPTZ) AS DateLastVerified, fetched_at AS insert_datetime"""

EXTRACT_FLATTEN_SQL = f"""
SELECT {_FLAT_COLUMNS_SQL}
FROM (SELECT *, UNNEST(Connections) AS c FROM station_snapshots WHERE snapshot_ds = DATE '2026-01-08')
"""

FLATTEN_CONNECTORS_SQL = f"""
SELECT {_FLAT_COLUMNS_SQL}, snapshot_ds, received_at
FROM (SELECT *, UNNEST(Connections) AS c FROM station_snapshots)
"""

ARCHIVE_SNAPSHOT_PARTITION_SQL = f"""
SELECT {_FLAT_COLUMNS_SQL}, snapshot_ds AS ds
FROM (SELECT *, UNNEST(Connections) AS c FROM station_snapshots)
"""

PARSE_LAST_VERIFIED_SQL = """
SELECT DISTINCT DateLastVerified AS text, CAST(DateLastVerified AS TIMESTAMPTZ) AS verified_at
FROM station_snapshots WHERE DateLastVerified IS NOT NULL
"""

LANDING_CSV_ROUND_TRIP_SQL = """
SELECT * REPLACE (
  NULLIF(conn_Reference, '') AS conn_Reference, NULLIF(conn_Comments, '') AS conn_Comments,
  NULLIF(conn_ConnectionType_FormalName, '') AS conn_ConnectionType_FormalName,
  NULLIF(conn_ConnectionType_Title, '') AS conn_ConnectionType_Title,
  NULLIF(conn_StatusType_Title, '') AS conn_StatusType_Title, NULLIF(conn_Level_Comments, '') AS conn_Level_Comments,
  NULLIF(conn_Level_Title, '') AS conn_Level_Title,
  NULLIF(conn_CurrentType_Description, '') AS conn_CurrentType_Description,
  NULLIF(conn_CurrentType_Title, '') AS conn_CurrentType_Title, NULLIF(conn_StatusType, '') AS conn_StatusType,
  NULLIF(conn_CurrentType, '') AS conn_CurrentType, NULLIF(UUID, '') AS UUID, NULLIF(UsageCost, '') AS UsageCost,
  NULLIF(OperatorInfo_Title, '') AS OperatorInfo_Title, NULLIF(UsageType_Title, '') AS UsageType_Title,
  NULLIF(AddressInfo_Title, '') AS AddressInfo_Title, NULLIF(AddressInfo_AddressLine1, '') AS AddressInfo_AddressLine1,
  NULLIF(AddressInfo_Town, '') AS AddressInfo_Town, NULLIF(AddressInfo_Postcode, '') AS AddressInfo_Postcode,
  NULLIF(AddressInfo_Country_Title, '') AS AddressInfo_Country_Title)
FROM landing_rows
"""
