"""Reports over the target table and the landing rows.

Each report is an operator over DataFrames plus a job of ``(spark,
data_dir)`` that reads the tables.  All are scan -> filter -> partial
aggregate -> exchange -> final aggregate (-> sort); filters and the columns
they need reach the Parquet scan.  Where a report can be stated in SQL, the
SQL beside it computes the same rows over tables registered under their own
names, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.columns import flag_to_int, haversine_km, utc_date
from voltaic.schema import EXTRACT_CENTRE
from voltaic.sources.tables import newest_load, read_landing, read_target


def live(target: DataFrame) -> DataFrame:
    """Rows not flagged as deleted by the source."""
    return target.where(~F.col("source_deleted_flag"))


def live_located(target: DataFrame) -> DataFrame:
    return live(target).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


# -- the three sample reports: deleted rows count too ---------------------------

def operational_by_speed_report(target: DataFrame) -> DataFrame:
    return (
        target.where(F.col("is_operational"))
        .groupBy("charger_speed_category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("charger_speed_category"))
    )


OPERATIONAL_BY_SPEED_SQL = """
SELECT charger_speed_category, CAST(COUNT(*) AS BIGINT) AS count
FROM target_state WHERE is_operational = TRUE
GROUP BY charger_speed_category ORDER BY count DESC, charger_speed_category
"""


def points_by_district_report(target: DataFrame) -> DataFrame:
    return (
        target.where(F.col("postcode_district").isNotNull())
        .groupBy("postcode_district")
        .agg(F.count(F.lit(1)).alias("charging_points"), F.count_distinct("station_id").alias("unique_stations"))
        .orderBy(F.desc("charging_points"), F.asc("postcode_district"))
    )


POINTS_BY_DISTRICT_SQL = """
SELECT postcode_district, CAST(COUNT(*) AS BIGINT) AS charging_points,
       CAST(COUNT(DISTINCT station_id) AS BIGINT) AS unique_stations
FROM target_state WHERE postcode_district IS NOT NULL
GROUP BY postcode_district ORDER BY charging_points DESC, postcode_district
"""


def changes_by_date_report(target: DataFrame) -> DataFrame:
    return (
        target.groupBy(utc_date("inserted_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("new_records"),
            F.sum(flag_to_int("source_deleted_flag")).cast("bigint").alias("deleted_records"),
        )
        .orderBy(F.desc("date"))
    )


CHANGES_BY_DATE_SQL = """
SELECT CAST(timezone('UTC', inserted_at) AS DATE) AS date, CAST(COUNT(*) AS BIGINT) AS new_records,
       CAST(SUM(CASE WHEN source_deleted_flag THEN 1 ELSE 0 END) AS BIGINT) AS deleted_records
FROM target_state GROUP BY 1 ORDER BY date DESC
"""


# -- dashboard views over live rows ------------------------------------------------

def grid_cells(df: DataFrame, cells_per_degree: int) -> DataFrame:
    return df.withColumn("cell_lat", F.floor(F.col("latitude") * cells_per_degree).cast("bigint")).withColumn(
        "cell_lon", F.floor(F.col("longitude") * cells_per_degree).cast("bigint")
    )


def geo_grid_report(target: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    return (
        grid_cells(live_located(target), cells_per_degree)
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("connectors"), F.count_distinct("station_id").alias("stations"))
    )


GEO_GRID_DISTRIBUTION_SQL = """
SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
       CAST(COUNT(*) AS BIGINT) AS connectors, CAST(COUNT(DISTINCT station_id) AS BIGINT) AS stations
FROM target_state
WHERE NOT source_deleted_flag AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
"""


def speed_profile_report(target: DataFrame) -> DataFrame:
    return live(target).groupBy("charger_speed_category").agg(
        F.count(F.lit(1)).alias("connectors"),
        F.min("power_kw").alias("min_kw"),
        F.avg("power_kw").alias("avg_kw"),
        F.max("power_kw").alias("max_kw"),
    )


SPEED_PROFILE_SQL = """
SELECT charger_speed_category, CAST(COUNT(*) AS BIGINT) AS connectors,
       MIN(power_kw) AS min_kw, AVG(power_kw) AS avg_kw, MAX(power_kw) AS max_kw
FROM target_state WHERE NOT source_deleted_flag GROUP BY charger_speed_category
"""


def status_breakdown_report(target: DataFrame) -> DataFrame:
    return target.groupBy("status", "is_operational").agg(
        F.count_if(~F.col("source_deleted_flag")).alias("live"),
        F.count_if(F.col("source_deleted_flag")).alias("deleted"),
    )


STATUS_BREAKDOWN_SQL = """
SELECT status, is_operational,
       CAST(SUM(CASE WHEN NOT source_deleted_flag THEN 1 ELSE 0 END) AS BIGINT) AS live,
       CAST(SUM(CASE WHEN source_deleted_flag THEN 1 ELSE 0 END) AS BIGINT) AS deleted
FROM target_state GROUP BY status, is_operational
"""


def town_coverage_report(target: DataFrame) -> DataFrame:
    """Towns compared without case and outer white space (Unicode-aware)."""
    key = F.nullif(F.lower(F.regexp_replace(F.col("town"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")), F.lit(""))
    return (
        live(target)
        .withColumn("town_key", key)
        .groupBy("town_key")
        .agg(F.count(F.lit(1)).alias("connectors"), F.count_distinct("station_id").alias("stations"))
    )


TOWN_COVERAGE_SQL = """
SELECT NULLIF(lower(regexp_replace(town, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')), '') AS town_key,
       CAST(COUNT(*) AS BIGINT) AS connectors, CAST(COUNT(DISTINCT station_id) AS BIGINT) AS stations
FROM target_state WHERE NOT source_deleted_flag GROUP BY 1
"""


def free_charging_report(target: DataFrame) -> DataFrame:
    return (
        live(target)
        .where(F.col("postcode_district").isNotNull())
        .groupBy("postcode_district")
        .agg(F.count(F.lit(1)).alias("connectors"), F.count_if(F.col("is_free_to_use")).alias("free_connectors"))
        .withColumn("free_share", F.col("free_connectors") / F.col("connectors"))
    )


FREE_CHARGING_BY_DISTRICT_SQL = """
SELECT postcode_district, CAST(COUNT(*) AS BIGINT) AS connectors,
       CAST(SUM(CASE WHEN is_free_to_use THEN 1 ELSE 0 END) AS BIGINT) AS free_connectors,
       SUM(CASE WHEN is_free_to_use THEN 1 ELSE 0 END) / COUNT(*) AS free_share
FROM target_state WHERE NOT source_deleted_flag AND postcode_district IS NOT NULL
GROUP BY postcode_district
"""


def operator_network_report(landing: DataFrame) -> DataFrame:
    return newest_load(landing).groupBy("OperatorInfo_Title").agg(
        F.count_distinct("ID").alias("stations"),
        F.count(F.lit(1)).alias("connectors"),
        F.count_if(F.col("conn_StatusType_IsOperational")).alias("operational"),
    )


OPERATOR_NETWORK_SUMMARY_SQL = """
SELECT OperatorInfo_Title, CAST(COUNT(DISTINCT ID) AS BIGINT) AS stations, CAST(COUNT(*) AS BIGINT) AS connectors,
       CAST(SUM(CASE WHEN conn_StatusType_IsOperational THEN 1 ELSE 0 END) AS BIGINT) AS operational
FROM landing_rows WHERE insert_datetime = (SELECT MAX(insert_datetime) FROM landing_rows)
GROUP BY OperatorInfo_Title
"""


def radius_report(target: DataFrame, centre=EXTRACT_CENTRE, radius_km: float = 5.0) -> DataFrame:
    from voltaic.operators.filters import filter_radius

    located = target.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return filter_radius(located, "latitude", "longitude", centre, radius_km).select(
        "station_id", "connection_id", "distance_km"
    )


def density_hotspots_report(target: DataFrame, top: int = 20, cells_per_degree: int = 200) -> DataFrame:
    """The ``top`` densest cells: a per-partition top-k then one merge of at most k rows per partition."""
    from pyspark.sql import Window

    cells = geo_grid_report(target, cells_per_degree)
    order = [F.desc("connectors"), F.asc("cell_lat"), F.asc("cell_lon")]
    best = cells.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")).select(
        "rank", "cell_lat", "cell_lon", "connectors", "stations"
    )


DENSITY_HOTSPOTS_TOP_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY connectors DESC, cell_lat, cell_lon) AS BIGINT) AS rank,
       cell_lat, cell_lon, connectors, stations
FROM (
  SELECT CAST(floor(latitude * 200) AS BIGINT) AS cell_lat, CAST(floor(longitude * 200) AS BIGINT) AS cell_lon,
         CAST(COUNT(*) AS BIGINT) AS connectors, CAST(COUNT(DISTINCT station_id) AS BIGINT) AS stations
  FROM target_state
  WHERE NOT source_deleted_flag AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY 1, 2
) ORDER BY rank LIMIT 20
"""


def distance_rings_report(target: DataFrame, centre=EXTRACT_CENTRE, ring_km: float = 1.0) -> DataFrame:
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.lit(centre[0]), F.lit(centre[1]))
    return (
        live_located(target)
        .withColumn("ring", F.floor(dist / F.lit(ring_km)).cast("bigint"))
        .groupBy("ring")
        .agg(F.count(F.lit(1)).alias("connectors"), F.count_distinct("station_id").alias("stations"))
    )


def station_sample_report(target: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Every live row of a reproducible Bernoulli sample of stations.

    A station is taken when a seeded 64-bit hash of its id, mapped to [0, 1),
    falls below ``fraction``: independent per station, the same for the same
    seed, and a station is never split.  No shuffle is needed.
    """
    # Top 53 bits of the hash as a double in [0, 1).
    u = F.shiftrightunsigned(F.xxhash64(F.col("station_id"), F.lit(seed)), 11).cast("double") / F.lit(float(2**53))
    return live(target).where(u < F.lit(fraction))


def out_of_area_report(landing: DataFrame) -> DataFrame:
    from voltaic.operators.filters import in_box

    lat, lon = F.col("AddressInfo_Latitude"), F.col("AddressInfo_Longitude")
    rows = newest_load(landing).where(~F.coalesce(in_box("AddressInfo_Latitude", "AddressInfo_Longitude"), F.lit(False)))
    reason = F.when(lat.isNull() | lon.isNull(), F.lit("no_coordinates")).otherwise(F.lit("outside_box"))
    return rows.select("ID", "AddressInfo_Latitude", "AddressInfo_Longitude").distinct().withColumn("reason", reason)


OUT_OF_AREA_STATIONS_SQL = """
SELECT DISTINCT ID, AddressInfo_Latitude, AddressInfo_Longitude,
       CASE WHEN AddressInfo_Latitude IS NULL OR AddressInfo_Longitude IS NULL THEN 'no_coordinates'
            ELSE 'outside_box' END AS reason
FROM landing_rows
WHERE insert_datetime = (SELECT MAX(insert_datetime) FROM landing_rows)
  AND NOT COALESCE(AddressInfo_Latitude BETWEEN 51.2 AND 51.7 AND AddressInfo_Longitude BETWEEN -0.5 AND 0.3, FALSE)
"""


def conflicting_ids_report(landing: DataFrame) -> DataFrame:
    """Connector ids at several stations or repeated within a load.

    Rows are first reduced to (conn_ID, load) counts and (conn_ID, station)
    pairs with map-side combining, so a hot id costs one row per partition.
    """
    keyed = landing.where(F.col("conn_ID").isNotNull())
    per_load = keyed.groupBy("conn_ID", "insert_datetime").agg(F.count(F.lit(1)).alias("n"))
    max_rows = per_load.groupBy("conn_ID").agg(F.max("n").alias("max_rows_in_load"))
    stations = keyed.groupBy("conn_ID").agg(F.count_distinct("ID").alias("stations"))
    return (
        stations.join(max_rows, "conn_ID")
        .where((F.col("stations") > 1) | (F.col("max_rows_in_load") > 1))
        .select("conn_ID", "stations", F.col("max_rows_in_load").cast("bigint"))
    )


CONFLICTING_CONNECTOR_IDS_SQL = """
WITH k AS (SELECT * FROM landing_rows WHERE conn_ID IS NOT NULL),
per_load AS (SELECT conn_ID, insert_datetime, COUNT(*) AS n FROM k GROUP BY 1, 2),
m AS (SELECT conn_ID, MAX(n) AS max_rows_in_load FROM per_load GROUP BY 1),
s AS (SELECT conn_ID, COUNT(DISTINCT ID) AS stations FROM k GROUP BY 1)
SELECT s.conn_ID, CAST(s.stations AS BIGINT) AS stations, CAST(m.max_rows_in_load AS BIGINT) AS max_rows_in_load
FROM s JOIN m USING (conn_ID) WHERE s.stations > 1 OR m.max_rows_in_load > 1
"""


def capped_stations_report(docs: DataFrame, ds: str, n: int) -> DataFrame:
    """The ``n`` stations of one snapshot nearest the extract centre (ties: lowest id), ranked from 1."""
    from voltaic.operators.filters import cap_nearest
    from voltaic.operators.flatten import snapshot_of

    day = snapshot_of(docs, ds).select(
        "ID", F.col("AddressInfo.Latitude").alias("lat"), F.col("AddressInfo.Longitude").alias("lon")
    ).where(F.col("ID").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    dist = haversine_km(F.col("lat"), F.col("lon"), F.lit(EXTRACT_CENTRE[0]), F.lit(EXTRACT_CENTRE[1]))
    stations = day.groupBy("ID").agg(F.min(dist).alias("distance_km"))
    return cap_nearest(stations, n).select("ID", "distance_km", "rank")


def stale_verification_report(docs: DataFrame, max_days: int = 365) -> DataFrame:
    """Stations of the newest snapshot last verified more than ``max_days`` before the extract, or never."""
    from voltaic.functions.columns import parse_instant, whole_days_between

    newest = docs.agg(F.max("snapshot_ds")).first()[0]
    day = docs.where((F.col("snapshot_ds") == F.lit(newest).cast("date")) & F.col("ID").isNotNull())
    # A station's last verification is the newest instant among its documents.
    per_station = day.groupBy("ID").agg(
        F.max(parse_instant("DateLastVerified", "DateLastVerified")).alias("verified_at"),
        F.min("fetched_at").alias("_fetched_at"),
    )
    out = per_station.select(
        "ID", "verified_at", whole_days_between("verified_at", "_fetched_at").alias("days_since")
    )
    return out.where(F.col("verified_at").isNull() | (F.col("days_since") > F.lit(max_days)))


STALE_VERIFICATION_SQL = """
WITH parsed AS (
  SELECT ID, MAX(CAST(DateLastVerified AS TIMESTAMPTZ)) AS verified_at, MIN(fetched_at) AS fetched_at
  FROM station_snapshots
  WHERE snapshot_ds = (SELECT MAX(snapshot_ds) FROM station_snapshots) AND ID IS NOT NULL
  GROUP BY ID
), aged AS (
  SELECT ID, verified_at,
         CAST(floor((epoch_us(fetched_at) - epoch_us(verified_at)) / 86400000000.0) AS BIGINT) AS days_since
  FROM parsed
)
SELECT ID, verified_at, days_since FROM aged WHERE verified_at IS NULL OR days_since > 365
"""


def arrival_delays_report(docs: DataFrame) -> DataFrame:
    """Per snapshot date: documents, mean and maximum delay from fetch to arrival, and late arrivals.

    A document is late when it arrives at or after the next snapshot's fetch.
    The per-date summary (one row per date) is ordered by a window without
    partitions, which is safe because it has one row per extract day.
    """
    from pyspark.sql import Window

    delay_s = (F.unix_micros("received_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    per_day = docs.groupBy("snapshot_ds").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("documents"),
        F.avg(delay_s).alias("avg_delay_s"),
        F.max(delay_s).alias("max_delay_s"),
    )
    nxt = per_day.withColumn("next_fetched_at", F.lead("fetched_at").over(Window.orderBy("snapshot_ds")))
    late = docs.join(F.broadcast(nxt.select("snapshot_ds", "next_fetched_at")), "snapshot_ds").groupBy(
        "snapshot_ds"
    ).agg(F.count_if(F.col("received_at") >= F.col("next_fetched_at")).alias("late_documents"))
    return nxt.join(late, "snapshot_ds").select(
        "snapshot_ds", "fetched_at", "documents", "avg_delay_s", "max_delay_s", "late_documents"
    )


SNAPSHOT_ARRIVAL_DELAYS_SQL = """
WITH per_day AS (
  SELECT snapshot_ds, MIN(fetched_at) AS fetched_at, COUNT(*) AS documents,
         AVG((epoch_us(received_at) - epoch_us(fetched_at)) / 1000000.0) AS avg_delay_s,
         MAX((epoch_us(received_at) - epoch_us(fetched_at)) / 1000000.0) AS max_delay_s
  FROM station_snapshots GROUP BY snapshot_ds
), nxt AS (
  SELECT *, LEAD(fetched_at) OVER (ORDER BY snapshot_ds) AS next_fetched_at FROM per_day
)
SELECT n.snapshot_ds, n.fetched_at, CAST(n.documents AS BIGINT) AS documents, n.avg_delay_s, n.max_delay_s,
       CAST((SELECT COUNT(*) FROM station_snapshots s
             WHERE s.snapshot_ds = n.snapshot_ds AND s.received_at >= n.next_fetched_at) AS BIGINT) AS late_documents
FROM nxt n
"""


def connector_type_mix_report(target: DataFrame) -> DataFrame:
    """Live connectors per connection type and speed tier, with their share of all live connectors.

    The grouped result has one row per (type, tier) - a small vocabulary - so
    its total is taken with a window over that result.
    """
    from pyspark.sql import Window

    mix = live(target).groupBy("connection_type", "charger_speed_category").agg(F.count(F.lit(1)).alias("connectors"))
    total = F.sum("connectors").over(Window.partitionBy())
    return mix.withColumn("share", F.col("connectors") / total)


CONNECTOR_TYPE_MIX_SQL = """
SELECT connection_type, charger_speed_category, CAST(COUNT(*) AS BIGINT) AS connectors,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM target_state WHERE NOT source_deleted_flag
GROUP BY connection_type, charger_speed_category
"""


def capacity_vs_declared_report(docs: DataFrame) -> DataFrame:
    """Per station and snapshot date: declared points against the connectors the documents list.

    Connectors are counted inside each document with array functions (no
    explode, so a station with thousands of connectors is still one row), then
    one grouped aggregation per (ID, snapshot_ds) takes the largest figures
    among a station's repeated documents.  ``reported_quantity`` adds each
    connector's Quantity (1 when missing).  ``difference`` is declared minus
    listed connectors, NULL when nothing is declared; a positive value marks a
    document that lists fewer connectors than the station claims.  Documents
    without a station ID are left out.
    """
    present = F.filter(F.coalesce(F.col("Connections"), F.array()), lambda c: c.isNotNull())
    quantity = F.aggregate(present, F.lit(0).cast("bigint"), lambda acc, c: acc + F.coalesce(c["Quantity"], F.lit(1)))
    per_doc = docs.where(F.col("ID").isNotNull()).select(
        "ID",
        "snapshot_ds",
        F.col("NumberOfPoints").alias("declared"),
        F.size(present).cast("bigint").alias("listed"),
        quantity.alias("quantity"),
    )
    per_station = per_doc.groupBy("ID", "snapshot_ds").agg(
        F.count(F.lit(1)).alias("documents"),
        F.max("declared").alias("declared_points"),
        F.max("listed").alias("connectors"),
        F.max("quantity").alias("reported_quantity"),
    )
    return per_station.withColumn("difference", F.col("declared_points") - F.col("connectors"))


STATION_CAPACITY_VS_DECLARED_SQL = """
WITH per_doc AS (
  SELECT ID, snapshot_ds, NumberOfPoints AS declared,
         list_filter(coalesce(Connections, []), lambda c: c IS NOT NULL) AS present
  FROM station_snapshots WHERE ID IS NOT NULL
)
SELECT ID, snapshot_ds, CAST(COUNT(*) AS BIGINT) AS documents, MAX(declared) AS declared_points,
       CAST(MAX(len(present)) AS BIGINT) AS connectors,
       CAST(MAX(coalesce(list_sum(list_transform(present, lambda c: coalesce(c.Quantity, 1))), 0)) AS BIGINT)
         AS reported_quantity,
       MAX(declared) - CAST(MAX(len(present)) AS BIGINT) AS difference
FROM per_doc GROUP BY ID, snapshot_ds
"""


# -- jobs over a data folder ---------------------------------------------------------

def snapshot_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each snapshot's documents arrive, and how many miss the next extract."""
    from voltaic.sources.tables import read_snapshots

    return arrival_delays_report(read_snapshots(spark, data_dir))


def station_capacity_vs_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared points against listed connectors per station and snapshot date.

    The documents are read with a narrow schema whose connector element keeps
    only Quantity: the Parquet reader then fetches that one leaf (not the long
    comment texts) and still restores NULL elements from the list's
    definition levels, so element presence is counted exactly.
    """
    from voltaic.sources.tables import table_path

    narrow = (
        "ID BIGINT, NumberOfPoints BIGINT, Connections ARRAY<STRUCT<Quantity: BIGINT>>, snapshot_ds DATE"
    )
    docs = spark.read.schema(narrow).parquet(table_path(data_dir, "station_snapshots"))
    return capacity_vs_declared_report(docs)


def connector_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live connectors per connection type and speed tier, with shares."""
    return connector_type_mix_report(read_target(spark, data_dir))


def nearest_capped_stations(spark: SparkSession, data_dir: str, ds: str = "2026-01-08", n: int = 50_000) -> DataFrame:
    """At most ``n`` stations of one snapshot, nearest to the extract centre first, as the source's cap keeps them."""
    from voltaic.sources.tables import read_snapshots

    return capped_stations_report(read_snapshots(spark, data_dir), ds, n)


def stale_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of the newest snapshot not verified for over a year, or never."""
    from voltaic.sources.tables import read_snapshots

    return stale_verification_report(read_snapshots(spark, data_dir))


def operational_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operational connectors per speed tier, largest first (deleted rows included)."""
    return operational_by_speed_report(read_target(spark, data_dir))


def points_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connectors and distinct stations per known postcode district, most connectors first."""
    return points_by_district_report(read_target(spark, data_dir))


def changes_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows first inserted per UTC date and how many of them are now deleted, newest date first."""
    return changes_by_date_report(read_target(spark, data_dir))


def geo_grid_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live connectors and stations per 0.01-degree cell."""
    return geo_grid_report(read_target(spark, data_dir), 100)


def speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live connectors and min / mean / max power per speed tier."""
    return speed_profile_report(read_target(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live and deleted connectors per status text and operational flag."""
    return status_breakdown_report(read_target(spark, data_dir))


def town_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live connectors and stations per town, ignoring case and outer spaces."""
    return town_coverage_report(read_target(spark, data_dir))


def free_charging_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live connectors per district and the share that is free to use."""
    return free_charging_report(read_target(spark, data_dir))


def operator_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations, connectors and operational connectors per operator in the newest landing load."""
    return operator_network_report(read_landing(spark, data_dir))


def radius_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target connectors within 5 km of the extract centre."""
    return radius_report(read_target(spark, data_dir))


def density_hotspots_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 densest 0.005-degree cells by live connectors."""
    return density_hotspots_report(read_target(spark, data_dir))


def distance_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live connectors and stations per one-kilometre ring around the extract centre."""
    return distance_rings_report(read_target(spark, data_dir))


def station_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible 10 percent sample of live stations with all their live rows."""
    return station_sample_report(read_target(spark, data_dir), fraction, seed)


def out_of_area_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of the newest landing load that the box filter drops, and why."""
    return out_of_area_report(read_landing(spark, data_dir))


def conflicting_connector_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connector ids used at several stations or repeated within one load."""
    return conflicting_ids_report(read_landing(spark, data_dir))
