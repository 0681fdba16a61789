"""One record per station with the last known value of each field.

A merge overwrites known values with missing ones when the source drops a
field for a day; the directory keeps what was last known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.sources.tables import read_landing, read_snapshots

#: Directory column, landing column, path in a station document.
TEXTS = (
    ("title", "AddressInfo_Title", "AddressInfo.Title"),
    ("address", "AddressInfo_AddressLine1", "AddressInfo.AddressLine1"),
    ("town", "AddressInfo_Town", "AddressInfo.Town"),
    ("postcode", "AddressInfo_Postcode", "AddressInfo.Postcode"),
    ("operator", "OperatorInfo_Title", "OperatorInfo.Title"),
    ("usage_type", "UsageType_Title", "UsageType.Title"),
    ("usage_cost", "UsageCost", "UsageCost"),
)
COLUMNS = ("ID", "title", "address", "town", "postcode", "latitude", "longitude", "operator", "usage_type", "usage_cost", "first_seen", "last_seen")


def sightings(landing: DataFrame, docs: DataFrame) -> DataFrame:
    """What landing rows and station documents say of a station, and when (``seen_at``)."""
    rows = landing.select("ID", F.col("insert_datetime").alias("seen_at"), F.col("AddressInfo_Latitude").alias("latitude"),
                          F.col("AddressInfo_Longitude").alias("longitude"), *[F.col(flat).alias(name) for name, flat, _ in TEXTS])
    return rows.unionByName(docs.select(
        "ID", F.col("fetched_at").alias("seen_at"), F.col("AddressInfo.Latitude").alias("latitude"), F.col("AddressInfo.Longitude").alias("longitude"),
        *[F.col(path).alias(name) for name, _, path in TEXTS])).where("ID IS NOT NULL")


def last_known(seen: DataFrame) -> DataFrame:
    """Per station the newest known value of each field, the least one where an instant has several.

    Empty texts and texts of spaces are unknown; a location needs both
    coordinates.  One grouped minimum, combined before the shuffle.
    """
    age = -F.unix_micros("seen_at")

    def newest(known: Column, *values: str) -> Column:
        return F.min(F.when(known, F.struct(age.alias("age"), *values)))

    found = seen.groupBy("ID").agg(
        *[newest(F.length(F.trim(name)) > 0, name).alias(name) for name, _, _ in TEXTS],
        newest(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), "latitude", "longitude").alias("location"),
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))
    return found.withColumns({name: F.col(f"{name}.{name}") for name, _, _ in TEXTS}).withColumns(
        {name: F.col(f"location.{name}") for name in ("latitude", "longitude")}).select(*COLUMNS)


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory of all stations ever seen in landing rows or station documents."""
    return last_known(sightings(read_landing(spark, data_dir), read_snapshots(spark, data_dir)))


STATION_DIRECTORY_SQL = """
WITH seen AS (
    SELECT ID, insert_datetime AS seen_at, AddressInfo_Title AS title, AddressInfo_AddressLine1 AS address, AddressInfo_Town AS town,
           AddressInfo_Postcode AS postcode, AddressInfo_Latitude AS latitude, AddressInfo_Longitude AS longitude,
           OperatorInfo_Title AS operator, UsageType_Title AS usage_type, UsageCost AS usage_cost
    FROM landing_rows WHERE ID IS NOT NULL
    UNION ALL
    SELECT ID, fetched_at, AddressInfo.Title, AddressInfo.AddressLine1, AddressInfo.Town, AddressInfo.Postcode, AddressInfo.Latitude,
           AddressInfo.Longitude, OperatorInfo.Title, UsageType.Title, UsageCost
    FROM station_snapshots WHERE ID IS NOT NULL
), texts AS (
    SELECT ID, field, value, row_number() OVER (PARTITION BY ID, field ORDER BY seen_at DESC, value) AS n
    FROM (UNPIVOT (SELECT ID, seen_at, title, address, town, postcode, operator, usage_type, usage_cost FROM seen)
          ON title, address, town, postcode, operator, usage_type, usage_cost INTO NAME field VALUE value)
    WHERE trim(value, ' ') <> ''
), places AS (
    SELECT ID, latitude, longitude, row_number() OVER (PARTITION BY ID ORDER BY seen_at DESC, latitude, longitude) AS n
    FROM seen WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), known AS (
    SELECT ID, max(value) FILTER (field = 'title') AS title, max(value) FILTER (field = 'address') AS address,
           max(value) FILTER (field = 'town') AS town, max(value) FILTER (field = 'postcode') AS postcode,
           max(value) FILTER (field = 'operator') AS operator, max(value) FILTER (field = 'usage_type') AS usage_type,
           max(value) FILTER (field = 'usage_cost') AS usage_cost
    FROM texts WHERE n = 1 GROUP BY ID
)
SELECT s.ID, title, address, town, postcode, latitude, longitude, operator, usage_type, usage_cost, first_seen, last_seen
FROM (SELECT ID, min(seen_at) AS first_seen, max(seen_at) AS last_seen FROM seen GROUP BY ID) s
LEFT JOIN known k ON k.ID = s.ID
LEFT JOIN places p ON p.ID = s.ID AND p.n = 1
"""
