"""Spatial jobs over live target rows: nearest rapid charger, co-located sites, district fill-in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import geo
from voltaic.plans.reports import live_located
from voltaic.session import new_work_dir
from voltaic.sources.tables import read_target

MIN_LONG = -(2**63)


def station_locations(target: DataFrame) -> DataFrame:
    """Live stations with a location: that of their live located row with the lowest connection_id."""
    rows = live_located(target).where(F.col("station_id").isNotNull())
    best = rows.groupBy("station_id").agg(
        F.min(F.struct(F.col("connection_id").isNull().alias("_null_conn"), "connection_id", "latitude", "longitude")).alias("_loc")
    )
    return best.select("station_id", F.col("_loc.latitude").alias("latitude"), F.col("_loc.longitude").alias("longitude"))


def nearest_rapid_report(spark: SparkSession, target: DataFrame, work_dir: str, rapid_kw: float = 22.0) -> DataFrame:
    stations = station_locations(target)
    rapid_ids = live_located(target).where(F.col("power_kw") > F.lit(rapid_kw)).select("station_id").distinct()
    candidates = stations.join(rapid_ids, "station_id", "left_semi").select(
        F.col("station_id").alias("c_station_id"), F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon")
    )
    queries = stations.select("station_id", F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon"))
    found = geo.nearest(
        spark, queries, candidates, ["station_id"], ["c_station_id"], ["c_station_id"], work_dir,
        exclude=F.col("station_id") != F.col("c_station_id"),
    )
    return found.select("station_id", F.col("c_station_id").alias("nearest_station_id"), "distance_km")


def nearest_rapid_charger(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """For each live station, the nearest other live station with a connector above 22 kW."""
    return nearest_rapid_report(spark, read_target(spark, data_dir), work_dir or new_work_dir(spark, "nearest_rapid"))


def colocated_report(spark: SparkSession, target: DataFrame, work_dir: str, link_km: float = 0.05) -> DataFrame:
    """Sites: connected components of live stations linked when at most ``link_km`` apart.

    Stations at exactly the same location are linked to that location's least
    id as a star, and so are locations in one small grid cell, so a crowded
    place never gives all its pairs.
    """
    stations = station_locations(target)
    stations.write.mode("overwrite").parquet(f"{work_dir}/stations")
    stations = spark.read.parquet(f"{work_dir}/stations")
    by_location = stations.groupBy("latitude", "longitude").agg(F.min("station_id").alias("loc_id"))
    star = stations.join(by_location, ["latitude", "longitude"]).where(F.col("station_id") != F.col("loc_id")).select(
        F.col("station_id").alias("src"), F.col("loc_id").alias("dst")
    )
    near = geo.links_within(
        spark, by_location.select(F.col("loc_id").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")), link_km, work_dir)
    labels = geo.connected_components(
        spark, stations.select(F.col("station_id").alias("id")), star.unionByName(near), work_dir
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("site_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("station_id"), F.col("component").alias("site_id"), "site_size"
    )


def colocated_sites(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live stations grouped into sites of stations chained within 50 metres."""
    return colocated_report(spark, read_target(spark, data_dir), work_dir or new_work_dir(spark, "sites"))


def district_fill_report(spark: SparkSession, target: DataFrame, work_dir: str) -> DataFrame:
    """For live rows without a district, the district of the nearest live row that has one."""
    rows = live_located(target)

    def nonnull_key(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_sid", F.coalesce("station_id", F.lit(MIN_LONG)))
            .withColumn("_sid_null", F.col("station_id").isNull())
            .withColumn("_cid", F.coalesce("connection_id", F.lit(MIN_LONG)))
            .withColumn("_cid_null", F.col("connection_id").isNull())
        )

    missing = nonnull_key(rows.where(F.col("postcode_district").isNull()))
    key = ["_sid", "_sid_null", "_cid", "_cid_null", "q_lat", "q_lon"]
    queries = missing.select(*key[:4], F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon")).distinct()
    candidates = rows.where(F.col("postcode_district").isNotNull()).select(
        F.col("latitude").alias("c_lat"),
        F.col("longitude").alias("c_lon"),
        F.col("station_id").isNull().alias("c_sid_null"),
        F.col("station_id").alias("c_sid"),
        F.col("connection_id").isNull().alias("c_cid_null"),
        F.col("connection_id").alias("c_cid"),
        F.col("postcode_district").alias("c_district"),
    )
    found = geo.nearest(
        spark, queries, candidates, key, ["c_sid_null", "c_sid", "c_cid_null", "c_cid", "c_district"],
        ["c_district"], work_dir,
    )
    per_row = missing.withColumnRenamed("latitude", "q_lat").withColumnRenamed("longitude", "q_lon").join(found, key, "left")
    return per_row.select(
        "station_id", "connection_id", F.col("c_district").alias("imputed_district"), "distance_km"
    )


def district_from_coordinates(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fill a missing postcode district from the nearest live row that has one."""
    return district_fill_report(spark, read_target(spark, data_dir), work_dir or new_work_dir(spark, "district_fill"))
