"""Which stations to upgrade so that every live station has a rapid charger near by.

Greedy maximum coverage picks the station that serves the most, again and
again.  A station that beats every other one it shares a place with would be
picked before them whatever happens elsewhere, so all such stations are picked
in one round, and the order of the picks follows from their gains.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.operators import geo
from voltaic.plans.geo import station_locations
from voltaic.plans.reports import live_located
from voltaic.session import new_work_dir
from voltaic.sources.tables import read_target


def greedy_cover(serves: DataFrame, work_dir: str) -> DataFrame:
    """The picks of greedy maximum coverage, ``(id, gained)``.

    ``serves`` has ``id``, ``place`` and the place's ``weight``: one row for
    each place that an id would serve.  Most weight not yet served goes first,
    then the least id.
    """
    spark, picks = serves.sparkSession, None
    for turn in itertools.count():
        serves.write.parquet(f"{work_dir}/serves={turn}")
        serves = spark.read.parquet(f"{work_dir}/serves={turn}")
        if turn and serves.isEmpty():
            return picks
        gains = serves.groupBy("id").agg(F.sum("weight").alias("gained"), F.count("*").alias("places"))
        rank = F.struct("gained", (-F.col("id")).alias("least"), "places")
        winners = serves.join(gains, "id").groupBy("place").agg(F.max(rank).alias("best"))
        won = winners.groupBy((-F.col("best.least")).alias("id"), "best.gained", "best.places").agg(F.count("*").alias("won"))
        won.where("won = places").select("id", "gained").write.parquet(f"{work_dir}/picks={turn}")
        taken = spark.read.parquet(f"{work_dir}/picks={turn}")
        picks = taken if picks is None else picks.unionByName(taken)
        served = serves.join(taken.select("id"), "id", "left_semi").select("place").distinct()
        serves = serves.join(served, "place", "left_anti").select("id", "place", "weight")


def upgrade_steps(spark: SparkSession, target: DataFrame, work_dir: str, bound_km: float = 1.0, rapid_kw: float = 22.0) -> DataFrame:
    """Upgrades in order: ``(step, station_id, gained, unserved)``, ``unserved`` being the stations still without a rapid charger.

    Stations at one location count as one place with their number as weight.
    The number of steps depends on the area, not on how many stations it has,
    so numbering them in one task is safe.
    """
    station_locations(target).write.parquet(f"{work_dir}/stations")
    stations = spark.read.parquet(f"{work_dir}/stations")
    places = stations.groupBy("latitude", "longitude").agg(F.min("station_id").alias("id"), F.count("*").alias("weight"))
    rapid = stations.join(live_located(target).where(F.col("power_kw") > rapid_kw).select("station_id"), "station_id", "left_semi")
    nearest = geo.nearest(
        spark, places.select("id", "weight", F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon")),
        rapid.select(F.col("station_id").alias("c_id"), F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon")),
        ["id", "weight", "q_lat", "q_lon"], ["c_id"], ["c_id"], f"{work_dir}/rapid")
    nearest.where(F.col("distance_km").isNull() | (F.col("distance_km") > bound_km)).write.parquet(f"{work_dir}/unserved")
    unserved = spark.read.parquet(f"{work_dir}/unserved").select(F.col("id").alias("place"), "weight", F.col("q_lat").alias("lat"), F.col("q_lon").alias("lon"))
    serves = geo.pairs_within(places.select("id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon")), unserved, bound_km)
    picks = greedy_cover(serves.select("id", "place", "weight"), work_dir)
    order = Window.orderBy(F.desc("gained"), "id")
    total = unserved.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    return picks.select(F.row_number().over(order).cast("long").alias("step"), F.col("id").alias("station_id"), "gained",
                        (F.lit(total) - F.sum("gained").over(order.rowsBetween(Window.unboundedPreceding, 0))).alias("unserved"))


def coverage_site_selection(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stations to upgrade, most useful first, until every live station has a rapid charger within 1 km."""
    return upgrade_steps(spark, read_target(spark, data_dir), work_dir or new_work_dir(spark, "coverage"))
