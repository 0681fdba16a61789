"""Row filters: the inclusive central box, the extract radius, and the result cap."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.columns import haversine_km
from voltaic.schema import CENTRAL_BOX, EARTH_RADIUS_KM, EXTRACT_CENTRE, EXTRACT_RADIUS_KM


def in_box(lat: str, lon: str, box: dict = CENTRAL_BOX) -> Column:
    """Both coordinates within the box, ends included; NULL never qualifies."""
    (la0, la1), (lo0, lo1) = box["lat"], box["lon"]
    return F.col(lat).between(la0, la1) & F.col(lon).between(lo0, lo1)


def filter_box(df: DataFrame, lat: str = "AddressInfo_Latitude", lon: str = "AddressInfo_Longitude",
               box: dict = CENTRAL_BOX) -> DataFrame:
    """Keep rows inside the box.  Two range predicates, pushed down to the Parquet scan."""
    return df.where(in_box(lat, lon, box))


def radius_prefilter(lat: str, lon: str, centre: tuple[float, float], radius_km: float) -> Column:
    """A latitude/longitude box that contains the whole circle, so the scan can skip row groups.

    The longitude band widens with latitude and is dropped near the poles or
    when it would cross the antimeridian, where a simple band is not safe.
    """
    clat, clon = centre
    dlat = math.degrees(radius_km / EARTH_RADIUS_KM)
    cond = F.col(lat).between(clat - dlat, clat + dlat)
    edge = max(abs(clat - dlat), abs(clat + dlat))
    if edge < 89.0:
        dlon = math.degrees(radius_km / (EARTH_RADIUS_KM * math.cos(math.radians(edge))))
        if -180.0 < clon - dlon and clon + dlon < 180.0:
            cond = cond & F.col(lon).between(clon - dlon, clon + dlon)
    return cond


def with_distance(df: DataFrame, lat: str, lon: str, centre: tuple[float, float] = EXTRACT_CENTRE,
                  name: str = "distance_km") -> DataFrame:
    return df.withColumn(name, haversine_km(F.col(lat), F.col(lon), F.lit(centre[0]), F.lit(centre[1])))


def filter_radius(df: DataFrame, lat: str, lon: str, centre: tuple[float, float] = EXTRACT_CENTRE,
                  radius_km: float = EXTRACT_RADIUS_KM, distance_col: str | None = "distance_km") -> DataFrame:
    """Keep rows within ``radius_km`` great-circle distance of ``centre`` (bound included)."""
    name = distance_col or "_distance_km"
    out = with_distance(df.where(radius_prefilter(lat, lon, centre, radius_km)), lat, lon, centre, name)
    out = out.where(F.col(name) <= F.lit(radius_km))
    return out if distance_col else out.drop(name)


def cap_nearest(stations: DataFrame, n: int, distance_col: str = "distance_km", id_col: str = "ID") -> DataFrame:
    """The ``n`` rows nearest first, lowest id on ties, with a gapless 1-based rank.

    The limit is planned as a per-partition top-n followed by one merge of at
    most ``n`` rows per partition, so only ``n`` rows ever meet in one task.
    """
    top = stations.orderBy(F.col(distance_col).asc(), F.col(id_col).asc()).limit(n)
    w = Window.orderBy(F.col(distance_col).asc(), F.col(id_col).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("bigint"))
