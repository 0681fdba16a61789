"""Spatial jobs against brute force over all pairs (small inputs only)."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.operators import geo
from voltaic.plans.geo import colocated_report, district_fill_report, nearest_rapid_report, station_locations
from voltaic.plans.reports import live_located
from voltaic.sources.tables import read_target

R = 6371.0088


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * R * np.arcsin(np.sqrt(np.minimum(1.0, a)))


def test_nearest_rapid_matches_brute_force(spark, sf01, work):
    target = read_target(spark, sf01)
    got = {r["station_id"]: (r["nearest_station_id"], r["distance_km"])
           for r in nearest_rapid_report(spark, target, work).collect()}
    stations = {r[0]: (r[1], r[2]) for r in station_locations(target).collect()}
    rapid = {r[0] for r in live_located(target).where(F.col("power_kw") > 22).select("station_id").distinct().collect()}
    rapid &= set(stations)
    assert set(got) == set(stations)
    for sid, (lat, lon) in stations.items():
        options = sorted((hav(lat, lon, *stations[o]), o) for o in rapid if o != sid)
        if not options:
            assert got[sid] == (None, None)
            continue
        best_d = options[0][0]
        best_id = min(o for d, o in options if abs(d - best_d) < 1e-9)
        assert got[sid][0] == best_id
        assert got[sid][1] == pytest.approx(best_d, abs=1e-9)


def test_nearest_escalates_to_far_and_wrapped_points(spark, work):
    # Points made up for this test: far apart, across the antimeridian and near a pole.
    pts = [(1, 51.5, -0.1), (2, 51.5, 179.999), (3, 51.5, -179.999), (4, 89.99, 10.0), (5, 89.99, -170.0),
           (6, -33.9, 151.2), (7, 40.7, -74.0)]
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    queries = df.select("id", F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"))
    candidates = df.select(F.col("id").alias("c_id"), F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
    got = {r["id"]: (r["c_id"], r["distance_km"]) for r in geo.nearest(
        spark, queries, candidates, ["id"], ["c_id"], ["c_id"], work, exclude=F.col("id") != F.col("c_id")).collect()}
    for i, la, lo in pts:
        best = min((hav(la, lo, la2, lo2), j) for j, la2, lo2 in pts if j != i)
        assert got[i][0] == best[1]
        assert got[i][1] == pytest.approx(best[0], abs=1e-6)


def test_nearest_in_a_crowd_meets_few_candidates(spark, work):
    # Made-up points: 2,000 within some 100 metres, and a few far from them.
    rng = np.random.default_rng(5)
    lat, lon = np.append(51.5 + rng.random(2000) / 1000, [51.6, 40.0]), np.append(rng.random(2000) / 1000, [0.3, -70.0])
    df = spark.createDataFrame(list(zip(range(len(lat)), lat.tolist(), lon.tolist())), "id long, lat double, lon double")
    queries = df.select("id", F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"))
    candidates = df.select(F.col("id").alias("c_id"), F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
    got = {r["id"]: r["distance_km"] for r in geo.nearest(
        spark, queries, candidates, ["id"], ["c_id"], ["c_id"], work, exclude=F.col("id") != F.col("c_id")).collect()}
    far = hav(lat[:, None], lon[:, None], lat, lon) + np.diag(np.full(len(lat), np.inf))
    assert [got[i] for i in range(len(lat))] == pytest.approx(far.min(axis=1).tolist(), abs=1e-9)
    # The finest cells left to a query hold few of the 2,000 neighbours.
    levels = sorted(int(p.name.split("=")[1]) for p in Path(work).glob("nearest_level=*"))
    edge = geo.PYRAMID_KM[0] / 4 ** levels[-1]
    x = [np.cos(np.radians(lat)) * np.cos(np.radians(lon)), np.cos(np.radians(lat)) * np.sin(np.radians(lon)), np.sin(np.radians(lat))]
    held = Counter(zip(*[np.floor(v * R / edge).astype(int).tolist() for v in x]))
    kept = spark.read.parquet(f"{work}/nearest_level={levels[-1]}").select("id", "_kx", "_ky", "_kz").collect()
    assert sum(held[tuple(r)[1:]] for r in kept) <= 50 * len(lat)


def test_colocated_sites_match_union_find(spark, sf01, work):
    target = read_target(spark, sf01)
    got = {r["station_id"]: (r["site_id"], r["site_size"]) for r in colocated_report(spark, target, work).collect()}
    stations = {r[0]: (r[1], r[2]) for r in station_locations(target).collect()}
    parent = {s: s for s in stations}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = sorted(stations)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if hav(*stations[a], *stations[b]) <= 0.05:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for s in ids:
        groups.setdefault(find(s), []).append(s)
    expected = {s: (min(members), len(members)) for members in groups.values() for s in members}
    assert got == expected


def test_colocated_links_chains_and_shared_locations(spark, work):
    # Stations made up for this test: a chain 40 m apart, two at one spot, one alone.
    step = 0.04 / 111.195
    rows = [(i, 51.5 + i * step, -0.1) for i in range(1, 6)] + [(10, 51.6, -0.2), (11, 51.6, -0.2), (20, 51.4, 0.0)]
    target = spark.createDataFrame(
        [(sid, sid * 10, lat, lon, False) for sid, lat, lon in rows],
        "station_id long, connection_id long, latitude double, longitude double, source_deleted_flag boolean",
    )
    got = {r["station_id"]: (r["site_id"], r["site_size"]) for r in colocated_report(spark, target, work).collect()}
    assert {got[i] for i in range(1, 6)} == {(1, 5)}
    assert got[10] == got[11] == (10, 2)
    assert got[20] == (20, 1)


def test_crowded_cells_are_linked_without_their_pairs(spark, work):
    # Points made up for this test: two crowds 50.5 m apart at their nearest, and two 49.5 m apart.
    km = 1 / (math.pi * R / 180)
    rng = np.random.default_rng(3)
    crowd = rng.uniform(0, 0.01, (4, 1500)) * km
    base = np.array([0, 0.0605, 1, 1.0595])[:, None] * km
    lat = 51.5 + base + crowd
    lat[:, 0], lat[:, 1] = 51.5 + base[:, 0], 51.5 + base[:, 0] + 0.01 * km
    points = spark.createDataFrame([(i, float(v), -0.1) for i, v in enumerate(lat.ravel(), 1)], "id long, lat double, lon double")
    links = geo.links_within(spark, points, 0.05, f"{work}/links")
    assert links.count() < 20 * lat.size
    groups = geo.connected_components(spark, points.select("id"), links, f"{work}/groups").groupBy("component").count().collect()
    assert {r["component"]: r["count"] for r in groups} == {1: 1500, 1501: 1500, 3001: 3000}


def test_links_over_long_distances(spark, work):
    # Made-up places on one parallel: 97.9 km apart, then 111 km to the third.
    points = spark.createDataFrame([(1, 0.3, 0.0), (2, 0.3, 0.88), (3, 0.3, 1.88)], "id long, lat double, lon double")
    assert {frozenset(r) for r in geo.links_within(spark, points, 100, work).collect()} == {frozenset((1, 2))}
    with pytest.raises(ValueError, match="bound_km"):
        geo.links_within(spark, points, 1000, work)


def test_connected_components_on_a_long_chain(spark, work):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in [*range(1, 61), 100, 101, 200]], "id long")
    got = {r["id"]: r["component"] for r in geo.connected_components(spark, nodes, edges, work).collect()}
    assert all(got[i] == 1 for i in range(1, 61))
    assert got[100] == got[101] == 100 and got[200] == 200


def test_district_fill_matches_brute_force(spark, sf01, work):
    target = read_target(spark, sf01)
    got = sorted((r["station_id"] or -1, r["connection_id"] or -1, r["imputed_district"], round(r["distance_km"], 9))
                 for r in district_fill_report(spark, target, work).collect())
    rows = live_located(target).collect()
    known = [r for r in rows if r["postcode_district"] is not None]
    expected = []
    for q in rows:
        if q["postcode_district"] is not None:
            continue
        best = min(((hav(q["latitude"], q["longitude"], k["latitude"], k["longitude"]),
                     k["station_id"] if k["station_id"] is not None else math.inf,
                     k["connection_id"] if k["connection_id"] is not None else math.inf, k["postcode_district"])
                    for k in known), default=None)
        expected.append((q["station_id"] or -1, q["connection_id"] or -1, best[3], round(best[0], 9)))
    assert got == sorted(expected)


def test_nearest_with_a_hot_location_and_missing_coordinates(spark, work):
    # Points made up for this test: a third of all rows at one spot, a dense
    # cluster around it, scattered far points and rows without coordinates.
    rng = np.random.default_rng(7)
    pts = [(i, 48.8566, 2.3522) for i in range(1, 121)]
    pts += [(200 + i, 48.8566 + rng.normal(0, 0.02), 2.3522 + rng.normal(0, 0.02)) for i in range(150)]
    pts += [(500 + i, rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(90)]
    pts += [(900, None, 2.0), (901, 10.0, None)]
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    queries = df.select("id", F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"))
    candidates = df.select(F.col("id").alias("c_id"), F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
    got = {r["id"]: (r["c_id"], r["distance_km"]) for r in geo.nearest(
        spark, queries, candidates, ["id"], ["c_id"], ["c_id"], work, exclude=F.col("id") != F.col("c_id")).collect()}
    located = [(j, la, lo) for j, la, lo in pts if la is not None and lo is not None]
    assert set(got) == {p[0] for p in pts}
    for i, la, lo in pts:
        if la is None or lo is None:
            assert got[i] == (None, None)
            continue
        options = [(float(hav(la, lo, la2, lo2)), j) for j, la2, lo2 in located if j != i]
        best_d = min(d for d, _ in options)
        best_id = min(j for d, j in options if abs(d - best_d) < 1e-9)
        assert got[i][0] == best_id
        assert got[i][1] == pytest.approx(best_d, abs=1e-6)
