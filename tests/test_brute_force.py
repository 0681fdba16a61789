"""Jobs without reference SQL, checked against plain-Python versions over the same rows."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq

import reference_replay
from helpers import norm
from voltaic.plans import ingest, reports
from voltaic.schema import EARTH_RADIUS_KM, EXTRACT_CENTRE, TARGET_NAMES


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, a)))


def target_rows(folder):
    return pq.read_table(f"{folder}/target_state.parquet").to_pylist()


def test_radius_and_rings(spark, odd):
    rows = [r for r in target_rows(odd) if r["latitude"] is not None and r["longitude"] is not None]
    dist = [(r, hav(r["latitude"], r["longitude"], *EXTRACT_CENTRE)) for r in rows]
    want = Counter((r["station_id"], r["connection_id"], round(d, 9)) for r, d in dist if d <= 5.0)
    got = Counter((r[0], r[1], round(r[2], 9)) for r in reports.radius_stations(spark, odd).collect())
    assert got == want
    rings = {}
    for r, d in dist:
        if not r["source_deleted_flag"]:
            rings.setdefault(math.floor(d), []).append(r["station_id"])
    want_rings = {k: (len(v), len({s for s in v if s is not None})) for k, v in rings.items()}
    got_rings = {r["ring"]: (r["connectors"], r["stations"]) for r in reports.distance_rings(spark, odd).collect()}
    assert got_rings == want_rings


def test_first_run_counts(spark, sf01):
    _, _, docs = reference_replay.load(sf01)
    rows = [row for d in docs if d["snapshot_ds"].isoformat() == "2026-01-08" for row in reference_replay.flatten(d)]
    at = min(d["fetched_at"] for d in docs if d["snapshot_ds"].isoformat() == "2026-01-08")
    state, _ = reference_replay.merge([], rows, at)
    want = Counter(r["charger_speed_category"] for r in state if r["is_operational"])
    got = {r[0]: r[1] for r in ingest.first_run_speed_counts(spark, sf01).collect()}
    assert got == dict(want)
    counts = [r[1] for r in ingest.first_run_speed_counts(spark, sf01).collect()]
    assert counts == sorted(counts, reverse=True)


def test_daily_run_equals_plain_merge(spark, sf01, work):
    state, _, docs = reference_replay.load(sf01)
    day = [d for d in docs if d["snapshot_ds"].isoformat() == "2026-01-08"]
    rows = [row for d in day for row in reference_replay.flatten(d)]
    expected = state
    if reference_replay.gate(rows):
        merged, _ = reference_replay.merge(state, rows, min(d["fetched_at"] for d in day))
        powers = [r["power_kw"] for r in merged if r["power_kw"] is not None]
        if not any(r["station_id"] is None for r in merged) and powers and min(powers) >= 0:
            expected = merged
    got = ingest.daily_snapshot_run(spark, sf01, "2026-01-08", work_dir=work)
    assert Counter(tuple(norm(r[c]) for c in TARGET_NAMES) for r in got.collect()) == Counter(
        tuple(norm(r[c]) for c in TARGET_NAMES) for r in expected)


def test_daily_run_through_csv_equals_direct(spark, sf01, work):
    direct = ingest.daily_snapshot_run(spark, sf01, "2026-01-08", work_dir=f"{work}/a")
    via_csv = ingest.daily_snapshot_run(spark, sf01, "2026-01-08", work_dir=f"{work}/b", via_csv=True)

    def key(r):
        # The CSV hand-off reads an empty text back as NULL; everything else survives.
        return tuple(None if r[c] == "" else norm(r[c]) for c in TARGET_NAMES)

    assert Counter(key(r) for r in direct.collect()) == Counter(key(r) for r in via_csv.collect())


def test_extract_radius_and_cap(spark, sf01):
    from voltaic.plans.reports import capped_stations_report
    from voltaic.sources.tables import read_snapshots

    docs = read_snapshots(spark, sf01).where("snapshot_ds = DATE'2026-01-08'")
    inside = ingest.extract_scope(docs, radius_km=5.0)
    for r in inside.select("AddressInfo.Latitude", "AddressInfo.Longitude").collect():
        assert hav(r[0], r[1], *EXTRACT_CENTRE) <= 5.0
    capped = ingest.extract_scope(docs, cap=10)
    ids = {r[0] for r in capped.select("ID").distinct().collect()}
    assert ids == {r[0] for r in capped_stations_report(docs, "2026-01-08", 10).collect()}
