"""The stream of overdue stations against a plain count over all documents, also when it stops after every delivery."""

from __future__ import annotations

import datetime as dt

from helpers import norm
from test_streaming import sorted_table, write_chunks
from voltaic.sources.tables import table_path
from voltaic.streaming.freshness import overdue_station_stream

COLUMNS = ["snapshot_ds", "ID", "due_at", "received_at"]
HOUR = dt.timedelta(hours=1)


def overdue_in(docs: list[dict]) -> list[tuple]:
    docs = [d for d in docs if d["ID"] is not None]
    days, found = sorted({d["snapshot_ds"] for d in docs}), []
    for before, day in zip(days, days[1:]):
        due = min(d["fetched_at"] for d in docs if d["snapshot_ds"] == day) + 6 * HOUR
        for station in {d["ID"] for d in docs if d["snapshot_ds"] == before}:
            first = min((d["received_at"] for d in docs if d["snapshot_ds"] == day and d["ID"] == station), default=None)
            if first is None or first > due:
                found.append((day, station, norm(due), norm(first)))
    return sorted(found, key=str)


def found_by(stream) -> list[tuple]:
    return sorted((tuple(norm(r[c]) for c in COLUMNS) for r in stream.collect()), key=str)


def test_same_stations_after_a_stop_at_every_delivery(spark, odd, work):
    table = sorted_table(table_path(odd, "station_snapshots"), "received_at").select(["ID", "snapshot_ds", "fetched_at", "received_at"])
    expected, size = overdue_in(table.to_pylist()), -(-table.num_rows // 7)
    for i in range(7):
        write_chunks(table.slice(i * size, size), f"{work}/inbox", 1, start=i, first=i)
        stream = overdue_station_stream(spark, f"{work}/inbox", f"{work}/stopped", end_of_stream=i == 6)
        if i == 5:
            early = {r[:2] for r in found_by(stream)}
    assert found_by(stream) == expected and any(r[3] for r in expected) and any(r[3] is None for r in expected)
    assert early and early <= {r[:2] for r in expected}


def test_reported_before_the_document_comes_and_by_the_right_snapshots(spark, work):
    """Made-up arrivals: station 2 misses the second day, whose own first document comes only after the third day's are due."""
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

    def deliver(*docs):
        rows = [(station, (start + day * 24 * HOUR).date(), start + day * 24 * HOUR, start + hours * HOUR) for station, day, hours in docs]
        spark.createDataFrame(rows, "ID long, snapshot_ds date, fetched_at timestamp, received_at timestamp").coalesce(1).write.mode("append").parquet(f"{work}/inbox")
        return [(r[0].day, r[1], r[3]) for r in found_by(overdue_station_stream(spark, f"{work}/inbox", f"{work}/job", end_of_stream=False))]

    assert deliver((1, 0, 1), (2, 0, 1), (3, 0, 1)) == []
    assert deliver((1, 2, 49), (1, 2, 55)) == [(3, 2, None), (3, 3, None)]
    late = norm(start + 60 * HOUR)
    # The second day lies between: station 1 came late there, 2 not at all, and 3 is awaited on the third day because of it.
    assert deliver((1, 1, 60), (3, 1, 60)) == [(2, 1, late), (2, 2, None), (2, 3, late), (3, 3, None)]
