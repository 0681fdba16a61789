"""The outage stream against a plain count over all loads, also when it stops after every file and splits loads."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest

from helpers import landing, norm
from test_streaming import sorted_table, write_chunks
from voltaic.sources.tables import table_path
from voltaic.streaming.outages import station_outage_stream

COLUMNS = ["ID", "began_at", "ended_at", "loads", "connectors"]


def outages_of(table) -> list[tuple]:
    """Outages of landing rows, station by station and load by load."""
    seen: dict[int, dict[dt.datetime, list]] = {}
    names = ["ID", "insert_datetime", "conn_ID", "conn_StatusType_IsOperational"]
    for station, load, connector, operational in zip(*(table.column(n).to_pylist() for n in names)):
        if station is not None:
            seen.setdefault(station, {}).setdefault(load, []).append((connector, operational))
    found = []
    for station, loads in seen.items():
        spans = [(out, list(span)) for out, span in groupby(sorted(loads.items()), key=lambda x: not any(o for _, o in x[1]))]
        for (out, span), following in zip(spans, [*spans[1:], None]):
            if out:
                connectors = {c for _, rows in span for c, _ in rows if c is not None}
                found.append((station, norm(span[0][0]), norm(following[1][0][0]) if following else None, len(span), len(connectors)))
    return sorted(found, key=str)


def found_by(stream) -> list[tuple]:
    return sorted((tuple(norm(r[c]) for c in COLUMNS) for r in stream.collect()), key=str)


def test_same_outages_after_a_stop_at_every_load(spark, odd, work):
    table = sorted_table(table_path(odd, "landing_rows"), "insert_datetime")
    # More files than loads, so most loads arrive in parts.
    size = -(-table.num_rows // 9)
    for i in range(9):
        write_chunks(table.slice(i * size, size), f"{work}/inbox", 1, start=i, first=i)
        stream = station_outage_stream(spark, f"{work}/inbox", f"{work}/stopped")
    expected = outages_of(table)
    assert found_by(stream) == expected and any(r[2] is None for r in expected) and any(r[2] for r in expected)
    assert found_by(station_outage_stream(spark, f"{work}/inbox", f"{work}/in_one_go", files_per_batch=20)) == expected


def test_a_load_older_than_the_newest_stops_the_stream(spark, work):
    for i, at in enumerate([2_000_000, 1_000_000]):
        landing(spark, [{"ID": 1, "conn_ID": 1}], at).write.mode("append").parquet(f"{work}/inbox")
        if i == 0:
            assert station_outage_stream(spark, f"{work}/inbox", f"{work}/job").count() == 0
    with pytest.raises(Exception, match="arrived after load"):
        station_outage_stream(spark, f"{work}/inbox", f"{work}/job")


def test_empty_inbox(spark, work):
    landing(spark, [], 0).write.parquet(f"{work}/inbox")
    assert station_outage_stream(spark, f"{work}/inbox", f"{work}/job").collect() == []
