"""Streams give the batch answer, and a stop and restart changes nothing."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq

from helpers import norm
from voltaic.operators.flatten import flatten_snapshot
from voltaic.plans.runs import PlannedRun, TargetStore
from voltaic.schema import TARGET_NAMES
from voltaic.sources.tables import read_snapshots, table_path
from voltaic.streaming.snapshots import ingest_snapshot_stream, snapshot_change_counts


def write_chunks(table, inbox, chunks, start=0, first=0):
    """Write ``table`` (already in arrival order) as numbered files with increasing modification times."""
    os.makedirs(inbox, exist_ok=True)
    size = -(-table.num_rows // chunks)
    names = []
    for i in range(chunks):
        part = table.slice(i * size, size)
        if part.num_rows == 0:
            continue
        name = os.path.join(inbox, f"part-{start + i:05d}.parquet")
        pq.write_table(part, name)
        os.utime(name, (1_700_000_000 + first + i, 1_700_000_000 + first + i))
        names.append(name)
    return names


def sorted_table(path, column):
    table = pq.read_table(path)
    return table.take(pc.sort_indices(table, sort_keys=[(column, "ascending")]))


def rows(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def batch_on_time(spark, folder, work):
    """Apply each snapshot date in order with only its on-time documents, as a batch."""
    docs = read_snapshots(spark, folder)
    dates = sorted((r[0], r[1]) for r in docs.groupBy("snapshot_ds").agg({"fetched_at": "min"}).selectExpr(
        "snapshot_ds", "unix_micros(`min(fetched_at)`)").collect())
    store = TargetStore(spark, work)
    store.initialize(table_path(folder, "target_state"))
    for i, (ds, t) in enumerate(dates):
        day = docs.where(f"snapshot_ds = DATE'{ds.isoformat()}'")
        if i + 1 < len(dates):
            day = day.where(f"unix_micros(received_at) < {dates[i + 1][1]}")
        store.apply(PlannedRun(f"snapshot:{ds}", "snapshot", t, lambda d=day: flatten_snapshot(d), ds.isoformat(), True))
    return store.current()


def test_snapshot_stream_equals_batch_over_on_time_documents(spark, odd, work):
    table = sorted_table(table_path(odd, "station_snapshots"), "received_at")
    inbox = f"{work}/inbox"
    write_chunks(table, inbox, 9)
    ingest = ingest_snapshot_stream(spark, inbox, table_path(odd, "target_state"), f"{work}/stream")
    expected = batch_on_time(spark, odd, f"{work}/batch")
    assert rows(ingest.store.current(), TARGET_NAMES) == rows(expected, TARGET_NAMES)
    counts = snapshot_change_counts(ingest).collect()
    assert sum(r["on_time"] + r["late"] for r in counts) == table.num_rows
    assert any(r["late"] > 0 for r in counts)


def test_snapshot_stream_survives_restart(spark, sf001, work):
    table = sorted_table(table_path(sf001, "station_snapshots"), "received_at")
    half = table.num_rows // 2
    inbox = f"{work}/inbox"
    write_chunks(table.slice(0, half), inbox, 4)
    ingest_snapshot_stream(spark, inbox, table_path(sf001, "target_state"), f"{work}/stream", end_of_stream=False)
    write_chunks(table.slice(half), inbox, 4, start=100, first=100)
    resumed = ingest_snapshot_stream(spark, inbox, table_path(sf001, "target_state"), f"{work}/stream")
    one_go_inbox = f"{work}/inbox2"
    write_chunks(table, one_go_inbox, 8)
    one_go = ingest_snapshot_stream(spark, one_go_inbox, table_path(sf001, "target_state"), f"{work}/stream2")
    assert rows(resumed.store.current(), TARGET_NAMES) == rows(one_go.store.current(), TARGET_NAMES)
    assert [e["run_id"] for e in resumed.store.entries()] == [e["run_id"] for e in one_go.store.entries()]


def with_empty_files(table, inbox, chunks=3):
    """Chunks of ``table``, with a file without rows before each of them and one after the last."""
    size = -(-table.num_rows // chunks)
    for i in range(chunks + 1):
        os.makedirs(inbox, exist_ok=True)
        name = f"{inbox}/empty-{i}.parquet"
        pq.write_table(table.slice(0, 0), name)
        os.utime(name, (1_700_000_000 + 2 * i, 1_700_000_000 + 2 * i))
        write_chunks(table.slice(i * size, size), inbox, 1, start=i, first=2 * i + 1)
    return inbox


def test_files_without_documents_change_no_snapshot(spark, sf001, work):
    inbox = with_empty_files(sorted_table(table_path(sf001, "station_snapshots"), "received_at"), f"{work}/inbox", chunks=2)
    ingest = ingest_snapshot_stream(spark, inbox, table_path(sf001, "target_state"), f"{work}/stream")
    expected = batch_on_time(spark, sf001, f"{work}/batch")
    assert rows(ingest.store.current(), TARGET_NAMES) == rows(expected, TARGET_NAMES)
    counts = snapshot_change_counts(ingest).collect()
    assert sum(r["on_time"] + r["late"] for r in counts) == read_snapshots(spark, sf001).count()
