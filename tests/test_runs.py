"""Gated daily runs over the versioned target: gates, publishing, resume, and the full replay."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import reference_replay
from helpers import landing, norm
from voltaic.operators.flatten import flatten_snapshot
from voltaic.operators.history import run_instants
from voltaic.operators.merge import landing_source
from voltaic.plans import history, ingest, runs
from voltaic.plans.runs import PlannedRun, TargetStore, replay
from voltaic.schema import TARGET_NAMES
from voltaic.sources.tables import read_target, table_path

T0 = 1_767_225_600_000_000


def test_failed_landing_gate_leaves_target_unchanged(spark, sf001, work):
    store = TargetStore(spark, work)
    store.initialize(table_path(sf001, "target_state"))
    before = _rows(store.current())
    bad = landing(spark, [{"ID": None, "conn_ID": 1}, {"ID": 2, "conn_ID": 2}], T0)
    entry = store.apply(PlannedRun("bad", "landing", T0, lambda: bad))
    assert entry["gate_passed"] is False and entry["failed_checks"] == ["ID:null_check"]
    assert _rows(store.current()) == before


def test_failed_target_gate_publishes_nothing(spark, sf001, work):
    store = TargetStore(spark, work)
    store.initialize(table_path(sf001, "target_state"))
    before_path = store.current_path()
    negative = landing(spark, [{"ID": 9, "conn_ID": 9, "conn_PowerKW": -1.0}], T0)
    entry = store.apply(PlannedRun("negative", "landing", T0, lambda: negative))
    assert entry["gate_passed"] is False and entry["failed_checks"] == ["power_kw:min"]
    assert store.current_path() == before_path


def test_daily_run_laws(spark, sf001, work):
    result = ingest.daily_snapshot_run(spark, sf001, "2026-01-08", work_dir=work)
    target = read_target(spark, sf001)
    assert result.count() >= target.count()
    store = TargetStore(spark, work)
    entry = store.entries()[-1]
    assert entry["gate_passed"]
    assert result.select("updated_at").distinct().count() == 1
    docs = spark.read.parquet(table_path(sf001, "station_snapshots")).where("snapshot_ds = DATE'2026-01-08'")
    from voltaic.operators.filters import filter_box

    source_keys = {(r[0], r[1]) for r in filter_box(flatten_snapshot(docs)).select("ID", "conn_ID").distinct().collect()
                   if None not in (r[0], r[1])}
    live_keys = {(r[0], r[1]) for r in result.where(~F.col("source_deleted_flag")).select("station_id", "connection_id").collect()
                 if None not in (r[0], r[1])}
    assert live_keys == source_keys
    archived = spark.read.parquet(f"{work}/archive")
    assert archived.select("ds").distinct().collect()[0][0].isoformat() == "2026-01-08"


def test_replay_rejects_a_snapshot_without_connectors(spark, sf001, work):
    docs = spark.read.parquet(table_path(sf001, "station_snapshots")).where("snapshot_ds = DATE'2026-01-10'")
    docs.withColumn("Connections", F.filter("Connections", lambda c: F.lit(False))).write.parquet(f"{work}/empty_day")
    docs = spark.read.parquet(f"{work}/empty_day")
    store = TargetStore(spark, work)
    store.initialize(table_path(sf001, "target_state"))
    before = store.current_path()
    log = replay(store, landing(spark, [], T0), docs)
    assert [e["gate_passed"] for e in log[1:]] == [False] and log[-1]["failed_checks"] and store.current_path() == before
    assert run_instants(landing(spark, [], T0), docs).count() == 1


def test_replay_ranks_no_rows_with_different_keys(spark, sf001, work, monkeypatch):
    """Rows that passed the checks have different keys, so they are merged without a window over all of their columns."""
    plans = []

    def watched(*args):
        source = landing_source(*args)
        plans.append(source._jdf.queryExecution().optimizedPlan().toString())
        return source

    monkeypatch.setattr(runs, "landing_source", watched)
    loads = landing(spark, [{"ID": 1, "conn_ID": 1, "conn_PowerKW": 7.0}, {"ID": 1, "conn_ID": 2, "conn_PowerKW": 7.0}], T0).unionByName(
        landing(spark, [{"ID": 1, "conn_ID": 2, "conn_PowerKW": 50.0}, {"ID": 2, "conn_ID": 2}], T0 + 1))
    store = TargetStore(spark, work)
    store.initialize_empty()
    no_documents = spark.read.parquet(table_path(sf001, "station_snapshots")).where("false")
    log = replay(store, loads, no_documents)
    assert [e["gate_passed"] for e in log] == [True, True, False]
    assert len(plans) == 1 and "Window" not in plans[0]
    assert sorted((r["station_id"], r["connection_id"], r["power_kw"]) for r in store.current().collect()) == [(1, 1, 7.0), (1, 2, 7.0)]


def test_replay_stops_at_a_text_that_is_no_instant(spark, sf001, work):
    docs = spark.read.parquet(table_path(sf001, "station_snapshots")).where("snapshot_ds = DATE'2026-01-10'")
    store = TargetStore(spark, work)
    store.initialize_empty()
    # A made-up text in place of the documents' own ones.
    with pytest.raises(Exception, match="unparseable DateLastVerified"):
        replay(store, landing(spark, [], T0), docs.withColumn("DateLastVerified", F.lit("last spring")))
    assert len(store.entries()) == 1


def test_a_corrected_day_replaces_its_first_attempt(spark, sf001, work):
    folder = f"{work}/tables"
    docs = spark.read.parquet(table_path(sf001, "station_snapshots"))
    read_target(spark, sf001).write.parquet(table_path(folder, "target_state"))
    docs.withColumn("ID", F.lit(None).cast("long")).write.parquet(table_path(folder, "station_snapshots"))
    before = _rows(ingest.daily_snapshot_run(spark, folder, "2026-01-08", work_dir=f"{work}/job"))
    assert before == _rows(read_target(spark, sf001))
    docs.write.mode("overwrite").parquet(table_path(folder, "station_snapshots"))
    for _ in range(2):
        after = ingest.daily_snapshot_run(spark, folder, "2026-01-08", work_dir=f"{work}/job")
        assert after.select("updated_at").distinct().count() == 1 and _rows(after) != before
    assert [e["gate_passed"] for e in TargetStore(spark, f"{work}/job").entries()] == [True, False, True, True]
    archived = spark.read.parquet(f"{work}/job/archive")
    assert archived.count() == flatten_snapshot(docs.where("snapshot_ds = DATE'2026-01-08'")).count()


def test_a_run_stopped_while_archiving_is_done_anew(spark, sf001, work, monkeypatch):
    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(runs, "archive_partition", stop)
    with pytest.raises(KeyboardInterrupt):
        ingest.daily_snapshot_run(spark, sf001, "2026-01-08", work_dir=work)
    monkeypatch.undo()
    assert len(TargetStore(spark, work).entries()) == 1
    ingest.daily_snapshot_run(spark, sf001, "2026-01-08", work_dir=work)
    assert spark.read.parquet(f"{work}/archive").count() > 0


def test_a_day_without_documents_stops_before_any_write(spark, sf001, work):
    with pytest.raises(RuntimeError, match="no documents"):
        ingest.daily_snapshot_run(spark, sf001, "2031-01-01", work_dir=work)
    assert TargetStore(spark, work).entries() == []


def _rows(df):
    return Counter(tuple(norm(r[c]) for c in TARGET_NAMES) for r in df.collect())


def test_replay_matches_independent_implementation_and_resumes(spark, sf001, work):
    expected_state, expected_log = reference_replay.replay(sf001)
    # Stop after the first five runs, then resume with a new store object on the same folder.
    store = history.replayed_store(spark, sf001, work_dir=work, until_micros=0)
    assert len(store.entries()) == 1
    partial = history.replayed_store(spark, sf001, work_dir=work,
                                     until_micros=norm(sorted(x[0] for x in expected_log)[4]))
    assert len(partial.entries()) == 6
    resumed = history.replayed_store(spark, sf001, work_dir=work)
    got = _rows(resumed.current())
    want = Counter(tuple(norm(r[c]) for c in TARGET_NAMES) for r in expected_state)
    assert got == want
    log = history.run_change_counts(spark, sf001, work_dir=work).orderBy("run_at").collect()
    assert [(norm(r["run_at"]), r["source"], r["gate_passed"]) for r in log] == [
        (norm(at), kind, ok) for at, kind, ok, _ in expected_log
    ]
    for r, (_, _, ok, counts) in zip(log, expected_log):
        if ok:
            assert (r["inserted"], r["updated"], r["deleted"], r["revived"]) == (
                counts["inserted"], counts["updated"], counts["deleted"], counts["revived"])
