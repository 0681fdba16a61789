"""Loads without their exact repeats, and failed runs that are corrected from what they landed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from helpers import by_key, landing
from voltaic.operators.merge import landing_source, merge_holding
from voltaic.plans import recovery
from voltaic.plans.recovery import each_row_once
from voltaic.plans.runs import TargetStore
from voltaic.schema import TARGET_KEYS
from voltaic.sources.layout import read_state
from voltaic.sources.tables import read_snapshots

T1 = 1_767_225_600_000_000  # 2026-01-01 00:00 UTC
T2 = T1 + 86_400_000_000


def test_repeats_are_dropped_where_ids_recur(spark, work):
    keys = [(1, 10), (1, 10), (1, 11), (2, 11), (3, None), (3, None), (4, None), (5, 50)]
    rows = landing(spark, [{"ID": a, "conn_ID": b} for a, b in keys], T1)
    once, repeated = each_row_once(rows, f"{work}/once")
    assert sorted(((r["ID"], r["conn_ID"] or 0) for r in once.collect())) == sorted((a, b or 0) for a, b in set(keys))
    assert [r["conn_ID"] for r in repeated.collect()] == [11]
    assert "hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()


def test_a_failed_run_is_corrected_from_the_rows_it_landed(spark, sf001, work, monkeypatch):
    asked, planned = [], recovery.landing_runs
    monkeypatch.setattr(recovery, "landing_runs", lambda rows: [
        replace(r, rows=lambda r=r: asked.append(r.run_at_micros) or r.rows()) for r in planned(rows)])
    no_documents = read_snapshots(spark, sf001).where("false")
    first = landing(spark, [{"ID": 1, "conn_ID": 10}, {"ID": 2, "conn_ID": 20}, {"ID": 3, "conn_ID": 30}], T1)
    # Made up for this test: id 20 stands at two stations, so the load fails, and station 3 is missing.
    second = landing(spark, [{"ID": 1, "conn_ID": 10}, {"ID": 2, "conn_ID": 20}, {"ID": 4, "conn_ID": 20}], T2)
    powered = first.unionByName(second).withColumn("conn_PowerKW", F.lit(7.0))
    store = TargetStore(spark, work)
    store.initialize_empty()
    recovery.replay_with_reruns(store, powered, no_documents)
    assert [e["gate_passed"] for e in store.entries()[1:]] == [True, False, True] and asked == [T1, T2]
    rows = store.current().select("station_id", "source_deleted_flag", F.unix_micros("updated_at")).collect()
    assert sorted(map(tuple, rows)) == [(1, False, T2), (2, False, T1), (3, True, T2)]


def test_held_rows_stay_as_they_are_in_one_scan_of_the_target(spark, work):
    def merge_rows(ids, at):
        return landing_source(landing(spark, [{"ID": a, "conn_ID": b} for a, b in ids], at))

    store = TargetStore(spark, work)
    store.initialize_empty()
    none_held = spark.createDataFrame([], "station_id long, connection_id long")
    merge_holding(store.current(), merge_rows([(1, 10), (2, 20), (3, 30), (4, None), (5, 50)], T1), T1, none_held).write.parquet(f"{work}/first")
    held = spark.createDataFrame([(1, 10), (2, 20), (4, None), (9, 90)], ", ".join(f"{k} long" for k in TARGET_KEYS))
    merged = merge_holding(read_state(spark, f"{work}/first"), merge_rows([(1, 10), (5, 50)], T2), T2, held)
    assert {r["station_id"]: r["run_change"] for r in merged.collect()} == {1: "same", 2: "held", 3: "delete", 4: "delete", 5: "same"}
    before, after = by_key(read_state(spark, f"{work}/first")), by_key(merged)
    assert after[2, 20] == before[2, 20] and after[3, 30]["source_deleted_flag"] and after[3, 30]["updated_at"] > before[3, 30]["updated_at"]
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
