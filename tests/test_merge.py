"""Merge of full snapshots into the target: updates, inserts, soft deletes and revivals."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import by_key, empty_target, landing
from voltaic.operators.dedup import at_latest, latest_per_key
from voltaic.operators.filters import filter_box
from voltaic.operators.merge import merge_sides, merge_snapshot
from voltaic.operators.transform import target_columns
from voltaic.plans.merging import latest_per_connector
from voltaic.plans.reports import changes_by_date_report
from voltaic.schema import LANDING_KEYS, TARGET_NAMES

DAY = 86_400_000_000
T1 = 1_767_225_600_000_000  # 2026-01-01 00:00 UTC
T2, T3 = T1 + DAY, T1 + 2 * DAY


def source(rows):
    return target_columns(latest_per_key(filter_box(rows), LANDING_KEYS, "insert_datetime"))


def apply(spark, target, rows, now):
    merged = merge_snapshot(target, source(rows), now)
    return spark.createDataFrame(merged.select(*TARGET_NAMES).collect(), target.schema)


def test_three_day_scenario(spark):
    day1 = landing(spark, [
        {"ID": 1, "conn_ID": 10, "conn_PowerKW": 7.0, "UUID": "a"},
        {"ID": 1, "conn_ID": 11, "conn_StatusType_Title": None, "conn_StatusType_IsOperational": None},
        {"ID": 2, "conn_ID": 20},
        {"ID": 4, "conn_ID": 40, "AddressInfo_Latitude": 51.3},
        {"ID": 5, "conn_ID": 50, "AddressInfo_Latitude": 52.0},
    ], T1)
    day2 = landing(spark, [
        {"ID": 1, "conn_ID": 10, "conn_PowerKW": 50.0, "UUID": "b"},
        {"ID": 1, "conn_ID": 11, "conn_StatusType_Title": None, "conn_StatusType_IsOperational": None},
        {"ID": 3, "conn_ID": 30},
        {"ID": 4, "conn_ID": 40, "AddressInfo_Latitude": 52.0},
        {"ID": 5, "conn_ID": 50, "AddressInfo_Latitude": 52.0},
    ], T2)
    day3 = landing(spark, [
        {"ID": 1, "conn_ID": 10, "conn_PowerKW": None, "UUID": "c"},
        {"ID": 1, "conn_ID": 11, "conn_StatusType_Title": None, "conn_StatusType_IsOperational": None},
        {"ID": 2, "conn_ID": 20},
        {"ID": 3, "conn_ID": 30},
        {"ID": 5, "conn_ID": 50, "AddressInfo_Latitude": 52.0},
    ], T3)
    s1 = apply(spark, empty_target(spark), day1, T1)
    k1 = by_key(s1)
    assert k1[(1, 10)]["charger_speed_category"] == "Fast"
    assert k1[(1, 11)]["status"] is None
    assert (5, 50) not in k1
    s2 = apply(spark, s1, day2, T2)
    k2 = by_key(s2)
    assert k2[(1, 10)]["charger_speed_category"] == "Rapid" and k2[(1, 10)]["uuid"] == "a"
    assert k2[(1, 11)]["status"] == "Unknown"
    assert k2[(2, 20)]["source_deleted_flag"] is True
    assert k2[(4, 40)]["source_deleted_flag"] is True and k2[(4, 40)]["latitude"] == 51.3
    s3 = apply(spark, s2, day3, T3)
    k3 = by_key(s3)
    assert k3[(1, 10)]["charger_speed_category"] == "Ultra-Rapid" and k3[(1, 10)]["power_kw"] is None
    assert k3[(1, 10)]["uuid"] == "a"
    assert k3[(2, 20)]["source_deleted_flag"] is False
    assert k3[(4, 40)]["source_deleted_flag"] is True and k3[(4, 40)]["latitude"] == 51.3
    assert (5, 50) not in k3
    t1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    assert k3[(2, 20)]["inserted_at"].replace(tzinfo=dt.timezone.utc) == t1
    assert {r["updated_at"] for r in k3.values()} == {dt.datetime(2026, 1, 3)}
    counts = {r["date"]: (r["new_records"], r["deleted_records"]) for r in changes_by_date_report(s3).collect()}
    assert counts == {dt.date(2026, 1, 2): (1, 0), dt.date(2026, 1, 1): (4, 1)}


def test_null_keys_never_match(spark):
    target = apply(spark, empty_target(spark), landing(spark, [{"ID": 1, "conn_ID": None}], T1), T1)
    again = merge_snapshot(target, source(landing(spark, [{"ID": 1, "conn_ID": None}], T2)), T2)
    changes = sorted(r["run_change"] for r in again.collect())
    assert changes == ["delete", "insert"]
    sides = sorted(r["side"] for r in merge_sides(target, source(landing(spark, [{"ID": 1, "conn_ID": None}], T2))).collect())
    assert sides == ["source_only", "target_only"]


keys = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4)), max_size=8, unique=True)


@settings(max_examples=8, deadline=None)
@given(before=keys, after=keys, deleted=st.sets(st.integers(0, 7)))
def test_merge_properties(spark, before, after, deleted):
    start = apply(spark, empty_target(spark), landing(spark, [{"ID": a, "conn_ID": b, "UUID": "old"} for a, b in before], T1), T1)
    flagged = start.withColumn(
        "source_deleted_flag",
        F.col("connection_id").isin([before[i][1] for i in deleted if i < len(before)]) & F.lit(False)
        | F.col("source_deleted_flag"),
    )
    rows = landing(spark, [{"ID": a, "conn_ID": b, "UUID": "new"} for a, b in after], T2)
    result = by_key(merge_snapshot(flagged, source(rows), T2))
    assert set(result) == set(before) | set(after)
    assert {k for k, r in result.items() if not r["source_deleted_flag"]} == set(after)
    for k in set(before):
        assert result[k]["uuid"] == "old"
    assert all(r["updated_at"] == dt.datetime(2026, 1, 2) for r in result.values())


def test_rows_at_the_latest_instant(spark):
    rows = spark.createDataFrame([(1, T1, "old"), (1, T2, "a"), (1, T2, "b"), (2, T1, "only"), (3, None, "none"), (4, None, "none"), (4, T1, "some")], "k long, t long, v string")
    rows = rows.withColumn("t", F.timestamp_micros("t"))
    latest = at_latest(rows, ["k"], "t")
    assert sorted((r["k"], r["v"]) for r in latest.collect()) == [(1, "a"), (1, "b"), (2, "only"), (3, "none"), (4, "some")]


def test_older_landing_rows_are_left_out_before_sorting(spark, sf01):
    plan = latest_per_connector(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" in plan and "Sort [" not in plan[plan.index("ShuffledHashJoin"):]
