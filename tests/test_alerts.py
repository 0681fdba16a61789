"""Incidents against a plain comparison of every run with the last good one."""

from __future__ import annotations

from collections import Counter

from helpers import norm, spark_rows
from voltaic.operators.history import run_rows
from voltaic.plans.alerts import WATCHED, alert_report, incidents, record_alerts, shifts
from voltaic.plans.history import replayed_store
from voltaic.sources.tables import read_landing, read_snapshots


def expected(run_rows, log):
    rows = {}
    for r in run_rows:
        rows.setdefault(norm(r["run_at"]), []).append(r)
    counts = {at: {c: Counter(norm(r[c]) for r in found) for c in WATCHED} for at, found in rows.items()}
    open_, out, good = {}, [], None
    for e in log:
        at = e["run_at_micros"]
        causes = set(e["failed_checks"])
        for c, now in counts[at].items() if good else []:
            before = counts[good][c]
            if sum(abs(now[v] / now.total() - before[v] / before.total()) for v in now | before) / 2 > 0.1:
                causes.add(f"{c}:shift")
        out += [(cause, open_[cause][0], at, open_.pop(cause)[1]) for cause in set(open_) - causes]
        for cause in causes:
            first, n = open_.get(cause, (at, 0))
            open_[cause] = (first, n + 1)
        good = at if e["gate_passed"] else good
    return sorted(out + [(cause, first, None, n) for cause, (first, n) in open_.items()], key=lambda r: r[:2])


def test_same_as_a_plain_comparison(spark, sf001, work):
    store = replayed_store(spark, sf001, work)
    rows = run_rows(read_landing(spark, sf001), read_snapshots(spark, sf001))
    found = alert_report(store, rows)
    assert sorted(spark_rows(found), key=lambda r: r[:2]) == expected(rows.collect(), [e for e in store.entries() if e["seq"]])
    alerts = spark.read.parquet(f"{work}/alerts").count()
    assert alerts == found.count() + found.where("closed_at IS NOT NULL").count()
    alert_report(store, rows)
    assert spark.read.parquet(f"{work}/alerts").count() == alerts


def test_shifts_of_runs_with_rows_move_each_share_once(spark, work):
    values = [(1, "a"), (1, "a"), (1, None), (1, None), (2, "a"), (2, "b"), (2, "b"), (2, None)]
    spark.createDataFrame(values, "run long, v string").selectExpr("timestamp_seconds(run) AS run_at", "v", "'x' AS w").write.parquet(f"{work}/rows")
    pairs = spark.createDataFrame([(2, 1), (3, 2), (4, 3)], "run long, other long")
    found = shifts(spark.read.parquet(f"{work}/rows"), pairs.selectExpr("timestamp_seconds(run) AS run_at", "timestamp_seconds(other) AS with_run"), ["v", "w"])
    assert sorted(spark_rows(found)) == [(2_000_000, "v", 0.5), (2_000_000, "w", 0.0)]
    # The rows are read for the sizes of the runs and for the values.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2


def test_one_alert_when_an_incident_opens_and_one_when_it_closes(spark, work):
    def seen(last: int):
        runs = spark.range(last + 1).selectExpr("timestamp_seconds(id) AS run_at", "id AS nth")
        causes = spark.createDataFrame([(i, c) for i, c in [(0, "a"), (1, "a"), (3, "a"), (3, "b")] if i <= last], "id long, cause string")
        return incidents(causes.selectExpr("timestamp_seconds(id) AS run_at", "cause"), runs)

    assert sorted(spark_rows(seen(3)), key=str) == [("a", 0, 2_000_000, 2), ("a", 3_000_000, None, 1), ("b", 3_000_000, None, 1)]
    assert [record_alerts(seen(last), f"{work}/alerts").count() for last in (0, 1, 2, 3, 4)] == [1, 1, 2, 4, 6]
