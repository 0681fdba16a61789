"""Dashboard, reconciliation, value origins and mended runs against plain-Python replays."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import reference_replay as plain
from helpers import norm, spark_rows
from voltaic.plans import audits, recovery
from voltaic.plans.runs import TargetStore
from voltaic.schema import LANDING_NAMES, TARGET_NAMES


@pytest.fixture(scope="module")
def replayed(spark, sf001, tmp_path_factory):
    """A folder with a finished replay, and the plain states: [(instant, state)], the first one without an instant."""
    folder = str(tmp_path_factory.mktemp("replay"))
    first = plain.load(sf001)[0]
    states = [(None, first), *[(norm(at), after) for at, _, after in plain.replay_states(sf001)[1]]]
    return folder, states


def test_dashboard_counts_every_combination(spark, sf001, replayed):
    folder, states = replayed
    want = {}
    for at, state in states:
        at = at or max(norm(r["updated_at"]) for r in state)
        groups = defaultdict(list)
        for r in state:
            if not r["source_deleted_flag"]:
                for n in range(8):
                    on = tuple(bool(n >> i & 1) for i in range(3))
                    values = (r["postcode_district"], r["charger_speed_category"], r["status"])
                    groups[on, tuple(v if o else None for o, v in zip(on, values))].append(r)
        for (on, values), rows in groups.items():
            kw = [r["power_kw"] for r in rows if r["power_kw"] is not None]
            want[at, *on, *values] = (len(rows), len({r["station_id"] for r in rows}), sum(bool(r["is_operational"]) for r in rows),
                                      sum(r["is_free_to_use"] for r in rows), norm(sum(kw) / len(kw)) if kw else None)
    got = spark_rows(audits.dashboard_cube(spark, sf001, folder))
    assert len(got) == len(want)
    for row in got:
        expected = want[row[:7]]
        assert row[7:11] == expected[:4] and row[11] == (expected[4] if expected[4] is None else pytest.approx(expected[4], abs=1e-5))


def test_dashboard_moves_no_station_once_for_each_combination(spark, sf001, replayed):
    cube = audits.dashboard_report(audits.all_states(TargetStore(spark, replayed[0])).withColumnRenamed("state", "state_at"))
    moved = [line for line in cube._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 2 and sum("station_id" in line for line in moved) == 1 and "by_district" not in moved[1]


def test_applied_runs_reconcile(spark, sf001, replayed):
    folder, states = replayed
    rows = audits.reconcile_runs(spark, sf001, folder).collect()
    log = plain.replay(sf001)[1]
    assert len(rows) == 4 * len(log)
    passed = {(norm(at), kind) for at, kind, ok, _ in log if ok}
    assert all(r["passed"] for r in rows if (norm(r["run_at"]), r["source"]) in passed and r["check_name"] != "extracted_keys")
    sizes = {at: len(state) for at, state in states}
    for r in rows:
        if r["check_name"] == "target_rows" and norm(r["run_at"]) in sizes:
            assert r["observed"] == r["expected"] == sizes[norm(r["run_at"])]


def test_every_value_has_its_run(spark, sf001, replayed):
    folder, states = replayed
    origin, before = {}, {}
    for at, state in states:
        keys = Counter((r["station_id"], r["connection_id"], norm(r["inserted_at"])) for r in state)
        now = {k: r for r in state if keys[k := (r["station_id"], r["connection_id"], norm(r["inserted_at"]))] == 1}
        for key, r in now.items():
            for c in audits.TRACED:
                if key not in before or before[key][c] != r[c]:
                    origin[key, c] = at
        before = now
    got = audits.target_value_lineage(spark, sf001, folder).collect()
    assert len(got) == len(states[-1][1]) * len(audits.TRACED)
    found = {((r["station_id"], r["connection_id"], norm(r["inserted_at"])), r["column_name"]): r for r in got}
    for (key, column), at in origin.items():
        if key in before:
            row = found[key, column]
            assert norm(row["run_at"]) == at and (row["source"] == "target_state") == (at is None)


def attempt(state, rows, at, aside=()):
    """The next plain state, or None if a check fails; target rows of keys in ``aside`` that the rows lack stay as they are."""
    if not plain.gate(rows):
        return None
    merged, _ = plain.merge(state, rows, at)
    before = {(r["station_id"], r["connection_id"], r["inserted_at"]): r for r in state}
    if aside:
        merged = [before[r["station_id"], r["connection_id"], r["inserted_at"]] if r["source_deleted_flag"] and (r["station_id"], r["connection_id"]) in aside else r
                  for r in merged]
    powers = [r["power_kw"] for r in merged if r["power_kw"] is not None]
    return merged if powers and min(powers) >= 0 and all(r["station_id"] is not None for r in merged) else None


def as_counter(state):
    return Counter(tuple(norm(r[c]) for c in TARGET_NAMES) for r in state)


def test_backfill_leaves_no_trace_of_lateness(spark, sf001, work):
    state, _, docs = plain.load(sf001)
    days, attempts = sorted({(d["snapshot_ds"], d["fetched_at"]) for d in docs}), []
    for i, (ds, at) in enumerate(days):
        own = [d for d in docs if d["snapshot_ds"] == ds]
        on_time = [d for d in own if i + 1 == len(days) or d["received_at"] < days[i + 1][1]]
        attempts += [f"snapshot:{ds}:on-time"] * (on_time != own) + [f"snapshot:{ds}"]
        for part in (own, on_time):
            after = attempt(state, [row for d in part for row in plain.flatten(d)], at)
            if after:
                state = after
                break
    for _ in range(2):
        assert Counter(spark_rows(recovery.backfill_late_documents(spark, sf001, work))) == as_counter(state)
        assert [e["run_id"] for e in TargetStore(spark, work).entries()[1:]] == attempts and len(attempts) > len(days)


def broken(rows):
    ids = Counter(r["conn_ID"] for r in rows)

    def is_broken(r):
        lat, lon, kw = r["AddressInfo_Latitude"], r["AddressInfo_Longitude"], r["conn_PowerKW"]
        return (r["ID"] is None or r["conn_ID"] is None or ids[r["conn_ID"]] > 1 or (lat is not None and not 50 < lat < 53)
                or (lon is not None and not -0.5 < lon < 0.5) or (kw is not None and kw < 0))

    return [r for r in rows if is_broken(r)]


def test_failed_runs_are_rerun_on_corrected_rows(spark, sf001, work):
    state, landing_rows, docs = plain.load(sf001)
    runs = defaultdict(list)
    for r in landing_rows:
        runs[r["insert_datetime"]].append(r)
    for d in docs:
        runs[d["fetched_at"]] += plain.flatten(d)
    corrected = 0
    for at, rows in sorted(runs.items()):
        after = attempt(state, rows, at)
        if after is None:
            rows = list({tuple(r.get(c) for c in LANDING_NAMES): r for r in rows}.values())
            aside = broken(rows)
            after = attempt(state, [r for r in rows if r not in aside], at, {(r["ID"], r["conn_ID"]) for r in aside if r["ID"] is not None and r["conn_ID"] is not None})
            corrected += after is not None
        state = after or state
    assert corrected
    assert Counter(spark_rows(recovery.rerun_failed_runs(spark, sf001, work))) == as_counter(state)
