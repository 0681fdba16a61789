"""Runs that write only what they change: same rows as full runs, last changes kept, other partitions left alone."""

from __future__ import annotations

from collections import Counter

import reference_replay
from helpers import landing, norm
from voltaic.operators.merge import DELETE, INSERT
from voltaic.plans import history
from voltaic.plans.incremental import PartitionedTarget, incremental_store
from voltaic.plans.runs import PlannedRun
from voltaic.schema import TARGET_NAMES

T0 = 1_767_225_600_000_000  # 2026-01-01
DAY = 86_400_000_000
WITHOUT_STAMP = [c for c in TARGET_NAMES if c != "updated_at"]


def rows(df, columns=TARGET_NAMES):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.collect())


def last_changes(folder):
    """The final rows by a plain replay that keeps ``updated_at`` where a run changes nothing else."""
    _, steps = reference_replay.replay_states(folder)
    stamped = None
    for _, before, after in steps:
        old = before if stamped is None else stamped
        stamped = [r if any(norm(r[c]) != norm(o[c]) for c in WITHOUT_STAMP) else {**r, "updated_at": o["updated_at"]}
                   for r, o in zip(after, old)] + after[len(old):]
    return Counter(tuple(norm(r[c]) for c in TARGET_NAMES) for r in stamped)


def three_days(spark, store):
    """Made-up runs: two stations arrive, one more a day later, then one of the first is missing."""
    both = [{"ID": 1, "conn_ID": 1, "conn_PowerKW": 7.0}, {"ID": 2, "conn_ID": 2, "conn_PowerKW": 50.0}]
    third = {"ID": 3, "conn_ID": 3, "conn_PowerKW": 11.0}
    for day, loaded in enumerate([both, [*both, third], [*both[:1], third]]):
        at = T0 + day * DAY
        yield store.apply(PlannedRun(f"day {day}", "landing", at, lambda r=loaded, t=at: landing(spark, r, t)))


def test_partitions_without_a_change_are_not_written(spark, work):
    store = PartitionedTarget(spark, work)
    store.initialize_empty()
    first, second, third = three_days(spark, store)
    after = [{p["part"]: p["folder"] for p in store.parts(e["seq"])} for e in (first, second, third)]
    one, two = "inserted_date=2026-01-01", "inserted_date=2026-01-02"
    assert [set(x) for x in after] == [{one}, {one, two}, {one, two}]
    assert after[1][one] == after[0][one] and after[2][one] != after[1][one] and after[2][two] == after[1][two]
    assert [[e[k] for k in ("inserted", "updated", "deleted", "revived")] for e in (first, second, third)] == [[2, 0, 0, 0], [1, 2, 0, 0], [0, 2, 1, 0]]
    stamps = {r["station_id"]: norm(r["updated_at"]) for r in store.current().collect()}
    assert stamps == {1: T0, 2: T0 + 2 * DAY, 3: T0 + DAY}
    assert store.state_at(first["seq"]).count() == 2

    # The same rows again change nothing and write no partition.
    again = store.apply(PlannedRun("again", "landing", T0 + 3 * DAY, lambda: landing(spark, [{"ID": 1, "conn_ID": 1, "conn_PowerKW": 7.0}, {
        "ID": 3, "conn_ID": 3, "conn_PowerKW": 11.0}], T0 + 3 * DAY)))
    assert again["gate_passed"] and {p["part"]: p["folder"] for p in store.parts()} == after[2]
    changes = store.changed_rows().groupBy("run_change").count().collect()
    assert {r[0]: r[1] for r in changes} == {INSERT: 3, DELETE: 1}


def test_failed_target_check_keeps_the_state(spark, work):
    store = PartitionedTarget(spark, work)
    store.initialize_empty()
    *_, last = three_days(spark, store)
    entry = store.apply(PlannedRun("negative", "landing", T0 + 4 * DAY, lambda: landing(spark, [{"ID": 9, "conn_ID": 9, "conn_PowerKW": -1.0}], T0 + 4 * DAY)))
    assert entry["failed_checks"] == ["power_kw:min"] and store.current_path() == last["state_path"]
    store.reset()
    assert store.current().count() == 0


def test_replay_keeps_last_changes_and_resumes(spark, sf001, work):
    partial = incremental_store(spark, sf001, work, until_micros=T0 + 6 * DAY)
    done = len(partial.entries())
    store = incremental_store(spark, sf001, work)
    assert 1 < done < len(store.entries())
    assert rows(store.current()) == last_changes(sf001)
    _, expected = reference_replay.replay(sf001)
    counts = ["inserted", "updated", "deleted", "revived"]
    assert [(e["gate_passed"], [e[c] for c in counts]) for e in store.entries()[1:]] == [
        (ok, [found[c] for c in counts] if ok else [0] * 4) for _, _, ok, found in expected]
    _, steps = reference_replay.replay_states(sf001)
    assert rows(store.changed_rows(), ["run_at", "station_id", "connection_id", "run_change"]) == Counter(
        tuple(map(norm, event)) for event in reference_replay.change_events(steps))


def test_same_rows_as_full_runs_with_repeats_and_missing_keys(spark, odd, work):
    store, full = incremental_store(spark, odd, work), history.replayed_store(spark, odd, f"{work}/full")
    assert rows(store.current(), WITHOUT_STAMP) == rows(full.current(), WITHOUT_STAMP)
