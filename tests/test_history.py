"""History jobs against the independent plain-Python replay."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import reference_replay
from helpers import norm
from voltaic.plans import history
from voltaic.schema import TARGET_NAMES


def test_change_feed_flaps_and_point_in_time(spark, sf001, work):
    _, steps = reference_replay.replay_states(sf001)
    want = Counter(tuple(norm(x) for x in e) for e in reference_replay.change_events(steps))
    got = Counter(tuple(norm(x) for x in r) for r in history.change_feed(spark, sf001, work_dir=work).collect())
    assert got == want and got
    flaps = {}
    for _, sid, cid, change in reference_replay.change_events(steps):
        if sid is not None and cid is not None and change in ("delete", "revive"):
            d, v = flaps.get((sid, cid), (0, 0))
            flaps[(sid, cid)] = (d + (change == "delete"), v + (change == "revive"))
    final = {(r["station_id"], r["connection_id"]): r["source_deleted_flag"] for r in steps[-1][2]}
    expected = {k: (d, v, final[k]) for k, (d, v) in flaps.items() if v > 0}
    got_flaps = {(r[0], r[1]): (r[2], r[3], r[4]) for r in history.deletion_flaps(spark, sf001, work_dir=work).collect()}
    assert got_flaps == expected
    as_of = dt.datetime(2026, 1, 5, 6, tzinfo=dt.timezone.utc)
    state, _ = reference_replay.replay_states(sf001, until=as_of)
    got_state = history.point_in_time_target(spark, sf001, as_of=as_of, work_dir=f"{work}/pit")
    assert Counter(tuple(norm(r[c]) for c in TARGET_NAMES) for r in got_state.collect()) == Counter(
        tuple(norm(r[c]) for c in TARGET_NAMES) for r in state)


def test_version_history_matches_plain_python(spark, odd):
    want = Counter(tuple(norm(x) for x in v) for v in reference_replay.version_history(odd, history.VERSION_TRACKED))
    got = Counter(tuple(norm(x) for x in r) for r in history.connector_version_history(spark, odd).collect())
    assert got == want


def test_district_churn_matches_plain_python(spark, sf001, work):
    _, steps = reference_replay.replay_states(sf001)
    want = Counter(
        (norm(at), r["postcode_district"], change)
        for at, r, change in reference_replay.change_rows(steps)
        if change in ("insert", "delete", "revive")
    )
    got = Counter()
    for r in history.district_churn(spark, sf001, work_dir=work).collect():
        for change, n in (("insert", r["inserted"]), ("delete", r["deleted"]), ("revive", r["revived"])):
            if n:
                got[(norm(r["run_at"]), r["postcode_district"], change)] += n
    assert got == want and got
