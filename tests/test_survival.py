"""Outage lengths against a plain count over all runs."""

from __future__ import annotations

from collections import defaultdict

import pytest

import reference_replay as plain
from voltaic.plans.survival import outage_survival


def expected(folder):
    _, landing_rows, docs = plain.load(folder)
    runs = defaultdict(lambda: defaultdict(list))
    for r in landing_rows:
        runs[r["conn_ID"]][r["insert_datetime"]].append((r["OperatorInfo_Title"], bool(r["conn_StatusType_IsOperational"])))
    for d in docs:
        operator = (d["OperatorInfo"] or {}).get("Title")
        for r in plain.flatten(d):
            runs[r["conn_ID"]][d["fetched_at"]].append((operator, bool(r["conn_StatusType_IsOperational"])))
    runs.pop(None, None)
    found = defaultdict(list)
    for of_connector in runs.values():
        seen = [(at, any(up for _, up in rows), min((o for o, _ in rows), key=lambda o: (o is not None, o))) for at, rows in sorted(of_connector.items())]
        for i, (at, up, operator) in enumerate(seen):
            if i and not up and seen[i - 1][1]:
                repaired = next((t for t, u, _ in seen[i:] if u), None)
                found[operator].append((((repaired or seen[-1][0]).date() - at.date()).days, repaired is not None))
    rows = {}
    for operator, lengths in found.items():
        left = 1.0
        for days in sorted({d for d, _ in lengths}):
            at_risk, repaired = sum(d >= days for d, _ in lengths), lengths.count((days, True))
            left *= 1 - repaired / at_risk
            rows[operator, days] = (at_risk, repaired, pytest.approx(left))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_as_a_plain_count(spark, data_root, folder):
    rows = outage_survival(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len({r[:2] for r in rows})
    assert {r[:2]: r[2:] for r in rows} == expected(f"{data_root}/{folder}")
