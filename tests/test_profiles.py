"""Column profiles: values that lie close together, and how much a task has to hold of each."""

from __future__ import annotations

import re

from helpers import landing
from voltaic.plans.profiles import profile_report

T1 = 1_767_225_600_000_000  # 2026-01-01 00:00 UTC


def test_close_values_are_told_apart(spark):
    big = 1 << 60
    texts = ["x" * 31, "x" * 32, "x" * 33, "x" * 32 + "y", "é" * 16, "", None, ""]
    rows = landing(spark, [{"ID": big + i % 3, "conn_ID": i, "conn_PowerKW": [0.0, -0.0, 7.5, None][i % 4], "UUID": t} for i, t in enumerate(texts)], T1)
    got = {r["column_name"]: r for r in profile_report(rows).collect()}
    assert got["ID"]["distinct_values"] == 3 and got["ID"]["top_count"] == 3
    power = got["conn_PowerKW"]
    assert (power["distinct_values"], power["top_count"], power["nulls"], power["max_value"], power["mean_value"]) == (2, 4, 2, 7.5, 2.5)
    text = got["UUID"]
    assert (text["distinct_values"], text["top_count"], text["nulls"], text["max_length"], text["empty_texts"], text["min_value"]) == (6, 2, 1, 33, 2, None)


def test_values_are_counted_by_few_columns(spark):
    plan = profile_report(landing(spark, [{"ID": 1, "conn_ID": 1}], T1))._jdf.queryExecution().executedPlan().toString()
    # The load, the column, the value and its measure: a task holds these for each distinct value.
    assert max(len(re.findall(r"#\d+L?(?=, |$)", keys)) for keys in re.findall(r"HashAggregate\(keys=\[(.*?)\], functions", plan)) == 4
