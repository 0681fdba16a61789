"""File loaders: saved responses, CSV type detection, and the empty target."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from voltaic.plans.ingest import load_csv_tables, saved_responses_to_landing
from voltaic.plans.layout import reset_target_table
from voltaic.plans.runs import TargetStore
from voltaic.schema import TARGET_COLUMNS, TARGET_COMMENTS
from voltaic.sources.csv import detect_types, read_csv_detected, write_csv_export


def save(work: str, day: str, text: str) -> None:
    folder = Path(work) / f"snapshot_ds={day}" / "fetched_micros=1767225600000000"
    folder.mkdir(parents=True)
    (folder / "response.txt").write_text(text, encoding="utf-8")


def test_saved_responses_become_landing_rows(spark, work):
    # Station documents made up for this test.
    save(work, "2026-01-01", '[{"ID": 1, "UsageCost": " \\"a\\",\\n\\u00e9 ", "Connections": [{"ID": 10, "PowerKW": 7.4}, {"ID": 11}]},\n'
         '{"ID": 2, "Connections": []}, {"ID": 3}, {"ID": 1, "Connections": [{"ID": 10, "PowerKW": 7.4}]}]')
    rows = saved_responses_to_landing(spark, work).collect()
    assert sorted((r["ID"], r["conn_ID"], r["conn_PowerKW"]) for r in rows if r["conn_PowerKW"]) == [(1, 10, 7.4), (1, 10, 7.4)]
    assert len(rows) == 3 and {r["snapshot_ds"].isoformat() for r in rows} == {"2026-01-01"}
    assert ' "a",\né ' in {r["UsageCost"] for r in rows}


@pytest.mark.parametrize("text", ["[]", "", "[{\"ID\": 1}, ", "no json"])
def test_a_response_without_readable_documents_fails(spark, work, text):
    save(work, "2026-01-01", '[{"ID": 1, "Connections": [{"ID": 10}]}]')
    save(work, "2026-01-02", text)
    with pytest.raises(Exception):
        saved_responses_to_landing(spark, work).collect()


def test_types_fit_every_value(spark):
    columns = {
        "whole": ["1", "-20", None, ""], "number": ["1", "2.5", "-1e3", None], "flag": ["true", "false", None, "true"],
        "instant": ["2026-01-01T06:00:00Z", "2026-01-01 06:00:00.25+01:00", None, None], "day": ["2026-01-01"] * 4, "empty": [None] * 4,
        "spaced": ["1", " 2", "3", "4"], "long": ["99999999999999999999", "1", "2", "3"], "a.b": ["1", "x", "2", "3"],
    }
    texts = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    assert detect_types(texts) == {
        "whole": "bigint", "number": "double", "flag": "boolean", "instant": "timestamp", "day": "string", "empty": "string",
        "spaced": "string", "long": "double", "a.b": "string"}


def test_csv_with_line_breaks_and_quotes_keeps_its_rows(spark, work):
    Path(work, "data.csv").write_text('id,note\n1,"a, ""b""\nc"\n2,\n3," "\n', encoding="utf-8")
    table = read_csv_detected(spark, f"{work}/data.csv")
    assert [tuple(r) for r in table.orderBy("id").collect()] == [(1, 'a, "b"\nc'), (2, None), (3, " ")]


def test_loaded_tables_are_counted_while_they_are_written(spark, work):
    Path(work, "a.csv").write_text('id,note,none,mixed\n1,"",,1\n2," ",,true\n,x,,\n', encoding="utf-8")
    Path(work, "b.csv").write_text("at\n", encoding="utf-8")
    report = load_csv_tables(spark, {"a": f"{work}/a.csv", "b": f"{work}/b.csv"}, f"{work}/tables")
    assert [tuple(r) for r in report.collect()] == [
        ("a", "id", "bigint", 3, 2), ("a", "note", "string", 3, 2), ("a", "none", "string", 3, 0), ("a", "mixed", "string", 3, 2), ("b", "at", "string", 0, 0)]
    assert spark.read.parquet(f"{work}/tables/a").count() == 3
    assert "FileScan" not in report._jdf.queryExecution().executedPlan().toString()


def test_reset_leaves_an_empty_described_target(spark, sf001, work):
    rows = reset_target_table(spark, sf001, work).orderBy("position").collect()
    assert [(r["column_name"], r["data_type"]) for r in rows] == TARGET_COLUMNS
    assert {r["column_name"] for r in rows if r["description"]} == set(TARGET_COMMENTS) and {r["rows"] for r in rows} == {0}
    store = TargetStore(spark, work)
    assert store.current().isEmpty() and store.state_at(0).where(F.col("station_id").isNotNull()).count() > 0


def test_types_are_detected_over_all_files_of_an_export(spark, work):
    rows = spark.range(0, 60_000, 1, 1).select("id", F.when(F.col("id") == 59_999, F.lit(0.5)).otherwise(F.lit(None)).alias("late"))
    write_csv_export(rows, f"{work}/export")
    table = read_csv_detected(spark, f"{work}/export")
    assert len(table.inputFiles()) == 2
    assert table.dtypes == [("id", "bigint"), ("late", "double")] and table.count() == 60_000
