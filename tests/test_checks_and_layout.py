"""Quality checks pass and fail as stated; exports and layouts keep values and prune partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import landing, norm
from voltaic.operators import quality
from voltaic.plans import checks, layout, reports
from voltaic.schema import LANDING_NAMES
from voltaic.sources.csv import read_landing_csv, write_csv_export
from voltaic.sources.layout import scan_dates, write_partitioned_clustered
from voltaic.sources.tables import read_target

T0 = 1_767_225_600_000_000


def report(df, checks_):
    return {(r["column_name"], r["metric"]): (r["observed"], r["passed"]) for r in quality.evaluate(df, checks_).collect()}


def test_null_and_strict_bound_checks(spark):
    ok = landing(spark, [{"ID": 1, "conn_ID": 1}, {"ID": 2, "conn_ID": 2, "AddressInfo_Latitude": None}], T0)
    got = report(ok, quality.LANDING_COLUMN_CHECKS)
    assert all(p for _, p in got.values())
    bad = landing(spark, [{"ID": None, "conn_ID": 1, "AddressInfo_Latitude": 53.0, "AddressInfo_Longitude": -0.5}], T0)
    got = report(bad, quality.LANDING_COLUMN_CHECKS)
    assert got[("ID", "null_check")] == (1.0, False)
    assert got[("AddressInfo_Latitude", "max")] == (53.0, False)
    assert got[("AddressInfo_Longitude", "min")] == (-0.5, False)


def test_no_values_fails_min_and_max(spark):
    rows = landing(spark, [{"ID": 1, "conn_ID": 1, "AddressInfo_Latitude": None}], T0)
    got = report(rows, quality.LANDING_COLUMN_CHECKS)
    assert got[("AddressInfo_Latitude", "min")] == (None, False)


def test_surplus_counts_rows_across_stations(spark):
    rows = landing(spark, [{"ID": 1, "conn_ID": 1}, {"ID": 2, "conn_ID": 1}, {"ID": 3, "conn_ID": 1},
                           {"ID": 4, "conn_ID": 2}, {"ID": 5, "conn_ID": None}, {"ID": 6, "conn_ID": None}], T0)
    r = quality.landing_duplicate_check(rows).collect()[0]
    assert (r["surplus"], r["passed"]) == (2, False)
    verdict = quality.gate_verdict(rows).collect()[0]
    assert verdict["failed_checks"] == ["conn_ID:null_check", "conn_ID:surplus"]


def test_target_check_counts_deleted_rows(spark):
    target = spark.createDataFrame([(1, 0.0, True), (2, -1.0, True)], "station_id long, power_kw double, source_deleted_flag boolean")
    got = {r["column_name"]: r["passed"] for r in quality.target_checks(target).collect()}
    assert got == {"station_id": True, "power_kw": False}


def test_rule_table_checks_match_fixed_checks(spark, odd):
    rules = {(r["rule_id"], norm(r["insert_datetime"])): (r["observed"], r["passed"])
             for r in checks.rule_driven_checks(spark, odd).collect()}
    fixed = checks.landing_column_checks(spark, odd).collect()
    order = {("ID", "null_check"): 1, ("conn_ID", "null_check"): 2, ("AddressInfo_Latitude", "min"): 3,
             ("AddressInfo_Latitude", "max"): 4, ("AddressInfo_Longitude", "min"): 5, ("AddressInfo_Longitude", "max"): 6}
    for r in fixed:
        assert rules[(order[(r["column_name"], r["metric"])], norm(r["insert_datetime"]))] == (r["observed"], r["passed"])
    targets = {r["column_name"]: (r["observed"], r["passed"]) for r in checks.target_quality_check(spark, odd).collect()}
    assert rules[(8, None)] == targets["station_id"] and rules[(9, None)] == targets["power_kw"]


def test_row_quarantine_reasons_and_tables(spark, odd, work):
    out = checks.row_quarantine(spark, odd, work_dir=work)
    assert out.count() == spark.read.parquet(f"{odd}/landing_rows.parquet").count()
    assert all(r["reasons"] == sorted(r["reasons"]) for r in out.collect())
    clean = spark.read.parquet(f"{work}/rows/outcome=clean")
    quarantined = spark.read.parquet(f"{work}/rows/outcome=quarantined")
    assert clean.where(F.size("reasons") > 0).count() == 0
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    assert clean.count() + quarantined.count() == out.count()
    assert out.where(F.array_contains("reasons", "null_id")).count() == out.where("ID IS NULL").count()


def test_csv_round_trip_keeps_awkward_values(spark, work):
    # Awkward text made up for this test.
    text = ' a, "quoted"\nsecond line ,é '
    rows = landing(spark, [{"ID": 1, "conn_ID": 2, "conn_Comments": text, "conn_PowerKW": 0.1 + 0.2,
                            "conn_Quantity": 2.0, "UsageCost": ""}], T0 + 123457)
    rows = rows.withColumn("DateLastVerified", F.timestamp_micros(F.lit(T0 + 7)))
    write_csv_export(rows, f"{work}/csv")
    back = read_landing_csv(spark, f"{work}/csv").collect()[0]
    assert back["conn_Comments"] == text
    assert back["conn_PowerKW"] == 0.1 + 0.2
    assert back["conn_Quantity"] == 2.0 and isinstance(back["conn_Quantity"], float)
    assert back["UsageCost"] is None
    assert norm(back["insert_datetime"]) == T0 + 123457 and norm(back["DateLastVerified"]) == T0 + 7
    assert list(read_landing_csv(spark, f"{work}/csv").columns) == LANDING_NAMES


def test_scan_reads_only_partitions_in_range(spark, sf01, work, capsys):
    write_partitioned_clustered(read_target(spark, sf01), f"{work}/t")
    scan = scan_dates(spark, f"{work}/t", "2025-12-20", "2025-12-31")
    scan.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(inserted_date" in plan
    assert ">= 2025-12-20" in plan and "<= 2025-12-31" in plan
    dates = {r[0] for r in scan.select(F.to_date("inserted_at")).distinct().collect()}
    assert dates and all(d.isoformat() >= "2025-12-20" and d.isoformat() <= "2025-12-31" for d in dates)


def test_layout_clusters_within_partitions(spark, sf01, work):
    layout.write_target_layout(spark, sf01, work_dir=work)
    one = spark.read.parquet(f"{work}/target")
    files = one.inputFiles()
    for f in files[:5]:
        keys = [(r[0] is not None, r[0], r[1] is not None, r[1]) for r in spark.read.parquet(f).select("postcode_district", "status").collect()]
        assert keys == sorted(keys)


def test_capped_stations_rank_by_distance_then_id(spark, sf01):
    got = reports.nearest_capped_stations(spark, sf01, n=25).collect()
    assert [r["rank"] for r in got] == list(range(1, 26))
    keys = [(r["distance_km"], r["ID"]) for r in got]
    assert keys == sorted(keys)
    everything = reports.nearest_capped_stations(spark, sf01).orderBy("rank").collect()
    assert [(r["distance_km"], r["ID"]) for r in everything[:25]] == keys


def test_stale_verification_window(spark, sf01):
    for r in reports.stale_verification(spark, sf01).collect():
        assert r["verified_at"] is None or r["days_since"] > 365


def test_radius_bound_included_and_nulls_excluded(spark):
    target = spark.createDataFrame(
        [(1, 1, 51.5145215458141, -0.09063526851277263), (2, 2, None, 0.0), (3, 3, 51.55, -0.09063526851277263),
         (4, 4, 51.6, -0.09063526851277263)],
        "station_id long, connection_id long, latitude double, longitude double",
    )
    got = {r["station_id"]: r["distance_km"] for r in reports.radius_report(target).collect()}
    assert set(got) == {1, 3} and got[1] == 0.0


def test_check_value_and_quality_gate(spark):
    rows = landing(spark, [{"ID": 1, "conn_ID": 1}, {"ID": 2, "conn_ID": 1}], T0)
    surplus = F.count("conn_ID") - F.count_distinct("conn_ID")
    failing = quality.check_value(rows, surplus, 0, "duplicates")
    assert failing.collect()[0]["passed"] is False
    passing = quality.check_value(rows, F.count(F.lit(1)), 2, "rows")
    assert quality.quality_gate(rows, passing) is rows
    import pytest

    with pytest.raises(quality.QualityGateError, match="duplicates"):
        quality.quality_gate(rows, passing, failing, quality.target_checks(
            spark.createDataFrame([(1, 1.0)], "station_id long, power_kw double")))


def test_create_target_is_empty_with_descriptions(spark, work):
    from voltaic.sources.layout import create_target

    target = create_target(spark, f"{work}/target")
    assert target.count() == 0
    comments = {f.name: f.metadata.get("comment") for f in target.schema}
    assert all(comments[c] for c in ("station_id", "connection_id", "source_deleted_flag", "inserted_at", "updated_at"))


def test_landing_to_target_in_one_call(spark):
    from helpers import empty_target, norm
    from voltaic.plans.merging import landing_to_target

    rows = landing(spark, [{"ID": 1, "conn_ID": 1, "conn_PowerKW": 7.0}, {"ID": 2, "conn_ID": 2, "AddressInfo_Latitude": 52.0}], T0)
    out = landing_to_target(rows, empty_target(spark), T0).collect()
    assert [(r["station_id"], r["charger_speed_category"]) for r in out] == [(1, "Fast")]


def test_capacity_vs_declared_counts_elements_exactly(spark, work):
    """Null lists, empty lists, NULL elements, missing quantities, copies and a NULL ID."""
    import datetime

    schema = (
        "ID BIGINT, NumberOfPoints BIGINT, "
        "Connections ARRAY<STRUCT<Quantity: BIGINT, Comments: STRING>>, snapshot_ds DATE"
    )
    d1, d2 = datetime.date(2026, 1, 8), datetime.date(2026, 1, 9)
    rows = [
        (1, 3, [(2, "x" * 5000), None, (None, None)], d1),
        (1, 3, [(2, "x" * 5000), None, (None, None)], d1),
        (1, 2, [(1, None)], d2),
        (2, None, None, d1),
        (3, 4, [], d1),
        (None, 9, [(5, None)], d1),
    ]
    folder = f"{work}/data"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/station_snapshots.parquet")
    got = {
        (r.ID, r.snapshot_ds): (r.documents, r.declared_points, r.connectors, r.reported_quantity, r.difference)
        for r in reports.station_capacity_vs_declared(spark, folder).collect()
    }
    # Brute force over the same rows in plain Python.
    expected = {}
    for sid, declared, conns, ds in rows:
        if sid is None:
            continue
        present = [c for c in (conns or []) if c is not None]
        listed, quantity = len(present), sum(1 if q is None else q for q, _ in present)
        docs, dec, lst, qty = expected.get((sid, ds), (0, None, None, None))
        pick = lambda a, b: b if a is None else (a if b is None else max(a, b))
        expected[(sid, ds)] = (docs + 1, pick(dec, declared), pick(lst, listed), pick(qty, quantity))
    expected = {k: (*v, None if v[1] is None else v[1] - v[2]) for k, v in expected.items()}
    assert got == expected
    assert got[(1, d1)] == (2, 3, 2, 3, 1)


def test_files_of_a_date_cover_ranges_that_meet_only_at_their_edges(spark, sf01, work):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_partitioned_clustered(read_target(spark, sf01), f"{work}/target")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    key = F.struct(F.coalesce("postcode_district", F.lit("")), F.coalesce("status", F.lit("")))
    files = spark.read.parquet(f"{work}/target").groupBy("inserted_date", F.input_file_name()).agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count("*").alias("n")).collect()
    dates = {f["inserted_date"] for f in files}
    assert len(files) <= 64 + len(dates)
    assert max(f["n"] for f in files) < 3 * sum(f["n"] for f in files) / 64
    for date in dates:
        ranges = sorted((tuple(f["low"]), tuple(f["high"])) for f in files if f["inserted_date"] == date)
        assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_stored_repeated_ids_are_joined_without_moving_the_rows(spark, work):
    rows = landing(spark, [{"ID": 1, "conn_ID": 1}, {"ID": 2, "conn_ID": 1}, {"ID": 3, "conn_ID": 2}], 1_000_000)
    rows.write.parquet(f"{work}/landing")
    quality.repeated_ids(rows).write.parquet(f"{work}/repeated")
    out = quality.row_reasons(spark.read.parquet(f"{work}/landing"), repeated=spark.read.parquet(f"{work}/repeated"))
    assert "hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
    assert {r["ID"]: r["reasons"] for r in out.collect()} == {1: ["duplicate"], 2: ["duplicate"], 3: []}


def test_long_csv_exports_are_cut_into_files(spark, work):
    write_csv_export(spark.range(0, 120_000, 1, 1).withColumn("text", F.lit("two\nlines")), f"{work}/export")
    assert len(spark.read.text(f"{work}/export").inputFiles()) == 3
    assert spark.read.options(header=True, multiLine=True).csv(f"{work}/export").where("text = 'two\nlines'").count() == 120_000
