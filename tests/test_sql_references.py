"""Every job that has reference SQL returns exactly the SQL's rows, on regular and on odd tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_as_sql
from voltaic.plans import checks, directory, history, ingest, layout, merging, profiles, reports

PAIRS = [
    (checks.landing_column_checks, checks.LANDING_COLUMN_CHECKS_SQL, False),
    (checks.landing_duplicate_check, checks.LANDING_DUPLICATE_CHECK_SQL, False),
    (checks.target_quality_check, checks.TARGET_QUALITY_CHECK_SQL, False),
    (reports.operational_by_speed, reports.OPERATIONAL_BY_SPEED_SQL, True),
    (reports.points_by_district, reports.POINTS_BY_DISTRICT_SQL, True),
    (reports.changes_by_date, reports.CHANGES_BY_DATE_SQL, True),
    (reports.geo_grid_distribution, reports.GEO_GRID_DISTRIBUTION_SQL, False),
    (reports.speed_profile, reports.SPEED_PROFILE_SQL, False),
    (reports.status_breakdown, reports.STATUS_BREAKDOWN_SQL, False),
    (reports.operator_network_summary, reports.OPERATOR_NETWORK_SUMMARY_SQL, False),
    (reports.town_coverage, reports.TOWN_COVERAGE_SQL, False),
    (reports.free_charging_by_district, reports.FREE_CHARGING_BY_DISTRICT_SQL, False),
    (reports.out_of_area_stations, reports.OUT_OF_AREA_STATIONS_SQL, False),
    (reports.conflicting_connector_ids, reports.CONFLICTING_CONNECTOR_IDS_SQL, False),
    (reports.density_hotspots_top, reports.DENSITY_HOTSPOTS_TOP_SQL, True),
    (merging.box_filter_landing, merging.BOX_FILTER_LANDING_SQL, False),
    (merging.landing_to_target_columns, merging.LANDING_TO_TARGET_COLUMNS_SQL, False),
    (merging.postcode_districts, merging.POSTCODE_DISTRICTS_SQL, False),
    (merging.usage_cost_free_flags, merging.USAGE_COST_FREE_FLAGS_SQL, False),
    (merging.latest_per_connector, merging.LATEST_PER_CONNECTOR_SQL, False),
    (merging.landing_to_target_merge, merging.LANDING_TO_TARGET_MERGE_SQL, False),
    (merging.merge_classify, merging.MERGE_CLASSIFY_SQL, False),
    (merging.merge_updated_rows, merging.MERGE_UPDATED_ROWS_SQL, False),
    (merging.merge_inserted_rows, merging.MERGE_INSERTED_ROWS_SQL, False),
    (merging.merge_soft_deleted_rows, merging.MERGE_SOFT_DELETED_ROWS_SQL, False),
    (merging.merge_revived_rows, merging.MERGE_REVIVED_ROWS_SQL, False),
    (ingest.extract_flatten, ingest.EXTRACT_FLATTEN_SQL, False),
    (ingest.flatten_connectors, ingest.FLATTEN_CONNECTORS_SQL, False),
    (ingest.archive_snapshot_partition, ingest.ARCHIVE_SNAPSHOT_PARTITION_SQL, False),
    (ingest.parse_last_verified, ingest.PARSE_LAST_VERIFIED_SQL, False),
    (ingest.landing_csv_round_trip, ingest.LANDING_CSV_ROUND_TRIP_SQL, False),
    (history.daily_network_size, history.DAILY_NETWORK_SIZE_SQL, False),
    (history.connector_status_history, history.CONNECTOR_STATUS_HISTORY_SQL, False),
    (history.power_changes, history.POWER_CHANGES_SQL, False),
    (history.uuid_changes, history.UUID_CHANGES_SQL, False),
    (history.station_churn_by_run, history.STATION_CHURN_BY_RUN_SQL, False),
    (layout.write_target_layout, layout.WRITE_TARGET_LAYOUT_SQL, False),
    (layout.scan_target_dates, layout.SCAN_TARGET_DATES_SQL, False),
    (reports.snapshot_arrival_delays, reports.SNAPSHOT_ARRIVAL_DELAYS_SQL, False),
    (reports.stale_verification, reports.STALE_VERIFICATION_SQL, False),
    (checks.quality_gate_verdict, checks.QUALITY_GATE_VERDICT_SQL, False),
    (checks.row_quarantine, checks.ROW_QUARANTINE_SQL, False),
    (history.load_to_load_diff, history.LOAD_TO_LOAD_DIFF_SQL, False),
    (history.operator_reliability, history.OPERATOR_RELIABILITY_SQL, False),
    (reports.connector_type_mix, reports.CONNECTOR_TYPE_MIX_SQL, False),
    (reports.station_capacity_vs_declared, reports.STATION_CAPACITY_VS_DECLARED_SQL, False),
    (profiles.profile_landing_loads, profiles.PROFILE_LANDING_LOADS_SQL, False),
    (profiles.kwh_prices_by_operator, profiles.KWH_PRICES_BY_OPERATOR_SQL, False),
    (directory.station_directory, directory.STATION_DIRECTORY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql, ordered):
    folder = request.getfixturevalue(tables)
    assert_same_as_sql(job(spark, folder), folder, sql, ordered)
