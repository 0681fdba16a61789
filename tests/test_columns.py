"""Scalar rules: speed tier, free flag, postcode district, rounding, instants, distances."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from voltaic.functions.columns import (
    haversine_km,
    is_free,
    parse_instant,
    postcode_district,
    round_to_long,
    speed_category,
    utc_date,
    whole_days_between,
)


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_speed_category_bounds_and_unknown_power(spark):
    values = [-1.0, 0.0, 3.7, 3.71, 22.0, 22.1, 50.0, 50.1, None]
    got = [r[0] for r in one_column(spark, values, "double").select(speed_category("v")).collect()]
    assert got == ["Slow", "Slow", "Slow", "Fast", "Fast", "Rapid", "Rapid", "Ultra-Rapid", "Ultra-Rapid"]


def test_is_free_is_literal_and_never_null(spark):
    values = ["Free", "Not FREE", "0", " Free ", "0.00", "£0", "", None, "ÜBERFREE"]
    got = [r[0] for r in one_column(spark, values, "string").select(is_free("v")).collect()]
    assert got == [True, True, True, True, False, False, False, False, True]


def test_postcode_district_is_case_sensitive_and_untrimmed(spark):
    values = ["EC1A 1BB", "N1 9GU", "N19GU", "GIR 0AA", None, "ec1a 1bb", " N1 9GU", "", "SW1A2AA"]
    got = [r[0] for r in one_column(spark, values, "string").select(postcode_district("v")).collect()]
    assert got == ["EC1A", "N1", "N19", "GIR", None, None, None, None, "SW1A"]


def test_round_half_away_from_zero(spark):
    got = [r[0] for r in one_column(spark, [230.4, 230.5, -2.5, None], "double").select(round_to_long("v")).collect()]
    assert got == [230, 231, -3, None]


def test_parse_instant_honours_zone_and_fraction(spark):
    df = one_column(spark, ["2026-01-01T23:30:00Z", "2026-01-01T23:30:00.123456+01:00", "2025-06-01T10:00:00", None],
                    "string")
    got = [r[0] for r in df.select(F.unix_micros(parse_instant("v"))).collect()]
    base = int(dt.datetime(2026, 1, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got[0] == base
    assert got[1] == base - 3_600_000_000 + 123456
    assert got[2] == int(dt.datetime(2025, 6, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got[3] is None


def test_parse_instant_fails_on_garbage(spark):
    # Deliberately malformed text, made up for this test.
    df = one_column(spark, ["2026-01-01T00:00:00Z", "x"], "string")
    with pytest.raises(PySparkException):
        df.select(parse_instant("v")).collect()


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(1767225599000000,)], "m long").select(F.timestamp_micros("m").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select(utc_date("t")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2025, 12, 31)


def test_whole_days_floor(spark):
    df = spark.createDataFrame([(0, 86_400_000_000 * 2 - 1)], "a long, b long").select(
        whole_days_between(F.timestamp_micros("a"), F.timestamp_micros("b"))
    )
    assert df.collect()[0][0] == 1


def test_haversine_known_distance_and_null(spark):
    df = spark.createDataFrame([(51.5, -0.12, 48.8566, 2.3522), (None, 0.0, 1.0, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(343.5, abs=1.0)
    assert got[1] is None


def test_parse_instant_takes_hour_offsets_and_dates(spark):
    df = spark.createDataFrame([("2025-01-01T10:00:00+01",), ("2025-01-01T10:00:00.5-0230",), ("2025-01-01",)], "v string")
    assert [r[0] for r in df.select(parse_instant("v").cast("string")).collect()] == ["2025-01-01 09:00:00", "2025-01-01 12:30:00.5", "2025-01-01 00:00:00"]


@pytest.mark.parametrize("text", ["12:30:00", "T12:30:00Z", "2025", "01"])
def test_parse_instant_needs_a_full_date(spark, text):
    with pytest.raises(PySparkException):
        spark.createDataFrame([(text,)], "v string").select(parse_instant("v")).collect()
