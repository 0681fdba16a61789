"""Flattening nested station documents into landing rows."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from voltaic.operators.flatten import flatten_records, flatten_snapshot
from voltaic.schema import LANDING_NAMES, LANDING_SCHEMA, SNAPSHOT_DOCUMENT_DDL

DOC_SCHEMA = SNAPSHOT_DOCUMENT_DDL + ", fetched_at TIMESTAMP"


def conn(cid, title="Type 2", status=None):
    return Row(ID=cid, ConnectionTypeID=25, Reference=None, StatusTypeID=50, LevelID=2, Amps=32.0, Voltage=230.0,
               PowerKW=7.4, CurrentTypeID=10, Quantity=1, Comments="a,\"b\"\nc",
               ConnectionType=Row(FormalName=None, IsDiscontinued=False, IsObsolete=None, ID=25, Title=title),
               StatusType=status, Level=None, CurrentType=Row(Description="AC", ID=10, Title="AC (Single-Phase)"))


def doc(sid, connections, operator=Row(Title="Op"), address=None, verified="2025-01-01T00:00:00Z"):
    return (sid, f"u-{sid}", "Free", 2, operator, None, address, verified, connections, None)


def docs_frame(spark, rows):
    return spark.createDataFrame(rows, DOC_SCHEMA).withColumn("fetched_at", F.timestamp_micros(F.lit(1_767_225_600_000_000)))


def test_one_row_per_connector_and_empty_or_null_gives_none(spark):
    rows = [
        doc(1, [conn(10), conn(11)]),
        doc(2, []),
        doc(3, None),
    ]
    flat = flatten_snapshot(docs_frame(spark, rows))
    assert flat.columns == LANDING_NAMES
    assert [(f.name, f.dataType) for f in flat.schema] == [(f.name, f.dataType) for f in LANDING_SCHEMA]
    got = sorted((r["ID"], r["conn_ID"]) for r in flat.collect())
    assert got == [(1, 10), (1, 11)]


def test_null_parents_give_null_leaves_and_text_is_copied(spark):
    address = Row(Title=" Café ", AddressLine1=None, Town="london", Postcode="N1 9GU", Latitude=51.5,
                  Longitude=-0.1, Country=None)
    rows = [doc(1, [conn(10, status=None)], operator=None, address=address)]
    r = flatten_snapshot(docs_frame(spark, rows)).collect()[0]
    assert r["OperatorInfo_Title"] is None
    assert r["AddressInfo_Country_Title"] is None
    assert r["conn_StatusType_Title"] is None and r["conn_StatusType"] is None and r["conn_CurrentType"] is None
    assert r["AddressInfo_Title"] == " Café "
    assert r["conn_Comments"] == "a,\"b\"\nc"
    assert r["conn_StatusTypeID"] == 50.0 and isinstance(r["conn_StatusTypeID"], float)
    assert r["insert_datetime"] is not None


def test_unparseable_last_verified_fails(spark):
    # A deliberately broken timestamp text, made up for this test.
    rows = [doc(1, [conn(10)], verified="not a date")]
    with pytest.raises(PySparkException):
        flatten_snapshot(docs_frame(spark, rows)).collect()


def test_generic_flatten_rejects_colliding_names(spark):
    df = spark.createDataFrame([(1, [Row(a_b=1, a=Row(b=2))])], "x int, r array<struct<a_b:int, a:struct<b:int>>>")
    with pytest.raises(ValueError):
        flatten_records(df, "r", [("x",)], "")


def test_missing_parent_path_is_typed_null(spark):
    df = spark.createDataFrame([(1, [Row(v=1)])], "x int, r array<struct<v:int>>")
    out = flatten_records(df, "r", [("x",), ("Missing", "Title")], "r_")
    assert out.columns == ["r_v", "x", "Missing_Title"]
    assert out.collect()[0]["Missing_Title"] is None


def test_saved_json_response_reads_and_flattens(spark, tmp_path):
    import json

    from voltaic.sources.documents import as_snapshot, read_documents

    # A response made up for this test: two stations, one without connectors.
    response = [
        {"ID": 7, "UUID": "u7", "AddressInfo": {"Latitude": 51.5, "Longitude": -0.1, "Country": {"Title": "UK"}},
         "DateLastVerified": "2025-05-01T08:00:00.5Z",
         "Connections": [{"ID": 70, "PowerKW": 22.0, "StatusType": {"IsOperational": True, "Title": "Operational"}}]},
        {"ID": 8, "UUID": "u8", "Connections": []},
    ]
    (tmp_path / "resp.json").write_text(json.dumps(response))
    docs = as_snapshot(read_documents(spark, str(tmp_path / "resp.json")), "2026-01-08", 1_767_830_400_000_000)
    flat = flatten_snapshot(docs).collect()
    assert [(r["ID"], r["conn_ID"], r["AddressInfo_Country_Title"]) for r in flat] == [(7, 70, "UK")]


def test_unreadable_json_response_fails(spark, tmp_path):
    from voltaic.sources.documents import read_documents

    # A truncated response made up for this test.
    (tmp_path / "bad.json").write_text('[{"ID": 1, "Connections": [')
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_documents(spark, str(tmp_path / "bad.json")).collect()
