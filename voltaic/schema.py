"""Table layouts and fixed constants of the charging-point pipeline.

The landing layout is one flat row per connector, the target layout one row
per (station, connector) ever accepted.  Column order matters: exports and
tables are written in exactly this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landing table: 44 columns, in declared order, with their Spark types.
LANDING_COLUMNS: list[tuple[str, str]] = [
    ("conn_ID", "bigint"),
    ("conn_ConnectionTypeID", "bigint"),
    ("conn_Reference", "string"),
    ("conn_StatusTypeID", "double"),
    ("conn_LevelID", "bigint"),
    ("conn_Amps", "double"),
    ("conn_Voltage", "double"),
    ("conn_PowerKW", "double"),
    ("conn_CurrentTypeID", "double"),
    ("conn_Quantity", "double"),
    ("conn_Comments", "string"),
    ("conn_ConnectionType_FormalName", "string"),
    ("conn_ConnectionType_IsDiscontinued", "boolean"),
    ("conn_ConnectionType_IsObsolete", "boolean"),
    ("conn_ConnectionType_ID", "bigint"),
    ("conn_ConnectionType_Title", "string"),
    ("conn_StatusType_IsOperational", "boolean"),
    ("conn_StatusType_IsUserSelectable", "boolean"),
    ("conn_StatusType_ID", "double"),
    ("conn_StatusType_Title", "string"),
    ("conn_Level_Comments", "string"),
    ("conn_Level_IsFastChargeCapable", "boolean"),
    ("conn_Level_ID", "bigint"),
    ("conn_Level_Title", "string"),
    ("conn_CurrentType_Description", "string"),
    ("conn_CurrentType_ID", "double"),
    ("conn_CurrentType_Title", "string"),
    ("conn_StatusType", "string"),
    ("conn_CurrentType", "string"),
    ("ID", "bigint"),
    ("UUID", "string"),
    ("UsageCost", "string"),
    ("NumberOfPoints", "bigint"),
    ("OperatorInfo_Title", "string"),
    ("UsageType_Title", "string"),
    ("AddressInfo_Title", "string"),
    ("AddressInfo_AddressLine1", "string"),
    ("AddressInfo_Town", "string"),
    ("AddressInfo_Postcode", "string"),
    ("AddressInfo_Latitude", "double"),
    ("AddressInfo_Longitude", "double"),
    ("AddressInfo_Country_Title", "string"),
    ("DateLastVerified", "timestamp"),
    ("insert_datetime", "timestamp"),
]
LANDING_NAMES = [n for n, _ in LANDING_COLUMNS]

# Station-level paths repeated on every connector row (parent path -> flat name).
STATION_PATHS: list[tuple[str, ...]] = [
    ("ID",),
    ("UUID",),
    ("UsageCost",),
    ("NumberOfPoints",),
    ("OperatorInfo", "Title"),
    ("UsageType", "Title"),
    ("AddressInfo", "Title"),
    ("AddressInfo", "AddressLine1"),
    ("AddressInfo", "Town"),
    ("AddressInfo", "Postcode"),
    ("AddressInfo", "Latitude"),
    ("AddressInfo", "Longitude"),
    ("AddressInfo", "Country", "Title"),
    ("DateLastVerified",),
]

# Landing columns that a flattened child object leaves behind as a bare key
# when the object itself is null; they never carry a value.
ALWAYS_NULL_LANDING = ("conn_StatusType", "conn_CurrentType")

# Target table: 23 columns, in declared order.
TARGET_COLUMNS: list[tuple[str, str]] = [
    ("station_id", "bigint"),
    ("connection_id", "bigint"),
    ("uuid", "string"),
    ("connection_type", "string"),
    ("power_kw", "double"),
    ("voltage", "bigint"),
    ("amps", "bigint"),
    ("charger_speed_category", "string"),
    ("status", "string"),
    ("is_operational", "boolean"),
    ("location_name", "string"),
    ("address", "string"),
    ("town", "string"),
    ("postcode", "string"),
    ("postcode_district", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("usage_type", "string"),
    ("raw_usage_cost", "string"),
    ("is_free_to_use", "boolean"),
    ("source_deleted_flag", "boolean"),
    ("inserted_at", "timestamp"),
    ("updated_at", "timestamp"),
]
TARGET_NAMES = [n for n, _ in TARGET_COLUMNS]
TARGET_KEYS = ("station_id", "connection_id")
LANDING_KEYS = ("ID", "conn_ID")

# Descriptions carried as column metadata on the target table.
TARGET_COMMENTS = {
    "station_id": "Station id of the source; first part of the key",
    "connection_id": "Connector id of the source; second part of the key",
    "charger_speed_category": "Power tier; unknown power counts as Ultra-Rapid",
    "postcode_district": "First half of the postcode, NULL where it has none; files are ordered by it",
    "source_deleted_flag": "Whether the newest applied run lacked the connector",
    "inserted_at": "Instant of the run that first brought the connector; its UTC date is the partition",
    "updated_at": "Instant of the newest applied run, the same for all rows",
}

# The business columns derived from one landing row (target minus CDC columns).
BUSINESS_NAMES = TARGET_NAMES[:20]


_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def _struct(cols: list[tuple[str, str]], comments: dict[str, str] | None = None) -> T.StructType:
    fields = []
    for name, dtype in cols:
        meta = {"comment": comments[name]} if comments and name in comments else {}
        fields.append(T.StructField(name, _TYPES[dtype], True, meta))
    return T.StructType(fields)


LANDING_SCHEMA = _struct(LANDING_COLUMNS)
TARGET_SCHEMA = _struct(TARGET_COLUMNS, TARGET_COMMENTS)

# Nested station document as the source API returns it.
SNAPSHOT_DOCUMENT_DDL = (
    "ID BIGINT, UUID STRING, UsageCost STRING, NumberOfPoints BIGINT, "
    "OperatorInfo STRUCT<Title: STRING>, UsageType STRUCT<Title: STRING>, "
    "AddressInfo STRUCT<Title: STRING, AddressLine1: STRING, Town: STRING, Postcode: STRING, "
    "Latitude: DOUBLE, Longitude: DOUBLE, Country: STRUCT<Title: STRING>>, "
    "DateLastVerified STRING, "
    "Connections ARRAY<STRUCT<ID: BIGINT, ConnectionTypeID: BIGINT, Reference: STRING, "
    "StatusTypeID: BIGINT, LevelID: BIGINT, Amps: DOUBLE, Voltage: DOUBLE, PowerKW: DOUBLE, "
    "CurrentTypeID: BIGINT, Quantity: BIGINT, Comments: STRING, "
    "ConnectionType: STRUCT<FormalName: STRING, IsDiscontinued: BOOLEAN, IsObsolete: BOOLEAN, ID: BIGINT, Title: STRING>, "
    "StatusType: STRUCT<IsOperational: BOOLEAN, IsUserSelectable: BOOLEAN, ID: BIGINT, Title: STRING>, "
    "Level: STRUCT<Comments: STRING, IsFastChargeCapable: BOOLEAN, ID: BIGINT, Title: STRING>, "
    "CurrentType: STRUCT<Description: STRING, ID: BIGINT, Title: STRING>>>"
)

# Geography of the extract.  The extract is centred on central London with a
# 5 km radius; the target keeps rows inside an inclusive latitude/longitude box;
# the landing gate rejects a load whose coordinates leave strict outer bounds.
EXTRACT_CENTRE = (51.5145215458141, -0.09063526851277263)
EXTRACT_RADIUS_KM = 5.0
EARTH_RADIUS_KM = 6371.0088
CENTRAL_BOX = {"lat": (51.2, 51.7), "lon": (-0.5, 0.3)}
RESULT_CAP = 50_000

# Charger speed tiers: upper bound in kW (inclusive) -> tier; above the last
# bound, and unknown power, is Ultra-Rapid.
SPEED_TIERS = [(3.7, "Slow"), (22.0, "Fast"), (50.0, "Rapid")]
TOP_SPEED_TIER = "Ultra-Rapid"

# UK postcode district (outward code) at the start of a postcode.
POSTCODE_DISTRICT_PATTERN = r"^([A-Z]{1,2}[0-9R][0-9A-Z]?)"

UNKNOWN_STATUS = "Unknown"
