"""Landing row -> the target's business columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.columns import is_free, postcode_district, round_to_long, speed_category


def target_columns(landing: DataFrame) -> DataFrame:
    """Renames and derivations of the target transform, one output row per landing row.

    Status is copied as given; the merge applies its own default on update.
    """
    return landing.select(*business_exprs())


def business_exprs() -> list[Column]:
    """The 20 business-column expressions over landing columns."""
    return [
        F.col("ID").alias("station_id"),
        F.col("conn_ID").alias("connection_id"),
        F.col("UUID").alias("uuid"),
        F.col("conn_ConnectionType_Title").alias("connection_type"),
        F.col("conn_PowerKW").cast("double").alias("power_kw"),
        round_to_long("conn_Voltage").alias("voltage"),
        round_to_long("conn_Amps").alias("amps"),
        speed_category("conn_PowerKW").alias("charger_speed_category"),
        F.col("conn_StatusType_Title").alias("status"),
        F.col("conn_StatusType_IsOperational").cast("boolean").alias("is_operational"),
        F.col("AddressInfo_Title").alias("location_name"),
        F.col("AddressInfo_AddressLine1").alias("address"),
        F.col("AddressInfo_Town").alias("town"),
        F.col("AddressInfo_Postcode").alias("postcode"),
        postcode_district("AddressInfo_Postcode").alias("postcode_district"),
        F.col("AddressInfo_Latitude").alias("latitude"),
        F.col("AddressInfo_Longitude").alias("longitude"),
        F.col("UsageType_Title").alias("usage_type"),
        F.col("UsageCost").alias("raw_usage_cost"),
        is_free("UsageCost").alias("is_free_to_use"),
    ]
