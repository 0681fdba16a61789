"""Reports that describe what the landing loads hold: column profiles and prices per kWh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.columns import speed_category
from voltaic.schema import LANDING_COLUMNS
from voltaic.sources.tables import newest_load, read_landing

PROFILED = [(name, dtype) for name, dtype in LANDING_COLUMNS if name != "insert_datetime"]


def _profiled_value(place: int, name: str, dtype: str) -> Column:
    """A column's place and one of its values: its number or text length, where its type has one, and the bytes that this leaves to tell."""
    value, measure = F.col(name), F.lit(None).cast("double")
    told = value.cast("string").cast("binary")
    if dtype in ("bigint", "double"):
        measure = value.cast("double")
        # A double tells all numbers apart but large whole ones.
        exact = F.lit(True) if dtype == "double" else value.between(-(1 << 53) + 1, (1 << 53) - 1)
        told = F.when(value.isNotNull() & exact, F.lit("").cast("binary")).otherwise(told)
    if dtype == "string":
        # A digest of 32 bytes stands for longer texts, so that long comments are not shuffled.
        told, measure = F.when(F.octet_length(value) >= 32, F.unhex(F.sha2(value, 256))).otherwise(told), F.char_length(value).cast("double")
    return F.struct(F.lit(place).alias("place"), told.alias("value"), measure.alias("measure"))


def profile_report(landing: DataFrame) -> DataFrame:
    """Per load and column: fill, exact distinct values, rows of the most frequent value, and range or text lengths.

    Equal values are counted before anything is shuffled, so a load that
    repeats few values moves few rows, and no value's rows meet in one task.
    What is counted by is kept short, as a task holds all of its distinct values.
    """
    values = landing.select("insert_datetime", F.inline(F.array(*[_profiled_value(i, *c) for i, c in enumerate(PROFILED)])))
    counted = values.groupBy("insert_datetime", "place", "value", "measure").agg(F.count("*").alias("n"))
    filled = F.when(F.col("value").isNotNull(), F.col("n"))
    profile = counted.groupBy("insert_datetime", "place").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.max(filled), F.lit(0)).cast("long").alias("top_count"),
        F.min("measure").alias("least"),
        F.max("measure").alias("most"),
        (F.sum(F.col("measure") * F.col("n")) / F.sum(F.when(F.col("measure").isNotNull(), F.col("n")))).alias("mean"),
        F.sum(F.when(F.col("measure") == 0, F.col("n")).otherwise(0)).alias("zeros"),
    )
    column = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(dtype == "string").alias("is_text")) for name, dtype in PROFILED])[F.col("place")]
    is_text = column["is_text"]
    return profile.select(
        "insert_datetime", column["name"].alias("column_name"), "rows", "nulls", "distinct_values", "top_count",
        F.when(~is_text, F.col("least")).alias("min_value"), F.when(~is_text, F.col("most")).alias("max_value"), F.when(~is_text, F.col("mean")).alias("mean_value"),
        F.when(is_text, F.col("most").cast("long")).alias("max_length"), F.when(is_text, F.col("zeros")).alias("empty_texts"))


def profile_landing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every landing load, to spot drift between loads."""
    return profile_report(read_landing(spark, data_dir))


PROFILE_LANDING_LOADS_SQL = "WITH counted AS (" + "\nUNION ALL\n".join(
    f"SELECT insert_datetime, '{name}' AS column_name, {str(dtype == 'string').upper()} AS is_text, CAST({name} AS VARCHAR) AS value, "
    f"{f'CAST({name} AS DOUBLE)' if dtype in ('bigint', 'double') else 'CAST(NULL AS DOUBLE)'} AS number, COUNT(*) AS n "
    f"FROM landing_rows GROUP BY insert_datetime, {name}"
    for name, dtype in PROFILED
) + """)
SELECT insert_datetime, column_name, CAST(SUM(n) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS nulls, COUNT(value) AS distinct_values,
       COALESCE(MAX(n) FILTER (WHERE value IS NOT NULL), 0) AS top_count, MIN(number) AS min_value, MAX(number) AS max_value,
       SUM(number * n) / SUM(n) FILTER (WHERE number IS NOT NULL) AS mean_value,
       CASE WHEN is_text THEN MAX(LENGTH(value)) END AS max_length,
       CASE WHEN is_text THEN CAST(COALESCE(SUM(n) FILTER (WHERE value = ''), 0) AS BIGINT) END AS empty_texts
FROM counted GROUP BY insert_datetime, column_name, is_text
"""


#: A number right before "/kWh" or "per kWh".
KWH_PRICE = r"(?i)([0-9]+(?:\.[0-9]+)?)\s*(?:/kwh|per kwh)"


def kwh_price(cost: Column) -> Column:
    """The least price per kWh that a price text names, NULL if it names none."""
    return F.array_min(F.transform(F.regexp_extract_all(cost, F.lit(KWH_PRICE), F.lit(1)), lambda p: p.cast("double")))


def kwh_prices_report(landing: DataFrame) -> DataFrame:
    price = F.col("price")
    return (
        landing.select("OperatorInfo_Title", speed_category("conn_PowerKW").alias("charger_speed_category"), kwh_price(F.col("UsageCost")).alias("price"))
        .groupBy("OperatorInfo_Title", "charger_speed_category")
        .agg(F.count("*").alias("connectors"), F.count(price).alias("priced"), F.min(price).alias("min_price"),
             F.median(price).alias("median_price"), F.max(price).alias("max_price"))
    )


def kwh_prices_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices per kWh in the newest load, by operator and charger speed."""
    return kwh_prices_report(newest_load(read_landing(spark, data_dir)))


KWH_PRICES_BY_OPERATOR_SQL = """
WITH newest AS (
  SELECT OperatorInfo_Title,
         CASE WHEN conn_PowerKW <= 3.7 THEN 'Slow' WHEN conn_PowerKW <= 22 THEN 'Fast' WHEN conn_PowerKW <= 50 THEN 'Rapid'
              ELSE 'Ultra-Rapid' END AS charger_speed_category,
         list_min(list_transform(regexp_extract_all(UsageCost, '(?i)([0-9]+(?:[.][0-9]+)?)\\s*(?:/kwh|per kwh)', 1),
                                 lambda p: CAST(p AS DOUBLE))) AS price
  FROM landing_rows WHERE insert_datetime = (SELECT MAX(insert_datetime) FROM landing_rows)
)
SELECT OperatorInfo_Title, charger_speed_category, COUNT(*) AS connectors, COUNT(price) AS priced, MIN(price) AS min_price,
       MEDIAN(price) AS median_price, MAX(price) AS max_price
FROM newest GROUP BY 1, 2
"""
