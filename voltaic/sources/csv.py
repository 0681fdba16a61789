"""Headed CSV export and reload of landing rows without losing values.

Spark's CSV defaults trim outer spaces on write, drop sub-millisecond digits
of timestamps and split quoted line breaks on read.  These options keep every
value: text with commas, quotes, line breaks, outer spaces and non-ASCII
characters, exact doubles and microsecond instants.  The reload binds columns
by header name, never by position, then casts to the declared landing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.schema import LANDING_COLUMNS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    # A file whose texts may hold line breaks is read by one task, so files are kept small.
    "maxRecordsPerFile": "50000",
}
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "encoding": "UTF-8",
}


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a headed CSV (no index column), replacing the previous export.

    Doubles are written through their shortest exact decimal text so they
    read back to the same value.
    """
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing CSV export by header and conform it to the 44 declared typed columns.

    Every field is read as text first; an empty field comes back as NULL.
    Whole numbers of bigint columns may appear as ``2`` or ``2.0``.
    """
    raw = spark.read.options(**_READ_OPTIONS).csv(path)
    present = set(raw.columns)
    cols = []
    for name, dtype in LANDING_COLUMNS:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        text = F.nullif(F.col(name), F.lit(""))
        if dtype == "timestamp":
            value = F.to_timestamp(text, TIMESTAMP_FORMAT)
        elif dtype == "bigint":
            value = F.when(text.rlike(r"^-?\d+$"), text.cast("bigint")).otherwise(text.cast("double").cast("bigint"))
        else:
            value = text.cast(dtype)
        cols.append(value.alias(name))
    return raw.select(*cols)


#: Types that a column of texts can turn out to have, narrowest first, each with the form of its values.
DETECTED_TYPES = [
    ("bigint", r"^[+-]?[0-9]+\z"),
    ("double", r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"),
    ("boolean", r"^(?i:true|false)\z"),
    ("timestamp", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?\z"),
]


def detect_types(texts: DataFrame) -> dict[str, str]:
    """The first of ``DETECTED_TYPES`` that fits every filled value of each text column, else string.

    All rows are looked at, in one aggregation; one row per column reaches the
    driver.  Each value is tried only until a type fits.  Values of a column
    that fit different types have none in common, but whole numbers are doubles too.
    """
    columns = F.array(*[F.col(f"`{name}`") for name in texts.columns])
    values = texts.select(F.posexplode(columns).alias("nth_column", "text")).where("text != ''")
    text, names = F.col("text"), [*(dtype for dtype, _ in DETECTED_TYPES), "string"]
    fits = [F.when(text.rlike(form) & text.try_cast(dtype).isNotNull(), F.lit(i)) for i, (dtype, form) in enumerate(DETECTED_TYPES)]
    narrowest = values.select("nth_column", F.coalesce(*fits, F.lit(len(fits))).alias("type"))
    found = narrowest.groupBy("nth_column").agg(F.min("type").alias("least"), F.max("type").alias("most")).collect()
    types = {r["nth_column"]: names[r["most"]] if r["least"] == r["most"] or names[r["most"]] == "double" else "string" for r in found}
    return {name: types.get(i, "string") for i, name in enumerate(texts.columns)}


def read_csv_detected(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files of any layout, with each column's type detected from all of its values."""
    texts = spark.read.options(**_READ_OPTIONS).csv(path)
    types = detect_types(texts)
    return texts.select(*[
        F.col(f"`{name}`").alias(name) if dtype == "string" else F.nullif(F.col(f"`{name}`"), F.lit("")).cast(dtype).alias(name)
        for name, dtype in types.items()])
