"""Physical layouts: the date-partitioned, clustered target; the dated archive; the landing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.columns import utc_date
from voltaic.schema import TARGET_NAMES

PARTITION_COL = "inserted_date"
CLUSTER_BY = ("postcode_district", "status")


def with_partition_date(df: DataFrame, ts_col: str = "inserted_at") -> DataFrame:
    """Add the partition column: the UTC date of first insertion, so a row never changes partition."""
    return df.withColumn(PARTITION_COL, utc_date(ts_col))


def write_partitioned_clustered(df: DataFrame, path: str, ts_col: str = "inserted_at",
                                cluster_by: Sequence[str] = CLUSTER_BY, mode: str = "overwrite") -> None:
    """Write partitioned by date of ``ts_col`` and, inside each date, sorted by ``cluster_by`` (NULLs first).

    Rows are dealt to tasks by ranges of (date, *cluster_by), so a date's files
    cover ranges that meet only at their edges and file statistics let readers
    skip files.  A hash of the row ends the range key, so one large group is
    shared by several tasks.  The number of files follows the amount of data.
    """
    keyed = with_partition_date(df, ts_col)
    order = [PARTITION_COL, *cluster_by]
    ascending = [F.col(c).asc_nulls_first() for c in order]
    laid_out = keyed.repartitionByRange(*ascending, F.xxhash64(*df.columns)).sortWithinPartitions(*ascending)
    laid_out.write.mode(mode).partitionBy(PARTITION_COL).parquet(path)


def scan_dates(spark: SparkSession, path: str, date_from: str, date_to: str) -> DataFrame:
    """Rows of a date-partitioned target inserted within [date_from, date_to]; only those partitions are read."""
    df = spark.read.parquet(path)
    return df.where(F.col(PARTITION_COL).between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date")))


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """A target state folder as the 23 declared target columns (also when it holds no rows yet)."""
    from voltaic.schema import TARGET_SCHEMA

    return spark.read.schema(TARGET_SCHEMA).parquet(path).select(*TARGET_NAMES)


def archive_partition(df: DataFrame, path: str, ds: str) -> None:
    """Keep ``df`` under its run date; rewriting one date leaves the other dates untouched."""
    archive_days(df.withColumn("ds", F.lit(ds).cast("date")), path)


def archive_days(df: DataFrame, path: str) -> None:
    """Keep rows under their own run dates (``ds``), in one write; dates without rows stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ds")
        .parquet(path)
    )


def create_target(spark: SparkSession, path: str) -> DataFrame:
    """Create (or reset to empty) the target at ``path``: 23 typed columns carrying their descriptions.

    The empty table is written in the target's layout, so later states and
    scans treat it like any other state.
    """
    from voltaic.schema import TARGET_SCHEMA

    write_partitioned_clustered(spark.createDataFrame([], TARGET_SCHEMA), path)
    return read_state(spark, path)


def replace_table(df: DataFrame, path: str) -> None:
    """Full refresh: only ``df`` remains at ``path``."""
    df.write.mode("overwrite").parquet(path)
