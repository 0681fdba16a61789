"""Jobs on the physical layout of the target: write it partitioned and clustered, scan a date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.plans.runs import TargetStore
from voltaic.schema import TARGET_NAMES
from voltaic.session import new_work_dir
from voltaic.sources.layout import PARTITION_COL, scan_dates, write_partitioned_clustered
from voltaic.sources.tables import read_target, table_path


def write_target_layout(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the target partitioned by UTC date of first insertion and clustered; report rows per partition."""
    path = f"{work_dir or new_work_dir(spark, 'layout')}/target"
    write_partitioned_clustered(read_target(spark, data_dir), path)
    return spark.read.parquet(path).groupBy(PARTITION_COL).agg(F.count(F.lit(1)).alias("rows"))


WRITE_TARGET_LAYOUT_SQL = """
SELECT CAST(timezone('UTC', inserted_at) AS DATE) AS inserted_date, CAST(COUNT(*) AS BIGINT) AS rows
FROM target_state GROUP BY 1
"""


def scan_target_dates(spark: SparkSession, data_dir: str, date_from: str = "2025-12-20", date_to: str = "2025-12-31",
                      work_dir: str | None = None) -> DataFrame:
    """Target rows first inserted within a date range, read from the partitioned layout.

    The target is laid out by date first, then only the partitions in range
    are scanned (the plan shows them as partition filters).
    """
    path = f"{work_dir or new_work_dir(spark, 'scan')}/target"
    write_partitioned_clustered(read_target(spark, data_dir), path)
    return scan_dates(spark, path, date_from, date_to).select(*TARGET_NAMES)


SCAN_TARGET_DATES_SQL = """
SELECT * FROM target_state
WHERE CAST(timezone('UTC', inserted_at) AS DATE) BETWEEN DATE '2025-12-20' AND DATE '2025-12-31'
"""


def reset_target_table(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replace the existing target with an empty one and list the new table's columns, types and descriptions."""
    store = TargetStore(spark, work_dir or new_work_dir(spark, "reset"))
    store.initialize(table_path(data_dir, "target_state"))
    store.reset()
    target = store.current()
    columns = F.array(*[
        F.struct(F.lit(i).cast("bigint").alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.lit(f.metadata.get("comment")).cast("string").alias("description"), F.col("rows"))
        for i, f in enumerate(target.schema, 1)])
    return target.agg(F.count("*").alias("rows")).select(F.inline(columns))
