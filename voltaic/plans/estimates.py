"""Estimating and learning jobs over landing rows: sketches, an outage model, and power imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.columns import postcode_district, speed_category
from voltaic.operators import sketches
from voltaic.session import new_work_dir
from voltaic.sources.tables import read_landing


def approx_distinct_stations_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct stations per postcode district over all loads (HyperLogLog++, 1% standard error)."""
    rows = read_landing(spark, data_dir).withColumn("postcode_district", postcode_district("AddressInfo_Postcode"))
    rows = rows.where(F.col("postcode_district").isNotNull())
    return sketches.approx_distinct(rows, "postcode_district", "ID").withColumnRenamed("estimate", "est_stations")


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of power per speed tier (rank error at most 0.01%)."""
    rows = read_landing(spark, data_dir).withColumn("charger_speed_category", speed_category("conn_PowerKW"))
    q = sketches.approx_quantiles(rows, "charger_speed_category", "conn_PowerKW", [0.5, 0.9])
    return q.select(
        "charger_speed_category",
        F.col("n").cast("bigint").alias("n"),
        F.col("_q")[0].alias("p50_kw"),
        F.col("_q")[1].alias("p90_kw"),
    )


def operator_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.05, counters: int = 1000,
                           work_dir: str | None = None) -> DataFrame:
    """Operators holding at least ``share`` of all landing rows, with estimated row counts.

    One pass over the rows builds a Misra-Gries summary per partition
    (``counters`` entries each).  The summaries are written once, then merged
    by a distributed aggregation.  An estimate is at most N / (counters + 1)
    below the true count, so reporting every operator whose estimate reaches
    ``share * N - N / (counters + 1)`` misses none at ``share`` and admits
    none below ``share - 2 / (counters + 1)``.
    """
    work = work_dir or new_work_dir(spark, "heavy_hitters")
    sketches.heavy_hitter_summary(read_landing(spark, data_dir), "OperatorInfo_Title", counters).write.mode(
        "overwrite"
    ).parquet(f"{work}/summaries")
    summaries = spark.read.parquet(f"{work}/summaries")
    total = summaries.where("is_total").agg(F.sum("count")).collect()[0][0] or 0
    floor = share * total - total / (counters + 1)
    merged = summaries.where(~F.col("is_total")).groupBy("item").agg(F.sum("count").alias("est"))
    return merged.where(F.col("est") >= F.lit(floor)).where(F.col("est") > 0).select(
        F.col("item").alias("OperatorInfo_Title"), F.col("est").cast("double").alias("est_rows")
    )
