"""How long connector outages last, with those still open counted for as long as they were watched.

Leaving open outages out would favour operators that repair nothing.  The
product-limit estimate counts each one among those at risk up to its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.functions.columns import utc_date
from voltaic.operators.history import run_rows
from voltaic.sources.tables import read_landing, read_snapshots


def outages(rows: DataFrame) -> DataFrame:
    """Outages of connectors that were up before: ``(OperatorInfo_Title, days, is_repaired)``.

    ``rows`` are landing rows with ``run_at``.  A connector is up in a run if
    any of its rows there is operational; runs without it are skipped.
    """
    operator = F.when(F.count("*") == F.count("OperatorInfo_Title"), F.min("OperatorInfo_Title"))
    runs = rows.where("conn_ID IS NOT NULL").groupBy("conn_ID", "run_at").agg(
        operator.alias("OperatorInfo_Title"), F.bool_or(F.coalesce("conn_StatusType_IsOperational", F.lit(False))).alias("up"))
    in_order = Window.partitionBy("conn_ID").orderBy("run_at")
    later = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    seen = runs.select("*", F.lag("up").over(in_order).alias("was_up"), F.min(F.when(F.col("up"), F.col("run_at"))).over(later).alias("repaired_at"),
                       F.max("run_at").over(later).alias("last_run"))
    days = F.date_diff(utc_date(F.coalesce("repaired_at", "last_run")), utc_date("run_at")).cast("long")
    return seen.where("was_up AND NOT up").select("OperatorInfo_Title", days.alias("days"), F.col("repaired_at").isNotNull().alias("is_repaired"))


def outage_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operator and length in days: outages at risk, those repaired then, and the share still out afterwards."""
    by_days = outages(run_rows(read_landing(spark, data_dir), read_snapshots(spark, data_dir))).groupBy("OperatorInfo_Title", "days").agg(
        F.count("*").alias("ending"), F.count_if("is_repaired").alias("repaired"))
    operator = Window.partitionBy("OperatorInfo_Title")
    at_risk = by_days.withColumn("at_risk", F.sum("ending").over(operator.orderBy(F.desc("days"))))
    left = F.collect_list(1 - F.col("repaired") / F.col("at_risk")).over(operator.orderBy("days"))
    return at_risk.select("OperatorInfo_Title", "days", "at_risk", "repaired", F.aggregate(left, F.lit(1.0), lambda a, b: a * b).alias("still_out"))
