"""Alerts on runs that fail their checks or whose data departs from the last good run.

A cause that lasts for several runs is one incident: one alert is recorded when
it opens and one when it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.operators.history import run_rows
from voltaic.plans.history import replayed_store
from voltaic.plans.runs import TargetStore, read_if_exists
from voltaic.schema import LANDING_NAMES
from voltaic.sources.tables import read_landing, read_snapshots

WATCHED = [c for c in LANDING_NAMES if c != "insert_datetime"]
LEAST_SHIFT = 0.1


def value_shares(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per run and column the share of rows that hold each value: ``(run_at, nth_column, value, share)``.

    A column is named by its place in ``columns`` and a value by a 64-bit hash,
    so no texts are moved; NULL is a value.
    """
    values = F.posexplode(F.array(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in columns])).alias("nth_column", "value")
    sizes = rows.groupBy("run_at").agg(F.count("*").alias("rows"))
    counts = rows.select("run_at", values).groupBy("run_at", "nth_column", "value").agg(F.count("*").alias("n"))
    return counts.join(F.broadcast(sizes), "run_at").select("run_at", "nth_column", "value", (F.col("n") / F.col("rows")).alias("share"))


def shifts(rows: DataFrame, compared: DataFrame, columns: list[str] = WATCHED) -> DataFrame:
    """How far each column of a run lies from the run it is compared with: ``(run_at, column_name, distance)``.

    ``compared`` has one row per run, with ``run_at`` and ``with_run``.  The
    distance is the share of rows that would have to change their value.  Runs
    without rows have no shares and are left out.
    """
    # The shares of a value meet in one task, once for all runs; there each one counts for its own run and for those compared with that run.
    shares = value_shares(rows, columns).repartition("nth_column", "value")
    places = compared.select(F.col("run_at").alias("of"), "run_at", F.lit(True).alias("own")).unionByName(
        compared.select("run_at", F.col("with_run").alias("of"), F.lit(False).alias("own")))
    own, other = F.when(F.col("own"), F.col("share")), F.when(~F.col("own"), F.col("share"))
    met = shares.withColumnRenamed("run_at", "of").join(F.broadcast(places), "of").groupBy("run_at", "nth_column", "value").agg(
        F.sum(own).alias("here"), F.sum(other).alias("there"))
    change = F.abs(F.coalesce("here", F.lit(0.0)) - F.coalesce("there", F.lit(0.0)))
    distances = met.groupBy("run_at", "nth_column").agg((F.sum(change) / 2).alias("distance"), F.count("here").alias("here"), F.count("there").alias("there"))
    names = F.array(*[F.lit(c) for c in columns])
    return distances.where("here > 0 AND there > 0").select("run_at", names[F.col("nth_column")].alias("column_name"), "distance")


def incidents(causes: DataFrame, runs: DataFrame) -> DataFrame:
    """Longest sequences of consecutive runs with the same cause: ``(cause, opened_at, closed_at, runs)``.

    ``causes`` has ``run_at`` and ``cause``, ``runs`` every ``run_at`` with its
    number ``nth``.  An incident closes at the next run, which lacks the cause.
    """
    numbered = causes.distinct().join(F.broadcast(runs), "run_at")
    island = F.col("nth") - F.row_number().over(Window.partitionBy("cause").orderBy("nth"))
    found = numbered.withColumn("island", island).groupBy("cause", "island").agg(
        F.min("run_at").alias("opened_at"), (F.max("nth") + 1).alias("nth"), F.count("*").alias("runs"))
    return found.join(F.broadcast(runs.withColumnRenamed("run_at", "closed_at")), "nth", "left").select("cause", "opened_at", "closed_at", "runs")


def record_alerts(found: DataFrame, path: str) -> DataFrame:
    """Append the alerts of incidents that are not recorded yet; return all: ``(at, cause, event)``."""
    spark = found.sparkSession
    alerts = found.select(F.col("opened_at").alias("at"), "cause", F.lit("opened").alias("event")).unionByName(
        found.where("closed_at IS NOT NULL").select(F.col("closed_at").alias("at"), "cause", F.lit("closed").alias("event")))
    earlier = read_if_exists(spark, path)
    new = alerts if earlier is None else alerts.join(earlier, ["at", "cause", "event"], "left_anti")
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def alert_report(store: TargetStore, rows: DataFrame, least_shift: float = LEAST_SHIFT) -> DataFrame:
    """Incidents of all logged runs, by failed checks and by shifts from the last earlier run that passed.

    ``rows`` are the runs' landing rows with ``run_at``.  New alerts are
    appended to the folder ``alerts`` of the store.
    """
    spark = store.spark
    log = sorted((e for e in store.entries() if e["run_at_micros"]), key=lambda e: e["seq"])
    compared, good = [], None
    for e in log:
        if good is not None:
            compared.append((e["run_at_micros"], good))
        good = e["run_at_micros"] if e["gate_passed"] else good

    def frame(values: list[tuple], names: str) -> DataFrame:
        df = spark.createDataFrame(values, names)
        return df.withColumns({c: F.timestamp_micros(c) for c in ("run_at", "with_run") if c in df.columns})

    moved = shifts(rows, frame(compared, "run_at long, with_run long")).where(F.col("distance") > least_shift)
    failed = frame([(e["run_at_micros"], check) for e in log for check in e["failed_checks"]], "run_at long, cause string")
    causes = failed.unionByName(moved.select("run_at", F.concat("column_name", F.lit(":shift")).alias("cause")))
    path = store.new_folder("incidents")
    incidents(causes, frame([(e["run_at_micros"], i) for i, e in enumerate(log)], "run_at long, nth long")).write.parquet(path)
    found = spark.read.parquet(path)
    record_alerts(found, f"{store.root}/alerts")
    return found


def run_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Incidents over the replay of all runs."""
    store = replayed_store(spark, data_dir, work_dir)
    return alert_report(store, run_rows(read_landing(spark, data_dir), read_snapshots(spark, data_dir)))
