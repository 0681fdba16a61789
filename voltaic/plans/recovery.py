"""Jobs that mend the target's history: days with late documents, and runs that failed on a few broken rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.columns import utc_date
from voltaic.operators.flatten import flatten_snapshot, snapshot_of
from voltaic.operators.quality import repeated_ids, row_reasons
from voltaic.plans.runs import PlannedRun, TargetStore, landing_runs, snapshot_runs
from voltaic.schema import LANDING_KEYS, LANDING_NAMES, TARGET_KEYS
from voltaic.session import new_work_dir
from voltaic.sources.tables import read_landing, read_snapshots, table_path


def backfill(store: TargetStore, docs: DataFrame) -> None:
    """Apply every snapshot date with the documents that came in time, then again with its late ones in place of that run.

    A document is late when it arrives at or after the next date's extract.
    Every attempt is logged; one that fails a check replaces nothing.  The
    archive holds the rows of the attempt that stands.  Attempts that are
    logged already are not made again.
    """
    days = snapshot_runs(docs)
    newest = {r[0].isoformat(): r[1] for r in docs.groupBy("snapshot_ds").agg(F.max(F.unix_micros("received_at"))).collect()}
    for day, following in zip(days, [*days[1:], None]):
        if following is None or newest[day.ds] < following.run_at_micros:
            store.apply(day)
            continue
        on_time = F.col("received_at") < F.timestamp_micros(F.lit(following.run_at_micros))
        first = replace(day, run_id=f"{day.run_id}:on-time", rows=lambda d=day.ds, c=on_time: flatten_snapshot(snapshot_of(docs, d).where(c)))
        store.apply(first)
        store.apply(day, instead_of=first.run_id)


def backfill_late_documents(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The target as if no document had been late."""
    store = TargetStore(spark, work_dir or new_work_dir(spark, "backfill"))
    store.initialize(table_path(data_dir, "target_state"))
    backfill(store, read_snapshots(spark, data_dir))
    return store.current()


def each_row_once(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """A load's rows without exact repeats, and the ``repeated_ids`` that are left.

    A repeat shares its connector id, so only rows whose id recurs are compared.
    These and their ids are stored under ``path``: then Spark knows how few they
    are and leaves the other rows where they are.
    """
    spark, key = rows.sparkSession, ["insert_datetime", "conn_ID"]
    rows.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).count().where("count > 1").drop("count").write.parquet(f"{path}/recurring_ids")
    recurring = spark.read.parquet(f"{path}/recurring_ids")
    same = F.col(key[0]).eqNullSafe(F.col(f"_{key[0]}")) & F.col(key[1]).eqNullSafe(F.col(f"_{key[1]}"))
    rows.join(recurring, same, "left_semi").distinct().write.parquet(f"{path}/recurring_rows")
    compared = spark.read.parquet(f"{path}/recurring_rows")
    repeated_ids(compared).write.parquet(f"{path}/repeated_ids")
    return rows.join(recurring, same, "left_anti").unionByName(compared), spark.read.parquet(f"{path}/repeated_ids")


def corrected(store: TargetStore, run: PlannedRun) -> PlannedRun:
    """``run`` without repeated rows and without the rows that break a rule, which go to a table of their own."""
    folder = store.new_folder("corrected")
    path = f"{folder}/rows"
    outcome = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("set_aside"))
    rows, repeated = each_row_once(run.rows(), folder)
    row_reasons(rows, repeated=repeated).withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    judged = store.spark.read.parquet(path)
    aside = judged.where("outcome = 'set_aside'").select(*[F.col(a).alias(b) for a, b in zip(LANDING_KEYS, TARGET_KEYS)]).dropna().distinct()
    aside.write.parquet(f"{folder}/keys_set_aside")
    return replace(run, run_id=f"{run.run_id}:corrected", rows=lambda: judged.where("outcome = 'clean'").select(*LANDING_NAMES),
                   gate_failures=None, held=store.spark.read.parquet(f"{folder}/keys_set_aside"))


def replay_with_reruns(store: TargetStore, landing: DataFrame, docs: DataFrame) -> None:
    """Apply every load and snapshot in order; one that fails a check runs again on corrected rows before the next."""
    runs = [replace(r, ds=r.ds or _utc_day(store.spark, r.run_at_micros), archive=True) for r in landing_runs(landing) + snapshot_runs(docs)]
    for run in sorted(runs, key=lambda r: (r.run_at_micros, r.run_id)):
        logged = {e["run_id"] for e in store.entries()}
        if not store.apply(run)["gate_passed"] and f"{run.run_id}:corrected" not in logged:
            # An attempt made just now has left its rows in the landing table; after a restart others may stand there.
            store.apply(corrected(store, run if run.run_id in logged else replace(run, rows=store.landed)))


def _utc_day(spark: SparkSession, micros: int) -> str:
    return spark.range(1).select(utc_date(F.timestamp_micros(F.lit(micros))).cast("string")).first()[0]


def rerun_failed_runs(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The target after a replay in which a few broken rows no longer cost a whole day."""
    store = TargetStore(spark, work_dir or new_work_dir(spark, "reruns"))
    store.initialize(table_path(data_dir, "target_state"))
    replay_with_reruns(store, read_landing(spark, data_dir), read_snapshots(spark, data_dir))
    return store.current()
