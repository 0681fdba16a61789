"""Gated daily runs over a versioned target.

A ``TargetStore`` is a folder holding

* ``states/run=<seq>-<attempt>``: the full target after each applied run, partitioned by
  UTC date of first insertion and clustered by postcode district then status,
  with a ``run_change`` column telling what that run did to each row;
* ``runlog``: an append-only Parquet log with one row per attempted run - its
  instant, gate outcome, failed checks, change counts and the state that is
  current after it.

A run is published by appending its log row after its state folder is
complete and its target checks passed, so readers never see a half-written
or failing state, and a stopped job resumes after the last logged run.  Each
state folder is new: no plan ever overwrites the path it reads.

The landing gate (``LANDING_CHECKS``) runs on the run's rows before the
merge; the target checks and the change counts are taken from three columns
of the new state once it is written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.operators.filters import filter_box
from voltaic.operators.flatten import flatten_snapshot, snapshot_of
from voltaic.operators.merge import DELETE, INSERT, REVIVE, SAME, UPDATE, landing_source, merge_holding, merge_snapshot
from voltaic.operators.quality import LANDING_CHECKS, TARGET_CHECKS, evaluate, failed_check_names
from voltaic.schema import TARGET_NAMES
from voltaic.sources.layout import archive_partition, read_state, replace_table, write_partitioned_clustered

RUNLOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("run_at_micros", T.LongType()),
        T.StructField("gate_passed", T.BooleanType()),
        T.StructField("failed_checks", T.ArrayType(T.StringType())),
        T.StructField("state_path", T.StringType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("deleted", T.LongType()),
        T.StructField("revived", T.LongType()),
        T.StructField("on_time", T.LongType()),
        T.StructField("late", T.LongType()),
    ]
)


def micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


@dataclass(frozen=True)
class PlannedRun:
    """One run to apply: identity, kind, instant (µs since epoch) and a factory of its landing-layout rows."""

    run_id: str
    source: str
    run_at_micros: int
    rows: Callable[[], DataFrame]
    ds: str | None = None
    archive: bool = False
    gate_failures: tuple[str, ...] | None = None
    held: DataFrame | None = None  # keys, each once, whose target rows stay as they are if the run lacks them
    single: bool = False  # known to have one row per merge key


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class TargetStore:
    """Versioned target state with an append-only run log (see module doc)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/runlog"
        self.landing_path = f"{self.root}/landing"
        self.archive_path = f"{self.root}/archive"
        self._entries: list[dict] | None = None

    # -- log -------------------------------------------------------------
    def log(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.log_path)

    def entries(self) -> list[dict]:
        """Logged runs, oldest first.  The log has one small row per run.

        Read from storage once per store object (which is how a restarted
        job resumes) and then kept in step with this object's own appends.
        """
        if self._entries is None:
            log = self.log()
            self._entries = [] if log is None else [r.asDict() for r in log.orderBy("seq").collect()]
        return list(self._entries)

    def _append(self, entry: dict) -> None:
        row = [entry.get(f.name) for f in RUNLOG_SCHEMA.fields]
        self.spark.createDataFrame([row], RUNLOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self.entries()
        self._entries.append(dict(zip(RUNLOG_SCHEMA.fieldNames(), row)))

    def initialize(self, initial_path: str) -> None:
        """Start from an existing target table (not copied).  No-op when the store already has runs."""
        if self.entries():
            return
        self._append({"seq": 0, "run_id": "initial", "source": "initial", "gate_passed": True,
                      "failed_checks": [], "state_path": initial_path, "inserted": 0, "updated": 0,
                      "deleted": 0, "revived": 0})

    def initialize_empty(self) -> None:
        """Start from an empty target."""
        if not self.entries():
            self.initialize(self._empty_state(0))

    def _empty_state(self, seq: int) -> str:
        path = f"{self.root}/states/run={seq}-{uuid.uuid4().hex[:12]}"
        write_partitioned_clustered(self.spark.createDataFrame([], _target_with_change_schema()), path, mode="errorifexists")
        return path

    def reset(self) -> None:
        """Replace the current target with an empty one; earlier states stay readable."""
        seq = self.entries()[-1]["seq"] + 1 if self.entries() else 0
        self._append({"seq": seq, "run_id": f"reset:{seq}", "source": "reset", "gate_passed": True, "failed_checks": [],
                      "state_path": self._empty_state(seq), "inserted": 0, "updated": 0, "deleted": 0, "revived": 0})

    def new_folder(self, name: str) -> str:
        """A folder for tables that go with a run, under the store and not used before."""
        return f"{self.root}/{name}/{uuid.uuid4().hex[:12]}"

    def current_path(self) -> str:
        entries = self.entries()
        if not entries:
            raise RuntimeError("target store is not initialised")
        return entries[-1]["state_path"]

    def current(self) -> DataFrame:
        return read_state(self.spark, self.current_path())

    def landed(self) -> DataFrame:
        """The landing table: the rows of the last run that refreshed it."""
        return self.spark.read.parquet(self.landing_path)

    def state_at(self, seq: int) -> DataFrame:
        entry = next(e for e in self.entries() if e["seq"] == seq)
        return read_state(self.spark, entry["state_path"])

    def changed_rows(self) -> DataFrame:
        """The target rows of every applied run with ``run_at`` and what the run did to them (``run_change``), in one scan."""
        schema = _target_with_change_schema()
        runs = [e for e in self.entries() if e["seq"] > 0 and e["gate_passed"]]
        if not runs:
            return self.spark.createDataFrame([], schema).withColumn("run_at", F.col("updated_at"))
        # Every run stamps its instant on all rows of its state.
        states = self.spark.read.schema(schema).option("basePath", f"{self.root}/states").parquet(*[e["state_path"] for e in runs])
        return states.select(*schema.names, F.col("updated_at").alias("run_at"))

    # -- running ---------------------------------------------------------
    def apply(self, run: PlannedRun, on_time: int | None = None, late: int | None = None, again: bool = False,
              instead_of: str | None = None) -> dict:
        """Gate, merge, check, archive and publish one run.  Returns its log entry.

        A run that is logged already is not repeated, unless ``again`` asks for
        it: then its rows are merged into the current state and its archive
        date is replaced.  ``instead_of`` names an earlier run whose changes this
        one undoes if it passes: its rows are merged into the state before that
        run.  The log entry comes last, so a run that was stopped
        before it is done anew as a whole.
        """
        done = {e["run_id"]: e for e in self.entries()}
        if run.run_id in done and not again:
            return done[run.run_id]
        entries = self.entries()
        prev_path = entries[-1]["state_path"]
        seq = entries[-1]["seq"] + 1
        rows = run.rows()
        if run.archive:
            # Full refresh of the landing table; later steps read the landed rows.
            replace_table(rows, self.landing_path)
            rows = self.landed()

        entry = {"seq": seq, "run_id": run.run_id, "source": run.source, "run_at_micros": run.run_at_micros,
                 "inserted": 0, "updated": 0, "deleted": 0, "revived": 0, "on_time": on_time, "late": late}
        if run.gate_failures is not None and not run.archive:
            failed = list(run.gate_failures)
        else:
            failed = failed_check_names(evaluate(rows, LANDING_CHECKS))
        if failed:
            self._append({**entry, "gate_passed": False, "failed_checks": failed, "state_path": prev_path})
            return self.entries()[-1]

        base_path = prev_path if instead_of is None else next(
            before["state_path"] for before, e in zip(entries, entries[1:]) if e["run_id"] == instead_of)
        new_path, metrics = self._merged_state(run, landing_source(rows, run.single), base_path, seq)
        target_failed = _target_failures(metrics)
        if target_failed:
            self._append({**entry, "gate_passed": False, "failed_checks": target_failed, "state_path": prev_path})
        else:
            if run.archive and run.ds:
                archive_partition(rows, self.archive_path, run.ds)
            counts = {k: int(metrics[k]) for k in ("inserted", "updated", "deleted", "revived")}
            self._append({**entry, **counts, "gate_passed": True, "failed_checks": [], "state_path": new_path})
        return self.entries()[-1]

    def _merged_state(self, run: PlannedRun, source: DataFrame, prev_path: str, seq: int) -> tuple[str, dict]:
        """Write the state after merging ``source``; return its path, the values the target checks judge and the change counts."""
        target = read_state(self.spark, prev_path)
        if run.held is None:
            merged = merge_snapshot(target, source, run.run_at_micros)
        else:
            merged = merge_holding(target, source, run.run_at_micros, run.held)
        # Every attempt gets its own folder, so nothing is ever overwritten or
        # deleted; an attempt that never reaches the log is simply not used.
        new_path = f"{self.root}/states/run={seq}-{uuid.uuid4().hex[:12]}"
        write_partitioned_clustered(merged, new_path, mode="errorifexists")
        change = F.col("run_change")
        return new_path, self.spark.read.schema(_target_with_change_schema()).parquet(new_path).agg(
            F.count_if(F.col("station_id").isNull()).alias("null_station_id"),
            F.min("power_kw").alias("min_power_kw"),
            F.count_if(change == INSERT).alias("inserted"),
            F.count_if(change.isin(UPDATE, SAME, REVIVE)).alias("updated"),
            F.count_if(change == DELETE).alias("deleted"),
            F.count_if(change == REVIVE).alias("revived"),
        ).first().asDict()

    def apply_all(self, runs: Sequence[PlannedRun]) -> list[dict]:
        """Apply runs in instant order, skipping those already logged (resume after a stop)."""
        for run in sorted(runs, key=lambda r: (r.run_at_micros, r.run_id)):
            self.apply(run)
        return self.entries()


def _target_failures(metrics: dict) -> list[str]:
    """Target checks decided from the metrics of a written state."""
    failed = []
    values = {"station_id:null_check": metrics.get("null_station_id"), "power_kw:min": metrics.get("min_power_kw")}
    for check in TARGET_CHECKS:
        value = values[check.name]
        ok = value is not None and (
            (check.comparator == "equal_to" and value == check.threshold)
            or (check.comparator == "geq_to" and value >= check.threshold)
        )
        if not ok:
            failed.append(check.name)
    return sorted(failed)


def _target_with_change_schema() -> T.StructType:
    from voltaic.schema import TARGET_SCHEMA

    return T.StructType([*TARGET_SCHEMA.fields, T.StructField("run_change", T.StringType())])


# -- planning runs from the tables --------------------------------------------

def landing_runs(landing: DataFrame) -> list[PlannedRun]:
    """One run per landing load (distinct insert_datetime); the load list is tiny (one row per load)."""
    loads = landing.select(F.unix_micros("insert_datetime").alias("t")).distinct().collect()
    runs = []
    for r in sorted(x["t"] for x in loads):
        runs.append(
            PlannedRun(
                run_id=f"landing:{r}",
                source="landing",
                run_at_micros=r,
                rows=(lambda t=r: landing.where(F.col("insert_datetime") == F.timestamp_micros(F.lit(t)))),
            )
        )
    return runs


def snapshot_runs(docs: DataFrame, archive: bool = True) -> list[PlannedRun]:
    """One run per snapshot_ds, its rows flattened from every document of that date."""
    found = docs.groupBy("snapshot_ds").agg(F.min(F.unix_micros("fetched_at")).alias("t")).collect()
    runs = []
    for r in sorted(found, key=lambda x: x["snapshot_ds"]):
        ds = r["snapshot_ds"].isoformat()
        runs.append(
            PlannedRun(
                run_id=f"snapshot:{ds}",
                source="snapshot",
                run_at_micros=r["t"],
                rows=(lambda d=ds: flatten_snapshot(snapshot_of(docs, d))),
                ds=ds,
                archive=archive,
            )
        )
    return runs


def gate_failures_by_run(rows: DataFrame) -> dict[str, tuple[str, ...]]:
    """Landing-gate failures of many runs at once: one grouped aggregation over rows carrying ``_run_id``.

    A run's gate depends only on its own rows, so the gates of a whole replay
    are decided by one job; only the small report reaches the driver.  A run
    without rows is not in the report.
    """
    report = evaluate(rows, LANDING_CHECKS, by=["_run_id"])
    failed: dict[str, list[str]] = {}
    for r in report.select("_run_id", "check", "passed").collect():
        failed.setdefault(r["_run_id"], [])
        if not r["passed"]:
            failed[r["_run_id"]].append(r["check"])
    return {t: tuple(sorted(v)) for t, v in failed.items()}


def replay(store: TargetStore, landing: DataFrame, docs: DataFrame, until_micros: int | None = None) -> list[dict]:
    """Apply every landing load, then every snapshot, in instant order (optionally up to an instant).

    The replay rebuilds the target: snapshot rows are merged straight from
    the flattened documents, without refreshing a landing copy or archive.
    """
    runs = landing_runs(landing) + snapshot_runs(docs)
    logged = {e["run_id"] for e in store.entries()}
    runs = [r for r in runs if r.run_id not in logged and (until_micros is None or r.run_at_micros <= until_micros)]
    if not runs:
        return store.entries()
    loads = landing.withColumn("_run_id", F.concat(F.lit("landing:"), F.unix_micros("insert_datetime")))
    days = flatten_snapshot(docs, carry=("snapshot_ds",)).withColumn("_run_id", F.concat(F.lit("snapshot:"), "snapshot_ds"))
    # A run without rows has no gate here and is judged, and rejected, when it is applied.
    gates = gate_failures_by_run(loads) | gate_failures_by_run(days)
    passed = [r.run_id for r in runs if gates.get(r.run_id) == ()]
    # The merges read no last-verified text, but one that is no instant stops the replay.
    filter_box(days).where(F.col("_run_id").isin(passed)).agg(F.max("DateLastVerified")).collect()
    # The checks let no connector id be missing or recur, so the rows that passed them have different keys.
    return store.apply_all([replace(r, archive=False, gate_failures=gates.get(r.run_id), single=r.run_id in passed) for r in runs])


def log_frame(store: TargetStore) -> DataFrame:
    """The run log with instants as timestamps, excluding the initial entry."""
    log = store.log()
    return log.where(F.col("seq") > 0).withColumn("run_at", F.timestamp_micros("run_at_micros"))
