"""Daily runs that write only what they change.

A ``PartitionedTarget`` is a run store whose states share their unchanged
parts.  A state is a list of date partitions: for each date of first insertion,
the folder that holds its rows and a few figures about them.  A run

1. merges its rows with the current state and keeps the changed rows only, in
   a table of their own, each with the file and place of the row it replaces;
2. rewrites the dates those rows belong to, and no others;
3. lists the new folders beside the old ones of all other dates.

So a run costs one read of the target and writes in proportion to what
changed.  A row is stamped only when it changes, which keeps the instant of
each row's last change.  The target checks are decided from the listed figures,
without reading the target again.  Earlier states stay readable, since no
folder is ever written twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions.columns import utc_date
from voltaic.operators.merge import DELETE, INSERT, REVIVE, UNCHANGED, merge_snapshot
from voltaic.plans.runs import PlannedRun, TargetStore, replay
from voltaic.schema import TARGET_KEYS, TARGET_NAMES, TARGET_SCHEMA
from voltaic.session import new_work_dir
from voltaic.sources.layout import PARTITION_COL, read_state, write_partitioned_clustered
from voltaic.sources.tables import read_landing, read_snapshots, table_path

PART_SCHEMA = "part string, folder string, live long, null_station_id long, min_power_kw double"
CHANGE_SCHEMA = T.StructType([*TARGET_SCHEMA.fields, T.StructField("run_change", T.StringType()), T.StructField("_file", T.StringType()),
                              T.StructField("_row", T.LongType())])
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for NULL


def _attempt(seq: int) -> str:
    """A name for one attempt of a run, so that none writes where another did."""
    return f"run={seq}-{uuid.uuid4().hex[:12]}"


class PartitionedTarget(TargetStore):
    """A versioned target whose states share the date partitions that a run leaves alone (see module doc)."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._known_parts: tuple[str | None, list[dict]] = (None, [])  # the list read or written last

    def initialize(self, initial_path: str) -> None:
        """Start from an existing target table, copied once into date partitions.  No-op when the store already has runs."""
        if not self.entries():
            parts = self._write_parts(read_state(self.spark, initial_path))
            super().initialize(self._write_list(parts, _attempt(0)))

    def initialize_empty(self) -> None:
        if not self.entries():
            super().initialize(self._empty_state(0))

    def _empty_state(self, seq: int) -> str:
        return self._write_list([], _attempt(seq))

    # -- lists of partitions ---------------------------------------------
    def parts(self, seq: int | None = None) -> list[dict]:
        """The partitions of the current state, or of the one after run ``seq``: one entry a date."""
        return self._parts_at(self.current_path() if seq is None else next(e for e in self.entries() if e["seq"] == seq)["state_path"])

    def _parts_at(self, path: str) -> list[dict]:
        if self._known_parts[0] != path:
            self._known_parts = path, [r.asDict() for r in self.spark.read.schema(PART_SCHEMA).parquet(path).collect()]
        return self._known_parts[1]

    def _write_list(self, parts: list[dict], attempt: str) -> str:
        path = f"{self.root}/lists/{attempt}"
        self.spark.createDataFrame(parts, PART_SCHEMA).coalesce(1).write.parquet(path)
        self._known_parts = path, parts
        return path

    def _write_parts(self, rows: DataFrame) -> list[dict]:
        """Write target rows into a new folder and describe its partitions."""
        folder = self.new_folder("parts")
        write_partitioned_clustered(rows, folder, mode="errorifexists")
        written = self.spark.read.schema(T.StructType([*TARGET_SCHEMA.fields, T.StructField(PARTITION_COL, T.DateType())])).parquet(folder)
        part = F.concat(F.lit(f"{PARTITION_COL}="), F.coalesce(F.col(PARTITION_COL).cast("string"), F.lit(NO_DATE)))
        described = written.groupBy(part.alias("part")).agg(
            F.count_if(~F.col("source_deleted_flag")).alias("live"), F.count_if(F.col("station_id").isNull()).alias("null_station_id"),
            F.min("power_kw").alias("min_power_kw"))
        return [{**r.asDict(), "folder": folder} for r in described.collect()]

    def _read_parts(self, parts: list[dict]) -> DataFrame:
        """The rows of some partitions, each with its file and place there."""
        if not parts:
            return self.spark.createDataFrame([], CHANGE_SCHEMA).drop("run_change")
        rows = self.spark.read.schema(TARGET_SCHEMA).parquet(*[f"{p['folder']}/{p['part']}" for p in parts])
        return rows.select(*TARGET_NAMES, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))

    def current(self) -> DataFrame:
        return self._read_parts(self.parts()).select(*TARGET_NAMES)

    def state_at(self, seq: int) -> DataFrame:
        return self._read_parts(self.parts(seq)).select(*TARGET_NAMES)

    # -- changes ---------------------------------------------------------
    def changed_rows(self) -> DataFrame:
        """The rows that each applied run changed, with ``run_at`` and what it did to them (``run_change``), in one scan."""
        schema = T.StructType(CHANGE_SCHEMA.fields[:-2])
        # A run's changes have the name of its list.
        paths = [f"{self.root}/changes/{e['state_path'].rsplit('/', 1)[1]}" for e in self.entries() if e["gate_passed"] and e["run_at_micros"] is not None]
        changes = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return changes.withColumn("run_at", F.col("updated_at"))

    def _merged_state(self, run: PlannedRun, source: DataFrame, prev_path: str, seq: int) -> tuple[str, dict]:
        parts = self._parts_at(prev_path)
        merged = merge_snapshot(self._read_parts(parts), source, run.run_at_micros, stamp_all=False, carry=("_file", "_row"))
        changes = merged.where(~F.col("run_change").isin(*UNCHANGED))
        if run.held is not None:
            held = run.held.select(*TARGET_KEYS, F.lit(DELETE).alias("run_change"))
            changes = changes.join(held, [*TARGET_KEYS, "run_change"], "left_anti")
        attempt = _attempt(seq)
        path = f"{self.root}/changes/{attempt}"
        changes.select(*CHANGE_SCHEMA.names).write.parquet(path)
        changes = self.spark.read.schema(CHANGE_SCHEMA).parquet(path)

        # One row per date and kind of change.
        date = F.coalesce(utc_date("inserted_at").cast("string"), F.lit(NO_DATE))
        counts = changes.groupBy(date.alias("date"), "run_change").count().collect()
        changed = {f"{PARTITION_COL}={r['date']}" for r in counts}
        kept = [p for p in parts if p["part"] not in changed]
        if changed:
            old = self._read_parts([p for p in parts if p["part"] in changed])
            left = old.join(changes.where("_file IS NOT NULL").select("_file", "_row"), ["_file", "_row"], "left_anti")
            kept += self._write_parts(left.select(*TARGET_NAMES).unionByName(changes.select(*TARGET_NAMES)))

        done = {kind: sum(r["count"] for r in counts if r["run_change"] == kind) for kind in (INSERT, DELETE, REVIVE)}
        powers = [p["min_power_kw"] for p in kept if p["min_power_kw"] is not None]
        return self._write_list(kept, attempt), {
            "null_station_id": sum(p["null_station_id"] for p in kept), "min_power_kw": min(powers, default=None),
            "inserted": done[INSERT], "deleted": done[DELETE], "revived": done[REVIVE],
            # All live rows came with the run; those that are not new were matched.
            "updated": sum(p["live"] for p in kept) - done[INSERT]}


def incremental_store(spark: SparkSession, data_dir: str, work_dir: str | None = None, until_micros: int | None = None) -> PartitionedTarget:
    """Apply every landing load and snapshot of a folder by its changes.  The same ``work_dir`` resumes after the last logged run."""
    store = PartitionedTarget(spark, work_dir or new_work_dir(spark, "incremental"))
    store.initialize(table_path(data_dir, "target_state"))
    replay(store, read_landing(spark, data_dir), read_snapshots(spark, data_dir), until_micros)
    return store


def incremental_target_update(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The target after all runs, with the instant of each row's last change."""
    return incremental_store(spark, data_dir, work_dir).current()
