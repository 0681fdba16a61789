"""Apply station snapshots as their documents arrive.

Documents stream in from an inbox folder in arrival (``received_at``) order.
A snapshot date is complete once a document of a later date arrives, or when
the stream is drained.  A complete snapshot is applied exactly once, in date
order, as a gated daily run on a ``TargetStore`` - with its on-time documents
only: a document is late when it arrives at or after the fetched_at of the
next snapshot date, and late documents are counted, not applied.

Exactly-once across restarts comes from three idempotent pieces: the stream
checkpoint records which inbox files were consumed; each micro-batch is
written to its own ``buffer/batch=<id>`` folder (a replayed batch rewrites the
same folder); and the store skips runs already in its log.

Each batch also adds one row per snapshot date to a small index, so finding
complete dates never rescans the buffer, and the buffer is partitioned by
snapshot date, so applying one date reads only that date's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators.flatten import flatten_snapshot
from voltaic.plans.runs import PlannedRun, TargetStore, read_if_exists


class SnapshotIngest:
    """State and steps of the snapshot stream (see module doc)."""

    def __init__(self, spark: SparkSession, work_dir: str, initial_target: str):
        self.spark = spark
        self.work = work_dir.rstrip("/")
        self.buffer_path = f"{self.work}/buffer"
        self.dates_path = f"{self.work}/dates"
        self.store = TargetStore(spark, f"{self.work}/store")
        self.store.initialize(initial_target)

    def buffer(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.buffer_path)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the batch's documents (by snapshot date) and a one-row-per-date index of what arrived.

        A file without documents makes an empty batch, which completes nothing.
        """
        if batch.isEmpty():
            return
        batch.write.mode("overwrite").partitionBy("snapshot_ds").parquet(f"{self.buffer_path}/batch={batch_id}")
        self.spark.read.parquet(f"{self.buffer_path}/batch={batch_id}").groupBy("snapshot_ds").agg(
            F.min(F.unix_micros("fetched_at")).alias("t")
        ).write.mode("overwrite").parquet(f"{self.dates_path}/batch={batch_id}")
        self.apply_complete(final=False)

    def _dates(self) -> list[dict]:
        """Seen snapshot dates with their run instant, from the small per-batch index."""
        index = read_if_exists(self.spark, self.dates_path)
        if index is None:
            return []
        rows = index.groupBy("snapshot_ds").agg(F.min("t").alias("t")).collect()
        return sorted(({"ds": r["snapshot_ds"].isoformat(), "t": r["t"]} for r in rows), key=lambda r: r["ds"])

    def apply_complete(self, final: bool) -> None:
        """Apply every complete snapshot not applied yet, oldest first."""
        buf = self.buffer()
        if buf is None:
            return
        dates = self._dates()
        applied = {e["run_id"] for e in self.store.entries()}
        for i, day in enumerate(dates):
            nxt = dates[i + 1] if i + 1 < len(dates) else None
            if nxt is None and not final:
                break
            run_id = f"snapshot:{day['ds']}"
            if run_id in applied:
                continue
            docs = buf.where(F.col("snapshot_ds") == F.lit(day["ds"]).cast("date"))
            on_time = (F.col("received_at") < F.timestamp_micros(F.lit(nxt["t"]))) if nxt else F.lit(True)
            counts = docs.agg(F.count_if(on_time).alias("on_time"), F.count(F.lit(1)).alias("all")).collect()[0]
            run = PlannedRun(run_id=run_id, source="snapshot", run_at_micros=day["t"],
                             rows=lambda d=docs.where(on_time): flatten_snapshot(d), ds=day["ds"], archive=True)
            self.store.apply(run, on_time=int(counts["on_time"]), late=int(counts["all"] - counts["on_time"]))

    def late_counts(self) -> DataFrame:
        """Late documents per snapshot date over everything that arrived, repeats counted each time."""
        buf = self.buffer()
        dates = self._dates()
        nxt = {d["ds"]: (dates[i + 1]["t"] if i + 1 < len(dates) else None) for i, d in enumerate(dates)}
        rows = [(d, t) for d, t in nxt.items()]
        cut = self.spark.createDataFrame(rows, "ds string, next_micros bigint").select(
            F.col("ds").cast("date").alias("snapshot_ds"), "next_micros"
        )
        return (
            buf.join(F.broadcast(cut), "snapshot_ds")
            .groupBy("snapshot_ds")
            .agg(
                F.count_if(F.col("next_micros").isNotNull() & (F.unix_micros("received_at") >= F.col("next_micros"))).alias("late"),
                F.count_if(F.col("next_micros").isNull() | (F.unix_micros("received_at") < F.col("next_micros"))).alias("on_time"),
            )
        )


def ingest_snapshot_stream(spark: SparkSession, inbox: str, initial_target: str, work_dir: str,
                           files_per_batch: int = 1, end_of_stream: bool = True) -> SnapshotIngest:
    """Drain the inbox (available-now trigger), applying each complete snapshot once; returns the ingest state.

    With ``end_of_stream`` the newest snapshot counts as complete once the
    inbox is drained; otherwise the job only stops and a later call with the
    same ``work_dir`` continues where it left off.
    """
    ingest = SnapshotIngest(spark, work_dir, initial_target)
    schema = spark.read.parquet(inbox).schema
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox)
    )
    query = (
        stream.writeStream.foreachBatch(ingest.on_batch)
        .option("checkpointLocation", f"{ingest.work}/stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if end_of_stream:
        ingest.apply_complete(final=True)
    return ingest


def snapshot_change_counts(ingest: SnapshotIngest) -> DataFrame:
    """Per applied snapshot date: on-time and late documents, gate outcome and change counts."""
    log = ingest.store.log().where(F.col("source") == "snapshot")
    runs = log.select(
        F.regexp_extract("run_id", r"snapshot:(.*)", 1).cast("date").alias("snapshot_ds"),
        "gate_passed",
        *[F.when(F.col("gate_passed"), F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c)
          for c in ("inserted", "updated", "deleted", "revived")],
    )
    late = ingest.late_counts()
    return runs.join(late, "snapshot_ds", "left").select(
        "snapshot_ds",
        F.coalesce("on_time", F.lit(0)).cast("bigint").alias("on_time"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
        "gate_passed", "inserted", "updated", "deleted", "revived",
    )
