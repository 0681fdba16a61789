"""Stations whose document of a snapshot is overdue, reported while the feed still runs.

A station with a document in one snapshot is expected in the next.  The stream
notes when each station's first document of a snapshot arrived.  Its clock is
the newest arrival: once that passes a snapshot's due time, the stations still
missing there are reported, and so is one whose earlier document turns up later
still.  Each batch looks at the snapshots that came due in it, or whose
predecessor got documents, and at no others.

Arrivals, snapshots and reports of a batch go into folders of its own.  A batch
that is repeated after a failure replaces them, and reports what it did before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.plans.runs import read_if_exists
from voltaic.streaming.landing import drain

ALLOWED = dt.timedelta(hours=6)
DOCUMENT_SCHEMA = "ID long, snapshot_ds date, fetched_at timestamp, received_at timestamp"
STATION = ["snapshot_ds", "ID"]


class OverdueStations:
    """What a stream of station documents has shown so far, under ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str, allowed: dt.timedelta = ALLOWED):
        self.spark, self.work, self.allowed = spark, work_dir.rstrip("/"), allowed // dt.timedelta(microseconds=1)

    def _table(self, name: str, schema: str) -> DataFrame:
        found = read_if_exists(self.spark, f"{self.work}/{name}")
        return self.spark.createDataFrame([], f"{schema}, batch int") if found is None else found

    def arrivals(self) -> DataFrame:
        return self._table("arrivals", "snapshot_ds date, ID long, received_at timestamp")

    def reports(self) -> DataFrame:
        return self._table("reports", "snapshot_ds date, ID long, due_at timestamp")

    def snapshots(self) -> DataFrame:
        return self._table("snapshots", "snapshot_ds date, fetched long, newest long")

    def due(self, snapshots: list, all_of_them: bool = False) -> dict[dt.date, tuple[dt.date, int]]:
        """Per snapshot whose due time has passed, the snapshot before it and that time."""
        fetched: dict[dt.date, int] = {}
        for s in snapshots:
            fetched[s["snapshot_ds"]] = min(s["fetched"], fetched.get(s["snapshot_ds"], s["fetched"]))
        clock, order = max((s["newest"] for s in snapshots), default=0), sorted(fetched)
        return {ds: (before, fetched[ds] + self.allowed) for before, ds in zip(order, order[1:]) if all_of_them or fetched[ds] + self.allowed < clock}

    def missing(self, due: dict[dt.date, tuple[dt.date, int]]) -> DataFrame:
        """The stations expected in some snapshots without a document there in time."""
        # One row a snapshot.
        dates = self.spark.createDataFrame([(ds, before, at) for ds, (before, at) in due.items()], "snapshot_ds date, before date, due long")
        dates = F.broadcast(dates.select("snapshot_ds", "before", F.timestamp_micros("due").alias("due_at")))
        arrivals = self.arrivals()
        expected = arrivals.where(F.col("snapshot_ds").isin([before for before, _ in due.values()])).select("ID", F.col("snapshot_ds").alias("before")).distinct()
        in_time = arrivals.where(F.col("snapshot_ds").isin(list(due))).join(dates, "snapshot_ds").where("received_at <= due_at")
        return expected.join(dates, "before").select(*STATION, "due_at").join(in_time.select(*STATION), STATION, "left_anti")

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        def keep(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{self.work}/{name}/batch={batch_id}")

        keep(batch.groupBy(*STATION).agg(F.min("received_at").alias("received_at")), "arrivals")
        keep(batch.groupBy("snapshot_ds").agg(F.min(F.unix_micros("fetched_at")).alias("fetched"), F.max(F.unix_micros("received_at")).alias("newest")), "snapshots")
        snapshots = self.snapshots().where(F.col("batch") <= batch_id).collect()  # one row a snapshot and batch
        before = self.due([s for s in snapshots if s["batch"] < batch_id])
        touched = {s["snapshot_ds"] for s in snapshots if s["batch"] == batch_id}
        due = {ds: d for ds, d in self.due(snapshots).items() if before.get(ds) != d or d[0] in touched}
        if due:
            reported = self.reports().where(F.col("batch") < batch_id).select(*STATION)
            keep(self.missing(due).join(reported, STATION, "left_anti"), "reports")

    def overdue(self, end_of_stream: bool) -> DataFrame:
        """All reports, each with the arrival of the document if it came after all.

        At the end of the stream the stations are added whose time has not come
        yet.  A report is taken back if a snapshot that arrived later turns out
        to lie between the two it rests on.
        """
        snapshots = self.snapshots().collect()
        every, passed = self.due(snapshots, all_of_them=True), self.due(snapshots)
        order = self.spark.createDataFrame([(ds, before) for ds, (before, _) in every.items()], "snapshot_ds date, before date")
        arrivals = self.arrivals().groupBy(*STATION).agg(F.min("received_at").alias("received_at"))
        seen = arrivals.select(F.col("snapshot_ds").alias("before"), "ID")
        found = self.reports().drop("batch").join(F.broadcast(order), "snapshot_ds").join(seen, ["before", "ID"], "left_semi").drop("before")
        if end_of_stream:
            found = found.unionByName(self.missing({ds: d for ds, d in every.items() if ds not in passed}))
        return found.join(arrivals, STATION, "left").select(*STATION, "due_at", "received_at")


def overdue_station_stream(spark: SparkSession, inbox: str, work_dir: str, files_per_batch: int = 1, end_of_stream: bool = True) -> DataFrame:
    """Drain an inbox of station documents, in order of arrival, and return ``(snapshot_ds, ID, due_at, received_at)`` for each overdue one.

    A document is due ``ALLOWED`` after its snapshot was fetched.  Repeated
    documents change nothing; those without a station id are left out.  Without
    ``end_of_stream`` only stations whose due time has passed are returned.  A
    later call with the same ``work_dir`` goes on where this one stopped.
    """
    monitor = OverdueStations(spark, work_dir)
    docs = spark.readStream.schema(DOCUMENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(inbox).where("ID IS NOT NULL")
    drain(docs.writeStream.foreachBatch(monitor.on_batch).option("checkpointLocation", f"{monitor.work}/stream_checkpoint").trigger(availableNow=True).start())
    return monitor.overdue(end_of_stream)
