"""Stations that go fully out of service, watched while landing loads arrive.

Between batches at most two small rows are kept per station: its newest load so
far, and the outage it was in before that load.  A load may arrive in several
batches, so its verdict stays open until a connector in service is seen or the
next load comes.

Every batch writes the outages it ended and how all stations stand after it.
Both go into a folder of the batch's own, and a batch goes on from the folder
of the one before it, so a batch that is repeated after a failure replaces its
first result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.plans.runs import read_if_exists
from voltaic.streaming.landing import drain, landing_stream

#: A span is one load of a station, or an outage of several.  ``load`` is its last load and ``ended`` the load that ended the outage.
SPAN_SCHEMA = "ID long, began long, load long, in_service boolean, loads long, connectors array<long>, newest boolean, ended long"


def all_connectors() -> Column:
    return F.array_distinct(F.flatten(F.collect_list("connectors"))).alias("connectors")


def loads_of(rows: DataFrame) -> DataFrame:
    """One span per station and load of landing rows."""
    loads = rows.groupBy("ID", "load").agg(F.bool_or("operational").alias("in_service"), F.collect_set("connector").alias("connectors"))
    return loads.withColumns({"began": F.col("load"), "loads": F.lit(1).cast("long")})


def stations_after(standing: DataFrame, arrived: DataFrame) -> DataFrame:
    """The outages that end when loads arrive at stations that stood as ``standing``, and how all stations stand then."""
    # Another part of the newest load joins what is known of it.
    spans = standing.drop("ended").unionByName(arrived, allowMissingColumns=True).groupBy("ID", "load").agg(
        F.min("began").alias("began"), F.bool_or("in_service").alias("in_service"), F.max("loads").alias("loads"), all_connectors(),
        F.bool_or(F.col("newest").isNull()).alias("arrived"), F.max(F.when(F.col("newest"), F.col("load"))).alias("known"))
    station = Window.partitionBy("ID")
    from_here = station.orderBy("load").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    late = F.concat(F.lit("station "), "ID", F.lit(": load "), "load", F.lit(" arrived after load "), "known")
    followed = spans.withColumn("known", F.max("known").over(station)).withColumns({
        "newest": F.col("load") == F.max("load").over(station),
        "ended": F.min(F.when(F.col("in_service"), F.col("load"))).over(from_here),
        "load": F.when(F.col("arrived") & (F.col("load") < F.col("known")), F.raise_error(late).cast("long")).otherwise(F.col("load")),
    })
    return followed.where("newest OR NOT in_service").groupBy("ID", "newest", F.when(~F.col("in_service"), F.col("ended")).alias("ended")).agg(
        F.min("began").alias("began"), F.max("load").alias("load"), F.bool_or("in_service").alias("in_service"), F.sum("loads").alias("loads"), all_connectors())


def station_outage_stream(spark: SparkSession, inbox: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Drain an inbox of landing rows and return all outages so far, open ones without an end.

    A station is out in a load if it has rows there and none is operational.
    An outage is a longest run of such loads, over the loads in which the
    station occurs.  Files must arrive in the order of their loads; a load
    older than one already seen for its station fails the stream.  Rows without
    a station id or a load instant are left out.  A later call with the same
    ``work_dir`` goes on where this one stopped.
    """
    reports = f"{work_dir.rstrip('/')}/reports"
    rows = landing_stream(spark, inbox, files_per_batch).where("ID IS NOT NULL AND insert_datetime IS NOT NULL").select(
        "ID", F.unix_micros("insert_datetime").alias("load"), F.col("conn_ID").alias("connector"),
        F.coalesce("conn_StatusType_IsOperational", F.lit(False)).alias("operational"))

    def report(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = session.read.schema(SPAN_SCHEMA).parquet(f"{reports}/batch={batch_id - 1}") if batch_id else session.createDataFrame([], SPAN_SCHEMA)
        stations_after(before.where("ended IS NULL"), loads_of(batch)).write.mode("overwrite").parquet(f"{reports}/batch={batch_id}")

    drain(rows.writeStream.foreachBatch(report).option("checkpointLocation", f"{work_dir.rstrip('/')}/stream_checkpoint").trigger(availableNow=True).start())
    return outages_so_far(spark, reports)


def outages_so_far(spark: SparkSession, reports: str) -> DataFrame:
    """The outages that ended, and those that stations are in after the last batch."""
    found = read_if_exists(spark, reports)
    if found is None:
        found = spark.createDataFrame([], f"{SPAN_SCHEMA}, batch int")
    last = found.agg(F.max("batch")).first()[0]
    standing = (F.col("batch") == F.lit(last).cast("int")) & ~F.col("in_service")
    return found.where(F.col("ended").isNotNull() | standing).groupBy("ID", "ended").agg(
        F.min("began").alias("began"), F.sum("loads").alias("loads"), all_connectors(),
    ).select("ID", F.timestamp_micros("began").alias("began_at"), F.timestamp_micros("ended").alias("ended_at"), "loads",
             F.size("connectors").cast("long").alias("connectors"))
