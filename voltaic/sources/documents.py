"""Saved API responses: JSON files, each an array of station documents.

Read with a declared document schema so every run sees the same columns, and
fail fast: an unreadable response stops the run instead of silently landing
partial rows.  JSON Lines input (one document per line) is splittable and is
the better choice for very large extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.schema import SNAPSHOT_DOCUMENT_DDL


def read_documents(spark: SparkSession, path: str, schema: str = SNAPSHOT_DOCUMENT_DDL,
                   one_array_per_file: bool = True) -> DataFrame:
    """One row per station document found in the JSON files at ``path``."""
    return (
        spark.read.schema(schema)
        .option("multiLine", "true" if one_array_per_file else "false")
        .option("mode", "FAILFAST")
        .json(path)
    )


def read_responses(spark: SparkSession, path: str, schema: str = SNAPSHOT_DOCUMENT_DDL) -> DataFrame:
    """One row per station document of saved responses, with the partition columns of their folders.

    Each file under ``path`` is one response.  A response that cannot be read,
    or that holds no documents, fails the job.
    """
    documents = T.ArrayType(T.StructType.fromDDL(schema))
    responses = spark.read.format("binaryFile").load(path).drop("modificationTime", "length")
    # A scan passes over files of no length, so they are found by their absence.
    if responses.select("path").count() < len(responses.inputFiles()):
        raise RuntimeError(f"a saved response under {path} is an empty file")
    found = F.from_json(F.col("content").cast("string"), documents, {"mode": "FAILFAST"})
    empty = F.raise_error(F.concat(F.lit("no documents in response "), F.col("path")))
    checked = responses.withColumn("_documents", found).withColumn(
        "_documents", F.when(F.size("_documents") > 0, F.col("_documents")).otherwise(empty.cast(documents)))
    folders = [c for c in responses.columns if c not in ("path", "content")]
    return checked.select(*folders, F.inline("_documents"))


def as_snapshot(docs: DataFrame, ds: str, fetched_micros: int) -> DataFrame:
    """Stamp documents of one extract with its run date and run instant (arrival = fetch)."""
    instant = F.timestamp_micros(F.lit(fetched_micros))
    return docs.withColumn("snapshot_ds", F.lit(ds).cast("date")).withColumn("fetched_at", instant).withColumn(
        "received_at", instant
    )
