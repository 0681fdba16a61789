"""Exact deduplication by merging runs of text digests up a tree.

Every input partition starts one run: its distinct digests, each with the best
row seen and the number of copies.  In each round up to ``FAN_IN`` neighbouring
runs merge into one, until a single run is left, spread over the cluster by
digest.  However many copies a text has, a merge sees at most one row per run
for it, so no task gathers the copies of a common text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.tables import join_few, read_documents, stored, with_keys, without

FAN_IN = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def merge_runs(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Merge ``(run, digest, n_bytes, keep_id, group_size)`` rows until one run is left.

    A digest is the same text only if the byte length agrees too; that is
    checked at every level because both are part of the merge key.
    """
    width = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        runs = runs.groupBy("run", "digest", "n_bytes").agg(
            F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        if width == 1:
            return runs.drop("run")
        width = -(-width // fan_in)
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the row that stays of all rows with its text.

    Texts are equal when identical after lower-casing A-Z.  Of equal texts the
    largest id stays.  NULL texts equal empty ones.  Rows that repeat an id
    with the same text share one verdict.  A row without an id stays only if no
    row of its text has one.  Other columns are ignored.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per
    input row.
    """
    text = lower_ascii(F.col(text_col))
    digests = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            F.spark_partition_id().cast("long").alias("run"),
        ),
        "digests",
    )
    runs = digests.select("run", "digest", "n_bytes", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    repeated = merge_runs(runs).where("group_size > 1")
    return digests.join(repeated, ["digest", "n_bytes"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("keep_id").isNull() | F.col("keep_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one with the largest id.

    Ids are usually unique, so rows are dropped by id.  Rows that share an id
    are few and are told apart by text.
    """
    verdicts = stored(exact_copies(with_keys(docs)).select("doc_id", "kept", "text_sha256"), "verdicts")
    shared = stored(verdicts.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_id")), "shared_ids")
    once = without(docs, verdicts.where(~F.col("kept")).select("doc_id").unionByName(shared.select(F.col("_id").alias("doc_id"))))
    staying = join_few(verdicts.where("kept").withColumnRenamed("doc_id", "_id"), shared, "_id", "left_semi").select("_id", F.col("text_sha256").alias("_text"))
    again = join_few(with_keys(docs).select("doc_id", F.struct(*docs.columns).alias("_row")).withColumnRenamed("doc_id", "_id"), shared, "_id", "left_semi")
    again = again.withColumn("_text", F.sha2(lower_ascii(F.col("_row.text")), 256)).join(staying, ["_id", "_text"], "left_semi")
    return once.unionByName(again.dropDuplicates(["_id", "_text"]).select("_row.*"))


def exact_copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents of a folder, dropped ones included."""
    return exact_copies(read_documents(spark, data_dir))


EXACT_COPIES_SQL = """
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""
