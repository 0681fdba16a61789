"""Reading the text tables, keeping intermediate tables, and joining by a small side."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.session import new_work_dir
from voltaic.sources.tables import read_table

BROADCAST_VALUES = 1_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps start from the files, so a lost executor costs only the tasks
    that read them, and a result used twice is computed once.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A row's id, or a negative number made from its text where it has none."""
    return F.coalesce(F.col(id_col), F.xxhash64(text_col).bitwiseOR(F.lit(-(1 << 63))))


def join_few(big: DataFrame, few: DataFrame, on: str, how: str = "inner", values: Column | None = None) -> DataFrame:
    """Join wide rows with a stored table of narrow ones, without moving the wide side if the other is small.

    ``few`` is counted first: up to ``BROADCAST_VALUES`` it is sent to every
    executor, beyond that both sides are shuffled.  A row counts as 1, or as
    ``values`` if it holds an array.  Semi and anti joins return
    the columns of ``big`` in their order.
    """
    size = few.agg(F.sum(F.lit(1) if values is None else values)).first()[0] or 0
    out = big.join(F.broadcast(few) if size <= BROADCAST_VALUES else few, on, how)
    return out.select(*big.columns) if how in ("left_semi", "left_anti") else out


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with an id in every row, so that a filter can judge all of them."""
    return docs.withColumn("doc_id", row_key())


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys ``dropped`` lists as ``doc_id``; rows that share an id go together."""
    key = free_name(docs, "_row_key")
    few = stored(dropped.select(F.col("doc_id").alias(key)).distinct(), "dropped")
    return join_few(docs.withColumn(key, row_key()), few, key, "left_anti").select(*docs.columns)


def without_rejected(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``rejected`` names, each judged by its own text.

    ``rejected`` gets the rows with a ``doc_id`` that only equal texts share: a
    missing or repeated id is replaced by a negative number made from id and
    text.  It returns those to leave out as ``doc_id``.
    """
    key = free_name(docs, "_row_key")
    repeated = free_name(docs, "_repeated")
    shared = stored(docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias(key)).count().where("count > 1").select(key), "shared_ids")
    rows = join_few(docs.withColumn(key, F.col("doc_id")), shared.withColumn(repeated, F.lit(True)), key, "left")
    own = F.xxhash64("doc_id", "text").bitwiseOR(F.lit(-(1 << 63)))
    rows = rows.withColumn(key, F.when(F.col("doc_id").isNull() | F.col(repeated), own).otherwise(F.col("doc_id"))).select(*docs.columns, key)
    found = rejected(rows.withColumn("doc_id", F.col(key)).select(*docs.columns))
    few = stored(found.select(F.col("doc_id").alias(key)).distinct(), "dropped")
    return join_few(rows, few, key, "left_anti").select(*docs.columns)
