"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str, tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per key (NULL groups with NULL): the greatest ``order_by``.

    Ties are broken by the remaining columns (or ``tie_break``) in descending
    order, NULLs last - the row ``max(struct(order_by, *tie_break))`` picks -
    so reruns, a streaming aggregation and an SQL statement with the same
    ordering all pick the same row.  Spark plans the rank filter as a partial
    per-partition top-1 before the shuffle, so a key repeated many times sends
    at most one row per input partition across the network.
    """
    tie_cols = list(tie_break) if tie_break is not None else [c for c in df.columns if c != order_by]
    w = Window.partitionBy(*keys).orderBy(
        F.col(order_by).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tie_cols]
    )
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def at_latest(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """The rows at the greatest timestamp ``order_by`` of their key, which must not be NULL; a NULL
    timestamp counts as the least.

    Only keys and instants are held in memory, and no row is sorted.  Where a
    key recurs at many instants, ``latest_per_key`` then has few rows to rank.
    """
    at = F.coalesce(F.unix_micros(order_by), F.lit(-(1 << 63)))
    latest = df.groupBy(*keys).agg(F.max(at).alias("_latest"))
    # No instant is above the latest; an equality would deal the rows out by instant too.
    return df.join(latest.hint("shuffle_hash"), list(keys)).where(at >= F.col("_latest")).select(*df.columns)
