"""History across extract runs.

A "run" is one landing load or one snapshot date; its rows carry the run
instant.  The operators here compare each key with itself in its previous
run.  Rows are first reduced to one value per (key, run) with map-side
combining, so a window partition holds at most one row per run for a key -
its size is bounded by the number of runs, never by how many rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.operators.flatten import flatten_snapshot


def run_rows(landing: DataFrame, docs: DataFrame) -> DataFrame:
    """Landing rows of every load and flattened rows of every snapshot, with ``run_at`` and ``source``.

    For snapshots the run instant is fetched_at, which flattening also puts
    in insert_datetime, so ``run_at`` is insert_datetime for both kinds.
    """
    loads = landing.withColumn("source", F.lit("landing"))
    snaps = flatten_snapshot(docs).withColumn("source", F.lit("snapshot"))
    return loads.unionByName(snaps).withColumn("run_at", F.col("insert_datetime"))


def run_instants(landing: DataFrame, docs: DataFrame) -> DataFrame:
    """``(run_at, source)`` of every run, those whose documents list no connector included."""
    loads = landing.select(F.col("insert_datetime").alias("run_at"), F.lit("landing").alias("source"))
    return loads.unionByName(docs.select(F.col("fetched_at").alias("run_at"), F.lit("snapshot").alias("source"))).distinct()


def least_nulls_first(value: Column) -> Column:
    """Aggregate: the least value of a group where NULL is lowest."""
    return F.when(F.count_if(value.isNull()) > 0, F.lit(None)).otherwise(F.min(value))


def attribute_changes(rows: DataFrame, key: str, value: str, run_col: str = "run_at",
                      previous_name: str = "previous", current_name: str = "current") -> DataFrame:
    """Every run where a key's value differs from its value in the key's previous run with rows.

    The value of a key in one run is the least of its rows (NULL lowest);
    NULL compares as a value.  A key's first appearance gives no row.
    """
    per_run = rows.where(F.col(key).isNotNull()).groupBy(key, run_col).agg(
        least_nulls_first(F.col(value)).alias("_v")
    )
    w = Window.partitionBy(key).orderBy(run_col)
    with_prev = per_run.withColumn("_prev", F.lag("_v").over(w)).withColumn(
        "_has_prev", F.lag(F.lit(True)).over(w)
    )
    return with_prev.where(F.col("_has_prev") & ~F.col("_prev").eqNullSafe(F.col("_v"))).select(
        key, run_col, F.col("_prev").alias(previous_name), F.col("_v").alias(current_name)
    )


def run_index(instants: DataFrame, run_col: str = "run_at") -> DataFrame:
    """Distinct run instants numbered from 0 in order; one row per load or day."""
    runs = instants.select(run_col).where(F.col(run_col).isNotNull()).distinct()
    return runs.withColumn("run_idx", F.row_number().over(Window.orderBy(run_col)) - 1)


def station_churn(rows: DataFrame, instants: DataFrame, key: str = "ID", run_col: str = "run_at") -> DataFrame:
    """Per run after the first: keys that appeared, vanished, and appeared again after an absence."""
    runs = run_index(instants, run_col)
    presence = rows.where(F.col(key).isNotNull()).select(key, run_col).distinct().join(runs, run_col)
    w = Window.partitionBy(key).orderBy("run_idx")
    marked = presence.withColumn("_prev", F.lag("run_idx").over(w)).withColumn("_next", F.lead("run_idx").over(w))
    last_idx = runs.agg(F.max("run_idx")).collect()[0][0]
    appeared = marked.where(
        (F.col("run_idx") > 0) & (F.col("_prev").isNull() | (F.col("_prev") < F.col("run_idx") - 1))
    ).groupBy("run_idx").agg(
        F.count(F.lit(1)).alias("appeared"), F.count_if(F.col("_prev").isNotNull()).alias("returning")
    )
    vanished = (
        marked.where(
            (F.col("run_idx") < F.lit(last_idx)) & (F.col("_next").isNull() | (F.col("_next") > F.col("run_idx") + 1))
        )
        .groupBy((F.col("run_idx") + 1).alias("run_idx"))
        .agg(F.count(F.lit(1)).alias("vanished"))
    )
    return (
        runs.where(F.col("run_idx") > 0)
        .join(appeared, "run_idx", "left")
        .join(vanished, "run_idx", "left")
        .select(
            run_col,
            F.coalesce("appeared", F.lit(0)).cast("bigint").alias("appeared"),
            F.coalesce("vanished", F.lit(0)).cast("bigint").alias("vanished"),
            F.coalesce("returning", F.lit(0)).cast("bigint").alias("returning"),
        )
    )


def version_intervals(rows: DataFrame, instants: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                      run_col: str = "run_at") -> DataFrame:
    """Slowly-changing history: one version per key and maximal stretch of consecutive runs with equal values.

    ``valid_from`` is the first run of the stretch, ``valid_to`` the run after
    its last (where the key is absent or its values changed), NULL when the
    stretch reaches the last run.  NULL equals NULL.
    """
    runs = run_index(instants, run_col)
    keyed = rows
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    per_run = keyed.groupBy(*keys, run_col).agg(F.min(F.struct(*tracked)).alias("_vals")).join(
        runs, run_col
    )
    w = Window.partitionBy(*keys).orderBy("run_idx")
    same = None
    for c in tracked:
        eq = F.col("_vals").getField(c).eqNullSafe(F.lag(F.col("_vals").getField(c)).over(w))
        same = eq if same is None else same & eq
    starts = per_run.withColumn(
        "_new", F.when((F.lag("run_idx").over(w) == F.col("run_idx") - 1) & same, F.lit(0)).otherwise(F.lit(1))
    ).withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = starts.groupBy(*keys, "_version").agg(
        F.min(run_col).alias("valid_from"),
        F.max("run_idx").alias("_last_idx"),
        F.min_by("_vals", "run_idx").alias("_vals"),
    )
    following = runs.select((F.col("run_idx") - 1).alias("_last_idx"), F.col(run_col).alias("valid_to"))
    return versions.join(F.broadcast(following), "_last_idx", "left").select(
        *keys, "valid_from", "valid_to", *[F.col("_vals").getField(c).alias(c) for c in tracked]
    )


def changed_columns(a: DataFrame, b: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """For keys with exactly one distinct row on each side, one row per column whose values differ.

    NULL equals NULL and differs from any value.
    """
    def single(df: DataFrame, prefix: str) -> DataFrame:
        distinct = df.where(F.col(key).isNotNull()).select(key, *columns).distinct()
        counted = distinct.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*columns)).alias("_row")
        )
        return counted.where(F.col("_n") == 1).select(
            key, *[F.col("_row").getField(c).alias(f"{prefix}{c}") for c in columns]
        )

    joined = single(a, "a_").join(single(b, "b_"), key)
    diffs = F.array(
        *[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in columns]
    )
    return joined.select(key, F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("column_name"))
