"""Change capture from a full snapshot: update, insert and soft-delete in one join.

The target keeps one row per (station_id, connection_id) ever accepted.  A
full snapshot ("source") is merged in:

* matched keys take the source's values, except ``uuid`` and ``inserted_at``,
  which keep the target's; status NULL becomes 'Unknown'; the row is live;
* source keys the target lacks are inserted, status copied as given;
* target keys the source lacks are flagged deleted, values kept;
* every row gets ``updated_at = now``, or only the rows that the merge changes
  if asked.

NULL keys never match.  Rows with a NULL key part join on a row hash and a
side marker instead of their key, so they stay unmatched (inserted from the
source, flagged in the target) and spread over partitions instead of piling
up in one.  Everything meets in one full outer join; each input is read once.

Every output row carries ``run_change``: what this merge did to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.columns import default_status
from voltaic.schema import BUSINESS_NAMES, TARGET_KEYS, TARGET_NAMES

INSERT, UPDATE, SAME, REVIVE, DELETE, STAYS_DELETED = "insert", "update", "same", "revive", "delete", "stays_deleted"
HELD = "held"  # left out of the merge
UNCHANGED = (SAME, STAYS_DELETED)

# Columns a match overwrites (everything but the keys and the insert-only uuid).
OVERWRITTEN = [c for c in BUSINESS_NAMES if c not in (*TARGET_KEYS, "uuid")]


def instant(now: Column | dt.datetime | int) -> Column:
    """A timestamp literal; ints are microseconds since the epoch (time-zone free)."""
    if isinstance(now, Column):
        return now
    if isinstance(now, int):
        return F.timestamp_micros(F.lit(now))
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((now - epoch) // dt.timedelta(microseconds=1)))


def _has_null_key(keys, prefix: str = "") -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{prefix}{k}").isNull()
        cond = c if cond is None else cond | c
    return cond


def _join_keys(df: DataFrame, keys, prefix: str, side: int, row_hash: Column | None = None) -> DataFrame:
    """Add join columns: the key itself, or - for rows with a NULL key part - a row hash and a side marker.

    The marker makes such rows unmatched on both sides (NULL never matches),
    and the hash spreads them over partitions instead of sending every
    NULL-key row to one task.
    """
    has_null = _has_null_key(keys, prefix)
    if row_hash is None:
        row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.select(
        "*",
        F.when(has_null, F.lit(side)).otherwise(F.lit(0)).alias("_nk"),
        *[F.when(has_null, row_hash).otherwise(F.col(f"{prefix}{k}")).alias(f"_jk_{k}") for k in keys],
    )


def source_join_keys(df: DataFrame, key_cols, keys=TARGET_KEYS) -> DataFrame:
    """Join columns for the source side, computed from its key columns ``key_cols``.

    A complete key joins as itself (marker 0).  A key with a NULL part joins as
    0 in that part with a marker of 3 to 5 telling which parts are NULL: rows
    with the same NULL pattern and values group together (NULL groups with
    NULL, as newest-row selection needs) yet never meet a target row, whose
    markers are 0 and 1.
    """
    code = None
    for i, k in enumerate(key_cols):
        bit = F.when(F.col(k).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
        code = bit if code is None else code + bit
    return df.select(
        "*",
        F.when(code == 0, F.lit(0)).otherwise(code + F.lit(2)).alias("_nk"),
        *[F.coalesce(F.col(src), F.lit(0).cast("bigint")).alias(f"_jk_{k}") for src, k in zip(key_cols, keys)],
    )


def landing_source(landing: DataFrame, single: bool = False) -> DataFrame:
    """Merge source from landing rows: box filter, newest row per (ID, conn_ID), business columns.

    The newest-row window is partitioned by the join columns themselves, so
    the merge's join reuses that exchange instead of shuffling the source a
    second time.  ``single`` says that every key is known to have one row, the
    newest; then rows are neither moved nor sorted with all their columns.
    """
    from voltaic.operators.dedup import latest_per_key
    from voltaic.operators.filters import filter_box
    from voltaic.operators.transform import business_exprs
    from voltaic.schema import LANDING_KEYS, LANDING_NAMES

    keyed = source_join_keys(filter_box(landing), LANDING_KEYS)
    join_cols = ["_nk", *[f"_jk_{k}" for k in TARGET_KEYS]]
    tie = [c for c in LANDING_NAMES if c != "insert_datetime"]
    newest = keyed if single else latest_per_key(keyed, join_cols, "insert_datetime", tie_break=tie)
    return newest.select(*business_exprs(), *join_cols)


def _full_outer(t: DataFrame, s: DataFrame, keys) -> DataFrame:
    cond = F.col("t._nk") == F.col("s._nk")
    for k in keys:
        cond = cond & (F.col(f"t._jk_{k}") == F.col(f"s._jk_{k}"))
    return t.alias("t").join(s.alias("s"), cond, "full_outer")


def merge_snapshot(target: DataFrame, source: DataFrame, now, keys=TARGET_KEYS, stamp_all: bool = True,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Next target state (23 columns + ``run_change``) from ``target`` and a source of business columns.

    ``source`` must hold the 20 business columns with unique non-NULL keys
    (``latest_per_key`` provides that); source rows with a NULL key part are
    inserted as new rows.  One full outer join, one scan of each input.

    Without ``stamp_all`` a row that the merge leaves as it is keeps its
    ``updated_at``.  ``carry`` names more columns of ``target`` to return; they
    are NULL on inserted rows.
    """
    ts = instant(now)
    t = _join_keys(
        target.select(*[F.col(c).alias(f"t_{c}") for c in (*TARGET_NAMES, *carry)], F.lit(True).alias("_in_t")), keys, "t_", 1
    )
    join_cols = ["_nk", *[f"_jk_{k}" for k in keys]]
    if not set(join_cols) <= set(source.columns):
        source = source_join_keys(source, keys, keys)
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in BUSINESS_NAMES], F.lit(True).alias("_in_s"), *join_cols)
    joined = _full_outer(t, s, keys)

    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    matched = in_t & in_s
    src_only = in_s & ~in_t

    def pick(name: str) -> Column:
        """Value of a business column after the merge."""
        if name in keys or name == "uuid":
            return F.when(in_t, F.col(f"t_{name}")).otherwise(F.col(f"s_{name}"))
        new = F.col(f"s_{name}")
        if name == "status":
            new = F.when(matched, default_status(new)).otherwise(new)
        return F.when(in_s, new).otherwise(F.col(f"t_{name}"))

    changed = None
    for name in OVERWRITTEN:
        new = default_status(F.col("s_status")) if name == "status" else F.col(f"s_{name}")
        c = ~F.col(f"t_{name}").eqNullSafe(new)
        changed = c if changed is None else changed | c

    t_deleted = F.col("t_source_deleted_flag")
    change = (
        F.when(src_only, F.lit(INSERT))
        .when(matched & t_deleted, F.lit(REVIVE))
        .when(matched & changed, F.lit(UPDATE))
        .when(matched, F.lit(SAME))
        .when(t_deleted, F.lit(STAYS_DELETED))
        .otherwise(F.lit(DELETE))
    )
    return joined.select(
        *[pick(c).alias(c) for c in BUSINESS_NAMES],
        F.when(in_s, F.lit(False)).otherwise(F.lit(True)).alias("source_deleted_flag"),
        F.when(in_t, F.col("t_inserted_at")).otherwise(ts).alias("inserted_at"),
        (ts if stamp_all else F.when(change.isin(*UNCHANGED), F.col("t_updated_at")).otherwise(ts)).alias("updated_at"),
        change.alias("run_change"),
        *[F.col(f"t_{c}").alias(c) for c in carry],
    )


def merge_holding(target: DataFrame, source: DataFrame, now, held: DataFrame, keys=TARGET_KEYS) -> DataFrame:
    """``merge_snapshot``, except that target rows which the source lacks stay as they are if ``held`` has their key.

    ``held`` has every key once.  The target is still read once: its held rows
    take part in the merge and get back what it changed.
    """
    restored = ("source_deleted_flag", "updated_at")
    marked = target.join(held.select(*keys, F.lit(True).alias("_held")), list(keys), "left")
    merged = merge_snapshot(marked.withColumn("_before", F.when(F.col("_held"), F.struct(*restored))), source, now, keys, carry=("_before",))
    stays = F.col("_before").isNotNull() & F.col("run_change").isin(DELETE, STAYS_DELETED)
    return merged.withColumns({
        **{c: F.when(stays, F.col("_before").getField(c)).otherwise(F.col(c)) for c in restored},
        "run_change": F.when(stays, F.lit(HELD)).otherwise(F.col("run_change")),
    }).drop("_before")


def merge_sides(target: DataFrame, source: DataFrame, keys=TARGET_KEYS) -> DataFrame:
    """Label each key: 'matched' (keys from the target), 'source_only' or 'target_only'."""
    t = _join_keys(
        target.select(*[F.col(k).alias(f"t_{k}") for k in keys], F.lit(True).alias("_in_t"),
                      F.xxhash64(*target.columns).alias("_h")), keys, "t_", 1, F.col("_h"))
    s = _join_keys(
        source.select(*[F.col(k).alias(f"s_{k}") for k in keys], F.lit(True).alias("_in_s"),
                      F.xxhash64(*source.columns).alias("_h")), keys, "s_", 2, F.col("_h"))
    joined = _full_outer(t, s, keys)
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    side = F.when(in_t & in_s, "matched").when(in_t, "target_only").otherwise("source_only")
    return joined.select(
        *[F.when(in_t, F.col(f"t_{k}")).otherwise(F.col(f"s_{k}")).alias(k) for k in keys], side.alias("side")
    )
