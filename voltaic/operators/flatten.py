"""Flatten nested documents into one row per array element.

``flatten_records`` is the general operator: explode one array-of-struct
column, expand every nested struct of the element into ``prefix`` + path
columns, and repeat chosen parent paths on each row.  ``flatten_snapshot``
applies it to station documents and conforms the result to the landing layout.

It is a single Generate + Project: no shuffle, one pass over the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions.columns import parse_instant
from voltaic.schema import ALWAYS_NULL_LANDING, LANDING_COLUMNS, STATION_PATHS


def _field_type(schema: T.StructType, path: Sequence[str]) -> T.DataType | None:
    dtype: T.DataType = schema
    for name in path:
        if not isinstance(dtype, T.StructType) or name not in dtype.fieldNames():
            return None
        dtype = dtype[name].dataType
    return dtype


def parent_field(df: DataFrame, path: Sequence[str], default_type: str = "string") -> Column:
    """Value at a nested path; NULL when a parent is NULL, a typed NULL when the path is absent."""
    if _field_type(df.schema, path) is None:
        return F.lit(None).cast(default_type)
    col = F.col(path[0])
    for name in path[1:]:
        col = col.getField(name)
    return col


def _struct_leaves(dtype: T.StructType, base: Column, path: tuple[str, ...]) -> Iterable[tuple[tuple[str, ...], Column]]:
    for field in dtype.fields:
        child = base.getField(field.name)
        if isinstance(field.dataType, T.StructType):
            yield from _struct_leaves(field.dataType, child, path + (field.name,))
        else:
            yield path + (field.name,), child


def sanitize_name(name: str) -> str:
    return name.replace(".", "_")


def flatten_records(df: DataFrame, record_col: str, meta: Sequence[Sequence[str]], prefix: str,
                    carry: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``record_col``; a NULL or empty array gives no row.

    Element fields become ``prefix`` + path joined by ``_`` at any depth (inner
    arrays stay whole).  ``meta`` paths are repeated on each row as path joined
    by ``_``.  ``carry`` columns are passed through unchanged.  Raises if two
    output columns would get the same name.
    """
    elem_type = _field_type(df.schema, (record_col,))
    if not isinstance(elem_type, T.ArrayType) or not isinstance(elem_type.elementType, T.StructType):
        raise ValueError(f"{record_col} is not an array of structs")
    meta_cols = [parent_field(df, p).alias(sanitize_name("_".join(p))) for p in meta]
    exploded = df.select(*meta_cols, *[F.col(c) for c in carry], F.explode(F.col(record_col)).alias("_rec"))
    rec_cols = [
        col.alias(sanitize_name(prefix + "_".join(path)))
        for path, col in _struct_leaves(elem_type.elementType, F.col("_rec"), ())
    ]
    meta_names = [sanitize_name("_".join(p)) for p in meta]
    out = exploded.select(*rec_cols, *meta_names, *carry)
    names = out.columns
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"flattened column names collide: {dupes}")
    return out


def conform(df: DataFrame, columns: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Select ``columns`` by name in order, cast to their types; absent columns become typed NULLs."""
    present = set(df.columns)
    cols = [
        (F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in columns
    ]
    return df.select(*cols, *keep)


def flatten_snapshot(docs: DataFrame, run_instant: str | Column = "fetched_at", carry: Sequence[str] = ()) -> DataFrame:
    """Station documents -> the 44-column landing layout, one row per connector.

    ``DateLastVerified`` is parsed from its ISO-8601 text (an unparseable text
    fails the query) and ``insert_datetime`` is the run instant.  The two
    always-NULL landing columns are NULL whatever the document holds.
    """
    instant = F.col(run_instant) if isinstance(run_instant, str) else run_instant
    staged = docs.withColumn("_run_instant", instant)
    flat = flatten_records(staged, "Connections", STATION_PATHS, "conn_", carry=("_run_instant", *carry))
    flat = flat.withColumn("DateLastVerified", parse_instant("DateLastVerified", "DateLastVerified"))
    flat = flat.withColumn("insert_datetime", F.col("_run_instant"))
    for name in ALWAYS_NULL_LANDING:
        flat = flat.withColumn(name, F.lit(None).cast("string"))
    return conform(flat, LANDING_COLUMNS, keep=carry)


def snapshot_of(docs: DataFrame, ds: str) -> DataFrame:
    """Documents of one run date."""
    return docs.where(F.col("snapshot_ds") == F.lit(ds).cast("date"))
