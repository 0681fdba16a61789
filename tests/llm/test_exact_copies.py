"""Exact copies: against SQL on the given tables, and small rows with odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_as_sql
from sample_texts import ODD_TEXTS, SCHEMA, documents, lower
from voltaic.llm.exact_dedup import EXACT_COPIES_SQL, drop_exact_copies, exact_copies, exact_copies_report, merge_runs


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_same_as_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_as_sql(exact_copies_report(spark, path), path, EXACT_COPIES_SQL)


def test_only_ascii_letters_are_folded_and_the_largest_id_stays(spark):
    texts = ["Ab É", "aB É", "ab é", None, "", *ODD_TEXTS]
    rows = {r["doc_id"]: r for r in exact_copies(documents(spark, texts).repartition(5)).collect()}
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if lower(other) == lower(text)]
        assert (rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"]) == (max(same), len(same), i == max(same))


def test_filter_keeps_one_row_of_each_text(spark):
    rows = [(1, "A", "en", "s", 1), (2, "a", "en", "s", 1), (2, "a", "en", "s", 1), (2, "b", None, None, 1), (None, "a", "en", "s", 1), (None, "c", "en", "s", 1), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [(0, ""), (0, "c"), (2, "a"), (2, "b")]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert exact_copies(docs).count() == drop_exact_copies(docs).count() == 0


def test_runs_merge_in_rounds(spark):
    runs = spark.range(1000).select(
        (F.col("id") % 300).alias("run"), F.lit(b"x").alias("digest"), F.lit(1).alias("n_bytes"), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    assert [tuple(r) for r in merge_runs(runs, fan_in=4).select("keep_id", "group_size").collect()] == [(999, 1000)]
