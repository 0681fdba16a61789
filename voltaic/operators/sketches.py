"""Bounded-memory estimates.

* distinct counts: Spark's HyperLogLog++ (``approx_count_distinct``);
* quantiles: Spark's Greenwald-Khanna based ``percentile_approx``;
* heavy hitters: Misra-Gries summaries (Misra and Gries, 1982), built per
  partition in Arrow batches and merged as mergeable summaries (Agarwal et
  al., "Mergeable Summaries", PODS 2012).  Each summary holds at most ``k``
  counters, and an estimate undercounts by at most N / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd=rsd).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, group: str | Column, value: str, probs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count of non-NULL values and approximate quantiles (rank error <= 1/accuracy)."""
    qs = F.percentile_approx(F.col(value), probs, accuracy)
    return df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.col(value)).alias("n"), qs.alias("_q")
    )


def _prune(counters: dict, k: int) -> dict:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from all, drop the non-positive."""
    if len(counters) <= k:
        return counters
    cut = sorted(counters.values(), reverse=True)[k]
    return {key: c - cut for key, c in counters.items() if c - cut > 0}


def misra_gries_partitions(k: int):
    """A ``mapInPandas`` function: one Misra-Gries summary per partition, plus its row count."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        rows = 0
        for batch in batches:
            values = batch["item"].dropna()
            rows += len(values)
            for key, c in values.value_counts().items():
                counters[key] = counters.get(key, 0) + int(c)
            counters = _prune(counters, k)
        items = list(counters.items())
        yield pd.DataFrame(
            {
                "item": [i for i, _ in items] + [None],
                "count": [c for _, c in items] + [rows],
                "is_total": [False] * len(items) + [True],
            }
        )

    return summarize


def heavy_hitter_summary(df: DataFrame, column: str, k: int) -> DataFrame:
    """Per-partition summaries of a string column: ``(item, count, is_total)`` rows, at most k+1 per partition."""
    return df.select(F.col(column).cast("string").alias("item")).mapInPandas(
        misra_gries_partitions(k), "item string, count long, is_total boolean"
    )
