"""Declarative data-quality checks.

A check names a column, a metric (``null_check``, ``min``, ``max``,
``surplus_count``), a comparator (``equal_to``, ``greater_than``,
``less_than``, ``geq_to``) and a threshold.  A suite of checks is evaluated in
one aggregation over the data - optionally per group, such as per landing load
- and unrolled into one report row per group and check.  Only the report
rows, never data rows, reach the driver when a gate decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    column: str
    metric: str
    comparator: str
    threshold: float
    label: str | None = None

    @property
    def name(self) -> str:
        return self.label or f"{self.column}:{self.metric}"


# Landing column checks: no NULL ids; coordinates strictly inside outer bounds.
LANDING_COLUMN_CHECKS = [
    Check("ID", "null_check", "equal_to", 0.0),
    Check("conn_ID", "null_check", "equal_to", 0.0),
    Check("AddressInfo_Latitude", "min", "greater_than", 50.0),
    Check("AddressInfo_Latitude", "max", "less_than", 53.0),
    Check("AddressInfo_Longitude", "min", "greater_than", -0.5),
    Check("AddressInfo_Longitude", "max", "less_than", 0.5),
]
# Landing duplicate check: surplus connector ids must be zero.
LANDING_DUPLICATE_CHECK = Check("conn_ID", "surplus_count", "equal_to", 0.0, label="conn_ID:surplus")
LANDING_CHECKS = [*LANDING_COLUMN_CHECKS, LANDING_DUPLICATE_CHECK]
# Target checks, over all rows including soft-deleted ones.
TARGET_CHECKS = [
    Check("station_id", "null_check", "equal_to", 0.0),
    Check("power_kw", "min", "geq_to", 0.0),
]


def observed(metric: str, column: str) -> Column:
    """Aggregate expression for one metric; min and max ignore NULLs and are NULL when none remain."""
    c = F.col(column)
    if metric == "null_check":
        return F.count_if(c.isNull()).cast("double")
    if metric == "min":
        return F.min(c).cast("double")
    if metric == "max":
        return F.max(c).cast("double")
    if metric == "surplus_count":
        return (F.count(c) - F.count_distinct(c)).cast("double")
    raise ValueError(f"unknown metric {metric!r}")


def compare(value: Column, comparator: Column, threshold: Column) -> Column:
    """Comparator applied row by row; a NULL observed value fails."""
    result = (
        F.when(comparator == "equal_to", value == threshold)
        .when(comparator == "greater_than", value > threshold)
        .when(comparator == "less_than", value < threshold)
        .when(comparator == "geq_to", value >= threshold)
    )
    return F.coalesce(result, F.lit(False))


def evaluate(df: DataFrame, checks: Sequence[Check], by: Sequence[str] = (),
             ids: Sequence[int] | None = None) -> DataFrame:
    """Report ``(*by, [rule_id], column_name, metric, comparator, threshold, observed, passed, check)``.

    All checks are computed by one ``agg``; the report holds one row per
    group and check.
    """
    aggs = [observed(c.metric, c.column).alias(f"_obs{i}") for i, c in enumerate(checks)]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    rows = []
    for i, c in enumerate(checks):
        fields = [
            F.lit(c.column).alias("column_name"),
            F.lit(c.metric).alias("metric"),
            F.lit(c.comparator).alias("comparator"),
            F.lit(float(c.threshold)).alias("threshold"),
            F.col(f"_obs{i}").alias("observed"),
            F.lit(c.name).alias("check"),
        ]
        if ids is not None:
            fields.insert(0, F.lit(int(ids[i])).cast("bigint").alias("rule_id"))
        rows.append(F.struct(*fields))
    report = grouped.select(*by, F.inline(F.array(*rows)))
    return report.withColumn("passed", compare(F.col("observed"), F.col("comparator"), F.col("threshold")))


def failed_check_names(report: DataFrame) -> list[str]:
    """Names of failed checks in a (small) report; runs one action."""
    return sorted(r["check"] for r in report.where(~F.col("passed")).select("check").collect())


def check_value(df: DataFrame, aggregate: Column, expected, name: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Compare one scalar aggregate, if asked per group, with an expected value (no tolerance; NULL equals NULL).

    Report rows: ``(*by, check, observed, expected, passed)``; one aggregation.
    """
    return df.groupBy(*by).agg(aggregate.alias("observed")).select(
        *by,
        F.lit(name).alias("check"),
        F.col("observed"),
        F.lit(expected).alias("expected"),
        F.col("observed").eqNullSafe(F.lit(expected)).alias("passed"),
    )


class QualityGateError(RuntimeError):
    """A batch failed at least one check and must not go further."""


def quality_gate(df: DataFrame, *reports: DataFrame) -> DataFrame:
    """Return ``df`` when every report row passed; otherwise raise with the failed checks.

    Reports are small (one row per check and group); they are combined and
    only their failed rows reach the driver.  A failure rejects the whole
    batch - no row is set aside.
    """
    failed = []
    for report in reports:
        label = F.col("check") if "check" in report.columns else F.concat_ws(":", "column_name", "metric")
        failed += [r[0] for r in report.where(~F.col("passed")).select(label.alias("check")).collect()]
    if failed:
        raise QualityGateError(f"quality gate failed: {sorted(failed)}")
    return df


def landing_column_checks(landing: DataFrame, per: str = "insert_datetime") -> DataFrame:
    return evaluate(landing, LANDING_COLUMN_CHECKS, by=[per]).drop("check")


def landing_duplicate_check(landing: DataFrame, per: str = "insert_datetime") -> DataFrame:
    surplus = F.count("conn_ID") - F.count_distinct("conn_ID")
    report = check_value(landing, surplus, 0, LANDING_DUPLICATE_CHECK.name, by=[per])
    return report.select(per, F.col("observed").cast("bigint").alias("surplus"), "passed")


def target_checks(target: DataFrame) -> DataFrame:
    return evaluate(target, TARGET_CHECKS).drop("check")


def gate_verdict(landing: DataFrame, per: str = "insert_datetime") -> DataFrame:
    """Per load: passed when every landing check passes, and the sorted names of failed checks."""
    report = evaluate(landing, LANDING_CHECKS, by=[per])
    return report.groupBy(per).agg(
        F.bool_and("passed").alias("passed"),
        F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("check")))).alias("failed_checks"),
    )


def rule_checks(rules: Sequence[dict]) -> tuple[list[Check], list[int]]:
    """Checks from rows of a rule table (rule_id, column_name, metric, comparator, threshold)."""
    checks = [Check(r["column_name"], r["metric"], r["comparator"], float(r["threshold"])) for r in rules]
    return checks, [int(r["rule_id"]) for r in rules]


# Per-row validation rules: reason -> predicate that marks a broken row.
def repeated_ids(landing: DataFrame, per: str = "insert_datetime") -> DataFrame:
    """The connector ids that occur more than once within a load."""
    return landing.where(F.col("conn_ID").isNotNull()).groupBy(per, "conn_ID").agg(
        F.count(F.lit(1)).alias("_rows_with_id")).where(F.col("_rows_with_id") > 1)


def row_reasons(landing: DataFrame, per: str = "insert_datetime", repeated: DataFrame | None = None) -> DataFrame:
    """Every landing row with the sorted list of rules it breaks (empty when clean).

    ``repeated`` are the rows' ``repeated_ids`` if they were stored before: then
    Spark knows how few they are and joins them without moving the rows.
    """
    joined = landing.join(repeated_ids(landing, per) if repeated is None else repeated, [per, "conn_ID"], "left")
    lat, lon = F.col("AddressInfo_Latitude"), F.col("AddressInfo_Longitude")
    rules = [
        ("duplicate", F.col("_rows_with_id").isNotNull()),
        ("lat_out", lat.isNotNull() & ~((lat > 50.0) & (lat < 53.0))),
        ("lon_out", lon.isNotNull() & ~((lon > -0.5) & (lon < 0.5))),
        ("negative_power", F.col("conn_PowerKW") < 0),
        ("null_conn_id", F.col("conn_ID").isNull()),
        ("null_id", F.col("ID").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return joined.withColumn("reasons", reasons).drop("_rows_with_id")
