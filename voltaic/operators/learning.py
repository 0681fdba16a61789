"""Learning from the run history with Spark ML and grouped statistics.

* Outage model: examples pair a connector's row in one daily load with
  whether it is operational in the next day's load; a logistic regression over
  its reported status, operational flag, power and type scores connectors of
  a later extract.  Training and scoring are distributed Spark ML stages.
* Power imputation: medians of known power per group of connector attributes,
  from the most specific group that has data down to the overall median.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.columns import utc_date
from voltaic.operators.dedup import latest_per_key

CATEGORICAL = ("status_text", "connection_type", "level_text", "current_text")
NUMERIC = ("op_true", "op_false", "op_null", "power", "power_null", "fast_capable", "points", "quantity")


def first_load_per_date(landing: DataFrame) -> DataFrame:
    """Rows of the first load of each UTC date, with that ``run_date``."""
    firsts = landing.groupBy(utc_date("insert_datetime").alias("run_date")).agg(
        F.min("insert_datetime").alias("insert_datetime")
    )
    return landing.join(F.broadcast(firsts), "insert_datetime")


def outage_features(rows: DataFrame) -> DataFrame:
    """Model inputs from one landing-layout row per connector."""
    op = F.col("conn_StatusType_IsOperational")
    return rows.select(
        "*",
        F.coalesce(F.col("conn_StatusType_Title"), F.lit("(none)")).alias("status_text"),
        F.coalesce(F.col("conn_ConnectionType_Title"), F.lit("(none)")).alias("connection_type"),
        F.coalesce(F.col("conn_Level_Title"), F.lit("(none)")).alias("level_text"),
        F.coalesce(F.col("conn_CurrentType_Title"), F.lit("(none)")).alias("current_text"),
        F.when(op, 1.0).otherwise(0.0).alias("op_true"),
        F.when(~op, 1.0).otherwise(0.0).alias("op_false"),
        F.when(op.isNull(), 1.0).otherwise(0.0).alias("op_null"),
        F.coalesce(F.col("conn_PowerKW"), F.lit(0.0)).alias("power"),
        F.when(F.col("conn_PowerKW").isNull(), 1.0).otherwise(0.0).alias("power_null"),
        F.when(F.col("conn_Level_IsFastChargeCapable"), 1.0).otherwise(0.0).alias("fast_capable"),
        F.coalesce(F.col("NumberOfPoints").cast("double"), F.lit(0.0)).alias("points"),
        F.coalesce(F.col("conn_Quantity"), F.lit(0.0)).alias("quantity"),
    )


def one_row_per_connector(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows.where(F.col("conn_ID").isNotNull()), ["conn_ID"], "insert_datetime")


def outage_examples(landing: DataFrame, date_from: str, date_to: str) -> DataFrame:
    """Connectors present on consecutive dates d, d+1 (first load of each date, both within range).

    Features come from the day-d row; ``label`` is 1.0 when the connector is
    not reported operational (false or NULL) on d+1.
    """
    days = first_load_per_date(landing).where(
        F.col("run_date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
    )
    today = _per_connector_day(days)
    tomorrow = days.where(F.col("conn_ID").isNotNull()).groupBy("conn_ID", "run_date").agg(
        F.bool_or(F.coalesce(F.col("conn_StatusType_IsOperational"), F.lit(False))).alias("_op_next")
    ).withColumn("run_date", F.date_sub("run_date", 1))
    joined = today.join(tomorrow, ["conn_ID", "run_date"])
    return outage_features(joined).withColumn("label", F.when(F.col("_op_next"), 0.0).otherwise(1.0))


def _per_connector_day(days: DataFrame) -> DataFrame:
    """One row per (conn_ID, run_date)."""
    return latest_per_key(days.where(F.col("conn_ID").isNotNull()), ["conn_ID", "run_date"], "insert_datetime")


def fit_outage_model(examples: DataFrame) -> PipelineModel:
    # One indexer over all categorical columns: a single pass to learn the vocabularies.
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*[f"{c}_vec" for c in CATEGORICAL], *NUMERIC], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, model]).fit(examples)


def score_outage(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(conn_ID, score)``: probability of not being operational at the next run, one row per connector.

    The feature stages run as fitted; the logistic regression itself is
    applied as a column expression over its coefficients, so scoring tasks
    carry only numbers (not the fitted model and its training summary) and
    stay inside generated code.
    """
    *feature_stages, regression = model.stages
    features = PipelineModel(stages=feature_stages).transform(outage_features(one_row_per_connector(rows)))
    weights = F.array(*[F.lit(float(w)) for w in regression.coefficients.toArray()])
    margin = F.aggregate(
        F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w),
        F.lit(float(regression.intercept)),
        lambda acc, v: acc + v,
    )
    return features.select("conn_ID", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("score"))


# -- power imputation ---------------------------------------------------------------

IMPUTE_LEVELS: list[tuple[str, ...]] = [
    ("conn_ConnectionType_ID", "conn_Level_ID", "conn_CurrentType_ID", "_volts", "_amps"),
    ("conn_ConnectionType_ID", "conn_Level_ID", "conn_CurrentType_ID"),
    ("conn_Level_ID", "conn_CurrentType_ID"),
    ("conn_ConnectionType_ID",),
]


def _with_rounded(df: DataFrame) -> DataFrame:
    return df.withColumn("_volts", F.round("conn_Voltage")).withColumn("_amps", F.round("conn_Amps"))


def power_medians(known: DataFrame, levels: Sequence[tuple[str, ...]] = IMPUTE_LEVELS,
                  accuracy: int = 10_000) -> tuple[list[DataFrame], float | None]:
    """Approximate median of known power per group, one table per level (most specific first),
    and the overall median as a number."""
    base = _with_rounded(known.where(F.col("conn_PowerKW").isNotNull()))
    tables = [
        base.groupBy(*keys).agg(F.percentile_approx("conn_PowerKW", 0.5, accuracy).alias(f"_median_{i}"))
        for i, keys in enumerate(levels)
    ]
    overall = base.agg(F.percentile_approx("conn_PowerKW", 0.5, accuracy)).collect()[0][0]
    return tables, overall


def _null_safe_on(left_keys: Sequence[str], right_prefix: str) -> Column:
    cond = F.lit(True)
    for k in left_keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"{right_prefix}{k}"))
    return cond


def impute_power(rows: DataFrame, medians: list[DataFrame], overall: float | None,
                 levels: Sequence[tuple[str, ...]] = IMPUTE_LEVELS) -> DataFrame:
    """Rows with NULL power filled from the most specific group median available, else the overall median.

    Adds ``power_imputed`` and ``imputation_basis`` (the grouping used,
    'overall', or 'observed').  The medians are looked up once for each
    combination of attributes (NULL matching NULL), and only rows without power
    are joined with what was found.
    """
    out = _with_rounded(rows)
    missing = out.where(F.col("conn_PowerKW").isNull())
    attributes = list(dict.fromkeys(k for keys in levels for k in keys))
    found = missing.select(*attributes).distinct()
    for i, (keys, med) in enumerate(zip(levels, medians)):
        renamed = med.select(*[F.col(k).alias(f"_m{i}_{k}") for k in keys], f"_median_{i}")
        found = found.join(renamed, _null_safe_on(keys, f"_m{i}_"), "left")
    overall_col = F.lit(overall).cast("double")
    basis = F.when(F.lit(False), F.lit(None))
    for i, keys in enumerate(levels):
        basis = basis.when(F.col(f"_median_{i}").isNotNull(), F.lit("+".join(k.lstrip("_") for k in keys)))
    fills = found.select(
        *[F.col(k).alias(f"_f_{k}") for k in attributes],
        F.coalesce(*[F.col(f"_median_{i}") for i in range(len(levels))], overall_col).alias("_fill"),
        basis.when(overall_col.isNotNull(), F.lit("overall")).alias("_basis"),
    )

    def with_power(part: DataFrame, power: Column, imputed: bool, basis: Column) -> DataFrame:
        return part.select(*[power.alias(c) if c == "conn_PowerKW" else F.col(c) for c in rows.columns],
                           F.lit(imputed).alias("power_imputed"), basis.alias("imputation_basis"))

    observed = with_power(out.where(F.col("conn_PowerKW").isNotNull()), F.col("conn_PowerKW"), False, F.lit("observed"))
    filled = missing.join(fills, _null_safe_on(attributes, "_f_"), "left")
    return observed.unionByName(with_power(filled, F.col("_fill"), True, F.col("_basis")))
