"""Jobs that learn from past runs: connector outage scores and power imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import learning
from voltaic.operators.flatten import flatten_snapshot, snapshot_of
from voltaic.session import new_work_dir
from voltaic.sources.tables import read_landing, read_snapshots


def predict_connector_outage(spark: SparkSession, data_dir: str, train_from: str = "2026-01-01",
                             train_to: str = "2026-01-07", score_ds: str = "2026-01-09",
                             work_dir: str | None = None) -> DataFrame:
    """Score each connector of a snapshot by how likely it is not operational at the next run.

    The model learns from consecutive daily landing loads within the training
    dates (features on day d, outcome on day d + 1).
    """
    # Training examples are written once, so each pipeline stage reads them
    # instead of re-deriving them from the landing rows.
    path = f"{work_dir or new_work_dir(spark, 'outage_model')}/examples"
    learning.outage_examples(read_landing(spark, data_dir), train_from, train_to).write.mode("overwrite").parquet(path)
    model = learning.fit_outage_model(spark.read.parquet(path))
    rows = flatten_snapshot(snapshot_of(read_snapshots(spark, data_dir), score_ds))
    return learning.score_outage(model, rows)


def impute_missing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with missing power filled from medians learned on rows where power is known.

    The fill uses the most specific grouping with known values: connection
    type, level, current, voltage and amps; then type, level and current;
    then level and current; then type; then the overall median.  The output
    keeps every landing column and adds ``power_imputed`` and
    ``imputation_basis``.
    """
    landing = read_landing(spark, data_dir)
    medians, overall = learning.power_medians(landing)
    return learning.impute_power(landing, medians, overall)
