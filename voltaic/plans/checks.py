"""Quality-check jobs: landing checks per load, target checks, verdicts, rule tables, row quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import quality
from voltaic.session import new_work_dir
from voltaic.sources.tables import read_check_rules, read_landing, read_target


def landing_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null ids and strict coordinate bounds, evaluated per landing load."""
    return quality.landing_column_checks(read_landing(spark, data_dir))


LANDING_COLUMN_CHECKS_SQL = """
WITH agg AS (
  SELECT insert_datetime,
         CAST(SUM(CASE WHEN ID IS NULL THEN 1 ELSE 0 END) AS DOUBLE) AS id_nulls,
         CAST(SUM(CASE WHEN conn_ID IS NULL THEN 1 ELSE 0 END) AS DOUBLE) AS conn_nulls,
         MIN(AddressInfo_Latitude) AS lat_min, MAX(AddressInfo_Latitude) AS lat_max,
         MIN(AddressInfo_Longitude) AS lon_min, MAX(AddressInfo_Longitude) AS lon_max
  FROM landing_rows GROUP BY insert_datetime
), rows AS (
  SELECT insert_datetime, 'ID' AS column_name, 'null_check' AS metric, 'equal_to' AS comparator, 0.0 AS threshold, id_nulls AS observed FROM agg
  UNION ALL SELECT insert_datetime, 'conn_ID', 'null_check', 'equal_to', 0.0, conn_nulls FROM agg
  UNION ALL SELECT insert_datetime, 'AddressInfo_Latitude', 'min', 'greater_than', 50.0, lat_min FROM agg
  UNION ALL SELECT insert_datetime, 'AddressInfo_Latitude', 'max', 'less_than', 53.0, lat_max FROM agg
  UNION ALL SELECT insert_datetime, 'AddressInfo_Longitude', 'min', 'greater_than', -0.5, lon_min FROM agg
  UNION ALL SELECT insert_datetime, 'AddressInfo_Longitude', 'max', 'less_than', 0.5, lon_max FROM agg
)
SELECT insert_datetime, column_name, metric, comparator, CAST(threshold AS DOUBLE) AS threshold, observed,
       COALESCE(CASE comparator WHEN 'equal_to' THEN observed = threshold
                                WHEN 'greater_than' THEN observed > threshold
                                WHEN 'less_than' THEN observed < threshold END, FALSE) AS passed
FROM rows
"""


def landing_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus connector ids per landing load; a load passes only at zero."""
    return quality.landing_duplicate_check(read_landing(spark, data_dir))


LANDING_DUPLICATE_CHECK_SQL = """
SELECT insert_datetime, CAST(COUNT(conn_ID) - COUNT(DISTINCT conn_ID) AS BIGINT) AS surplus,
       COUNT(conn_ID) - COUNT(DISTINCT conn_ID) = 0 AS passed
FROM landing_rows GROUP BY insert_datetime
"""


def target_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """No NULL station ids and non-negative minimum power, over every target row."""
    return quality.target_checks(read_target(spark, data_dir))


TARGET_QUALITY_CHECK_SQL = """
WITH agg AS (
  SELECT CAST(SUM(CASE WHEN station_id IS NULL THEN 1 ELSE 0 END) AS DOUBLE) AS nulls, MIN(power_kw) AS min_kw
  FROM target_state
)
SELECT 'station_id' AS column_name, 'null_check' AS metric, 'equal_to' AS comparator, CAST(0 AS DOUBLE) AS threshold,
       nulls AS observed, COALESCE(nulls = 0, FALSE) AS passed FROM agg
UNION ALL
SELECT 'power_kw', 'min', 'geq_to', CAST(0 AS DOUBLE), min_kw, COALESCE(min_kw >= 0, FALSE) FROM agg
"""


def quality_gate_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing load: may it be merged, and which checks failed."""
    return quality.gate_verdict(read_landing(spark, data_dir))


QUALITY_GATE_VERDICT_SQL = """
WITH agg AS (
  SELECT insert_datetime,
         SUM(CASE WHEN ID IS NULL THEN 1 ELSE 0 END) AS id_nulls,
         SUM(CASE WHEN conn_ID IS NULL THEN 1 ELSE 0 END) AS conn_nulls,
         MIN(AddressInfo_Latitude) AS lat_min, MAX(AddressInfo_Latitude) AS lat_max,
         MIN(AddressInfo_Longitude) AS lon_min, MAX(AddressInfo_Longitude) AS lon_max,
         COUNT(conn_ID) - COUNT(DISTINCT conn_ID) AS surplus
  FROM landing_rows GROUP BY insert_datetime
), failed AS (
  SELECT insert_datetime, list_sort(list_filter([
    CASE WHEN id_nulls <> 0 THEN 'ID:null_check' END,
    CASE WHEN conn_nulls <> 0 THEN 'conn_ID:null_check' END,
    CASE WHEN NOT COALESCE(lat_min > 50, FALSE) THEN 'AddressInfo_Latitude:min' END,
    CASE WHEN NOT COALESCE(lat_max < 53, FALSE) THEN 'AddressInfo_Latitude:max' END,
    CASE WHEN NOT COALESCE(lon_min > -0.5, FALSE) THEN 'AddressInfo_Longitude:min' END,
    CASE WHEN NOT COALESCE(lon_max < 0.5, FALSE) THEN 'AddressInfo_Longitude:max' END,
    CASE WHEN surplus <> 0 THEN 'conn_ID:surplus' END], lambda x: x IS NOT NULL)) AS failed_checks
  FROM agg
)
SELECT insert_datetime, len(failed_checks) = 0 AS passed, failed_checks FROM failed
"""

ROW_QUARANTINE_SQL = """
WITH c AS (
  SELECT insert_datetime, conn_ID, COUNT(*) AS n FROM landing_rows WHERE conn_ID IS NOT NULL GROUP BY 1, 2
)
SELECT l.conn_ID, l.ID, l.insert_datetime, list_sort(list_filter([
  CASE WHEN c.n > 1 THEN 'duplicate' END,
  CASE WHEN l.AddressInfo_Latitude IS NOT NULL
        AND NOT (l.AddressInfo_Latitude > 50 AND l.AddressInfo_Latitude < 53) THEN 'lat_out' END,
  CASE WHEN l.AddressInfo_Longitude IS NOT NULL
        AND NOT (l.AddressInfo_Longitude > -0.5 AND l.AddressInfo_Longitude < 0.5) THEN 'lon_out' END,
  CASE WHEN l.conn_PowerKW < 0 THEN 'negative_power' END,
  CASE WHEN l.conn_ID IS NULL THEN 'null_conn_id' END,
  CASE WHEN l.ID IS NULL THEN 'null_id' END], lambda x: x IS NOT NULL)) AS reasons
FROM landing_rows l LEFT JOIN c ON l.insert_datetime = c.insert_datetime AND l.conn_ID = c.conn_ID
"""


def rule_driven_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks read from the rule table: landing rules per load, target rules over the target.

    The rule table is configuration: its few rows are read to the driver to
    build one aggregation per stage.
    """
    rules = [r.asDict() for r in read_check_rules(spark, data_dir).orderBy("rule_id").collect()]
    out = None
    for stage, frame, by in (
        ("landing", read_landing(spark, data_dir), ["insert_datetime"]),
        ("target", read_target(spark, data_dir), []),
    ):
        chosen = [r for r in rules if r["stage"] == stage]
        if not chosen:
            continue
        checks, ids = quality.rule_checks(chosen)
        report = quality.evaluate(frame, checks, by=by, ids=ids)
        if not by:
            report = report.withColumn("insert_datetime", F.lit(None).cast("timestamp"))
        part = report.select("rule_id", "insert_datetime", "observed", "passed")
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "rule_id bigint, insert_datetime timestamp, observed double, passed boolean")
    return out


def row_quarantine(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per landing row, the rules it breaks; clean and quarantined rows land in separate tables.

    The repeated ids are stored first; one pass then writes both tables - ``rows/outcome=clean`` and
    ``rows/outcome=quarantined``, each readable on its own - and the result
    reads them back.
    """
    work = work_dir or new_work_dir(spark, "quarantine")
    landing = read_landing(spark, data_dir)
    quality.repeated_ids(landing).write.mode("overwrite").parquet(f"{work}/repeated_ids")
    checked = quality.row_reasons(landing, repeated=spark.read.parquet(f"{work}/repeated_ids"))
    outcome = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(f"{work}/rows")
    return spark.read.parquet(f"{work}/rows").select("conn_ID", "ID", "insert_datetime", "reasons")
