"""Jobs over the history of runs: full replays, change feeds, and per-key changes between extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import history
from voltaic.operators.merge import DELETE, INSERT, REVIVE, UPDATE
from voltaic.operators.transform import business_exprs
from voltaic.plans.runs import TargetStore, log_frame, micros, replay
from voltaic.schema import LANDING_NAMES, TARGET_KEYS
from voltaic.session import new_work_dir
from voltaic.sources.tables import read_landing, read_snapshots, table_path

DEFAULT_AS_OF = dt.datetime(2026, 1, 5, 6, 0, 0, tzinfo=dt.timezone.utc)


# -- replay of every run from the December state --------------------------------

def replayed_store(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                   until_micros: int | None = None) -> TargetStore:
    """Replay every landing load and snapshot, in instant order, as gated daily runs.

    Re-running with the same ``work_dir`` resumes after the last logged run.
    """
    store = TargetStore(spark, work_dir or new_work_dir(spark, "replay"))
    store.initialize(table_path(data_dir, "target_state"))
    replay(store, read_landing(spark, data_dir), read_snapshots(spark, data_dir), until_micros)
    return store


def replay_all_runs(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The target after applying every run to the December state."""
    return replayed_store(spark, data_dir, work_dir).current()


def run_change_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per run of the replay: gate outcome and keys inserted, updated, deleted and revived."""
    store = replayed_store(spark, data_dir, work_dir)
    return log_frame(store).select(
        "run_at", "source", "gate_passed", "inserted", "updated", "deleted", "revived"
    )


def change_events(store: TargetStore) -> DataFrame:
    """One event per key and passed run: insert, update, delete or revive.

    Each state folder records what its run did to every row, so the feed
    reads only the key and change columns of each state.
    """
    return store.changed_rows().where(F.col("run_change").isin(INSERT, UPDATE, DELETE, REVIVE)).select(
        "run_at", "station_id", "connection_id", F.col("run_change").alias("change"))


def change_feed(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Change events of every passed run of the replay."""
    return change_events(replayed_store(spark, data_dir, work_dir))


def deletion_flaps(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keys soft-deleted and revived during the replay, with counts and their final flag."""
    store = replayed_store(spark, data_dir, work_dir)
    keyed = change_events(store).where(F.col("station_id").isNotNull() & F.col("connection_id").isNotNull())
    flaps = keyed.groupBy(*TARGET_KEYS).agg(
        # A key may have several rows; a run changes its flag once.
        F.count_distinct(F.when(F.col("change") == DELETE, F.col("run_at"))).alias("deletions"),
        F.count_distinct(F.when(F.col("change") == REVIVE, F.col("run_at"))).alias("revivals"),
    ).where(F.col("revivals") > 0)
    final = store.current().groupBy(*TARGET_KEYS).agg(F.max("source_deleted_flag").alias("final_deleted"))
    return flaps.join(final, list(TARGET_KEYS), "left")


def point_in_time_target(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         work_dir: str | None = None) -> DataFrame:
    """The target as it stood at ``as_of``: the December state plus every run up to that instant."""
    return replayed_store(spark, data_dir, work_dir, until_micros=micros(as_of)).current()


def district_churn(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per applied run of the replay and postcode district: connectors inserted, soft-deleted and revived.

    Read from the change tags each state carries; only districts with a change
    in that run appear (NULL district is its own group).
    """
    changed = replayed_store(spark, data_dir, work_dir).changed_rows()
    return changed.where(F.col("run_change").isin(INSERT, DELETE, REVIVE)).groupBy("run_at", "postcode_district").agg(
        F.count_if(F.col("run_change") == INSERT).alias("inserted"),
        F.count_if(F.col("run_change") == DELETE).alias("deleted"),
        F.count_if(F.col("run_change") == REVIVE).alias("revived"),
    )


def operator_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operator, how persistent outages are between consecutive extract runs.

    A connector is out in a run when none of its rows there reports it
    operational.  Pairs are consecutive runs in which the connector appears
    in both, attributed to the operator of the earlier run.  ``persistence``
    = out-then-out pairs / pairs starting out (NULL when there is none).
    """
    rows = _runs(spark, data_dir).where(F.col("conn_ID").isNotNull())
    runs = history.run_index(_instants(spark, data_dir))
    per_run = rows.groupBy("conn_ID", "run_at").agg(
        F.min("OperatorInfo_Title").alias("operator"),
        F.bool_or(F.coalesce(F.col("conn_StatusType_IsOperational"), F.lit(False))).alias("_op"),
    ).join(runs, "run_at")
    from pyspark.sql import Window

    w = Window.partitionBy("conn_ID").orderBy("run_idx")
    paired = per_run.withColumn("_next_idx", F.lead("run_idx").over(w)).withColumn("_next_op", F.lead("_op").over(w))
    consecutive = F.col("_next_idx") == F.col("run_idx") + 1
    return paired.groupBy(F.col("operator").alias("OperatorInfo_Title")).agg(
        F.count_distinct("conn_ID").alias("connectors"),
        F.count_if(~F.col("_op")).alias("out_runs"),
        F.count_if(consecutive & ~F.col("_op")).alias("out_pairs"),
        F.count_if(consecutive & ~F.col("_op") & ~F.col("_next_op")).alias("persistent_pairs"),
    ).withColumn(
        "persistence", F.when(F.col("out_pairs") > 0, F.col("persistent_pairs") / F.col("out_pairs"))
    )


OPERATOR_RELIABILITY_SQL = """
WITH snap AS (SELECT OperatorInfo.Title AS op_title, fetched_at, UNNEST(Connections) AS c FROM station_snapshots),
flat AS (
  SELECT insert_datetime AS run_at, OperatorInfo_Title AS operator, conn_ID, conn_StatusType_IsOperational AS op
  FROM landing_rows
  UNION ALL
  SELECT fetched_at, op_title, c.ID, c.StatusType.IsOperational FROM snap
), runs AS (
  SELECT run_at, ROW_NUMBER() OVER (ORDER BY run_at) AS idx
  FROM (SELECT DISTINCT run_at FROM flat WHERE conn_ID IS NOT NULL)
), per_run AS (
  SELECT conn_ID, run_at, MIN(operator) AS operator, bool_or(COALESCE(op, FALSE)) AS is_op
  FROM flat WHERE conn_ID IS NOT NULL GROUP BY conn_ID, run_at
), paired AS (
  SELECT p.*, r.idx,
         LEAD(r.idx) OVER (PARTITION BY p.conn_ID ORDER BY r.idx) AS next_idx,
         LEAD(p.is_op) OVER (PARTITION BY p.conn_ID ORDER BY r.idx) AS next_op
  FROM per_run p JOIN runs r USING (run_at)
), agg AS (
  SELECT operator AS OperatorInfo_Title, COUNT(DISTINCT conn_ID) AS connectors,
         COUNT(*) FILTER (WHERE NOT is_op) AS out_runs,
         COUNT(*) FILTER (WHERE next_idx = idx + 1 AND NOT is_op) AS out_pairs,
         COUNT(*) FILTER (WHERE next_idx = idx + 1 AND NOT is_op AND NOT next_op) AS persistent_pairs
  FROM paired GROUP BY operator
)
SELECT *, CASE WHEN out_pairs > 0 THEN persistent_pairs / out_pairs END AS persistence FROM agg
"""


# -- per-key history across extracts (no box filter) ----------------------------

def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.run_rows(read_landing(spark, data_dir), read_snapshots(spark, data_dir))


def _instants(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.run_instants(read_landing(spark, data_dir), read_snapshots(spark, data_dir))


def daily_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations, connectors and operational connectors the source reported in each run; 0 for a run without any."""
    counts = _runs(spark, data_dir).groupBy("run_at", "source").agg(
        F.count_distinct("ID").alias("stations"),
        F.count_distinct("conn_ID").alias("connectors"),
        F.count_distinct(F.when(F.col("conn_StatusType_IsOperational"), F.col("conn_ID"))).alias("operational"),
    )
    return _instants(spark, data_dir).join(counts, ["run_at", "source"], "left").fillna(0)


def connector_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a connector's status title between its consecutive runs."""
    return history.attribute_changes(
        _runs(spark, data_dir), "conn_ID", "conn_StatusType_Title", previous_name="previous_status",
        current_name="status",
    )


def power_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a connector's power between its consecutive runs."""
    return history.attribute_changes(
        _runs(spark, data_dir), "conn_ID", "conn_PowerKW", previous_name="previous_kw", current_name="power_kw"
    )


def uuid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a station's uuid text between its consecutive runs."""
    return history.attribute_changes(
        _runs(spark, data_dir), "ID", "UUID", previous_name="previous_uuid", current_name="uuid"
    )


def station_churn_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that appeared, vanished or came back in each run."""
    return history.station_churn(_runs(spark, data_dir), _instants(spark, data_dir))


VERSION_TRACKED = (
    "connection_type", "power_kw", "charger_speed_category", "status", "is_operational", "postcode",
    "postcode_district", "latitude", "longitude", "raw_usage_cost", "is_free_to_use",
)


def connector_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history the target overwrites: one version per connector and stretch of unchanged values."""
    rows = _runs(spark, data_dir)
    derived = rows.select(*business_exprs(), "run_at")
    return history.version_intervals(derived, _instants(spark, data_dir), TARGET_KEYS, VERSION_TRACKED)


def load_to_load_diff(spark: SparkSession, data_dir: str, date_a: str = "2026-01-01",
                      date_b: str = "2026-01-02") -> DataFrame:
    """Landing columns that changed between two loads, for connectors with one distinct row in each."""
    from voltaic.plans.merging import first_load_of

    landing = read_landing(spark, data_dir)
    a, _ = first_load_of(landing, date_a)
    b, _ = first_load_of(landing, date_b)
    columns = [c for c in LANDING_NAMES if c not in ("insert_datetime", "conn_ID")]
    return history.changed_columns(a, b, "conn_ID", columns)


# Load-to-load diff as SQL: connectors with one distinct row in each of the
# first loads of two dates, and every other landing column whose value differs.
_DIFF_COLUMNS = [c for c in LANDING_NAMES if c not in ("insert_datetime", "conn_ID")]
LOAD_TO_LOAD_DIFF_SQL = """
WITH firsts AS (
  SELECT CAST(timezone('UTC', insert_datetime) AS DATE) AS d, MIN(insert_datetime) AS t
  FROM landing_rows GROUP BY 1
), a AS (
  SELECT DISTINCT * EXCLUDE (insert_datetime) FROM landing_rows
  WHERE insert_datetime = (SELECT t FROM firsts WHERE d = DATE '2026-01-01') AND conn_ID IS NOT NULL
), b AS (
  SELECT DISTINCT * EXCLUDE (insert_datetime) FROM landing_rows
  WHERE insert_datetime = (SELECT t FROM firsts WHERE d = DATE '2026-01-02') AND conn_ID IS NOT NULL
), sa AS (SELECT * FROM a QUALIFY COUNT(*) OVER (PARTITION BY conn_ID) = 1),
sb AS (SELECT * FROM b QUALIFY COUNT(*) OVER (PARTITION BY conn_ID) = 1)
""" + "\nUNION ALL\n".join(
    f"SELECT sa.conn_ID, '{c}' AS column_name FROM sa JOIN sb ON sa.conn_ID = sb.conn_ID "
    f"WHERE sa.{c} IS DISTINCT FROM sb.{c}"
    for c in _DIFF_COLUMNS
)


# History as SQL: every run's rows (landing loads and flattened snapshots).
_RUN_ROWS_SQL = """
WITH snap AS (SELECT ID, UUID, fetched_at, UNNEST(Connections) AS c FROM station_snapshots),
flat AS (
  SELECT insert_datetime AS run_at, 'landing' AS source, ID, UUID, conn_ID, conn_PowerKW AS kw,
         conn_StatusType_Title AS st, conn_StatusType_IsOperational AS op
  FROM landing_rows
  UNION ALL
  SELECT fetched_at, 'snapshot', ID, UUID, c.ID, c.PowerKW, c.StatusType.Title, c.StatusType.IsOperational FROM snap
)"""

DAILY_NETWORK_SIZE_SQL = _RUN_ROWS_SQL + """
SELECT run_at, source, CAST(COUNT(DISTINCT ID) AS BIGINT) AS stations,
       CAST(COUNT(DISTINCT conn_ID) AS BIGINT) AS connectors,
       CAST(COUNT(DISTINCT CASE WHEN op THEN conn_ID END) AS BIGINT) AS operational
FROM flat GROUP BY run_at, source
"""


def _changes_sql(key: str, value: str, prev_name: str, cur_name: str) -> str:
    return _RUN_ROWS_SQL + f""",
per_run AS (
  SELECT {key} AS k, run_at, CASE WHEN COUNT(*) FILTER (WHERE {value} IS NULL) > 0 THEN NULL ELSE MIN({value}) END AS v
  FROM flat WHERE {key} IS NOT NULL GROUP BY {key}, run_at
), ordered AS (
  SELECT *, LAG(v) OVER (PARTITION BY k ORDER BY run_at) AS prev,
         ROW_NUMBER() OVER (PARTITION BY k ORDER BY run_at) AS n
  FROM per_run
)
SELECT k AS {key}, run_at, prev AS {prev_name}, v AS {cur_name}
FROM ordered WHERE n > 1 AND prev IS DISTINCT FROM v
"""


CONNECTOR_STATUS_HISTORY_SQL = _changes_sql("conn_ID", "st", "previous_status", "status")
POWER_CHANGES_SQL = _changes_sql("conn_ID", "kw", "previous_kw", "power_kw")
UUID_CHANGES_SQL = _changes_sql("ID", "UUID", "previous_uuid", "uuid")

STATION_CHURN_BY_RUN_SQL = _RUN_ROWS_SQL + """,
runs AS (SELECT run_at, ROW_NUMBER() OVER (ORDER BY run_at) AS idx FROM (SELECT DISTINCT run_at FROM flat)),
present AS (SELECT DISTINCT f.ID, r.idx FROM flat f JOIN runs r USING (run_at) WHERE f.ID IS NOT NULL)
SELECT r.run_at,
  (SELECT COUNT(*) FROM present p WHERE p.idx = r.idx
     AND NOT EXISTS (SELECT 1 FROM present q WHERE q.ID = p.ID AND q.idx = r.idx - 1)) AS appeared,
  (SELECT COUNT(*) FROM present p WHERE p.idx = r.idx - 1
     AND NOT EXISTS (SELECT 1 FROM present q WHERE q.ID = p.ID AND q.idx = r.idx)) AS vanished,
  (SELECT COUNT(*) FROM present p WHERE p.idx = r.idx
     AND NOT EXISTS (SELECT 1 FROM present q WHERE q.ID = p.ID AND q.idx = r.idx - 1)
     AND EXISTS (SELECT 1 FROM present q WHERE q.ID = p.ID AND q.idx < r.idx - 1)) AS returning
FROM runs r WHERE r.idx > 1
"""
