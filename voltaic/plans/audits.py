"""Reports over all states of the replay: dashboard figures, reconciliation of counts, and the origin of every value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.operators.filters import filter_box
from voltaic.operators.history import run_instants, run_rows
from voltaic.plans.history import replayed_store
from voltaic.plans.runs import TargetStore
from voltaic.schema import LANDING_KEYS, TARGET_KEYS, TARGET_NAMES
from voltaic.sources.tables import read_landing, read_snapshots

INITIAL = 0  # stands for the state before the first run, where others have their run's instant


def all_states(store: TargetStore) -> DataFrame:
    """The target rows of the first state and of every applied run, with ``state``: the run's instant in microseconds, or ``INITIAL``."""
    first = store.state_at(0).withColumn("state", F.lit(INITIAL).cast("long"))
    return first.unionByName(store.changed_rows().select(*TARGET_NAMES, F.unix_micros("run_at").alias("state")))


# -- dashboard ------------------------------------------------------------------

DASHBOARD_BY = {"by_district": "postcode_district", "by_speed": "charger_speed_category", "by_status": "status"}


def dashboard_report(states: DataFrame) -> DataFrame:
    """Figures of the live rows of each ``state_at`` for every combination of district, speed and status, subtotals included."""
    by, group = list(DASHBOARD_BY.values()), ["state_at", *DASHBOARD_BY, *DASHBOARD_BY.values()]
    figures = ["rows", "working", "free_rows", "kw", "rated"]
    # All rows of a station in a state meet in one task, which counts it for each combination without moving it again.
    stations = states.where(~F.col("source_deleted_flag")).select(
        "state_at", *by, "station_id", "is_operational", "is_free_to_use", "power_kw"
    ).repartition("state_at", "station_id").groupBy("state_at", *by, "station_id").agg(
        F.count("*").alias("rows"), F.count_if("is_operational").alias("working"), F.count_if("is_free_to_use").alias("free_rows"),
        F.sum("power_kw").alias("kw"), F.count("power_kw").alias("rated"))
    each = stations.groupBy("state_at", "station_id").agg(F.collect_list(F.struct(*by, *figures)).alias("parts"))

    def combined(on: list[bool]) -> Column:
        """The parts of a station for one combination; the first one of each group stands for the station."""
        def values(part: Column) -> Column:
            return F.struct(*[(part[c] if o else F.lit(None).cast("string")).alias(c) for o, c in zip(on, by)])

        return F.transform("parts", lambda part, i: F.struct(
            *[F.lit(o).alias(flag) for o, flag in zip(on, DASHBOARD_BY)], *[values(part)[c].alias(c) for c in by], *[part[c].alias(c) for c in figures],
            (F.col("station_id").isNotNull() & ((i == 0) | (F.array_position(F.transform("parts", values), values(part)) == i + 1))).alias("first")))

    combinations = F.flatten(F.array(*[combined([bool(n >> i & 1) for i in range(len(by))]) for n in range(1 << len(by))]))
    cube = each.select("state_at", F.inline(combinations)).groupBy(*group).agg(
        F.sum("rows").alias("connectors"), F.count_if("first").alias("stations"), F.sum("working").alias("operational"),
        F.sum("free_rows").alias("free"), F.try_divide(F.sum("kw"), F.sum("rated")).alias("avg_kw"))
    return cube.select("state_at", *DASHBOARD_BY, *by, "connectors", "stations", "operational", "free", "avg_kw")


def dashboard_cube(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live network figures of the first state and after each applied run of the replay."""
    states = all_states(replayed_store(spark, data_dir, work_dir))
    first = states.where(F.col("state") == INITIAL).agg(F.unix_micros(F.max("updated_at"))).first()[0]
    at = F.when(F.col("state") == INITIAL, F.lit(first).cast("long")).otherwise(F.col("state"))
    return dashboard_report(states.withColumn("state_at", F.timestamp_micros(at)))


# -- reconciliation -------------------------------------------------------------

def reconcile_report(store: TargetStore, rows: DataFrame, instants: DataFrame) -> DataFrame:
    """Per run four counts of the target or its source, each with the value it should have."""
    run, key = ["run_at", "source"], list(LANDING_KEYS)
    whole_key = F.when(F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull(), F.struct(*key))

    # Which state each run found and which it left; the log has one row per run.
    found, left = [], INITIAL
    for entry in store.entries():
        if entry["seq"] > 0:
            before, left = left, entry["run_at_micros"] if entry["gate_passed"] else left
            found.append((entry["run_at_micros"], entry["source"], before, left))
    runs = store.spark.createDataFrame(found, "micros long, source string, before long, after long").select(
        F.timestamp_micros("micros").alias("run_at"), "source", "before", "after")

    states = all_states(store)
    target_key = F.when(F.col(TARGET_KEYS[0]).isNotNull() & F.col(TARGET_KEYS[1]).isNotNull() & ~F.col("source_deleted_flag"), F.struct(*TARGET_KEYS))
    sizes = states.groupBy("state").agg(F.count("*").alias("target_rows"), F.count_distinct(target_key).alias("live_keys"))
    extracted = rows.groupBy(*run).agg((F.count("conn_ID") - F.count_distinct("conn_ID")).alias("surplus"), F.count_distinct(whole_key).alias("all_keys"))

    sources = filter_box(rows).select(*run, *key).distinct().join(runs, run)
    held = states.select(F.col("state").alias("before"), F.col(TARGET_KEYS[0]).alias(key[0]), F.col(TARGET_KEYS[1]).alias(key[1]), F.lit(True).alias("held")).distinct()
    merged = sources.join(held, ["before", *key], "left").groupBy(*run).agg(
        F.count(whole_key).alias("box_keys"), F.count_if(F.col("held").isNull()).alias("added"))

    counts = (
        instants.join(runs, run)
        .join(sizes.select(F.col("state").alias("before"), F.col("target_rows").alias("rows_before")), "before", "left")
        .join(sizes.select(F.col("state").alias("after"), F.col("target_rows").alias("rows_after"), "live_keys"), "after", "left")
        .join(extracted, run, "left").join(merged, run, "left").fillna(0)
    )
    checks = [
        ("surplus_ids", F.col("surplus"), F.lit(0).cast("long")),
        ("live_keys", F.col("live_keys"), F.col("box_keys")),
        ("extracted_keys", F.col("live_keys"), F.col("all_keys")),
        ("target_rows", F.col("rows_after"), F.col("rows_before") + F.col("added")),
    ]
    return counts.select(*run, F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), observed.alias("observed"), expected.alias("expected")) for name, observed, expected in checks
    ]))).withColumn("passed", F.col("observed") == F.col("expected"))


def reconcile_runs(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """After every run of the replay, counts in the target against what the run's source lets expect."""
    landing, docs = read_landing(spark, data_dir), read_snapshots(spark, data_dir)
    return reconcile_report(replayed_store(spark, data_dir, work_dir), run_rows(landing, docs), run_instants(landing, docs))


# -- origin of values -----------------------------------------------------------

TRACED = [c for c in TARGET_NAMES if c not in (*TARGET_KEYS, "inserted_at", "updated_at")]
ROW_IDENTITY = [*TARGET_KEYS, "inserted_at", "uuid"]  # what no merge changes


def value_origins(store: TargetStore) -> DataFrame:
    """Per row of the newest state and traced column, the run that gave the column its present value.

    A row is followed by what merges never change.  Rows that agree in all of
    it are told apart by the order of their values, which a merge keeps: it
    gives all rows of a key the same values, or leaves them as they are.
    """
    # Both windows need the rows of one identity together; one shuffle serves them.
    states = all_states(store).repartition(*ROW_IDENTITY)
    alike = Window.partitionBy(*ROW_IDENTITY, "state").orderBy(*[c for c in TRACED if c not in ("uuid", "source_deleted_flag")], "source_deleted_flag")
    followed = Window.partitionBy(*ROW_IDENTITY, "nth").orderBy("state")
    numbered = states.withColumn("nth", F.row_number().over(alike))
    before = numbered.withColumn("_before", F.lag(F.struct(*TRACED)).over(followed))
    new = F.col("_before").isNull()
    last = before.groupBy(*ROW_IDENTITY, "nth").agg(*[
        F.max(F.when(new | ~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.col("state"))).alias(f"_from_{c}") for c in TRACED])
    origins = last.select(*TARGET_KEYS, "inserted_at", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_from_{c}").alias("state")) for c in TRACED])))
    runs = store.spark.createDataFrame(
        [(INITIAL, "target_state"), *[(e["run_at_micros"], e["source"]) for e in store.entries() if e["seq"] > 0 and e["gate_passed"]]],
        "state long, source string")
    return origins.join(F.broadcast(runs), "state").select(
        *TARGET_KEYS, "inserted_at", "column_name", F.when(F.col("state") != INITIAL, F.timestamp_micros("state")).alias("run_at"), "source")


def target_value_lineage(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The origin of every value in the target after the replay."""
    return value_origins(replayed_store(spark, data_dir, work_dir))
