"""Estimates stay within their stated error; learned jobs beat simple baselines on held-out data."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from voltaic.functions.columns import postcode_district, speed_category
from voltaic.operators import learning, sketches
from voltaic.operators.flatten import flatten_snapshot, snapshot_of
from voltaic.plans import estimates, learning as learning_jobs, reports
from voltaic.sources.tables import read_landing, read_snapshots, read_target


def test_distinct_estimates_within_five_percent(spark, sf01):
    got = {r[0]: r[1] for r in estimates.approx_distinct_stations_by_district(spark, sf01).collect()}
    rows = read_landing(spark, sf01).withColumn("d", postcode_district("AddressInfo_Postcode")).where("d IS NOT NULL")
    exact = {r[0]: r[1] for r in rows.groupBy("d").agg(F.count_distinct("ID")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_are_actual_values_within_rank_error(spark, sf01):
    got = estimates.approx_power_quantiles(spark, sf01).collect()
    rows = read_landing(spark, sf01).withColumn("c", speed_category("conn_PowerKW")).where("conn_PowerKW IS NOT NULL")
    values = {}
    for r in rows.select("c", "conn_PowerKW").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in got:
        vs = sorted(values[r["charger_speed_category"]])
        n = len(vs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50_kw"]), (0.9, r["p90_kw"])):
            assert v in vs
            lo, hi = vs.index(v), n - 1 - vs[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def check_heavy_hitters(df, column, got):
    total = df.where(F.col(column).isNotNull()).count()
    exact = {r[0]: r[1] for r in df.where(F.col(column).isNotNull()).groupBy(column).count().collect()}
    for item, n in exact.items():
        if n >= 0.05 * total:
            assert item in got
    for item, est in got.items():
        assert exact[item] >= 0.04 * total
        assert abs(est - exact[item]) <= 0.005 * total


def test_heavy_hitters_bounds_on_landing(spark, sf01, work):
    got = {r[0]: r[1] for r in estimates.operator_heavy_hitters(spark, sf01, work_dir=work).collect()}
    check_heavy_hitters(read_landing(spark, sf01), "OperatorInfo_Title", got)


def test_heavy_hitters_bounds_with_many_partitions_and_a_hot_key(spark, work):
    # Skewed values made up for this test: one value holds a third of the rows.
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("v")
    ).repartition(16)
    sketches.heavy_hitter_summary(df, "v", 50).write.mode("overwrite").parquet(f"{work}/s")
    s = spark.read.parquet(f"{work}/s")
    total = s.where("is_total").agg(F.sum("count")).collect()[0][0]
    assert total == 60_000
    est = {r[0]: r[1] for r in s.where(~F.col("is_total")).groupBy("item").agg(F.sum("count")).collect()}
    assert 20_000 - 60_000 / 51 <= est["hot"] <= 20_000


def test_station_sample_is_reproducible_whole_and_near_ten_percent(spark, sf01):
    a = reports.station_sample(spark, sf01, seed=7)
    b = reports.station_sample(spark, sf01, seed=7)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    live = read_target(spark, sf01).where(~F.col("source_deleted_flag"))
    taken = {r[0] for r in a.select("station_id").distinct().collect()}
    assert a.count() == live.where(F.col("station_id").isin(list(taken))).count()
    n = live.select("station_id").distinct().count()
    assert abs(len(taken) - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5


def test_outage_scores_rank_next_day_outages(spark, sf01):
    scores = learning_jobs.predict_connector_outage(spark, sf01)
    assert scores.count() == scores.select("conn_ID").distinct().count()
    nxt = flatten_snapshot(snapshot_of(read_snapshots(spark, sf01), "2026-01-10")).where("conn_ID IS NOT NULL")
    labels = nxt.groupBy("conn_ID").agg(
        F.bool_or(F.coalesce("conn_StatusType_IsOperational", F.lit(False))).alias("op")
    ).select("conn_ID", F.when(F.col("op"), 0.0).otherwise(1.0).alias("label"))
    joined = scores.join(labels, "conn_ID")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.75


def test_outage_expression_score_equals_model_probability(spark, sf01, tmp_path):
    landing = read_landing(spark, sf01)
    examples = learning.outage_examples(landing, "2026-01-01", "2026-01-07")
    examples.write.parquet(str(tmp_path / "examples"))
    model = learning.fit_outage_model(spark.read.parquet(str(tmp_path / "examples")))
    rows = flatten_snapshot(snapshot_of(read_snapshots(spark, sf01), "2026-01-09"))
    got = {r[0]: r[1] for r in learning.score_outage(model, rows).collect()}
    # A reloaded pipeline has no training summary, so its transform ships cleanly to tasks.
    model.write().save(str(tmp_path / "model"))
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    direct = reloaded.transform(learning.outage_features(learning.one_row_per_connector(rows)))
    want = {r[0]: r[1] for r in direct.select("conn_ID", vector_to_array("probability")[1]).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-9 for k in want)


def test_power_imputation_beats_overall_median_on_held_out_rows(spark, sf01):
    known = read_landing(spark, sf01).where("conn_PowerKW IS NOT NULL")
    held = F.abs(F.xxhash64("conn_ID", "insert_datetime", "ID")) % 5 == 0
    train, test = known.where(~held), known.where(held)
    medians, overall = learning.power_medians(train)
    masked = test.withColumn("actual", F.col("conn_PowerKW")).withColumn("conn_PowerKW", F.lit(None).cast("double"))
    out = learning.impute_power(masked, medians, overall)
    errors = out.select(
        F.avg(F.abs(F.col("conn_PowerKW") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.lit(overall) - F.col("actual"))).alias("baseline"),
        F.count_if(~F.col("power_imputed")).alias("unfilled"),
    ).collect()[0]
    assert errors["unfilled"] == 0
    # Power is not a function of volts and amps in this data, so the bar is
    # beating the overall median clearly, not matching exactly.
    assert errors["model"] < 0.8 * errors["baseline"]


def test_only_rows_without_power_are_joined_with_medians(spark, sf01):
    out = learning_jobs.impute_missing_power(spark, sf01)
    plan = out.where("NOT power_imputed")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert out.where("NOT power_imputed").count() == read_landing(spark, sf01).where("conn_PowerKW IS NOT NULL").count()
