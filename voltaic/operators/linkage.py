"""Record linkage: finding stations that return under another id.

Two stations are compared field by field, and each field that agrees or
disagrees adds the weight of its evidence.  How often different stations agree
by chance is counted over all of them; how often the same station still agrees
with itself is estimated from the compared pairs by expectation-maximisation,
so no labelled links are needed.

Only pairs that share two pieces of evidence are compared, such as postcode and
address, or place and equipment, and each station is linked at most once.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.columns import haversine_km

FIELDS = ("address", "postcode", "place", "operator", "usage", "cost", "points", "connectors", "verified")
BLOCKS = (("address", "postcode"), ("address", "place"), ("postcode", "place"), ("place", "equipment"))
CELL_DEGREES = 0.001
NEAR_KM = 0.15
ROUNDS = 50


def station_records(docs: DataFrame) -> DataFrame:
    """One row per station of an extract with the fields to compare; NULL where nothing is known.

    Texts are compared without case and white space.  Where documents of a
    station disagree, the least of them counts.
    """
    def plain(name: str) -> Column:
        return F.nullif(F.regexp_replace(F.lower(F.col(name)), r"\s+", ""), F.lit(""))

    plugs = F.transform("Connections", lambda c: F.concat_ws(":", c["ConnectionTypeID"], c["PowerKW"], c["Quantity"]))
    records = docs.where("ID IS NOT NULL").select(
        F.col("ID").alias("id"), plain("AddressInfo.AddressLine1").alias("address"), plain("AddressInfo.Postcode").alias("postcode"),
        F.col("AddressInfo.Latitude").alias("lat"), F.col("AddressInfo.Longitude").alias("lon"), plain("OperatorInfo.Title").alias("operator"),
        plain("UsageType.Title").alias("usage"), plain("UsageCost").alias("cost"), F.col("NumberOfPoints").cast("string").alias("points"),
        F.array_join(F.array_sort(plugs), ",").alias("connectors"), F.col("DateLastVerified").alias("verified"))
    values = [c for c in records.columns if c != "id"]
    return records.groupBy("id").agg(F.min(F.struct(*values)).alias("r")).select("id", "r.*").withColumns({
        "place": _cell(0, 0), "equipment": F.concat_ws("|", "operator", "cost", "points", "connectors")})


def _cell(north: int, east: int) -> Column:
    y, x = (F.floor(F.col(c) / CELL_DEGREES) + step for c, step in (("lat", north), ("lon", east)))
    return F.when(y.isNotNull() & x.isNotNull(), F.concat_ws(":", y, x))


def _block_keys(cells: list[Column]) -> Column:
    """One key per block, and per cell for those by place."""
    def key(i: int, names: tuple[str, ...], cell: Column) -> Column:
        parts = [cell if n == "place" else F.col(n) for n in names]
        return F.when(F.forall(F.array(*parts), lambda p: p.isNotNull()), F.concat_ws("|", F.lit(i), *parts))

    keys = [key(i, names, cell) for i, names in enumerate(BLOCKS) for cell in (cells if "place" in names else cells[:1])]
    return F.array_compact(F.array(*keys))


def candidate_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs ``(old_id, new_id)`` that share a block; places also match those of the cells around."""
    around = [_cell(*step) for step in itertools.product((-1, 0, 1), repeat=2)]
    by_key = old.select(F.col("id").alias("old_id"), F.explode(_block_keys(around)).alias("key"))
    return by_key.join(new.select(F.col("id").alias("new_id"), F.explode(_block_keys([F.col("place")])).alias("key")), "key").select("old_id", "new_id").distinct()


def chance_agreement(old: DataFrame, new: DataFrame) -> dict[str, float]:
    """How often a random old and a random new station agree in each field."""
    def shares(df: DataFrame, name: str) -> DataFrame:
        values = df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS])).alias("v")).select("v.*")
        known = values.where("value IS NOT NULL").groupBy("field", "value").agg(F.count("*").alias("n"))
        totals = known.groupBy("field").agg(F.sum("n").alias("total"))
        return known.join(F.broadcast(totals), "field").select("field", "value", (F.col("n") / F.col("total")).alias(name))

    both = shares(old, "a").join(shares(new, "b"), ["field", "value"]).groupBy("field").agg(F.sum(F.col("a") * F.col("b")).alias("chance"))
    found = {r["field"]: r["chance"] for r in both.collect()}
    found["place"] = 9 * found.get("place", 0.0)  # the cells around count too
    return {f: min(0.99, max(1e-6, found.get(f, 0.0))) for f in FIELDS}


def field_weights(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of agreeing and of disagreeing fields, and the weight any pair starts with.

    ``patterns`` has 1, -1 or 0 per field: agrees, disagrees, unknown.
    """
    agrees, differs = patterns == 1, patterns == -1
    same, share = np.full(len(chance), 0.9), 0.5
    for _ in range(ROUNDS):
        for_it, against = np.log(same / chance), np.log((1 - same) / (1 - chance))
        start = math.log(share / (1 - share))
        linked = counts / (1 + np.exp(-np.clip(start + agrees @ for_it + differs @ against, -50, 50)))
        # Ten made-up pairs keep the estimates off 0 and 1.
        same = (linked @ agrees + 9) / (linked @ (agrees | differs) + 10)
        share = float((linked.sum() + 1) / (counts.sum() + 2))
    return for_it, against, start


def one_to_one(pairs: DataFrame, work_dir: str) -> DataFrame:
    """The links ``(old_id, new_id, weight)`` left when the heaviest pair is taken again and again.

    In each round every pair is taken that is the best of both its stations,
    which gives the same links.  Equal weights are ordered by a hash of the pair.
    """
    spark, links = pairs.sparkSession, None
    left = pairs.withColumn("rank", F.struct("weight", F.xxhash64("old_id", "new_id"), "old_id", "new_id"))
    for turn in itertools.count():
        left.write.parquet(f"{work_dir}/pairs={turn}")
        left = spark.read.parquet(f"{work_dir}/pairs={turn}")
        if turn and left.isEmpty():
            return links
        best = left.groupBy("old_id").agg(F.max("rank").alias("rank")).join(left.groupBy("new_id").agg(F.max("rank").alias("rank")), "rank")
        taken = best.select("old_id", "new_id", "rank.weight")
        links = taken if links is None else links.unionByName(taken)
        left = left.join(taken.select("old_id"), "old_id", "left_anti").join(taken.select("new_id"), "new_id", "left_anti").select(*left.columns)


def link_stations(spark: SparkSession, before: DataFrame, after: DataFrame, work_dir: str, least_score: float = 0.9) -> DataFrame:
    """Stations of ``before`` that are in ``after`` under another id: ``(old_id, new_id, score)``.

    Both are station documents of one extract.  Stations with the same id in
    both are left out.  ``score`` is the chance that the link is right.
    """
    for name, docs, other in (("old", before, after), ("new", after, before)):
        station_records(docs.join(other.select("ID").distinct(), "ID", "left_anti")).write.parquet(f"{work_dir}/{name}")
    old, new = (spark.read.parquet(f"{work_dir}/{name}") for name in ("old", "new"))
    sides = [df.select(*[F.col(c).alias(f"{side}_{c}") for c in df.columns]) for side, df in (("old", old), ("new", new))]
    pairs = candidate_pairs(old, new).join(sides[0], "old_id").join(sides[1], "new_id")

    def compared(field: str) -> Column:
        a, b = F.col(f"old_{field}"), F.col(f"new_{field}")
        same = haversine_km(*map(F.col, ("old_lat", "old_lon", "new_lat", "new_lon"))) <= NEAR_KM if field == "place" else a == b
        return F.when(a.isNull() | b.isNull(), 0).when(same, 1).otherwise(-1).alias(field)

    pairs.select("old_id", "new_id", *map(compared, FIELDS)).write.parquet(f"{work_dir}/compared")
    pairs = spark.read.parquet(f"{work_dir}/compared")
    # At most 3 to the power of the number of fields.
    found = pairs.groupBy(*FIELDS).count().collect()
    chance = chance_agreement(old, new)
    for_it, against, start = field_weights(
        np.array([[r[f] for f in FIELDS] for r in found]).reshape(-1, len(FIELDS)), np.array([r["count"] for r in found], float), np.array([chance[f] for f in FIELDS]))
    weight = F.lit(start)
    for f, yes, no in zip(FIELDS, for_it, against):
        weight += F.when(F.col(f) == 1, float(yes)).when(F.col(f) == -1, float(no)).otherwise(0.0)
    score = 1 / (1 + F.exp(-F.col("weight")))
    likely = pairs.select("old_id", "new_id", weight.alias("weight")).where(score >= least_score)
    return one_to_one(likely, work_dir).select("old_id", "new_id", score.alias("score"))
