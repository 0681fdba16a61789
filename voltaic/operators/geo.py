"""Spatial operators without cross joins.

Points are placed on a 3-D grid over their position on the sphere (``R`` times
the unit vector, in km).  The straight-line chord between two points never
exceeds their great-circle distance, so every point within ``d`` km of a
query lies in the query's grid cell or one of its 26 neighbours when the cell
edge is at least ``d``.  Candidate pairs are therefore produced by an
equi-join on cell coordinates - no cross join, no special cases at the poles
or the antimeridian.

* ``links_within`` - links that join all points closer than a bound into the
  same groups as all of their pairs would, however densely the points lie;
* ``pairs_within`` - all pairs closer than a bound, for a thin side;
* ``nearest`` - the exact nearest candidate per query, descending from coarse
  cells to fine ones and dropping cells that provably hold nothing nearer;
* ``connected_components`` - labels of a graph given as an edge list, by the
  alternating large-star / small-star rounds of Kiveris et al., "Connected
  Components in MapReduce and Beyond" (SoCC 2014).

Intermediate results are written under a work folder between rounds so each
round's plan stays small and a lost executor only recomputes one round.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.functions.columns import haversine_km, unit_vector
from voltaic.schema import EARTH_RADIUS_KM

OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def _offsets_column() -> Column:
    return F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in OFFSETS])


def _point_km(lat: str, lon: str) -> tuple[Column, Column, Column]:
    x, y, z = unit_vector(lat, lon)
    return x * EARTH_RADIUS_KM, y * EARTH_RADIUS_KM, z * EARTH_RADIUS_KM


def _cell_of(point: Sequence[str], edge_km: float) -> list[Column]:
    return [F.floor(F.col(p) / F.lit(edge_km)).cast("bigint") for p in point]


def _box_lower_bound_km(point: Sequence[str], cell: Sequence[str], edge_km: float) -> Column:
    """Least great-circle distance from a point on the sphere to anything inside a grid cell.

    The chord to the nearest point of the cell's box never exceeds the chord to
    any point inside it, and great-circle distance grows with the chord.
    """
    squares = []
    for p, i in zip(point, cell):
        lo = F.col(i).cast("double") * F.lit(edge_km)
        gap = F.greatest(lo - F.col(p), F.col(p) - (lo + F.lit(edge_km)), F.lit(0.0))
        squares.append(gap * gap)
    chord = F.sqrt(squares[0] + squares[1] + squares[2])
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), chord / F.lit(2.0 * EARTH_RADIUS_KM)))


def least_per_location(candidates: DataFrame, order: Sequence[str], keep: int) -> DataFrame:
    """At most ``keep`` candidates per exact location, least by ``order`` (then by every other column).

    Candidates at one location are equally far from any query, so only the
    least by ``order`` can win - or, when an exclusion rule can remove up to
    ``keep - 1`` of them for a query, one of the ``keep`` least.  Each pass is a
    grouped minimum (combined before the shuffle), so a location holding a
    large share of all rows never lands whole in one task.  Rows without a
    location are dropped: they are never anyone's nearest.
    """
    cols = candidates.columns
    ranked = F.struct(*order, *[c for c in cols if c not in order])
    rest = candidates.where(F.col("c_lat").isNotNull() & F.col("c_lon").isNotNull())
    picked = None
    for i in range(keep):
        best = rest.groupBy("c_lat", "c_lon").agg(F.min(ranked).alias("_least"))
        top = best.select(*[F.col(f"_least.{c}").alias(c) for c in cols])
        picked = top if picked is None else picked.unionByName(top)
        if i + 1 < keep:
            rest = rest.join(best, ["c_lat", "c_lon"]).where(ranked > F.col("_least")).drop("_least")
    return picked


# Cell edges (km) of the nearest search, coarsest first.  Each is a quarter of
# the one before and all are powers of two, so cells nest exactly; 16384 km
# cells hold the whole sphere (radius 6371 km) in at most 8 cells.
PYRAMID_KM = tuple(2.0 ** (14 - 2 * k) for k in range(9))
CROWD = 8  # candidates that a query may meet in a cell of the finest level
LEAST_EDGE_KM = 1e-6


def uncrowded_levels(candidates: DataFrame, point: Sequence[str], levels_km: Sequence[float]) -> list[float]:
    """``levels_km`` with finer levels added until a candidate shares its cell with few others, on average."""
    levels = list(levels_km)
    while levels[-1] > LEAST_EDGE_KM:
        sizes = candidates.groupBy(*_cell_of(point, levels[-1])).agg(F.count("*").cast("double").alias("n"))
        if (sizes.agg(F.try_divide(F.sum(F.col("n") * F.col("n")), F.sum("n"))).first()[0] or 0) <= CROWD:
            break
        levels.append(levels[-1] / 4)
    return levels


def nearest(spark: SparkSession, queries: DataFrame, candidates: DataFrame, q_key: Sequence[str],
            order: Sequence[str], payload: Sequence[str], work_dir: str, exclude: Column | None = None,
            keep_per_location: int | None = None, levels_km: Sequence[float] = PYRAMID_KM) -> DataFrame:
    """For each query, the candidate at the least great-circle distance (ties by ``order``).

    ``queries`` hold ``q_key`` columns plus ``q_lat``/``q_lon``; ``candidates``
    hold ``c_lat``/``c_lon`` plus the ``order`` and ``payload`` columns.
    ``exclude`` drops pairs (e.g. a station and itself); it may remove at most
    ``keep_per_location - 1`` candidates of one location for a query (default:
    1 without an exclusion rule, 2 with one).

    The search goes from coarse grid cells to fine ones.  At each level a
    query holds the cells still in play; every cell carries one of its
    candidates, whose distance bounds the answer from above, and the cell's
    box bounds the distance to everything inside it from below.  Cells whose
    lower bound exceeds the query's best upper bound are dropped, the rest are
    split into their non-empty children.  At the finest level the query is
    paired with the candidates of its remaining cells; where candidates lie
    densely, levels finer than ``levels_km`` are added.  No level pairs a query
    with more than the non-empty cells near its answer, whatever the data
    volume, and nothing is ever paired with a whole region.  Returns
    ``q_key``, ``distance_km`` and the ``payload`` columns (NULL when there is
    no candidate at all).
    """
    keep = keep_per_location or (1 if exclude is None else 2)
    cand_cols = candidates.columns
    rep = F.struct(*order, *[c for c in cand_cols if c not in order])
    point_c = ("_cpx", "_cpy", "_cpz")
    point_q = ("_qpx", "_qpy", "_qpz")
    cell = ("_kx", "_ky", "_kz")
    parent = ("_ux", "_uy", "_uz")

    c = least_per_location(candidates, order, keep)
    c = c.select("*", *[v.alias(n) for v, n in zip(_point_km("c_lat", "c_lon"), point_c)])
    c.write.mode("overwrite").parquet(f"{work_dir}/nearest_candidates")
    c = spark.read.parquet(f"{work_dir}/nearest_candidates")
    levels_km = uncrowded_levels(c, point_c, levels_km)

    q_cols = list(dict.fromkeys([*q_key, "q_lat", "q_lon"]))
    q = queries.select(*q_cols, *[v.alias(n) for v, n in zip(_point_km("q_lat", "q_lon"), point_q)])

    def cells(level: int) -> DataFrame:
        """Non-empty cells of a level with one candidate each, keyed by the cell and its parent."""
        edge = levels_km[level]
        keyed = c.select(
            *[v.alias(n) for v, n in zip(_cell_of(point_c, edge), cell)],
            *[v.alias(n) for v, n in zip(_cell_of(point_c, levels_km[max(level - 1, 0)]), parent)],
            rep.alias("_rep"),
        )
        return keyed.groupBy(*cell, *parent).agg(F.min("_rep").alias("_rep"))

    def prune(pairs: DataFrame, level: int) -> DataFrame:
        """Keep the cells whose lower bound is within the query's best upper bound."""
        with_cand = pairs.select("*", *[F.col(f"_rep.{n}").alias(n) for n in cand_cols])
        dist = haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("c_lat"), F.col("c_lon"))
        upper = dist if exclude is None else F.when(exclude, dist)
        # A small slack only keeps more cells; it never drops a possible answer.
        within = F.col("_upper").isNull() | (F.col("_lower") <= F.col("_upper") * F.lit(1.0 + 1e-12) + F.lit(1e-9))
        # The bound of the level before drops most cells before they are moved and sorted by query.
        near = with_cand.select(
            *q_cols, *point_q, *cell, "_upper",
            _box_lower_bound_km(point_q, cell, levels_km[level]).alias("_lower"), upper.alias("_reach"),
        ).where(within)
        best = F.least("_upper", F.min("_reach").over(Window.partitionBy(*q_key)))
        return near.withColumn("_upper", best).where(within).drop("_lower", "_reach")

    # Level 0: a query's top cell and its neighbours cover the whole sphere.
    top = cells(0)
    start = q.select("*", *[v.alias(n) for v, n in zip(_cell_of(point_q, levels_km[0]), parent)])
    start = start.withColumn("_off", F.explode(_offsets_column())).select(
        *q_cols, *point_q, F.lit(None).cast("double").alias("_upper"),
        *[(F.col(p) + F.col(f"_off.{d}")).alias(p) for p, d in zip(parent, ("dx", "dy", "dz"))],
    )
    pairs = start.join(top.select(*parent, *cell, "_rep").dropDuplicates([*cell]).select(
        *[F.col(k).alias(p) for k, p in zip(cell, parent)], *cell, "_rep"), list(parent)).drop(*parent)
    for level in range(len(levels_km)):
        kept = prune(pairs, level)
        path = f"{work_dir}/nearest_level={level}"
        kept.write.mode("overwrite").parquet(path)
        kept = spark.read.parquet(path)
        if level + 1 < len(levels_km):
            children = cells(level + 1)
            pairs = kept.select(*q_cols, *point_q, "_upper", *[F.col(k).alias(p) for k, p in zip(cell, parent)]).join(
                children, list(parent)
            ).drop(*parent)

    finest = levels_km[-1]
    in_cells = c.select("*", *[v.alias(n) for v, n in zip(_cell_of(point_c, finest), cell)]).drop(*point_c)
    final = kept.drop(*point_q, "_upper").join(in_cells, list(cell)).drop(*cell).withColumn(
        "distance_km", haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("c_lat"), F.col("c_lon"))
    )
    if exclude is not None:
        final = final.where(exclude)
    best_fields = ["distance_km", *order, *[p for p in payload if p not in order]]
    answers = final.groupBy(*q_key).agg(F.min(F.struct(*best_fields)).alias("_best"))
    out = queries.select(*q_key).join(answers, list(q_key), "left")
    return out.select(
        *q_key,
        F.col("_best.distance_km").alias("distance_km"),
        *[F.col(f"_best.{p}").alias(p) for p in payload],
    )


def pairs_within(a: DataFrame, b: DataFrame, bound_km: float) -> DataFrame:
    """All pairs of rows at most ``bound_km`` apart; ``a`` is placed by ``c_lat`` and ``c_lon``, ``b`` by ``lat`` and ``lon``.

    The result has as many rows as there are such pairs, so one side should be
    thin where the other is crowded.
    """
    cell = ("_cx", "_cy", "_cz")
    around = b.withColumns(dict(zip(cell, [F.floor(v / bound_km) for v in _point_km("lat", "lon")]))).withColumn("_off", F.explode(_offsets_column()))
    around = around.withColumns({c: F.col(c) + F.col(f"_off.{d}") for c, d in zip(cell, ("dx", "dy", "dz"))}).drop("_off")
    placed = a.withColumns(dict(zip(cell, [F.floor(v / bound_km) for v in _point_km("c_lat", "c_lon")])))
    return placed.join(around, list(cell)).drop(*cell).where(haversine_km(F.col("c_lat"), F.col("c_lon"), F.col("lat"), F.col("lon")) <= bound_km)


def links_within(spark: SparkSession, points: DataFrame, bound_km: float, work_dir: str) -> DataFrame:
    """Links ``(src, dst)`` whose connected components are those of all pairs of points at most ``bound_km`` apart.

    ``points`` has ``id``, ``lat`` and ``lon``, one row per location.  All
    points of a cell lie within the bound of each other, so each is linked to
    the cell's least id.  Two neighbouring cells need one close pair: they are
    compared by one point of each, and split into smaller cells only while
    neither a close pair is found nor ruled out.  ``bound_km`` may be up to a
    tenth of the earth's radius.
    """
    if bound_km > EARTH_RADIUS_KM / 10:
        raise ValueError(f"bound_km is above {EARTH_RADIUS_KM / 10:.0f}")
    point, cell = ("_px", "_py", "_pz"), ("_cx", "_cy", "_cz")
    # The diagonal stays a little below the bound, since great circles are longer than chords.
    edge = bound_km * 0.999 / 3**0.5
    path = f"{work_dir}/link_points"
    points.select("id", "lat", "lon", *[v.alias(n) for v, n in zip(_point_km("lat", "lon"), point)]).write.parquet(path)
    located = spark.read.parquet(path)

    def cells(size: float, side: str, parents: bool = True) -> DataFrame:
        """Cells of a size, each with one of its points, its number of points and its parent of twice the size."""
        own = F.struct(*[v.alias(n) for v, n in zip(_cell_of(point, size), cell)])
        above = F.struct(*[v.alias(n) for v, n in zip(_cell_of(point, 2 * size), cell)])
        return located.groupBy(own.alias(f"{side}_cell"), *([above.alias(f"{side}_parent")] if parents else [])).agg(
            F.min(F.struct("id", "lat", "lon")).alias(side), F.count("*").alias(f"{side}_points"))

    def apart(size: float) -> Column:
        """Square of the least chord between two cells."""
        gaps = [F.greatest(F.abs(F.col(f"a_cell.{c}") - F.col(f"b_cell.{c}")) - 1, F.lit(0)) * F.lit(size) for c in cell]
        return gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2]

    own = F.struct(*[v.alias(n) for v, n in zip(_cell_of(point, edge), cell)])
    least = cells(edge, "a", parents=False)
    links = located.withColumn("a_cell", own).join(least, "a_cell").where("id <> a.id").select(F.col("id").alias("src"), F.col("a.id").alias("dst"))

    near = [o for o in itertools.product(range(-2, 3), repeat=3) if o > (0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(v).alias(c) for v, c in zip(o, cell)]) for o in near])
    pairs = least.withColumn("_off", F.explode(offsets)).withColumn(
        "b_cell", F.struct(*[(F.col(f"a_cell.{c}") + F.col(f"_off.{c}")).alias(c) for c in cell])).drop("_off").join(cells(edge, "b", parents=False), "b_cell")
    pairs = pairs.withColumn("pair", F.struct(F.col("a.id").alias("src"), F.col("b.id").alias("dst")))
    for level in itertools.count(1):
        path = f"{work_dir}/link_cells={level}"
        distance = haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
        pairs.withColumn("close", distance <= bound_km).write.parquet(path)
        pairs = spark.read.parquet(path)
        close = pairs.where("close").select("pair").distinct()
        links = links.unionByName(close.select("pair.src", "pair.dst"))
        undecided = pairs.where(((F.col("a_points") > 1) | (F.col("b_points") > 1)) & (apart(edge) <= bound_km**2)).join(close, "pair", "left_anti")
        # In cells below a tenth of a micrometre only rounding is left to decide.
        if edge < 1e-10 or undecided.isEmpty():
            return links
        edge /= 2
        split = undecided.select("pair", F.col("a_cell").alias("a_parent"), F.col("b_cell").alias("b_parent"))
        pairs = split.join(cells(edge, "a"), "a_parent").join(cells(edge, "b"), "b_parent").drop("a_parent", "b_parent")


def _symmetric(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("m"))
    return _symmetric(e.where(F.col("dst") > F.col("src")).join(m, "src").select(
        F.col("dst").alias("src"), F.col("m").alias("dst")))


def _small_star(e: DataFrame) -> DataFrame:
    smaller = e.where(F.col("dst") < F.col("src"))
    m = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = smaller.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    hubs = m.select("src", F.col("m").alias("dst"))
    return _symmetric(spokes.unionByName(hubs))


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """``(id, component)`` where component is the least id of the node's connected component.

    ``nodes`` has an ``id`` column; ``edges`` has ``src`` and ``dst``.  Rounds
    stop when every edge joins two nodes with the same label (least of the
    node and its neighbours); that label is then constant on each component
    and equals its least id.
    """
    e = _symmetric(edges.select("src", "dst"))
    path = f"{work_dir}/cc_round=0"
    e.write.mode("overwrite").parquet(path)
    e = spark.read.parquet(path)
    for rnd in itertools.count(1):
        label = e.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("label"))
        mismatched = (
            e.join(label, "src")
            .join(label.select(F.col("src").alias("dst"), F.col("label").alias("dst_label")), "dst")
            .where(F.col("label") != F.col("dst_label"))
        )
        if mismatched.isEmpty():
            return nodes.select("id").join(label.select(F.col("src").alias("id"), "label"), "id", "left").select(
                "id", F.coalesce("label", "id").alias("component")
            )
        e = _small_star(_large_star(e))
        path = f"{work_dir}/cc_round={rnd}"
        e.write.mode("overwrite").parquet(path)
        e = spark.read.parquet(path)
