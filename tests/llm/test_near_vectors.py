"""Near copies among vectors: against all pairs, on vectors that the test makes up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from voltaic.llm.vector_dedup import COSINE, near_vectors, near_vectors_report

SCHEMA = "vec_id long, embedding array<float>, label int, list string, entry int, tile int"


def usable(vector) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector) and any(vector)


def by_all_pairs(rows: list[tuple]) -> list[tuple]:
    """Links and groups of ``(vec_id, vector, label)`` rows with ids, by comparing every two."""
    links, group = [0] * len(rows), list(range(len(rows)))
    for i, (_, x, label) in enumerate(rows):
        for j in range(i):
            y = rows[j][1]
            if label is None or label != rows[j][2] or not usable(x) or not usable(y) or len(x) != len(y):
                continue
            a, b = (np.array(v, np.float32).astype(float) for v in (x, y))
            if a @ b / math.sqrt(a @ a) / math.sqrt(b @ b) >= COSINE:
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((r[0], links[i], least[group[i]], r[0] == least[group[i]]) for i, r in enumerate(rows))


def found(spark, rows, **options) -> list[tuple]:
    vectors = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    return sorted(tuple(r) for r in near_vectors(vectors, **options).collect())


def near_copies(seed: int, families: int, largest: int, noise: float = 0.02) -> list[tuple]:
    chance = np.random.default_rng(seed)
    rows = []
    for family in range(families):
        centre = chance.normal(size=16)
        for _ in range(largest if family == 0 else int(chance.integers(1, 5))):
            rows.append((len(rows) * 3 % 1009, (centre + noise * chance.normal(size=16)).tolist(), family % 3))
    return rows


@pytest.mark.parametrize("tile_rows", [4096, 20])
def test_same_as_all_pairs(spark, tile_rows):
    rows = near_copies(1, 60, 90)
    assert found(spark, rows, tile_rows=tile_rows) == by_all_pairs(rows)


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None), (6, [1.0, 0.0], None),
        (7, None, 1), (8, [], 1), (9, [0.0, 0.0], 1), (10, [1.0, None], 1), (11, [float("nan"), 1.0], 1), (12, [float("inf"), 1.0], 1),
        (13, [1.0, 0.0, 0.0], 1), (14, [1.0, 0.1, 0.0], 1), (15, [-1.0, 0.0], 1), (16, [0.3, 0.3], 1), (17, [1e30, 1e30], 1), (17, [1e30, 1e30], 1),
    ]
    assert found(spark, rows) == by_all_pairs(rows)


def test_rows_without_an_id_and_empty_table(spark):
    x, y = [1.0, 0.0], [0.0, 1.0]
    rows = near_vectors(spark.createDataFrame([(None, x, 1), (5, x, 1), (None, y, 1), (None, y, 2), (None, None, 1)], "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(None, 1, 5, False), (5, 1, 5, True), (None, 0, None, True), (None, 0, None, True), (None, 0, None, True)], key=str)
    assert found(spark, []) == []


def test_links_found_near_the_threshold(spark):
    """Pairs just above the least cosine, among vectors that share nothing else: nearly all are found, and none below it."""
    chance = np.random.default_rng(3)
    rows = []
    for pair in range(600):
        x, other = np.linalg.qr(chance.normal(size=(32, 2)))[0].T
        cosine = 0.935 if pair % 2 else 0.925
        rows += [(2 * pair, x.tolist(), 1), (2 * pair + 1, (cosine * x + math.sqrt(1 - cosine**2) * other).tolist(), 1)]
    linked = [r for r in found(spark, rows) if r[1]]
    assert all(r[0] // 2 % 2 for r in linked)
    assert len(linked) >= 0.97 * 600


def test_given_vectors(spark, sf001, odd):
    for folder in (sf001, odd):
        table = spark.read.parquet(f"{folder}/embeddings.parquet")
        rows = [(r["vec_id"], r["embedding"], r["label"]) for r in table.collect()]
        assert sorted(tuple(r) for r in near_vectors_report(spark, folder).collect()) == by_all_pairs(rows)
