"""Upgrades against plain greedy coverage, one step at a time over all pairs of stations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import empty_target
from test_geo import hav
from voltaic.plans.coverage import upgrade_steps
from voltaic.plans.geo import station_locations
from voltaic.plans.reports import live_located
from voltaic.sources.tables import read_target


@pytest.mark.parametrize("rapid_kw", [22.0, 149.0, 1e9])
def test_same_as_plain_greedy(spark, sf01, work, rapid_kw):
    target = read_target(spark, sf01)
    ids, lat, lon = map(np.array, zip(*sorted(map(tuple, station_locations(target).collect()))))
    rapid = np.isin(ids, [r[0] for r in live_located(target).where(F.col("power_kw") > rapid_kw).select("station_id").collect()])
    near = hav(lat[:, None], lon[:, None], lat, lon) <= 1
    waiting, expected = ~near[:, rapid].any(axis=1), []
    while waiting.any():
        gains = (near & waiting).sum(axis=1)
        pick = int(gains.argmax())
        waiting &= ~near[pick]
        expected.append((len(expected) + 1, int(ids[pick]), int(gains[pick]), int(waiting.sum())))
    assert expected and [tuple(r) for r in upgrade_steps(spark, target, work, rapid_kw=rapid_kw).orderBy("step").collect()] == expected


def test_no_stations(spark, work):
    assert upgrade_steps(spark, empty_target(spark), work).count() == 0
