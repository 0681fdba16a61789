"""Stations under new ids: links among made-up stations, and one-to-one links against a plain greedy choice."""

from __future__ import annotations

import random

from voltaic.operators.linkage import link_stations, one_to_one
from voltaic.schema import SNAPSHOT_DOCUMENT_DDL


def station(chance: random.Random, id_: int) -> dict:
    plug = {"ConnectionTypeID": chance.randrange(3), "PowerKW": chance.choice([7.0, 22.0, 50.0]), "Quantity": 1}
    return {"ID": id_, "UsageCost": chance.choice(["Free", "1", None]), "NumberOfPoints": chance.randrange(1, 5), "OperatorInfo": {"Title": f"Operator {chance.randrange(5)}"},
            "AddressInfo": {"AddressLine1": f"{chance.randrange(200)} Road {chance.randrange(40)}", "Postcode": f"N{chance.randrange(20)} {chance.randrange(9)}AA",
                            "Latitude": chance.uniform(51.4, 51.6), "Longitude": chance.uniform(-0.2, 0.1)}, "Connections": [plug]}


def renamed(s: dict, chance: random.Random) -> dict:
    place = {k: round(v, 3) if isinstance(v, float) else v for k, v in s["AddressInfo"].items()} | {"Postcode": s["AddressInfo"]["Postcode"].lower().replace(" ", "")}
    place[chance.choice(["AddressLine1", "Postcode", "Country"])] = None
    return s | {"ID": 100_000 + s["ID"], "AddressInfo": place, "UsageCost": chance.choice([s["UsageCost"], "2"])}


def test_links_are_found_without_labels(spark, work):
    chance = random.Random(5)
    stations = [station(chance, i) for i in range(400)]
    after = stations[:100] + [renamed(s, chance) for s in stations[100:250]] + [station(chance, i) for i in range(1000, 1200)]
    before, after = (spark.createDataFrame(rows, SNAPSHOT_DOCUMENT_DDL) for rows in (stations + stations[90:110], after))
    links = link_stations(spark, before, after, work).collect()
    right = [r for r in links if r["new_id"] == 100_000 + r["old_id"]]
    assert len(right) >= 145 and len(links) - len(right) <= 3
    assert len({r["old_id"] for r in links}) == len({r["new_id"] for r in links}) == len(links)


def test_nothing_to_link(spark, work):
    none = spark.createDataFrame([], SNAPSHOT_DOCUMENT_DDL)
    assert link_stations(spark, none, none, work).count() == 0


def test_one_to_one_takes_the_heaviest_first(spark, work):
    chance = random.Random(1)
    pairs = [(a, b, chance.random()) for a in range(30) for b in range(30) if chance.random() < 0.3]
    expected, old, new = set(), set(), set()
    for a, b, _ in sorted(pairs, key=lambda p: -p[2]):
        if a not in old and b not in new:
            expected.add((a, b))
            old.add(a)
            new.add(b)
    links = one_to_one(spark.createDataFrame(pairs, "old_id long, new_id long, weight double"), work).collect()
    assert {r[:2] for r in links} == expected
