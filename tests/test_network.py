"""Nearby places, regional heat waves and versions of readings against plain versions, on small tables the tests build."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from stratus.operators import components, proximity
from stratus.plans import history, network


def km(a, b):
    (p, x), (q, y) = ([math.radians(v) for v in place] for place in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


@pytest.fixture(scope="module")
def places():
    draw = random.Random(8)
    spread = [(f"c{i}", draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(60)]
    close = [(f"d{i}", 47 + draw.uniform(-3, 3), 8 + draw.uniform(-3, 3)) for i in range(60)]
    poles = [("north", 90.0, 0.0), ("near north", 89.0, 170.0), ("south", -89.9, 10.0), ("east", 10.0, 179.9), ("west", 10.0, -179.9), ("east", 12.0, 180.0), ("twin", 10.0, 179.9)]
    return spread + close + poles


def test_pairs_within_a_distance_equal_all_pairs(spark, places):
    frame = spark.createDataFrame(places, "city string, latitude double, longitude double")
    found = proximity.pairs_within(frame, frame.withColumnRenamed("city", "other"), 300.0)
    want = sorted((a[0], b[0]) for a in places for b in places if km(a[1:], b[1:]) <= 300)
    assert sorted((r["city"], r["other"]) for r in found.collect()) == want


@pytest.mark.parametrize("count", [1, 5, 500])
def test_nearest_cities_equal_a_look_at_all(spark, places, count):
    frame = spark.createDataFrame(places + places[:3], "city string, latitude double, longitude double")
    found = {(r["city"], r["neighbor"]) for r in proximity.nearest_cities(frame, count).collect()}
    want = set()
    for city in {p[0] for p in places}:
        far = {}
        for name, *there in places:
            if name != city:
                far[name] = min([far.get(name, math.inf), *(round(km(p[1:], there), 9) for p in places if p[0] == city)])
        want |= {(city, name) for name in sorted(far, key=lambda n: (far[n], n))[:count]}
    assert found == want


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (200, 200)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def written(spark, folder, temperature, registry, zones):
    spark.createDataFrame(temperature, "datetime string, city string, temperature double, ingested_at timestamp").write.parquet(f"{folder}/temperature.parquet")
    spark.createDataFrame(registry, "City string, Country string, Latitude double, Longitude double").write.parquet(f"{folder}/city_attributes.parquet")
    spark.createDataFrame(zones, "city string, timezone string").write.parquet(f"{folder}/city_timezones.parquet")
    return str(folder)


def test_regional_heat_waves_join_cities_step_by_step(spark, tmp_path):
    draw, start = random.Random(3), datetime.date(2017, 6, 1)
    registry = [(f"c{i:02}", "X", 40.0, 2.9 * i) for i in range(12)] + [("c00", "X", 40.0, 0.0), ("c05", "Y", None, 1.0), ("far", "X", -40.0, 0.0)]
    cities = sorted({r[0] for r in registry} | {"unregistered"})
    hot, rows = {}, []
    for city in cities:
        for day in range(60):
            warm = 300 + draw.choice([0, 5]) if day % 7 else 300
            rows.append((f"{start + datetime.timedelta(day)} 12:00:00", city, float(warm) + day / 100, datetime.datetime(2018, 1, 1)))
            if warm + day / 100 >= 303.15:
                hot[city, day] = warm + day / 100
    spells = []
    for city, day in sorted(hot):
        if (city, day - 1) not in hot:
            end = day
            while (city, end + 1) in hot:
                end += 1
            if end - day >= 2:
                spells.append((city, day, end))
    place = {c: (y, x) for c, _, y, x in registry if y is not None}
    group = list(range(len(spells)))
    for i, (a, first, last) in enumerate(spells):
        for j, (b, begin, end) in enumerate(spells):
            if a != b and a in place and b in place and km(place[a], place[b]) <= 300 and first <= end and begin <= last:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    want = []
    for g in set(group):
        mine = [s for s, x in zip(spells, group) if x == g]
        begin = min(s[1] for s in mine)
        want.append((min(s[0] for s in mine if s[1] == begin), start + datetime.timedelta(begin), start + datetime.timedelta(max(s[2] for s in mine)), len({s[0] for s in mine}), len(mine), max(hot[c, d] for c, a, b in mine for d in range(a, b + 1))))
    assert any(w[3] > 2 for w in want) and any(w[3] == 1 for w in want)
    found = network.regional_heat_waves(spark, written(spark, tmp_path, rows, registry, [(c, "UTC") for c in cities]))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_history_gives_what_was_known_at_any_instant(spark):
    draw = random.Random(6)
    at = lambda h: datetime.datetime(2017, 1, 1) + datetime.timedelta(hours=h)
    rows = [("temperature", draw.choice("ab"), at(draw.randrange(2)), at(10 + draw.randrange(8)), draw.choice([None, 1.0, 2.0]), None) for _ in range(60)]
    rows += rows[:20]
    columns = "feed string, city string, time timestamp, ingested_at timestamp, value double, description string"
    past = history.version_periods(spark.createDataFrame(rows, columns)).cache()
    for hour in range(9, 19):
        want = {}
        for _, city, time, received, value, _ in sorted(rows, key=lambda r: (r[3], r[4] is not None, r[4] or 0)):
            if received <= at(hour):
                want[city, time] = value
        assert {(r["city"], r["time"]): r["value"] for r in history.known_at(past, at(hour)).collect()} == want
    assert past.where("known_to <= known_from").count() == 0
    again = past.join(past.select(*history.KEY, F.col("known_from").alias("known_to"), F.col("value").alias("next")), [*history.KEY, "known_to"])
    assert again.where("value <=> next").count() == 0
