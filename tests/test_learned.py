"""Models find patterns that the tests put into invented readings, judged on rows they did not learn from."""

import datetime
import math
import random

import pytest

from stratus.plans import learned
from stratus.sources.feeds import FEEDS, REGISTRY_SCHEMA, ZONES_SCHEMA, feed_schema

START = datetime.datetime(2016, 3, 1)
CITIES = {"a1": 285.0, "a2": 286.0, "a3": 284.0, "b1": 300.0, "b2": 301.0, "b3": 299.0}
GAP = range(1000, 1020)


def write(spark, folder, feeds):
    for feed in FEEDS:
        spark.createDataFrame(feeds.get(feed, []), feed_schema(feed)).write.parquet(f"{folder}/{feed}.parquet")
    places = [(c, "X", 40.0 + i / 10, 5.0 if c[0] == "a" else 90.0) for i, c in enumerate(CITIES)]
    spark.createDataFrame(places, REGISTRY_SCHEMA).write.parquet(f"{folder}/city_attributes.parquet")
    spark.createDataFrame([(c, "Europe/Rome") for c in CITIES], ZONES_SCHEMA).write.parquet(f"{folder}/city_timezones.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def weather(spark, tmp_path_factory):
    """Temperatures swing over twelve days alike in cities that lie together; the sky is clear while humidity is under 50."""
    draw, feeds = random.Random(4), {feed: [] for feed in FEEDS}
    for hour in range(24 * 150):
        text, received = str(START + datetime.timedelta(hours=hour)), datetime.datetime(2018, 1, 1)
        for city, base in CITIES.items():
            swing = 6 * math.sin(2 * math.pi * (hour / 24 + (city[0] == "b") * 5) / 12)
            damp = draw.uniform(10, 90)
            if not (city == "a1" and hour in GAP):
                feeds["temperature"].append((text, city, base + swing + draw.gauss(0, 0.2), received))
            feeds["pressure"].append((text, city, 1000 + draw.gauss(0, 5), received))
            feeds["humidity"].append((text, city, damp, received))
            feeds["weather_description"].append((text, city, "sky is clear" if damp < 50 else "downpour", received))
    feeds["temperature"] += [("not a time", "a1", 280.0, received), (text, "a1", 9999.0, received), (text, "a1", None, received)]
    feeds["temperature"] += feeds["temperature"][:50]
    return write(spark, tmp_path_factory.mktemp("weather"), feeds)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("nothing"), {})


def rmse(errors):
    return math.sqrt(sum(e * e for e in errors) / len(errors))


def test_clear_hours_are_told_by_humidity(spark, weather):
    found = learned.clear_sky_classifier(spark, weather).collect()
    assert 0.1 < len(found) / (24 * 150 * len(CITIES)) < 0.3
    assert sum(r["is_clear"] == r["predicted_clear"] for r in found) / len(found) > 0.97
    assert all(0 <= r["probability"] <= 1 for r in found)


def test_forecasts_beat_the_day_before(spark, weather):
    found = learned.next_day_temperature_forecast(spark, weather).collect()
    judged = [r for r in found if r["actual"] is not None]
    assert rmse([r["forecast"] - r["actual"] for r in judged]) < rmse([r["day_before"] - r["actual"] for r in judged]) / 3
    assert min(r["date"] for r in found) > START.date() + datetime.timedelta(115)
    assert {r["city"] for r in found if r["actual"] is None} == set(CITIES)


def test_missing_hours_are_filled_from_nearby_cities(spark, weather):
    found = learned.temperature_gap_imputation_model(spark, weather, neighbors=2).collect()
    gaps = {(r["city"], r["time"]): r["estimate"] for r in found if r["actual"] is None}
    assert set(gaps) == {("a1", START + datetime.timedelta(hours=h)) for h in GAP}
    for (_, time), estimate in gaps.items():
        hour = (time - START).total_seconds() / 3600
        assert abs(estimate - CITIES["a1"] - 6 * math.sin(2 * math.pi * hour / 24 / 12)) < 2
    hidden = [r["estimate"] - r["actual"] for r in found if r["actual"] is not None]
    assert len(hidden) > 1500 and rmse(hidden) < 1


def test_cities_of_one_climate_share_a_zone(spark, weather):
    found = {r["city"]: r["zone"] for r in learned.climate_zone_clusters(spark, weather, zones=2).collect()}
    assert found == {c: 1 if c[0] == "a" else 2 for c in CITIES}


def test_more_zones_than_cities(spark, weather):
    found = [r["zone"] for r in learned.climate_zone_clusters(spark, weather, zones=20).collect()]
    assert len(found) == len(CITIES) and set(found) == set(range(1, max(found) + 1))


@pytest.mark.parametrize("name", ["clear_sky_classifier", "next_day_temperature_forecast", "temperature_gap_imputation_model", "climate_zone_clusters"])
def test_empty_feeds_give_empty_results(spark, nothing, weather, name):
    empty = getattr(learned, name)(spark, nothing)
    assert empty.collect() == []
    assert empty.columns == getattr(learned, name)(spark, weather).columns
