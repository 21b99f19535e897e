"""Weather for events, configured reports and profiles on rows made up for these tests."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from stratus.operators.geo import EARTH_RADIUS_KM
from stratus.plans import configured, event_weather
from stratus.plans.event_weather import hourly_readings, last_nearby, slot

NOON = datetime.datetime(2016, 5, 1, 12, 0, 0)


def test_last_reading_of_the_nearest_city_that_reported(spark):
    minutes = lambda m: NOON + datetime.timedelta(minutes=m)
    rows = [
        ("near", -61, 280.0), ("near", 5, 281.0),  # an hour and a minute before noon, and after it
        ("far", -60, 282.0), ("far", -5, 283.0), ("far", -5, 284.0), ("twin", -5, 290.0),
        ("remote", 200, 270.0),
    ]
    readings = spark.createDataFrame([(str(minutes(m)), c, t, NOON) for c, m, t in rows], "datetime string, city string, temperature double, ingested_at timestamp")
    places = spark.createDataFrame([("near", 0.0, 179.9), ("far", 0.0, -179.0), ("twin", 0.0, -179.0), ("remote", 0.0, 0.0)], "city string, latitude double, longitude double")
    moments = spark.createDataFrame([("temperature", minutes(m), 0.0, 180.0) for m in (0, 5, 200, 400)], "metric string, time timestamp, latitude double, longitude double")
    slots = moments.select(F.explode(F.array(slot("time"), slot("time") - 1)).alias("slot")).distinct()
    hourly = hourly_readings(readings, "temperature", slots)
    found = {r["time"]: r for r in last_nearby(moments, hourly, places).collect()}
    assert {t: (r["city"], r["value"], r["reading_time"]) for t, r in found.items()} == {
        minutes(0): ("far", 284.0, minutes(-5)), minutes(5): ("near", 281.0, minutes(5)), minutes(200): ("remote", 270.0, minutes(200)),
    }
    assert found[minutes(200)]["distance_km"] == pytest.approx(EARTH_RADIUS_KM * 3.141592653589793)


@pytest.mark.parametrize("change", [{"metric": "wind"}, {"place": "planet"}, {"period": "week"}, {"statistic": "mode"}, {"hours": [5, 3]}, {"months": [0, 12]}])
def test_unknown_settings_are_refused_before_any_feed_is_read(spark, tmp_path, change):
    config = tmp_path / "reports.json"
    config.write_text(json.dumps({"r": {"metric": "humidity", "place": "city", "period": "day", "statistic": "avg"} | change}))
    with pytest.raises(ValueError, match="report 'r'"):
        configured.configured_reports(spark, str(tmp_path / "no such folder"), config)


def test_only_moments_that_the_nearest_city_leaves_open_are_compared_with_others(spark, monkeypatch):
    # made-up places: A is the nearest to the event but silent in the second hour, when B answers
    at = [datetime.datetime(2017, 1, 1, 5, 30), datetime.datetime(2017, 1, 1, 9, 30)]
    moments = spark.createDataFrame([("temperature", t, 40.0, -100.0) for t in at], "metric string, time timestamp, latitude double, longitude double")
    places = spark.createDataFrame([("A", 40.1, -100.0), ("B", 40.2, -100.0), ("C", 40.3, -100.0)], "city string, latitude double, longitude double")
    read = [("A", 5, 1.0), ("B", 5, 2.0), ("B", 9, 3.0), ("C", 9, 4.0)]
    rows = [("temperature", city, datetime.datetime(2017, 1, 1, hour), value) for city, hour, value in read]
    readings = spark.createDataFrame(rows, "metric string, city string, time timestamp, value double")
    hourly = readings.select("metric", "city", event_weather.slot("time").alias("slot"), F.array(F.struct("time", "value")).alias("readings"))
    asked, ask = [], event_weather.last_of_nearest
    monkeypatch.setattr(event_weather, "last_of_nearest", lambda m, near, h: asked.append((m.count(), near.count())) or ask(m, near, h))
    found = event_weather.last_nearby(moments, hourly, places).collect()
    assert sorted((r.time, r.city, r.value) for r in found) == [(at[0], "A", 1.0), (at[1], "B", 3.0)]
    assert asked == [(2, 1), (1, 2)]
