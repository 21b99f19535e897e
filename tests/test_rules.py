"""Semantic rules of the analyses, on small made-up readings."""

import math

from pyspark.sql import functions as F

from stratus.operators.temporal import localize, with_time
from stratus.plans.clear_sky import daily_clear_hours_frame
from stratus.plans.excursion import midday_seasons_frame, seasonal_excursion_frame
from stratus.plans.sunshine import sun_is_up

FEED = "datetime string, city string, {0} double"
REG = "city string, country string, latitude double, longitude double"
ZONES = "city string, timezone string"


def test_clear_days_are_utc_days(spark):
    rows = [(f"2021-03-01 {h:02d}:00:00", "Los Angeles", "sky is clear") for h in range(18)]
    df = spark.createDataFrame(rows, "datetime string, city string, weather_description string")
    got = daily_clear_hours_frame(df).collect()
    assert [(str(r.date), r.clear_hours) for r in got] == [("2021-03-01", 18)]


def test_repeated_autumn_hour_stays_two_rows(spark):
    rows = [("2017-11-05 05:00:00", "NY", 1.0), ("2017-11-05 06:00:00", "NY", 2.0)]
    df = with_time(spark.createDataFrame(rows, FEED.format("temperature")))
    zones = spark.createDataFrame([("NY", "America/New_York")], ZONES)
    local = localize(df, zones).select(F.col("datetime_local").cast("string").alias("l")).collect()
    assert [r.l for r in local] == ["2017-11-05 01:00:00", "2017-11-05 01:00:00"]


def test_excursion_is_signed_per_year_and_null_without_a_season(spark):
    rows = [
        ("2016-02-01 12:00:00", "A", 10.0), ("2016-07-01 12:00:00", "A", 5.0),
        ("2017-02-01 12:00:00", "A", 0.0), ("2017-07-01 12:00:00", "A", 30.0),
        ("2017-07-01 12:00:00", "B", 30.0),
        # outside the midday band or in no season: ignored
        ("2017-02-01 16:00:00", "A", 99.0), ("2017-05-01 12:00:00", "A", 99.0), ("2017-10-01 12:00:00", "A", 99.0),
    ]
    temps = spark.createDataFrame(rows, FEED.format("temperature"))
    zones = spark.createDataFrame([("A", "UTC"), ("B", "UTC")], ZONES)
    got = {(r.city, r.year): r for r in seasonal_excursion_frame(midday_seasons_frame(temps, zones)).collect()}
    assert got[("A", 2016)].thermal_excursion == -5.0
    assert got[("A", 2017)].thermal_excursion == 30.0
    assert got[("B", 2017)].cold is None and got[("B", 2017)].thermal_excursion is None


def test_sun_is_up_by_day_and_all_day_in_a_polar_summer(spark):
    rows = [
        ("2017-03-21 12:00:00", 0.0, 0.0, True), ("2017-03-21 00:00:00", 0.0, 0.0, False), ("2017-03-21 00:00:00", 0.0, 180.0, True),
        ("2017-06-21 00:00:00", 80.0, 0.0, True), ("2017-12-21 12:00:00", 80.0, 0.0, False), ("2017-12-21 00:00:00", -80.0, 0.0, True),
    ]
    hours = with_time(spark.createDataFrame(rows, "datetime string, latitude double, longitude double, up boolean"))
    assert hours.where(sun_is_up("time", "latitude", "longitude") != F.col("up")).count() == 0
