import datetime as dt

from stratus.plans.quality import feed_key_overlap, missing_hour_gaps
from stratus.sources.feeds import FEEDS, feed_schema


def feeds(spark, folder, times):
    """Made-up feeds of one city, each with readings at its own times."""
    for feed in FEEDS:
        value = "mist" if feed == "weather_description" else 1.0
        rows = [(t, "A", value, dt.datetime(2020, 1, 1)) for t in times.get(feed, [])]
        spark.createDataFrame(rows, feed_schema(feed)).write.parquet(f"{folder}/{feed}.parquet")
    return str(folder)


def test_outages_within_a_day_over_midnight_and_over_days(spark, tmp_path):
    times = ["1969-12-31 22:00:00", "1970-01-01 02:00:00", "2017-01-01 00:10:00", "2017-01-01 04:00:00", "2017-01-01 07:59:59", "2017-01-01 23:00:00", "2017-01-02 03:00:00", "2017-01-05 00:00:00"]
    gaps = missing_hour_gaps(spark, feeds(spark, tmp_path, {"pressure": times}))
    assert sorted(r.hours for r in gaps.collect()) == [3, 3, 3, 15, 68, 412005]
    # one row per day goes through the window, not one per hour
    assert "bit_or(" in gaps._jdf.queryExecution().optimizedPlan().toString()


def test_keys_are_counted_by_the_feeds_that_hold_them(spark, tmp_path):
    a, b, c = (f"2017-01-01 0{n}:00:00" for n in range(3))
    times = {"temperature": [a, a, b], "pressure": [a], "humidity": [a, b], "weather_description": [a, c]}
    overlap = feed_key_overlap(spark, feeds(spark, tmp_path, times))
    assert [tuple(r) for r in overlap.collect()] == [("A", 1, 1, 0, 1, 3)]
    assert "Expand" not in overlap._jdf.queryExecution().optimizedPlan().toString()
    assert overlap._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 2
