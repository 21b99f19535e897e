"""The weather at places and times of events: the last reading of the nearest station that reported recently."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.rules import plausible
from stratus.functions.time import MICROS_PER_HOUR
from stratus.operators.proximity import SEARCH_KM, pairs_within, straight_km
from stratus.operators.temporal import valid_times
from stratus.plans.network import locations
from stratus.sources.feeds import NUMERIC_FEEDS, read_feed, read_registry
from stratus.sources.tables import checkpointed

MOMENT = ["metric", "time", "latitude", "longitude"]


def slot(time: str):
    """Number of the hour that holds a time."""
    return F.floor(F.unix_micros(time) / MICROS_PER_HOUR)


def hourly_readings(readings: DataFrame, metric: str, slots: DataFrame) -> DataFrame:
    """Plausible readings in order of time, one array per city and hour of `slots`: metric, city, slot, readings.

    There are few `slots`, one per hour of the calendar at most, so they go to the readings. A second holds one reading, the last received, then the greatest. So an array has at most 3600, however often a station sends.
    """
    usable = valid_times(readings).where(plausible(metric, metric)).withColumn("slot", slot("time")).join(F.broadcast(slots), "slot", "left_semi")
    single = usable.groupBy("city", "slot", "time").agg(F.max(F.struct("ingested_at", metric))[metric].alias("value"))
    return single.groupBy("city", "slot").agg(F.sort_array(F.collect_list(F.struct("time", "value"))).alias("readings")).withColumn("metric", F.lit(metric))


def last_of_nearest(moments: DataFrame, near: DataFrame, hourly: DataFrame) -> DataFrame:
    """For each moment, the last reading in the hour up to it of the nearest city in `near` that has one."""
    offers = moments.join(near, ["latitude", "longitude"]).withColumn("slot", F.explode(F.array("slot", F.col("slot") - 1))).join(hourly, ["metric", "city", "slot"])
    age = lambda reading: F.unix_micros("time") - F.unix_micros(reading["time"])
    last = F.get(F.reverse(F.filter("readings", lambda reading: age(reading).between(0, MICROS_PER_HOUR))), F.lit(0))
    offers = offers.withColumn("last", last).where("last IS NOT NULL").withColumn("age", age(F.col("last")))
    best = offers.groupBy(*MOMENT).agg(F.min(F.struct("distance_km", "city", "age", "last")).alias("best"))
    return best.select(*MOMENT, "best.city", "best.distance_km", F.col("best.last.time").alias("reading_time"), "best.last.value")


def last_nearby(moments: DataFrame, hourly: DataFrame, places: DataFrame) -> DataFrame:
    """For each moment, the nearest city with a reading in the hour up to it, and the last such reading.

    Cities near the events' places are found first, then looked up by hour. Most moments are answered by the city
    nearest to their place, so it is asked alone, and only what it leaves open is compared with the readings of all
    others around. Moments without an answer near enough go on to a wider search; those at hours in which nobody
    reported are left out before.
    """
    reported = hourly.select("metric", F.explode(F.array("slot", F.col("slot") + 1)).alias("slot")).distinct()
    open_ = checkpointed(moments.withColumn("slot", slot("time")).join(reported, ["metric", "slot"], "left_semi"))
    places = checkpointed(places.join(hourly.select("city").distinct(), "city", "left_semi"))
    found = []
    order = Window.partitionBy("latitude", "longitude").orderBy("distance_km", "city")
    for km, nearest in product(SEARCH_KM, (True, False)):
        near = pairs_within(open_.select("latitude", "longitude").distinct(), places, km, farthest=float("inf"))
        near = near.groupBy("latitude", "longitude", "city").agg(F.min("distance_km").alias("distance_km")).withColumn("place", F.row_number().over(order))
        near = near.where(F.col("place") == 1 if nearest else F.col("place") > 1).drop("place")
        best = last_of_nearest(open_, near, hourly)
        found.append(checkpointed(best if km == SEARCH_KM[-1] else best.where(straight_km("distance_km") < km)))
        if found[-1].isEmpty():
            continue
        open_ = checkpointed(open_.join(found[-1], MOMENT, "left_anti"))
        if open_.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def weather_for_events(spark: SparkSession, data_dir: str, events: DataFrame) -> DataFrame:
    """Attach temperature, pressure and humidity to `events` (event_id, time, latitude, longitude).

    One row per event and metric, repeated events kept: event_id, time, metric, city, distance_km, reading_time, value.
    The city is the nearest one, by its closest registered place, with a plausible reading at most an hour old; ties go
    to the smaller name. Without one, or without a time or place, the columns from city on are NULL.
    """
    asked = events.withColumn("metric", F.explode(F.array(*(F.lit(m) for m in NUMERIC_FEEDS))))
    moments = asked.where("time IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select(*MOMENT).distinct()
    slots = moments.select(F.explode(F.array(slot("time"), slot("time") - 1)).alias("slot")).distinct()
    hourly = checkpointed(reduce(DataFrame.unionByName, (hourly_readings(read_feed(spark, data_dir, m), m, slots) for m in NUMERIC_FEEDS)))
    found = last_nearby(moments, hourly, locations(read_registry(spark, data_dir)))
    return asked.join(found, MOMENT, "left").select("event_id", "time", "metric", "city", "distance_km", "reading_time", "value")
