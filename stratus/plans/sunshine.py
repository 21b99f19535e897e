"""Clear hours by daylight, from the sun's height over each station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.rules import CLEAR_LABEL
from stratus.functions.time import hour_slot, local_wall_clock, utc_wall_clock
from stratus.operators.stations import attach_zone
from stratus.operators.temporal import valid_times
from stratus.plans.network import locations
from stratus.plans.sql_snippets import PARSED_TIME, local_time
from stratus.sources.feeds import DESCRIPTION_FEED, read_feed, read_registry, read_zones


def sun_is_up(hour: str, latitude: str, longitude: str) -> Column:
    """Whether the sun's centre stands above the horizon in the middle of a UTC hour, by the usual approximation.

    The sun's declination follows a cosine over the year; solar time shifts by an hour for each 15 degrees east.
    """
    wall = utc_wall_clock(hour)
    declination = F.radians(-23.44 * F.cos(F.radians(360 * (F.dayofyear(wall) + 10) / 365)))
    solar_hour = F.hour(wall) + 0.5 + F.col(longitude) / 15
    north = F.radians(latitude)
    return F.sin(north) * F.sin(declination) + F.cos(north) * F.cos(declination) * F.cos(F.radians(15 * (solar_hour - 12))) > 0


def sunshine_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daylight hours with a described sky, and how many were clear, per station location and local month.

    The last description within an hour counts for it; of equal times the one received last, then the greater text.
    Cities without a zone or a place on the globe drop out, and a city with several places has rows for each.
    """
    told = valid_times(read_feed(spark, data_dir, DESCRIPTION_FEED)).where(F.col(DESCRIPTION_FEED).isNotNull())
    last = F.max_by(DESCRIPTION_FEED, F.struct("time", "ingested_at", DESCRIPTION_FEED))
    hours = told.groupBy("city", hour_slot("time").alias("hour")).agg((last == CLEAR_LABEL).cast("int").alias("clear"))
    local = local_wall_clock("hour", "timezone")
    dated = attach_zone(hours, read_zones(spark, data_dir), how="inner").withColumns({"year": F.year(local), "month": F.month(local)})
    lit = dated.join(locations(read_registry(spark, data_dir)), "city").where(sun_is_up("hour", "latitude", "longitude"))
    counted = lit.groupBy("city", "latitude", "longitude", "year", "month").agg(F.count("*").alias("daylight_hours"), F.sum("clear").alias("clear_hours"))
    return counted.withColumn("clear_share", F.col("clear_hours") / F.col("daylight_hours"))


SUNSHINE_HOURS_SQL = f"""
WITH told AS (
    SELECT city, date_trunc('hour', time)::TIMESTAMP AS hour, weather_description AS told
    FROM (SELECT *, {PARSED_TIME} AS time FROM weather_description)
    WHERE time IS NOT NULL AND weather_description IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, hour ORDER BY time DESC, ingested_at DESC, weather_description DESC) = 1
),
places AS (
    SELECT DISTINCT City AS city, Latitude AS latitude, Longitude AS longitude FROM city_attributes
    WHERE Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
),
sun AS (
    SELECT *, {local_time("hour")} AS local, radians(-23.44 * cos(radians(360 * (dayofyear(hour) + 10) / 365))) AS d,
        radians(15 * (hour(hour) + 0.5 + longitude / 15 - 12)) AS angle
    FROM told JOIN places USING (city) JOIN city_timezones USING (city) WHERE timezone IS NOT NULL
)
SELECT city, latitude, longitude, year(local)::INTEGER AS year, month(local)::INTEGER AS month, count(*) AS daylight_hours,
    count(*) FILTER (told = 'sky is clear') AS clear_hours, clear_hours / daylight_hours AS clear_share
FROM sun WHERE sin(radians(latitude)) * sin(d) + cos(radians(latitude)) * cos(d) * cos(angle) > 0
GROUP BY ALL
"""
