"""Station dimension, registry checks and reading enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.time import utc_wall_clock
from stratus.operators.geo import nearest_other
from stratus.operators.stations import attach_registry, station_dimension as build_dimension
from stratus.operators.temporal import localize, valid_times, with_time
from stratus.plans.sql_snippets import PARSED_TIME, local_time
from stratus.sources.feeds import FEEDS, read_feed, read_registry, read_zones


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry row with its zone, lower-case columns, ready for joins."""
    return build_dimension(read_registry(spark, data_dir), read_zones(spark, data_dir))


def write_station_dimension(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the station dimension as Parquet (overwriting) and return its path."""
    station_dimension(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return out_path


def parse_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every temperature row with its UTC time, NULL where the text names no real time."""
    return with_time(read_feed(spark, data_dir, "temperature")).select(
        "datetime", "city", "temperature", "ingested_at", "time"
    )


def localize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every temperature row with its city's zone, local wall-clock time, year, month and hour."""
    timed = with_time(read_feed(spark, data_dir, "temperature"))
    local = localize(timed, read_zones(spark, data_dir), how="left")
    return local.select("time", "city", "temperature", "timezone", "datetime_local", "year", "month", "hour")


def known_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Humidity readings of registered cities with every registry attribute."""
    timed = with_time(read_feed(spark, data_dir, "humidity")).select("time", "city", "humidity")
    return attach_registry(timed, read_registry(spark, data_dir)).select(
        "time", "city", "humidity", "country", "latitude", "longitude"
    )


def country_month_slice(
    spark: SparkSession, data_dir: str, country: str = "Castemar", year: int = 2017, month: int = 9
) -> DataFrame:
    """Non-NULL humidity readings of one country in one UTC month, with registry attributes.

    A text range on the raw time narrows the Parquet scan before parsing;
    the exact UTC year and month test follows.
    """
    first = f"{year:04d}-{month:02d}-01"
    after = f"{year + (month == 12):04d}-{month % 12 + 1:02d}-01"
    raw = read_feed(spark, data_dir, "humidity").where(
        (F.col("datetime") >= first) & (F.col("datetime") < after) & F.col("humidity").isNotNull()
    )
    timed = valid_times(raw)
    wall = utc_wall_clock("time")
    timed = timed.where((F.year(wall) == year) & (F.month(wall) == month))
    registry = read_registry(spark, data_dir).where(F.col("country") == country)
    return attach_registry(timed.select("time", "city", "humidity"), registry).select(
        "time", "city", "humidity", "country", "latitude", "longitude"
    )


def unregistered_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting cities missing from the registry or the zone lookup, with a likely spelling."""
    parts = [read_feed(spark, data_dir, f).select("city") for f in FEEDS]
    cities = parts[0]
    for p in parts[1:]:
        cities = cities.unionByName(p)
    counted = cities.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    registry = read_registry(spark, data_dir)
    registered = registry.select(F.col("city").alias("r_city")).distinct()
    zoned = read_zones(spark, data_dir).where(F.col("timezone").isNotNull()).select(F.col("city").alias("z_city"))
    folded = registry.groupBy(F.lower("city").alias("folded")).agg(F.min("city").alias("case_match"))
    out = (
        counted.join(registered, F.col("city") == F.col("r_city"), "left")
        .join(zoned, F.col("city") == F.col("z_city"), "left")
        .withColumn("in_registry", F.col("r_city").isNotNull())
        .withColumn("has_zone", F.col("z_city").isNotNull())
        .where(~F.col("in_registry") | ~F.col("has_zone"))
        .join(folded, F.lower("city") == F.col("folded"), "left")
    )
    return out.select(
        "city",
        "in_registry",
        "has_zone",
        "rows",
        F.when(~F.col("in_registry"), F.col("case_match")).alias("case_match"),
    )


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry cities listed more than once, with their distinct countries and exact repeats."""
    registry = read_registry(spark, data_dir)
    whole_row = F.struct("city", "country", "latitude", "longitude")
    return (
        registry.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("country")).alias("countries"),
            (F.count(F.lit(1)) - F.count_distinct(whole_row)).alias("exact_repeats"),
        )
        .where(F.col("rows") > 1)
    )


def station_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each registered location, the nearest other city by great-circle distance."""
    located = read_registry(spark, data_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return nearest_other(located, "city", "latitude", "longitude")


# DuckDB statement of the nearest other city of each registered location (all pairs).
STATION_NEAREST_NEIGHBORS_SQL = """
WITH l AS (SELECT DISTINCT City AS city, Latitude AS latitude, Longitude AS longitude
           FROM city_attributes WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL),
p AS (SELECT a.city, a.latitude, a.longitude, b.city AS neighbor, b.latitude AS neighbor_latitude,
             b.longitude AS neighbor_longitude,
             2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))
               AS distance_km
      FROM l a JOIN l b ON a.city <> b.city),
r AS (SELECT *, row_number() OVER (PARTITION BY city, latitude, longitude
                                   ORDER BY distance_km, neighbor, neighbor_latitude, neighbor_longitude) AS rn FROM p)
SELECT city, latitude, longitude, neighbor, neighbor_latitude, neighbor_longitude, distance_km FROM r WHERE rn = 1
"""


# DuckDB statement of the station dimension.
STATION_DIMENSION_SQL = """
SELECT r.City AS city, r.Country AS country, r.Latitude AS latitude, r.Longitude AS longitude, z.timezone
FROM city_attributes r LEFT JOIN city_timezones z ON r.City = z.city
"""

# DuckDB statement of the parsed reading times.
PARSE_READING_TIMES_SQL = f"""
SELECT datetime, city, temperature, ingested_at, {PARSED_TIME} AS time FROM temperature
"""

# DuckDB statement of the localised temperature readings.
LOCALIZE_READINGS_SQL = f"""
WITH t AS (SELECT {PARSED_TIME} AS time, city, temperature FROM temperature),
l AS (SELECT t.*, z.timezone, {local_time('t.time', 'z.timezone')} AS datetime_local
      FROM t LEFT JOIN city_timezones z ON t.city = z.city)
SELECT time, city, temperature, timezone, datetime_local, CAST(year(datetime_local) AS INTEGER) AS year,
       CAST(month(datetime_local) AS INTEGER) AS month, CAST(hour(datetime_local) AS INTEGER) AS hour
FROM l
"""

# DuckDB statement of the readings of registered cities.
KNOWN_STATION_READINGS_SQL = f"""
SELECT {PARSED_TIME} AS time, h.city, h.humidity, r.Country AS country, r.Latitude AS latitude, r.Longitude AS longitude
FROM humidity h JOIN city_attributes r ON h.city = r.City
"""

# DuckDB statement of one country's humidity in September 2017.
COUNTRY_MONTH_SLICE_SQL = f"""
SELECT time, city, humidity, country, latitude, longitude FROM (
  SELECT {PARSED_TIME} AS time, h.city, h.humidity, r.Country AS country, r.Latitude AS latitude, r.Longitude AS longitude
  FROM humidity h JOIN city_attributes r ON h.city = r.City)
WHERE country = 'Castemar' AND year(time) = 2017 AND month(time) = 9 AND humidity IS NOT NULL
"""

# DuckDB statement of the cities missing from the registry or zone lookup.
UNREGISTERED_CITIES_SQL = """
WITH c AS (SELECT city, count(*) AS rows FROM (
             SELECT city FROM temperature UNION ALL SELECT city FROM pressure
             UNION ALL SELECT city FROM humidity UNION ALL SELECT city FROM weather_description) GROUP BY city),
f AS (SELECT c.city, c.rows,
             EXISTS (SELECT 1 FROM city_attributes r WHERE r.City = c.city) AS in_registry,
             EXISTS (SELECT 1 FROM city_timezones z WHERE z.city = c.city AND z.timezone IS NOT NULL) AS has_zone
      FROM c)
SELECT city, in_registry, has_zone, rows,
       CASE WHEN NOT in_registry THEN (SELECT min(r.City) FROM city_attributes r WHERE lower(r.City) = lower(f.city)) END
         AS case_match
FROM f WHERE NOT in_registry OR NOT has_zone
"""

# DuckDB statement of the duplicated registry cities.
REGISTRY_CONFLICTS_SQL = """
SELECT City AS city, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(Country) FILTER (WHERE Country IS NOT NULL))), []) AS countries,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM city_attributes d WHERE d.City = r.City)) AS exact_repeats
FROM city_attributes r GROUP BY City HAVING count(*) > 1
"""
