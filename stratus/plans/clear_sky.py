"""Clear-sky analyses of the description feed.

A reading is clear when its description equals the clear label exactly
(case and white space matter). Counting is by rows: repeated rows and
several readings in one hour each count. The first core job, clear
springs, asks per year which cities had at least ``min_days`` clear days in
each of March, April and May, a clear day having at least ``min_hours``
clear readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.rules import CLEAR_LABEL
from stratus.functions.time import local_wall_clock, utc_date
from stratus.operators.runs import day_number, with_island
from stratus.operators.stations import attach_country, attach_zone
from stratus.operators.temporal import valid_times
from stratus.plans.sql_snippets import PARSED_TIME, local_time
from stratus.sources.feeds import DESCRIPTION_FEED, read_feed, read_registry, read_zones

SPRING = (3, 4, 5)
MIN_HOURS = 18
MIN_DAYS = 15


def clear_readings(descriptions: DataFrame, labels: Sequence[str] = (CLEAR_LABEL,)) -> DataFrame:
    """Rows with a valid time whose description is one of ``labels`` exactly."""
    return valid_times(descriptions).where(F.col(DESCRIPTION_FEED).isin(list(labels)))


def daily_clear_hours_frame(
    descriptions: DataFrame,
    labels: Sequence[str] = (CLEAR_LABEL,),
    months: Sequence[int] | None = None,
    zones: DataFrame | None = None,
) -> DataFrame:
    """``city, date, year, month, clear_hours`` for days with a clear reading.

    Dates are UTC unless ``zones`` is given, in which case they are each
    city's local dates and cities without a zone drop out. ``months``
    restricts the days before counting.
    """
    clear = clear_readings(descriptions, labels)
    if zones is None:
        days = clear.withColumn("date", utc_date("time"))
    else:
        days = attach_zone(clear, zones, how="inner").withColumn(
            "date", F.to_date(local_wall_clock("time", "timezone"))
        )
    if months is not None:
        days = days.where(F.month("date").isin(list(months)))
    counted = days.groupBy("city", "date").agg(F.count(F.lit(1)).alias("clear_hours"))
    return counted.select(
        "city", "date", F.year("date").alias("year"), F.month("date").alias("month"), "clear_hours"
    )


def monthly_clear_days_frame(daily: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """``city, year, month, clear_days``: days with at least ``min_hours`` clear readings."""
    return (
        daily.where(F.col("clear_hours") >= min_hours)
        .groupBy("city", "year", "month")
        .agg(F.count(F.lit(1)).alias("clear_days"))
    )


def clear_spring_cities_frame(
    descriptions: DataFrame,
    labels: Sequence[str] = (CLEAR_LABEL,),
    months: Sequence[int] = SPRING,
    min_hours: int = MIN_HOURS,
    min_days: int = MIN_DAYS,
    zones: DataFrame | None = None,
) -> DataFrame:
    """``year, city`` pairs in which every month of ``months`` had ``min_days`` clear days.

    Relational division by counting: a city-year qualifies when the number of
    distinct qualifying months equals the size of the month set.
    """
    daily = daily_clear_hours_frame(descriptions, labels, months, zones)
    monthly = monthly_clear_days_frame(daily, min_hours).where(F.col("clear_days") >= min_days)
    wanted = len(set(months))
    return (
        monthly.groupBy("city", "year")
        .agg(F.count_distinct("month").alias("months"))
        .where(F.col("months") == wanted)
        .select("year", "city")
    )


def _descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, DESCRIPTION_FEED)


def daily_clear_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear readings per city and UTC day, over the whole feed."""
    return daily_clear_hours_frame(_descriptions(spark, data_dir))


def monthly_clear_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear days per city and UTC month."""
    return monthly_clear_days_frame(daily_clear_hours_frame(_descriptions(spark, data_dir)))


def city_daily_clear_series(
    spark: SparkSession, data_dir: str, city: str = "Tessaly Bend", months: Sequence[int] = SPRING
) -> DataFrame:
    """One city's clear readings per UTC day in ``months``, in date order."""
    one_city = _descriptions(spark, data_dir).where(F.col("city") == city)
    daily = daily_clear_hours_frame(one_city, months=months)
    return daily.select("date", "clear_hours").orderBy("date")


def clear_spring_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with a clear spring, per UTC year, ordered by year and city."""
    return clear_spring_cities_frame(_descriptions(spark, data_dir)).orderBy("year", "city")


def clear_spring_cities_local_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear springs counted on each city's local calendar."""
    return clear_spring_cities_frame(_descriptions(spark, data_dir), zones=read_zones(spark, data_dir))


def spring_clear_day_ranking_frame(descriptions: DataFrame, registry: DataFrame) -> DataFrame:
    """Cities ranked within (country, UTC year) by clear spring days.

    ``rank`` is 1 + the number of distinct cities with strictly more clear
    days, so ties share a rank; a city listed twice in the registry appears
    once per registry row. Ranks come from a histogram of day counts per
    (country, year) (at most one row per possible count), never from a
    window over all the cities of a country.
    """
    daily = daily_clear_hours_frame(descriptions, months=SPRING)
    per_year = (
        daily.where(F.col("clear_hours") >= MIN_HOURS)
        .groupBy("city", "year")
        .agg(F.count(F.lit(1)).alias("spring_clear_days"))
    )
    enriched = attach_country(per_year, registry)
    keys = ["country", "year", "city", "spring_clear_days"]
    histogram = (
        enriched.select(*keys)
        .distinct()
        .groupBy("country", "year", "spring_clear_days")
        .agg(F.count(F.lit(1)).alias("cities"))
    )
    above = Window.partitionBy("country", "year").orderBy(F.col("spring_clear_days").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = histogram.withColumn("rank", (F.coalesce(F.sum("cities").over(above), F.lit(0)) + 1).cast("int"))
    ranks = ranks.select(*[F.col(k).alias(f"_r_{k}") for k in ("country", "year", "spring_clear_days")], "rank")
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in ("country", "year", "spring_clear_days")]
    return enriched.join(ranks, cond, "inner").select(*keys, "rank")


def spring_clear_day_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and UTC year, cities ranked by clear spring days."""
    return spring_clear_day_ranking_frame(_descriptions(spark, data_dir), read_registry(spark, data_dir))


def longest_clear_spell_frame(descriptions: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Per city and UTC year: the longest run of consecutive clear days.

    Runs are split at the year boundary; among equally long runs the earliest
    wins. ``spells`` counts the runs of the year.
    """
    daily = daily_clear_hours_frame(descriptions).where(F.col("clear_hours") >= min_hours)
    steps = daily.select("city", "year", "date", day_number("date").alias("day"))
    spells = (
        with_island(steps, ["city", "year"], "day")
        .groupBy("city", "year", "island")
        .agg(F.min("date").alias("start_date"), F.count(F.lit(1)).cast("int").alias("days"))
    )
    best = F.min_by(F.struct("days", "start_date"), F.struct(-F.col("days"), F.col("start_date")))
    return (
        spells.groupBy("city", "year")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("spells"))
        .select(
            "city",
            "year",
            F.col("best.days").alias("longest_days"),
            F.col("best.start_date").alias("start_date"),
            "spells",
        )
    )


def longest_clear_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of clear days per city and UTC year."""
    return longest_clear_spell_frame(_descriptions(spark, data_dir))


_CLEAR_DAILY_SQL = f"""
  SELECT city, CAST(time AS DATE) AS date, count(*) AS clear_hours
  FROM (SELECT {PARSED_TIME} AS time, city, weather_description FROM weather_description)
  WHERE time IS NOT NULL AND weather_description = 'sky is clear'
  GROUP BY 1, 2"""

# DuckDB statement of the daily clear-reading counts.
DAILY_CLEAR_HOURS_SQL = f"""
SELECT city, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, clear_hours
FROM ({_CLEAR_DAILY_SQL})
"""

# DuckDB statement of the monthly clear-day counts.
MONTHLY_CLEAR_DAYS_SQL = f"""
SELECT city, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS clear_days
FROM ({_CLEAR_DAILY_SQL}) WHERE clear_hours >= 18
GROUP BY 1, 2, 3
"""

# DuckDB statement of the one-city spring drill-down.
CITY_DAILY_CLEAR_SERIES_SQL = f"""
SELECT date, clear_hours FROM ({_CLEAR_DAILY_SQL})
WHERE city = 'Tessaly Bend' AND month(date) IN (3, 4, 5)
ORDER BY date
"""

# DuckDB statement of the clear-spring cities.
CLEAR_SPRING_CITIES_SQL = f"""
WITH m AS (
  SELECT city, year(date) AS y, month(date) AS m, count(*) AS clear_days
  FROM ({_CLEAR_DAILY_SQL})
  WHERE clear_hours >= 18 AND month(date) IN (3, 4, 5)
  GROUP BY 1, 2, 3 HAVING count(*) >= 15)
SELECT CAST(y AS INTEGER) AS year, city FROM m GROUP BY y, city HAVING count(DISTINCT m) = 3
ORDER BY year, city
"""

# DuckDB statement of the clear springs on local calendars.
CLEAR_SPRING_CITIES_LOCAL_DAYS_SQL = f"""
WITH d AS (
  SELECT w.city, CAST({local_time('w.time', 'z.timezone')} AS DATE) AS date, count(*) AS clear_hours
  FROM (SELECT {PARSED_TIME} AS time, city, weather_description FROM weather_description) w
  JOIN city_timezones z ON w.city = z.city AND z.timezone IS NOT NULL
  WHERE w.time IS NOT NULL AND w.weather_description = 'sky is clear'
  GROUP BY 1, 2),
m AS (
  SELECT city, year(date) AS y, month(date) AS m FROM d
  WHERE clear_hours >= 18 AND month(date) IN (3, 4, 5)
  GROUP BY 1, 2, 3 HAVING count(*) >= 15)
SELECT CAST(y AS INTEGER) AS year, city FROM m GROUP BY y, city HAVING count(DISTINCT m) = 3
"""

# DuckDB statement of the spring clear-day ranking.
SPRING_CLEAR_DAY_RANKING_SQL = f"""
WITH c AS (
  SELECT city, CAST(year(date) AS INTEGER) AS year, count(*) AS spring_clear_days
  FROM ({_CLEAR_DAILY_SQL})
  WHERE clear_hours >= 18 AND month(date) IN (3, 4, 5)
  GROUP BY 1, 2),
e AS (SELECT r.Country AS country, c.year, c.city, c.spring_clear_days
      FROM c LEFT JOIN city_attributes r ON c.city = r.City),
k AS (SELECT DISTINCT * FROM e)
SELECT e.country, e.year, e.city, e.spring_clear_days,
       CAST((SELECT 1 + count(*) FROM k WHERE k.country IS NOT DISTINCT FROM e.country AND k.year = e.year
             AND k.spring_clear_days > e.spring_clear_days) AS INTEGER) AS rank
FROM e
"""

# DuckDB statement of the longest clear spell per city and year.
LONGEST_CLEAR_SPELL_SQL = f"""
WITH d AS (
  SELECT city, date, year(date) AS y FROM ({_CLEAR_DAILY_SQL}) WHERE clear_hours >= 18),
i AS (
  SELECT city, y, date, date - CAST(row_number() OVER (PARTITION BY city, y ORDER BY date) AS INTEGER) AS island FROM d),
s AS (SELECT city, y, island, min(date) AS start_date, CAST(count(*) AS INTEGER) AS days FROM i GROUP BY 1, 2, 3)
SELECT city, CAST(y AS INTEGER) AS year, max(days) AS longest_days,
       arg_min(start_date, (-days, start_date)) AS start_date, count(*) AS spells
FROM s GROUP BY city, y
"""
