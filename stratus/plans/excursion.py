"""Seasonal temperature excursion: midday hot-season minus cold-season mean.

The third core job. Readings are localised to each city's zone (cities
without a zone drop out), restricted to local hours ``12..15`` inclusive and
labelled by local month (January-April cold, June-September hot, other
months dropped). Per city and local year, ``cold`` and ``hot`` are the means
of non-NULL temperatures of each season and ``thermal_excursion = hot -
cold`` (signed, NULL if a season is missing). Cities are ranked within
their country by excursion, descending, NULLs last, ties by city.

Both seasons come from one conditional aggregation and all years are ranked
in one window, so the readings are scanned and shuffled once whatever the
number of years compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.rules import SEASONS, season_of
from stratus.operators.ranking import previous_rank, top_n_per_group
from stratus.operators.robust import cut_lineage
from stratus.operators.stations import attach_country
from stratus.operators.temporal import localize, valid_times
from stratus.plans.sql_snippets import PARSED_TIME, local_time
from stratus.sources.feeds import read_feed, read_registry, read_zones

MIDDAY = (12, 15)
TOP_N = 3


def _utc_text_window(years: Sequence[int]) -> tuple[str, str]:
    """UTC text bounds that cover every local time of ``years`` with a day to spare.

    Zone offsets are under a day, so this safe range can be compared on the
    raw text and pushed into the Parquet scan before any parsing.
    """
    return f"{min(years) - 1}-12-31", f"{max(years) + 1}-01-02"


def midday_seasons_frame(
    temperature: DataFrame,
    zones: DataFrame,
    years: Sequence[int] | None = None,
    hours: tuple[int, int] = MIDDAY,
) -> DataFrame:
    """Readings in the local midday band of a season: ``city, year, season, temperature``."""
    readings = temperature
    if years is not None:
        lo, hi = _utc_text_window(years)
        readings = readings.where((F.col("datetime") >= lo) & (F.col("datetime") < hi))
    local = localize(valid_times(readings), zones, how="inner")
    kept = local.where(F.col("hour").between(*hours)).withColumn("season", season_of("month"))
    kept = kept.where(F.col("season").isNotNull())
    if years is not None:
        kept = kept.where(F.col("year").isin(list(years)))
    return kept.select("city", "year", "season", "temperature")


def seasonal_excursion_frame(midday: DataFrame) -> DataFrame:
    """Per (city, year): ``cold``, ``hot`` and ``thermal_excursion = hot - cold``."""
    seasons = list(SEASONS)
    agg = midday.groupBy("city", "year").agg(
        *[F.avg(F.when(F.col("season") == s, F.col("temperature"))).alias(s) for s in seasons]
    )
    return agg.withColumn("thermal_excursion", F.col("hot") - F.col("cold"))


def excursion_ranks_frame(excursion: DataFrame, registry: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Top ``top_n`` cities per (country, year) by excursion, as ``rank``."""
    enriched = attach_country(excursion, registry)
    order = [F.col("thermal_excursion").desc_nulls_last(), F.col("city").asc()]
    ranked = top_n_per_group(enriched, ["country", "year"], order, top_n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_feed(spark, data_dir, "temperature"), read_registry(spark, data_dir), read_zones(spark, data_dir)


def seasonal_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midday mean temperature per city, local year and season; years never pooled."""
    temperature, _, zones = _inputs(spark, data_dir)
    midday = midday_seasons_frame(temperature, zones)
    return midday.groupBy("city", "year", "season").agg(F.avg("temperature").alias("avg_temperature"))


def seasonal_excursion_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and local year: midday cold and hot means and their signed difference."""
    temperature, _, zones = _inputs(spark, data_dir)
    return seasonal_excursion_frame(midday_seasons_frame(temperature, zones)).select(
        "city", "year", "cold", "hot", "thermal_excursion"
    )


def excursion_leaders_frame(
    temperature: DataFrame, registry: DataFrame, zones: DataFrame, year: int = 2017, top_n: int = TOP_N
) -> DataFrame:
    """Per country, the ``top_n`` cities by excursion in local ``year``, as ``rank_<year>``."""
    excursion = seasonal_excursion_frame(midday_seasons_frame(temperature, zones, [year]))
    ranked = excursion_ranks_frame(excursion, registry, top_n)
    return ranked.select(
        "city", "country", "cold", "hot", "thermal_excursion", F.col("rank").alias(f"rank_{year}")
    )


def excursion_leaders(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Per country, the three cities with the largest midday seasonal excursion in ``year``."""
    return excursion_leaders_frame(*_inputs(spark, data_dir), year=year)


def hemisphere_excursion_leaders_frame(
    temperature: DataFrame, registry: DataFrame, zones: DataFrame, year: int = 2017, top_n: int = TOP_N
) -> DataFrame:
    """Excursion leaders with seasons that follow each station's hemisphere.

    For a registry row with a negative latitude January-April is the warm
    season and June-September the cold one; otherwise (including unknown
    latitude) the usual seasons apply. ``thermal_excursion = warm - cold``;
    cities are numbered per country by it, descending, NULLs last, ties by
    city then latitude, and the first ``top_n`` are kept as ``rank``.
    """
    excursion = seasonal_excursion_frame(midday_seasons_frame(temperature, zones, [year]))
    located = excursion.join(registry.select("city", "country", "latitude"), "city", "left")
    south = F.col("latitude") < 0
    flipped = located.select(
        "city",
        "country",
        "latitude",
        F.when(south, F.col("hot")).otherwise(F.col("cold")).alias("cold"),
        F.when(south, F.col("cold")).otherwise(F.col("hot")).alias("warm"),
    ).withColumn("thermal_excursion", F.col("warm") - F.col("cold"))
    order = [F.col("thermal_excursion").desc_nulls_last(), F.col("city").asc(), F.col("latitude").asc_nulls_first()]
    ranked = top_n_per_group(flipped, ["country"], order, top_n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def hemisphere_excursion_leaders(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Per country, the three cities with the largest hemisphere-aware midday excursion in ``year``."""
    return hemisphere_excursion_leaders_frame(*_inputs(spark, data_dir), year=year)


def excursion_leaders_yoy_frame(
    temperature: DataFrame,
    registry: DataFrame,
    zones: DataFrame,
    year: int = 2017,
    previous: int = 2016,
    top_n: int = TOP_N,
) -> DataFrame:
    """The ``year`` leaders with their rank among the ``previous`` year's leaders.

    Both years are cut to the top ``top_n`` before they are compared, so a
    city that was 4th shows NULL; a city without a country never matches.
    """
    excursion = seasonal_excursion_frame(midday_seasons_frame(temperature, zones, [previous, year]))
    # both sides of the comparison read the same small ranking: materialise it once
    ranked = cut_lineage(excursion_ranks_frame(excursion, registry, top_n))
    current = ranked.where(F.col("year") == year)
    earlier = ranked.where(F.col("year") == previous)
    joined = previous_rank(current, earlier, ["city", "country"], "rank", f"rank_{previous}", guard="country")
    return joined.select(
        "city",
        "country",
        "cold",
        "hot",
        "thermal_excursion",
        F.col("rank").alias(f"rank_{year}"),
        f"rank_{previous}",
    )


def excursion_leaders_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """2017 excursion leaders per country with their 2016 rank, ordered by country and rank."""
    result = excursion_leaders_yoy_frame(*_inputs(spark, data_dir))
    return result.orderBy(F.col("country").asc_nulls_first(), F.col("rank_2017").asc_nulls_first())


def excursion_leaders_all_years_frame(
    temperature: DataFrame, registry: DataFrame, zones: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Every local year's leaders per country with their rank in the year before."""
    excursion = seasonal_excursion_frame(midday_seasons_frame(temperature, zones))
    ranked = cut_lineage(excursion_ranks_frame(excursion, registry, top_n))
    earlier = ranked.withColumn("year", F.col("year") + 1)
    joined = previous_rank(ranked, earlier, ["city", "country", "year"], "rank", "prev_rank", guard="country")
    return joined.select("year", "country", "rank", "city", "cold", "hot", "thermal_excursion", "prev_rank")


def excursion_leaders_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every local year, each country's top three with the previous year's rank."""
    return excursion_leaders_all_years_frame(*_inputs(spark, data_dir))


_MIDDAY_SQL = f"""
  SELECT t.city, t.temperature, {local_time('t.time', 'z.timezone')} AS lt
  FROM (SELECT {PARSED_TIME} AS time, city, temperature FROM temperature) t
  JOIN city_timezones z ON t.city = z.city AND z.timezone IS NOT NULL
  WHERE t.time IS NOT NULL"""

_SEASONAL_SQL = f"""
  SELECT city, CAST(year(lt) AS INTEGER) AS year,
         CASE WHEN month(lt) BETWEEN 1 AND 4 THEN 'cold' WHEN month(lt) BETWEEN 6 AND 9 THEN 'hot' END AS season,
         temperature
  FROM ({_MIDDAY_SQL}) WHERE hour(lt) BETWEEN 12 AND 15 AND (month(lt) BETWEEN 1 AND 4 OR month(lt) BETWEEN 6 AND 9)"""

_EXCURSION_SQL = f"""
  SELECT city, year, avg(CASE WHEN season = 'cold' THEN temperature END) AS cold,
         avg(CASE WHEN season = 'hot' THEN temperature END) AS hot,
         avg(CASE WHEN season = 'hot' THEN temperature END) - avg(CASE WHEN season = 'cold' THEN temperature END)
           AS thermal_excursion
  FROM ({_SEASONAL_SQL}) GROUP BY city, year"""

_RANKED_SQL = f"""
  SELECT e.city, r.Country AS country, e.year, e.cold, e.hot, e.thermal_excursion,
         CAST(row_number() OVER (PARTITION BY r.Country, e.year
                                 ORDER BY e.thermal_excursion DESC NULLS LAST, e.city) AS INTEGER) AS rank
  FROM ({_EXCURSION_SQL}) e LEFT JOIN city_attributes r ON e.city = r.City"""

# DuckDB statement of the midday seasonal means per city, year and season.
SEASONAL_CITY_MEANS_SQL = f"""
SELECT city, year, season, avg(temperature) AS avg_temperature FROM ({_SEASONAL_SQL}) GROUP BY 1, 2, 3
"""

# DuckDB statement of the seasonal excursion per city and year.
SEASONAL_EXCURSION_BY_YEAR_SQL = f"SELECT city, year, cold, hot, thermal_excursion FROM ({_EXCURSION_SQL})"

# DuckDB statement of the 2017 excursion leaders.
EXCURSION_LEADERS_SQL = f"""
SELECT city, country, cold, hot, thermal_excursion, rank AS rank_2017
FROM ({_RANKED_SQL}) WHERE year = 2017 AND rank <= 3
"""

# DuckDB statement of the 2017 leaders with their 2016 rank.
EXCURSION_LEADERS_YOY_SQL = f"""
WITH r AS (SELECT * FROM ({_RANKED_SQL}) WHERE rank <= 3)
SELECT c.city, c.country, c.cold, c.hot, c.thermal_excursion, c.rank AS rank_2017, p.rank AS rank_2016
FROM (SELECT * FROM r WHERE year = 2017) c
LEFT JOIN (SELECT * FROM r WHERE year = 2016) p ON c.city = p.city AND c.country = p.country
ORDER BY c.country NULLS FIRST, c.rank NULLS FIRST, p.rank NULLS FIRST
"""

# DuckDB statement of every year's leaders with the previous year's rank.
EXCURSION_LEADERS_ALL_YEARS_SQL = f"""
WITH r AS (SELECT * FROM ({_RANKED_SQL}) WHERE rank <= 3)
SELECT c.year, c.country, c.rank, c.city, c.cold, c.hot, c.thermal_excursion, p.rank AS prev_rank
FROM r c LEFT JOIN r p ON c.city = p.city AND c.country = p.country AND p.year = c.year - 1
"""

# DuckDB statement of the hemisphere-aware 2017 excursion leaders.
HEMISPHERE_EXCURSION_LEADERS_SQL = f"""
WITH e AS (SELECT * FROM ({_EXCURSION_SQL}) WHERE year = 2017),
l AS (SELECT e.city, r.Country AS country, r.Latitude AS latitude,
             CASE WHEN r.Latitude < 0 THEN e.hot ELSE e.cold END AS cold,
             CASE WHEN r.Latitude < 0 THEN e.cold ELSE e.hot END AS warm
      FROM e LEFT JOIN city_attributes r ON e.city = r.City),
k AS (SELECT *, warm - cold AS thermal_excursion,
             CAST(row_number() OVER (PARTITION BY country
                                     ORDER BY warm - cold DESC NULLS LAST, city, latitude NULLS FIRST) AS INTEGER) AS rank
      FROM l)
SELECT city, country, latitude, cold, warm, thermal_excursion, rank FROM k WHERE rank <= 3
"""
