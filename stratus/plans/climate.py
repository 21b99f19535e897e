"""Climate statistics over the temperature feed (with humidity and descriptions).

A usable temperature has a valid time and a non-NULL reading in the
plausible range 180-340 K. Local calendars come from each city's zone;
jobs on local time drop cities without a zone. Most jobs aggregate in two
levels (per city and day, then per month or year), so the readings of a
busy station are combined map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.rules import CLEAR_LABEL, FREEZING_K, plausible, season_of
from stratus.functions.stats import metric_summary
from stratus.functions.time import utc_instant
from stratus.operators.quality import latest_per_key
from stratus.operators.ranking import top_n_per_group
from stratus.operators.stations import attach_country
from stratus.operators.temporal import localize, valid_times, with_time, with_utc_parts
from stratus.sources.feeds import DESCRIPTION_FEED, NUMERIC_FEEDS, read_feed, read_registry, read_zones


def usable_temperatures(temperature: DataFrame) -> DataFrame:
    """Temperature rows with a valid time and a plausible, non-NULL reading."""
    return valid_times(temperature).where(plausible("temperature", "temperature"))


def local_days(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Readings of cities with a zone, with local ``date, year, month, hour``."""
    return localize(readings, zones, how="inner").withColumn("date", F.to_date("datetime_local"))


def _temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "temperature")


def city_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, local year and month: avg/std/min/max of each feed from its own rows.

    The feeds are not aligned: each feed's rows carry their reading in their
    own column and NULL in the others, so one aggregation over the union
    summarises every feed independently. Rows without a time or a zone form
    (city, NULL, NULL) groups.
    """
    parts = []
    for feed in NUMERIC_FEEDS:
        parts.append(
            with_time(read_feed(spark, data_dir, feed)).select(
                "time", "city",
                *[(F.col(f) if f == feed else F.lit(None).cast("double")).alias(f) for f in NUMERIC_FEEDS],
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    local = localize(union, read_zones(spark, data_dir), how="left")
    return local.groupBy("city", "year", "month").agg(*metric_summary(list(NUMERIC_FEEDS)))


def country_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and local date: mean, min and max temperature and reading count.

    Sentinels are kept; only NULL readings, invalid times and cities without
    a zone are dropped.
    """
    temps = valid_times(_temperature(spark, data_dir)).where(F.col("temperature").isNotNull())
    daily = local_days(temps, read_zones(spark, data_dir))
    enriched = attach_country(daily, read_registry(spark, data_dir))
    return enriched.groupBy("country", "date").agg(
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.count(F.lit(1)).alias("readings"),
    )


_ROLLUP_LEVELS = {0: "month", 1: "year", 3: "country", 7: "all"}


def country_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature mean, min, max and count per country at month, year and
    whole-span level plus a grand total, from one ``rollup`` aggregation."""
    temps = valid_times(_temperature(spark, data_dir)).where(F.col("temperature").isNotNull())
    local = localize(temps, read_zones(spark, data_dir), how="inner")
    enriched = attach_country(local, read_registry(spark, data_dir))
    rolled = enriched.rollup("country", "year", "month").agg(
        F.grouping_id().alias("gid"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.count(F.lit(1)).alias("readings"),
    )
    level = None
    for gid, name in _ROLLUP_LEVELS.items():
        cond = F.col("gid") == gid
        level = F.when(cond, name) if level is None else level.when(cond, name)
    return rolled.select(
        level.alias("level"), "country", "year", "month",
        "avg_temperature", "min_temperature", "max_temperature", "readings",
    )


def country_year_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hottest and coldest plausible reading per country and local year, with city and time.

    Ties go to the earliest time, then the smallest city.
    """
    local = localize(usable_temperatures(_temperature(spark, data_dir)), read_zones(spark, data_dir), how="inner")
    enriched = attach_country(local, read_registry(spark, data_dir))
    reading = F.struct("temperature", "city", "time")
    hottest = F.min_by(reading, F.struct(-F.col("temperature"), F.col("time"), F.col("city")))
    coldest = F.min_by(reading, F.struct(F.col("temperature"), F.col("time"), F.col("city")))
    agg = enriched.groupBy("country", "year").agg(hottest.alias("hi"), coldest.alias("lo"))
    return agg.select(
        "country", "year",
        F.col("hi.temperature").alias("max_temperature"), F.col("hi.city").alias("max_city"),
        F.col("hi.time").alias("max_time"),
        F.col("lo.temperature").alias("min_temperature"), F.col("lo.city").alias("min_city"),
        F.col("lo.time").alias("min_time"),
    )


def _daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and local date: sum, count, min and max of usable temperatures."""
    daily = local_days(usable_temperatures(_temperature(spark, data_dir)), read_zones(spark, data_dir))
    return daily.groupBy("city", "date").agg(
        F.sum("temperature").alias("t_sum"),
        F.count(F.lit(1)).alias("t_count"),
        F.min("temperature").alias("t_min"),
        F.max("temperature").alias("t_max"),
    )


def diurnal_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest daily temperature range per city and local month."""
    daily = _daily_temperature(spark, data_dir).withColumn("range", F.col("t_max") - F.col("t_min"))
    return daily.groupBy("city", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.avg("range").alias("mean_daily_range"),
        F.max("range").alias("max_daily_range"),
        F.count(F.lit(1)).alias("days"),
    )


def frost_days_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and local year: observed days and days whose minimum was below freezing."""
    daily = _daily_temperature(spark, data_dir)
    return daily.groupBy("city", F.year("date").alias("year")).agg(
        F.count_if(F.col("t_min") < FREEZING_K).alias("frost_days"),
        F.count(F.lit(1)).alias("observed_days"),
    )


def daily_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature against the city's mean for that calendar month, all years pooled.

    The monthly mean weighs every reading the same: it is the sum of the
    month's daily sums over the sum of their counts, taken by a window over
    the (already daily) rows of each city and calendar month.
    """
    daily = _daily_temperature(spark, data_dir).withColumn("cal_month", F.month("date"))
    w = Window.partitionBy("city", "cal_month")
    out = daily.withColumn("daily_mean", F.col("t_sum") / F.col("t_count")).withColumn(
        "month_mean", F.sum("t_sum").over(w) / F.sum("t_count").over(w)
    )
    return out.select(
        "city", "date", "daily_mean", "month_mean", (F.col("daily_mean") - F.col("month_mean")).alias("anomaly")
    )


def hourly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per city, season and local hour of day, years pooled (sentinels kept)."""
    temps = valid_times(_temperature(spark, data_dir)).where(F.col("temperature").isNotNull())
    local = localize(temps, read_zones(spark, data_dir), how="inner").withColumn("season", season_of("month"))
    return (
        local.where(F.col("season").isNotNull())
        .groupBy("city", "season", "hour")
        .agg(F.avg("temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("readings"))
    )


def temperature_humidity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of temperature and humidity per city over keys both feeds hold.

    Each feed is first reduced to its latest receipt per (time, city); the
    two reductions are hash-partitioned on the same key, so the join adds no
    further shuffle. NULL when fewer than two pairs or a variance is zero.
    """
    keys = ["time", "city"]
    latest = {}
    for feed in ("temperature", "humidity"):
        rows = valid_times(read_feed(spark, data_dir, feed)).where(F.col(feed).isNotNull())
        latest[feed] = latest_per_key(rows, keys, feed).select(*keys, feed)
    pairs = latest["temperature"].join(latest["humidity"], keys, "inner")
    agg = pairs.groupBy("city").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("temperature", "humidity").alias("r"),
        F.var_pop("temperature").alias("vt"),
        F.var_pop("humidity").alias("vh"),
    )
    degenerate = (F.col("pairs") < 2) | (F.col("vt") == 0) | (F.col("vh") == 0)
    return agg.select("city", "pairs", F.when(degenerate, None).otherwise(F.col("r")).alias("correlation"))


def top_cities_per_country_monthly(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """The ``top_n`` warmest cities per country and local month by mean temperature."""
    local = localize(usable_temperatures(_temperature(spark, data_dir)), read_zones(spark, data_dir), how="inner")
    means = local.groupBy("city", "year", "month").agg(F.avg("temperature").alias("avg_temperature"))
    enriched = attach_country(means, read_registry(spark, data_dir))
    order = [F.col("avg_temperature").desc(), F.col("city").asc()]
    ranked = top_n_per_group(enriched, ["country", "year", "month"], order, top_n)
    return ranked.select("country", "year", "month", F.col("rank").cast("int"), "city", "avg_temperature")


def monthly_mean_yoy_change(spark: SparkSession, data_dir: str, first: int = 2016, second: int = 2017) -> DataFrame:
    """Per city and local calendar month: the mean of each of two years and the change."""
    local = localize(usable_temperatures(_temperature(spark, data_dir)), read_zones(spark, data_dir), how="inner")
    local = local.where(F.col("year").isin(first, second))
    t = F.col("temperature")
    agg = local.groupBy("city", "month").agg(
        F.avg(F.when(F.col("year") == first, t)).alias(f"mean_{first}"),
        F.avg(F.when(F.col("year") == second, t)).alias(f"mean_{second}"),
    )
    return agg.withColumn("change", F.col(f"mean_{second}") - F.col(f"mean_{first}"))


def city_yearly_summary(spark: SparkSession, data_dir: str, min_clear_hours: int = 18) -> DataFrame:
    """One row per city and UTC year: temperature mean and extremes, clear and frost days.

    Both feeds are reduced together: their rows are unioned and grouped per
    (city, UTC date), then per (city, year).
    """
    temps = with_utc_parts(valid_times(_temperature(spark, data_dir))).select(
        "city", "date",
        F.when(plausible("temperature", "temperature"), F.col("temperature")).alias("t"),
        F.lit(0).alias("clear"),
    )
    descs = with_utc_parts(valid_times(read_feed(spark, data_dir, DESCRIPTION_FEED))).select(
        "city", "date", F.lit(None).cast("double").alias("t"),
        (F.col(DESCRIPTION_FEED) == CLEAR_LABEL).cast("int").alias("clear"),
    )
    daily = temps.unionByName(descs).groupBy("city", "date").agg(
        F.sum("t").alias("t_sum"), F.count("t").alias("t_count"),
        F.min("t").alias("t_min"), F.max("t").alias("t_max"),
        F.sum(F.coalesce(F.col("clear"), F.lit(0))).alias("clear_hours"),
    )
    return daily.groupBy("city", F.year("date").alias("year")).agg(
        (F.sum("t_sum") / F.sum("t_count")).alias("avg_temperature"),
        F.min("t_min").alias("min_temperature"),
        F.max("t_max").alias("max_temperature"),
        F.sum("t_count").alias("readings"),
        F.count_if(F.col("clear_hours") >= min_clear_hours).alias("clear_days"),
        F.count_if(F.col("t_min") < FREEZING_K).alias("frost_days"),
    )


def late_data_restatement(spark: SparkSession, data_dir: str, publish_day: int = 3) -> DataFrame:
    """How each country's monthly mean temperature moved between its first publication
    (00:00 UTC on day ``publish_day`` of the next month) and the final data."""
    temps = with_utc_parts(valid_times(_temperature(spark, data_dir)).where(F.col("temperature").isNotNull()))
    publication = utc_instant(
        F.date_add(F.add_months(F.make_date("year", "month", F.lit(1)), 1), publish_day - 1).cast("timestamp_ntz")
    )
    temps = temps.withColumn("published", F.col("ingested_at") < publication)
    enriched = attach_country(temps, read_registry(spark, data_dir))
    t = F.col("temperature")
    agg = enriched.groupBy("country", "year", "month").agg(
        F.avg(F.when(F.col("published"), t)).alias("published_avg"),
        F.count_if(F.col("published")).alias("published_readings"),
        F.avg(t).alias("final_avg"),
        F.count(F.lit(1)).alias("final_readings"),
    )
    return agg.select(
        "country", "year", "month", "published_avg", "published_readings", "final_avg", "final_readings",
        (F.col("final_readings") - F.col("published_readings")).alias("late_readings"),
        (F.col("final_avg") - F.col("published_avg")).alias("change"),
    )


_T = "(SELECT {time} AS time, city, temperature, ingested_at FROM temperature)"
_ZONED = f"""
  SELECT t.time, t.city, t.temperature, {{lt}} AS lt
  FROM {_T} t JOIN city_timezones z ON t.city = z.city AND z.timezone IS NOT NULL
  WHERE t.time IS NOT NULL AND t.temperature IS NOT NULL"""


def _sql(template: str) -> str:
    from stratus.plans.sql_snippets import PARSED_TIME, local_time

    zoned = _ZONED.replace("{time}", PARSED_TIME).replace("{lt}", local_time("t.time", "z.timezone"))
    usable = f"SELECT * FROM ({zoned}) WHERE temperature BETWEEN 180 AND 340"
    return template.replace("{ZONED}", zoned).replace("{USABLE}", usable).replace("{T}", _T.replace("{time}", PARSED_TIME))


# DuckDB statement of the per-city monthly statistics of each feed.
CITY_MONTHLY_STATS_SQL = _sql("""
WITH u AS (""" + " UNION ALL ".join(
    f"""SELECT f.city, CAST(year(l) AS INTEGER) AS year, CAST(month(l) AS INTEGER) AS month,
          {"f.v" if m == "temperature" else "NULL::DOUBLE"} AS temperature,
          {"f.v" if m == "pressure" else "NULL::DOUBLE"} AS pressure,
          {"f.v" if m == "humidity" else "NULL::DOUBLE"} AS humidity
   FROM (SELECT f.city, f.v, timezone(z.timezone, timezone('UTC', f.time)) AS l
         FROM (SELECT CASE WHEN regexp_full_match(datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                      THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS time, city, {m} AS v FROM {m}) f
         LEFT JOIN city_timezones z ON f.city = z.city) f""".replace("{{", "{").replace("}}", "}")
    for m in NUMERIC_FEEDS
) + """)
SELECT city, year, month,
  avg(temperature) AS avg_temperature, stddev_samp(temperature) AS std_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  avg(pressure) AS avg_pressure, stddev_samp(pressure) AS std_pressure, min(pressure) AS min_pressure, max(pressure) AS max_pressure,
  avg(humidity) AS avg_humidity, stddev_samp(humidity) AS std_humidity, min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM u GROUP BY 1, 2, 3
""")

# DuckDB statement of the per-country daily temperature statistics.
COUNTRY_DAILY_STATS_SQL = _sql("""
SELECT r.Country AS country, CAST(z.lt AS DATE) AS date, avg(z.temperature) AS avg_temperature,
       min(z.temperature) AS min_temperature, max(z.temperature) AS max_temperature, count(*) AS readings
FROM ({ZONED}) z LEFT JOIN city_attributes r ON z.city = r.City GROUP BY 1, 2
""")

# DuckDB statement of the country temperature rollup.
COUNTRY_STATS_ROLLUP_SQL = _sql("""
WITH e AS (SELECT r.Country AS country, CAST(year(z.lt) AS INTEGER) AS year, CAST(month(z.lt) AS INTEGER) AS month, z.temperature
           FROM ({ZONED}) z LEFT JOIN city_attributes r ON z.city = r.City)
SELECT 'month' AS level, country, year, month, avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, count(*) AS readings FROM e GROUP BY 2, 3, 4
UNION ALL SELECT 'year', country, year, NULL, avg(temperature), min(temperature), max(temperature), count(*) FROM e GROUP BY 2, 3
UNION ALL SELECT 'country', country, NULL, NULL, avg(temperature), min(temperature), max(temperature), count(*) FROM e GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, NULL, avg(temperature), min(temperature), max(temperature), count(*) FROM e
""")

# DuckDB statement of the yearly extremes per country.
COUNTRY_YEAR_EXTREMES_SQL = _sql("""
WITH e AS (SELECT r.Country AS country, CAST(year(u.lt) AS INTEGER) AS year, u.temperature, u.city, u.time
           FROM ({USABLE}) u LEFT JOIN city_attributes r ON u.city = r.City),
o AS (SELECT *, row_number() OVER (PARTITION BY country, year ORDER BY temperature DESC, time, city) AS hi,
                row_number() OVER (PARTITION BY country, year ORDER BY temperature, time, city) AS lo FROM e)
SELECT country, year, max(CASE WHEN hi = 1 THEN temperature END) AS max_temperature,
       max(CASE WHEN hi = 1 THEN city END) AS max_city, max(CASE WHEN hi = 1 THEN time END) AS max_time,
       max(CASE WHEN lo = 1 THEN temperature END) AS min_temperature,
       max(CASE WHEN lo = 1 THEN city END) AS min_city, max(CASE WHEN lo = 1 THEN time END) AS min_time
FROM o GROUP BY 1, 2
""")

_DAILY = """(SELECT city, CAST(lt AS DATE) AS date, sum(temperature) AS t_sum, count(*) AS t_count,
                  min(temperature) AS t_min, max(temperature) AS t_max FROM ({USABLE}) GROUP BY 1, 2)"""

# DuckDB statement of the diurnal temperature range.
DIURNAL_TEMPERATURE_RANGE_SQL = _sql(f"""
SELECT city, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(t_max - t_min) AS mean_daily_range, max(t_max - t_min) AS max_daily_range, count(*) AS days
FROM {_DAILY} GROUP BY 1, 2, 3
""")

# DuckDB statement of the frost days per local year.
FROST_DAYS_PER_YEAR_SQL = _sql(f"""
SELECT city, CAST(year(date) AS INTEGER) AS year, count(*) FILTER (WHERE t_min < 273.15) AS frost_days,
       count(*) AS observed_days
FROM {_DAILY} GROUP BY 1, 2
""")

# DuckDB statement of the daily temperature anomaly.
DAILY_TEMPERATURE_ANOMALY_SQL = _sql(f"""
WITH d AS {_DAILY}
SELECT city, date, t_sum / t_count AS daily_mean,
       sum(t_sum) OVER (PARTITION BY city, month(date)) / sum(t_count) OVER (PARTITION BY city, month(date)) AS month_mean,
       t_sum / t_count - sum(t_sum) OVER (PARTITION BY city, month(date)) / sum(t_count) OVER (PARTITION BY city, month(date))
         AS anomaly
FROM d
""")

# DuckDB statement of the seasonal diurnal cycle.
HOURLY_CLIMATOLOGY_SQL = _sql("""
SELECT city, CASE WHEN month(lt) BETWEEN 1 AND 4 THEN 'cold' ELSE 'hot' END AS season,
       CAST(hour(lt) AS INTEGER) AS hour, avg(temperature) AS avg_temperature, count(*) AS readings
FROM ({ZONED}) WHERE month(lt) BETWEEN 1 AND 4 OR month(lt) BETWEEN 6 AND 9 GROUP BY 1, 2, 3
""")

# DuckDB statement of the temperature-humidity correlation.
TEMPERATURE_HUMIDITY_CORRELATION_SQL = _sql("""
WITH t AS (SELECT time, city, arg_max(temperature, (ingested_at, temperature)) AS v FROM {T}
           WHERE time IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2),
h AS (SELECT time, city, arg_max(humidity, (ingested_at, humidity)) AS v
      FROM (SELECT CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS time, city, humidity, ingested_at FROM humidity)
      WHERE time IS NOT NULL AND humidity IS NOT NULL GROUP BY 1, 2)
SELECT t.city, count(*) AS pairs,
       CASE WHEN count(*) < 2 OR var_pop(t.v) = 0 OR var_pop(h.v) = 0 THEN NULL ELSE corr(t.v, h.v) END AS correlation
FROM t JOIN h USING (time, city) GROUP BY t.city
""")

# DuckDB statement of the three warmest cities per country and local month.
TOP_CITIES_PER_COUNTRY_MONTHLY_SQL = _sql("""
WITH m AS (SELECT city, CAST(year(lt) AS INTEGER) AS year, CAST(month(lt) AS INTEGER) AS month,
                  avg(temperature) AS avg_temperature FROM ({USABLE}) GROUP BY 1, 2, 3),
r AS (SELECT r.Country AS country, m.year, m.month, m.city, m.avg_temperature,
             row_number() OVER (PARTITION BY r.Country, m.year, m.month ORDER BY m.avg_temperature DESC, m.city) AS rank
      FROM m LEFT JOIN city_attributes r ON m.city = r.City)
SELECT country, year, month, CAST(rank AS INTEGER) AS rank, city, avg_temperature FROM r WHERE rank <= 3
""")

# DuckDB statement of the monthly mean change from 2016 to 2017.
MONTHLY_MEAN_YOY_CHANGE_SQL = _sql("""
SELECT city, CAST(month(lt) AS INTEGER) AS month,
       avg(temperature) FILTER (WHERE year(lt) = 2016) AS mean_2016,
       avg(temperature) FILTER (WHERE year(lt) = 2017) AS mean_2017,
       avg(temperature) FILTER (WHERE year(lt) = 2017) - avg(temperature) FILTER (WHERE year(lt) = 2016) AS change
FROM ({USABLE}) WHERE year(lt) IN (2016, 2017) GROUP BY 1, 2
""")

# DuckDB statement of the yearly summary per city.
CITY_YEARLY_SUMMARY_SQL = _sql("""
WITH t AS (SELECT city, CAST(time AS DATE) AS date,
                  CASE WHEN temperature BETWEEN 180 AND 340 THEN temperature END AS t, 0 AS clear
           FROM {T} WHERE time IS NOT NULL),
d AS (SELECT city, CAST(time AS DATE) AS date, NULL::DOUBLE AS t,
             CASE WHEN weather_description = 'sky is clear' THEN 1 ELSE 0 END AS clear
      FROM (SELECT CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS time, city, weather_description
            FROM weather_description) WHERE time IS NOT NULL),
g AS (SELECT city, date, sum(t) AS t_sum, count(t) AS t_count, min(t) AS t_min, max(t) AS t_max, sum(clear) AS clear_hours
      FROM (SELECT * FROM t UNION ALL SELECT * FROM d) GROUP BY 1, 2)
SELECT city, CAST(year(date) AS INTEGER) AS year, sum(t_sum) / sum(t_count) AS avg_temperature,
       min(t_min) AS min_temperature, max(t_max) AS max_temperature, CAST(sum(t_count) AS BIGINT) AS readings,
       count(*) FILTER (WHERE clear_hours >= 18) AS clear_days, count(*) FILTER (WHERE t_min < 273.15) AS frost_days
FROM g GROUP BY 1, 2
""")

# DuckDB statement of the restatement between first publication and final data.
LATE_DATA_RESTATEMENT_SQL = _sql("""
WITH e AS (SELECT r.Country AS country, CAST(year(t.time) AS INTEGER) AS year, CAST(month(t.time) AS INTEGER) AS month,
                  t.temperature,
                  t.ingested_at < timezone('UTC', date_trunc('month', t.time) + INTERVAL 1 MONTH + INTERVAL 2 DAY) AS published
           FROM {T} t LEFT JOIN city_attributes r ON t.city = r.City
           WHERE t.time IS NOT NULL AND t.temperature IS NOT NULL)
SELECT country, year, month, avg(temperature) FILTER (WHERE published) AS published_avg,
       count(*) FILTER (WHERE published) AS published_readings, avg(temperature) AS final_avg, count(*) AS final_readings,
       count(*) - count(*) FILTER (WHERE published) AS late_readings,
       avg(temperature) - avg(temperature) FILTER (WHERE published) AS change
FROM e GROUP BY 1, 2, 3
""")
