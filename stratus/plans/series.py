"""Time-series jobs over hourly slots and trailing windows.

Runs (rain events, heat waves, outages) are found on series already
collapsed to one row per city and hour slot or day, which the calendar
bounds; trailing windows over raw readings use day buckets with a lookback
copy (see ``operators.windows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.rules import RAIN_LABELS, plausible
from stratus.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, hour_slot, hour_start, utc_date
from stratus.operators.quality import latest_per_key
from stratus.operators.runs import day_number, hour_number, with_island
from stratus.operators.stations import attach_country
from stratus.operators.temporal import localize, valid_times, with_utc_parts
from stratus.operators.windows import trailing_window
from stratus.sources.feeds import DESCRIPTION_FEED, read_feed, read_registry, read_zones

HEAT_THRESHOLD_K = 303.15
HEAT_MIN_DAYS = 3
GAP_FILL_MAX_HOURS = 6
PRESSURE_DROP_HPA = 6.0
PRESSURE_WINDOW_HOURS = 3


def _descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_times(read_feed(spark, data_dir, DESCRIPTION_FEED)).where(F.col(DESCRIPTION_FEED).isNotNull())


# --- sky conditions ------------------------------------------------------------


def condition_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of readings per exact description text, per country and UTC month."""
    rows = with_utc_parts(_descriptions(spark, data_dir))
    enriched = attach_country(rows, read_registry(spark, data_dir))
    counted = enriched.groupBy("country", "year", "month", F.col(DESCRIPTION_FEED).alias("description")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    total = F.sum("readings").over(Window.partitionBy("country", "year", "month"))
    return counted.withColumn("share", F.col("readings") / total)


def dominant_daily_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent description per city and UTC day (ties to the smallest text)."""
    rows = _descriptions(spark, data_dir).withColumn("date", utc_date("time"))
    counted = rows.groupBy("city", "date", F.col(DESCRIPTION_FEED).alias("description")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    best = F.min_by(F.struct("description", "readings"), F.struct(-F.col("readings"), F.col("description")))
    return counted.groupBy("city", "date").agg(best.alias("b"), F.sum("readings").alias("total")).select(
        "city", "date", F.col("b.description").alias("description"), F.col("b.readings").alias("readings"), "total"
    )


def condition_slots(descriptions: DataFrame) -> DataFrame:
    """One condition per city and UTC hour slot: the row with the greatest time,
    then latest receipt, then greatest text. Returns ``city, h, condition``
    where ``h`` counts hours since the epoch."""
    slotted = descriptions.withColumn("h", hour_number(hour_slot("time")))
    pick = F.max_by(F.col(DESCRIPTION_FEED), F.struct("time", "ingested_at", DESCRIPTION_FEED))
    return slotted.groupBy("city", "h").agg(pick.alias("condition"))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each condition is followed by each condition in the next hour, per city.

    Consecutive slots are paired by an equi-join on (city, hour + 1), so no
    task ever holds a whole city's history.
    """
    slots = condition_slots(_descriptions(spark, data_dir))
    nxt = slots.select("city", (F.col("h") - 1).alias("h"), F.col("condition").alias("to_condition"))
    pairs = slots.join(nxt, ["city", "h"], "inner")
    return pairs.groupBy("city", F.col("condition").alias("from_condition"), "to_condition").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive rain hours per city: start, end and length."""
    slots = condition_slots(_descriptions(spark, data_dir)).where(F.col("condition").isin(list(RAIN_LABELS)))
    runs = with_island(slots, ["city"], "h").groupBy("city", "island").agg(
        F.min("h").alias("first"), F.max("h").alias("last"), F.count(F.lit(1)).cast("int").alias("hours")
    )
    return runs.select(
        "city", hour_start(F.col("first")).alias("start_hour"), hour_start(F.col("last")).alias("end_hour"), "hours"
    )


# --- temperature series --------------------------------------------------------


def heat_wave_spells(
    spark: SparkSession, data_dir: str, threshold: float = HEAT_THRESHOLD_K, min_days: int = HEAT_MIN_DAYS
) -> DataFrame:
    """Runs of at least ``min_days`` consecutive local days whose maximum reached ``threshold``."""
    temps = valid_times(read_feed(spark, data_dir, "temperature")).where(plausible("temperature", "temperature"))
    local = localize(temps, read_zones(spark, data_dir), how="inner").withColumn("date", F.to_date("datetime_local"))
    daily = local.groupBy("city", "date").agg(F.max("temperature").alias("t_max"))
    hot = daily.where(F.col("t_max") >= threshold).withColumn("day", day_number("date"))
    spells = with_island(hot, ["city"], "day").groupBy("city", "island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("t_max").alias("peak_temperature"),
    )
    return spells.where(F.col("days") >= min_days).drop("island")


def _latest_usable(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    rows = valid_times(read_feed(spark, data_dir, feed)).where(plausible(feed, feed))
    return latest_per_key(rows, ["time", "city"], feed).select("time", "city", feed)


def hourly_resample_frame(latest: DataFrame) -> DataFrame:
    """Per city and UTC hour: mean temperature, count and first and last reading time."""
    return latest.groupBy("city", hour_slot("time").alias("hour")).agg(
        F.avg("temperature").alias("temperature"),
        F.count(F.lit(1)).alias("readings"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def hourly_resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One temperature per city and UTC hour, averaging sub-hourly stations."""
    return hourly_resample_frame(_latest_usable(spark, data_dir, "temperature"))


def gap_fill_interpolation(spark: SparkSession, data_dir: str, max_gap: int = GAP_FILL_MAX_HOURS) -> DataFrame:
    """Hourly temperature per city with gaps of at most ``max_gap`` hours linearly interpolated."""
    hourly = hourly_resample_frame(_latest_usable(spark, data_dir, "temperature")).select(
        "city", hour_number("hour").alias("h"), "temperature"
    )
    w = Window.partitionBy("city").orderBy("h")
    spans = hourly.withColumn("next_h", F.lead("h").over(w)).withColumn("next_t", F.lead("temperature").over(w))
    missing = F.col("next_h") - F.col("h") - 1
    fill = spans.where((missing >= 1) & (missing <= max_gap)).select(
        "city",
        F.explode(F.sequence(F.lit(1), missing.cast("int"))).alias("k"),
        "h", "next_h", "temperature", "next_t",
    )
    filled = fill.select(
        "city",
        (F.col("h") + F.col("k")).alias("h"),
        (F.col("temperature") + (F.col("next_t") - F.col("temperature")) * F.col("k") / (F.col("next_h") - F.col("h")))
        .alias("temperature"),
        F.lit(True).alias("filled"),
    )
    observed = hourly.withColumn("filled", F.lit(False))
    return observed.unionByName(filled).select("city", hour_start(F.col("h")).alias("hour"), "temperature", "filled")


def rolling_24h_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the mean of its city's readings over the trailing 24 hours (inclusive).

    What was read up to a day ago is taken from what was read up to now. Both totals run along with the rows, so the
    work doesn't grow with the number of readings in a day. They are decimals, which leave no rounding error behind.
    """
    latest = _latest_usable(spark, data_dir, "temperature")
    exact = F.col("temperature").cast("decimal(20,14)")

    def measures(w):
        now, day_ago = (w.rangeBetween(Window.unboundedPreceding, end) for end in (0, -MICROS_PER_DAY))
        readings = F.count(F.lit(1)).over(now) - F.count(F.lit(1)).over(day_ago)
        total = F.sum(exact).over(now) - F.coalesce(F.sum(exact).over(day_ago), F.lit(0))
        return {"mean_24h": total.cast("double") / readings, "readings_24h": readings}

    return trailing_window(latest, "city", "time", 86_400, measures).select(
        "city", "time", "temperature", "mean_24h", "readings_24h"
    )


def pressure_drop_alerts(
    spark: SparkSession, data_dir: str, drop: float = PRESSURE_DROP_HPA, hours: int = PRESSURE_WINDOW_HOURS
) -> DataFrame:
    """Readings at least ``drop`` hPa below the city's highest reading of the previous ``hours`` hours."""
    latest = _latest_usable(spark, data_dir, "pressure")
    lookback = hours * MICROS_PER_HOUR

    def measures(w):
        return {"prior_max": F.max("pressure").over(w.rangeBetween(-lookback, -1))}

    flagged = trailing_window(latest, "city", "time", hours * 3600, measures)
    return flagged.where(F.col("prior_max") - F.col("pressure") >= drop).select(
        "city", "time", "pressure", "prior_max", (F.col("prior_max") - F.col("pressure")).alias("drop_hpa")
    )


def _sql(template: str) -> str:
    from stratus.plans.sql_snippets import PARSED_TIME, local_time

    return template.replace("{TIME}", PARSED_TIME).replace("{LT}", local_time("t.time", "z.timezone"))


_SLOTS = """
  SELECT city, h, condition FROM (
    SELECT city, date_trunc('hour', time) AS h, weather_description AS condition,
           row_number() OVER (PARTITION BY city, date_trunc('hour', time)
                              ORDER BY time DESC, ingested_at DESC, weather_description DESC) AS rn
    FROM (SELECT {TIME} AS time, city, weather_description, ingested_at FROM weather_description)
    WHERE time IS NOT NULL AND weather_description IS NOT NULL) WHERE rn = 1"""

# DuckDB statement of the description shares per country and month.
CONDITION_FREQUENCIES_SQL = _sql("""
WITH e AS (SELECT r.Country AS country, CAST(year(w.time) AS INTEGER) AS year, CAST(month(w.time) AS INTEGER) AS month,
                  w.weather_description AS description
           FROM (SELECT {TIME} AS time, city, weather_description FROM weather_description) w
           LEFT JOIN city_attributes r ON w.city = r.City
           WHERE w.time IS NOT NULL AND w.weather_description IS NOT NULL),
c AS (SELECT country, year, month, description, count(*) AS readings FROM e GROUP BY ALL)
SELECT *, readings / sum(readings) OVER (PARTITION BY country, year, month) AS share FROM c
""")

# DuckDB statement of the dominant description per city and day.
DOMINANT_DAILY_CONDITION_SQL = _sql("""
WITH c AS (SELECT city, CAST(time AS DATE) AS date, weather_description AS description, count(*) AS readings
           FROM (SELECT {TIME} AS time, city, weather_description FROM weather_description)
           WHERE time IS NOT NULL AND weather_description IS NOT NULL GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY readings DESC, description) AS rn,
             sum(readings) OVER (PARTITION BY city, date) AS total FROM c)
SELECT city, date, description, readings, CAST(total AS BIGINT) AS total FROM o WHERE rn = 1
""")

# DuckDB statement of the hour-to-hour condition transitions.
CONDITION_TRANSITIONS_SQL = _sql(f"""
WITH s AS ({_SLOTS})
SELECT a.city, a.condition AS from_condition, b.condition AS to_condition, count(*) AS transitions
FROM s a JOIN s b ON a.city = b.city AND b.h = a.h + INTERVAL 1 HOUR
GROUP BY ALL
""")

# DuckDB statement of the rain episodes.
RAIN_EVENTS_SQL = _sql(f"""
WITH s AS (SELECT * FROM ({_SLOTS}) WHERE condition IN ('drizzle', 'steady rain', 'downpour', 'thunder and rain')),
i AS (SELECT city, h, epoch(h) / 3600 - row_number() OVER (PARTITION BY city ORDER BY h) AS island FROM s)
SELECT city, min(h) AS start_hour, max(h) AS end_hour, CAST(count(*) AS INTEGER) AS hours FROM i GROUP BY city, island
""")

# DuckDB statement of the heat waves.
HEAT_WAVE_SPELLS_SQL = _sql("""
WITH t AS (SELECT {TIME} AS time, city, temperature FROM temperature),
d AS (SELECT t.city, CAST({LT} AS DATE) AS date, max(t.temperature) AS t_max
      FROM t JOIN city_timezones z ON t.city = z.city AND z.timezone IS NOT NULL
      WHERE t.time IS NOT NULL AND t.temperature BETWEEN 180 AND 340 GROUP BY 1, 2),
h AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS island
      FROM d WHERE t_max >= 303.15)
SELECT city, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       max(t_max) AS peak_temperature
FROM h GROUP BY city, island HAVING count(*) >= 3
""")

_LATEST = """
  SELECT time, city, v FROM (
    SELECT *, row_number() OVER (PARTITION BY time, city ORDER BY ingested_at DESC, v DESC) AS rn
    FROM (SELECT {TIME} AS time, city, {FEED} AS v, ingested_at FROM {FEED})
    WHERE time IS NOT NULL AND v BETWEEN {LO} AND {HI}) WHERE rn = 1"""

_LATEST_T = _LATEST.replace("{FEED}", "temperature").replace("{LO}", "180").replace("{HI}", "340")
_LATEST_P = _LATEST.replace("{FEED}", "pressure").replace("{LO}", "850").replace("{HI}", "1100")

# DuckDB statement of the hourly resampling.
HOURLY_RESAMPLE_READINGS_SQL = _sql(f"""
SELECT city, date_trunc('hour', time) AS hour, avg(v) AS temperature, count(*) AS readings,
       min(time) AS first_time, max(time) AS last_time
FROM ({_LATEST_T}) GROUP BY 1, 2
""")

# DuckDB statement of the interpolated hourly series.
GAP_FILL_INTERPOLATION_SQL = _sql(f"""
WITH hr AS (SELECT city, CAST(epoch(date_trunc('hour', time)) / 3600 AS BIGINT) AS h, avg(v) AS t
            FROM ({_LATEST_T}) GROUP BY 1, 2),
n AS (SELECT *, lead(h) OVER (PARTITION BY city ORDER BY h) AS nh, lead(t) OVER (PARTITION BY city ORDER BY h) AS nt FROM hr),
f AS (SELECT city, h + k AS h, t + (nt - t) * k / (nh - h) AS t, true AS filled
      FROM n, range(1, 7) r(k) WHERE nh - h - 1 BETWEEN 1 AND 6 AND k <= nh - h - 1)
SELECT city, make_timestamp(h * 3600000000) AS hour, t AS temperature, filled
FROM (SELECT city, h, t, false AS filled FROM hr UNION ALL SELECT * FROM f)
""")

# DuckDB statement of the trailing 24-hour means.
ROLLING_24H_MEAN_TEMPERATURE_SQL = _sql(f"""
SELECT city, time, v AS temperature,
       avg(v) OVER w AS mean_24h, count(*) OVER w AS readings_24h
FROM ({_LATEST_T})
WINDOW w AS (PARTITION BY city ORDER BY epoch_us(time) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
""")

# DuckDB statement of the pressure drop alerts.
PRESSURE_DROP_ALERTS_SQL = _sql(f"""
SELECT city, time, pressure, prior_max, prior_max - pressure AS drop_hpa FROM (
  SELECT city, time, v AS pressure,
         max(v) OVER (PARTITION BY city ORDER BY epoch_us(time) RANGE BETWEEN 10800000000 PRECEDING AND 1 PRECEDING)
           AS prior_max
  FROM ({_LATEST_P}))
WHERE prior_max - pressure >= 6
""")
