"""The monthly report of each city: how complete its feeds were, their statistics, and its clear days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.time import MICROS_PER_HOUR, local_wall_clock, utc_instant
from stratus.operators.stations import attach_zone
from stratus.operators.temporal import valid_times
from stratus.plans import climate
from stratus.plans.clear_sky import MIN_HOURS, daily_clear_hours_frame
from stratus.plans.sql_snippets import PARSED_TIME, local_time
from stratus.sources.feeds import DESCRIPTION_FEED, FEEDS, NUMERIC_FEEDS, read_feed, read_zones

MONTH = ["city", "year", "month"]


def month_start(year: Column, month: Column, zone: Column) -> Column:
    """Microseconds since the epoch at which a local month begins in its zone."""
    midnight = F.make_date(year, month, F.lit(1)).cast("timestamp_ntz")
    return F.unix_micros(utc_instant(F.convert_timezone(zone, F.lit("UTC"), midnight)))


def observed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and local month: the hours it holds, and in how many of them each feed had a reading.

    Hours count from the month's first instant, so that zones off the full hour have whole hours too.
    """
    parts = []
    for feed in FEEDS:
        flags = (F.col(feed).isNotNull().cast("int") if f == feed else F.lit(0) for f in FEEDS)
        parts.append(valid_times(read_feed(spark, data_dir, feed)).select("city", "time", *(flag.alias(f) for flag, f in zip(flags, FEEDS))))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    local = local_wall_clock("time", "timezone")
    dated = attach_zone(rows, read_zones(spark, data_dir), how="inner").withColumns({"year": F.year(local), "month": F.month(local)})
    start = month_start(F.col("year"), F.col("month"), F.col("timezone"))
    slot = F.floor((F.unix_micros("time") - start) / MICROS_PER_HOUR).alias("slot")
    hours = dated.groupBy(*MONTH, "timezone", slot).agg(*(F.max(f).alias(f) for f in FEEDS))
    counted = hours.groupBy(*MONTH, "timezone").agg(*(F.sum(f).alias(f"observed_{f}") for f in FEEDS))
    following = month_start(F.col("year") + F.when(F.col("month") == 12, 1).otherwise(0), F.col("month") % 12 + 1, F.col("timezone"))
    return counted.withColumn("expected_hours", F.ceil((following - start) / MICROS_PER_HOUR).cast("int")).drop("timezone")


def station_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city and local month with any reading: statistics, completeness of each feed and clear days.

    Statistics are those of `city_monthly_stats`, repeated and implausible readings included. A clear day has at
    least 18 clear readings. Rows without a valid time and cities without a zone drop out.
    """
    stats = climate.city_monthly_stats(spark, data_dir).where("year IS NOT NULL")
    clear = daily_clear_hours_frame(read_feed(spark, data_dir, DESCRIPTION_FEED), zones=read_zones(spark, data_dir)).where(F.col("clear_hours") >= MIN_HOURS)
    clear_days = clear.groupBy(*MONTH).agg(F.count("*").alias("clear_days"))
    report = observed_hours(spark, data_dir).join(stats, MONTH, "left").join(clear_days, MONTH, "left")
    feeds = [c for f in FEEDS for c in (F.col(f"observed_{f}"), (F.col(f"observed_{f}") / F.col("expected_hours")).alias(f"completeness_{f}"))]
    summaries = [f"{part}_{f}" for f in NUMERIC_FEEDS for part in ("avg", "std", "min", "max")]
    return report.select(*MONTH, *summaries, "expected_hours", *feeds, F.coalesce("clear_days", F.lit(0)).alias("clear_days"))


_ROWS = " UNION ALL ".join(f"SELECT '{f}' AS feed, {PARSED_TIME} AS time, city, {f}::VARCHAR AS v FROM {f}" for f in FEEDS)
_OBSERVED = ", ".join(f"count(DISTINCT slot) FILTER (feed = '{f}' AND v IS NOT NULL) AS observed_{f}" for f in FEEDS)
_COMPLETE = ", ".join(f"observed_{f}, observed_{f} / expected_hours AS completeness_{f}" for f in FEEDS)
_SUMMARIES = ", ".join(f"{part}_{f}" for f in NUMERIC_FEEDS for part in ("avg", "std", "min", "max"))

STATION_MONTH_REPORT_SQL = f"""
WITH stats AS ({climate.CITY_MONTHLY_STATS_SQL}),
localized AS (
    SELECT r.*, timezone, {local_time()} AS local FROM ({_ROWS}) r JOIN city_timezones z USING (city)
    WHERE time IS NOT NULL AND timezone IS NOT NULL
),
starts AS (
    SELECT *, year(local)::INTEGER AS year, month(local)::INTEGER AS month,
        epoch(timezone(timezone, date_trunc('month', local)::TIMESTAMP)) AS s,
        epoch(timezone(timezone, (date_trunc('month', local) + INTERVAL 1 MONTH)::TIMESTAMP)) AS e
    FROM localized
),
slots AS (SELECT *, floor((epoch(time) - s) / 3600) AS slot, ceil((e - s) / 3600)::INTEGER AS expected_hours FROM starts),
hours AS (SELECT city, year, month, expected_hours, {_OBSERVED} FROM slots GROUP BY ALL),
days AS (
    SELECT city, year, month, local::DATE AS date FROM slots WHERE feed = 'weather_description' AND v = 'sky is clear'
    GROUP BY ALL HAVING count(*) >= 18
),
clear AS (SELECT city, year, month, count(*) AS clear_days FROM days GROUP BY ALL)
SELECT city, year, month, {_SUMMARIES}, expected_hours, {_COMPLETE}, coalesce(clear_days, 0) AS clear_days
FROM hours LEFT JOIN stats USING (city, year, month) LEFT JOIN clear USING (city, year, month)
"""
