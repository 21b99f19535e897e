"""Outlier detection, trimming and approximate summaries of temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.time import hour_slot
from stratus.operators.robust import iterative_trim, robust_z_scores
from stratus.operators.stations import attach_country
from stratus.operators.temporal import valid_times, with_utc_parts
from stratus.sources.feeds import read_feed, read_registry

OUTLIER_THRESHOLD = 5.0
TRIM_K = 3.0
QUANTILES = (0.05, 0.5, 0.95)
# percentile_approx accuracy: rank error at most n / accuracy
QUANTILE_ACCURACY = 10_000


def _monthly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = valid_times(read_feed(spark, data_dir, "temperature")).where(F.col("temperature").isNotNull())
    return with_utc_parts(rows)


def outlier_flags(spark: SparkSession, data_dir: str, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Readings far from their city's UTC-month median by robust z-score (repeats kept)."""
    scored = robust_z_scores(_monthly_temperatures(spark, data_dir), ["city", "year", "month"], "temperature")
    flagged = scored.where(
        (F.abs(F.col("robust_z")) > threshold) | ((F.col("mad") == 0) & (F.col("temperature") != F.col("median")))
    )
    return flagged.select("city", "time", "temperature", "median", "mad", "robust_z")


def iterative_outlier_trimming(spark: SparkSession, data_dir: str, k: float = TRIM_K) -> DataFrame:
    """Per city and UTC month, statistics after repeated k-sigma trimming."""
    trimmed = iterative_trim(_monthly_temperatures(spark, data_dir), ["city", "year", "month"], "temperature", k)
    return trimmed.select("city", "year", "month", "kept", "removed", "mean", "std", "rounds")


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile per country and UTC month."""
    rows = attach_country(_monthly_temperatures(spark, data_dir), read_registry(spark, data_dir))
    q = F.percentile_approx("temperature", list(QUANTILES), QUANTILE_ACCURACY)
    agg = rows.groupBy("country", "year", "month").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return agg.select(
        "country", "year", "month", "readings",
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
    )


def approx_distinct_reporting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct UTC hours with a reading per city, and the city's readings.

    Rows are combined per city and hour before they are shuffled. The calendar bounds
    what is left, so an exact count costs no more than a sketch.
    """
    rows = valid_times(read_feed(spark, data_dir, "temperature")).where(F.col("temperature").isNotNull())
    hours = rows.groupBy("city", hour_slot("time").alias("hour")).agg(F.count(F.lit(1)).alias("readings"))
    return hours.groupBy("city").agg(F.count(F.lit(1)).alias("hours"), F.sum("readings").alias("rows"))


_M = """(SELECT city, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month, time, temperature
         FROM (SELECT CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS time, city, temperature FROM temperature)
         WHERE time IS NOT NULL AND temperature IS NOT NULL)"""

# DuckDB statement of the robust z-score outliers.
OUTLIER_FLAGS_SQL = f"""
WITH m AS {_M},
md AS (SELECT city, year, month, median(temperature) AS median FROM m GROUP BY ALL),
mad AS (SELECT m.city, m.year, m.month, median(abs(m.temperature - md.median)) AS mad
        FROM m JOIN md USING (city, year, month) GROUP BY ALL),
s AS (SELECT m.city, m.time, m.temperature, md.median, mad.mad,
             CASE WHEN mad.mad <> 0 THEN (m.temperature - md.median) / (1.4826 * mad.mad) END AS robust_z
      FROM m JOIN md USING (city, year, month) JOIN mad USING (city, year, month))
SELECT * FROM s WHERE abs(robust_z) > 5 OR (mad = 0 AND temperature <> median)
"""

# DuckDB statement of the exact distinct reporting hours (any estimate within 5% passes).
APPROX_DISTINCT_REPORTING_HOURS_SQL = f"""
SELECT city, count(DISTINCT date_trunc('hour', time)) AS hours, count(*) AS rows FROM {_M} GROUP BY city
"""
