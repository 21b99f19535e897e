"""Feed quality reports, de-duplication and the curated observation table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.time import hour_slot, hour_start, seconds_between
from stratus.operators.quality import QUARANTINE_REASONS, accepted, classify, curate, latest_per_key, quarantined, set_aside
from stratus.operators.runs import hour_number
from stratus.operators.temporal import valid_times, with_utc_parts
from stratus.plans.sql_snippets import PARSED_TIME
from stratus.sources.feeds import DESCRIPTION_FEED, FEEDS, NUMERIC_FEEDS, read_feed
from stratus.sources.tables import last_version, scratch_folder, write_next, write_version

LATE_SECONDS = 86_400
MIN_GAP_HOURS = 3


def _tagged_feeds(spark: SparkSession, data_dir: str, feeds=FEEDS) -> DataFrame:
    """All rows of ``feeds`` with valid times:
    ``feed, datetime, time, city, number, text, ingested_at``.

    The reading sits in ``number`` (numeric feeds) or ``text`` (the
    description feed), NULL in the other, so no reading is converted; a row
    has a value when either is non-NULL.
    """
    parts = []
    for f in feeds:
        value = F.col(f)
        numeric = f != DESCRIPTION_FEED
        parts.append(
            valid_times(read_feed(spark, data_dir, f)).select(
                F.lit(f).alias("feed"), "datetime", "time", "city",
                (value if numeric else F.lit(None).cast("double")).alias("number"),
                (F.lit(None).cast("string") if numeric else value).alias("text"),
                "ingested_at",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _has_value():
    return F.col("number").isNotNull() | F.col("text").isNotNull()


# --- de-duplication -------------------------------------------------------


def latest_readings_frame(temperature: DataFrame) -> DataFrame:
    """One temperature per (time, city): the latest receipt, ties to the greater value."""
    return latest_per_key(valid_times(temperature), ["time", "city"], "temperature").select(
        "time", "city", "temperature", "ingested_at", "versions"
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated temperature feed with the number of versions per reading."""
    return latest_readings_frame(read_feed(spark, data_dir, "temperature"))


def merge_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of ``time, city, temperature, ingested_at`` rows into a
    de-duplicated target: per key the latest receipt wins over both, ties to
    the greater value, NULL lowest. Merging the same batch again changes
    nothing, because the winner of a key is a maximum over a set of rows."""
    cols = ["time", "city", "temperature", "ingested_at"]
    both = target.select(*cols).unionByName(batch.select(*cols))
    return latest_per_key(both, ["time", "city"], "temperature").select(*cols)


def reading_batch(temperature: DataFrame) -> DataFrame:
    """Raw temperature rows as a mergeable batch: valid times only."""
    return valid_times(temperature).select("time", "city", "temperature", "ingested_at")


def upsert_readings_table(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """Merge ``batch`` into the de-duplicated reading table kept under ``table_dir``.

    Each merge writes the merged table as a new version (see ``sources.tables``)
    and returns it read back from there, so the version before stays readable and
    a merge that was killed can simply be run again. Merging the same batch
    twice yields a version equal to the one before.
    """
    before = last_version(spark, table_dir)
    if before:
        number, path = before
        merged = merge_latest(spark.read.parquet(path), batch)
    else:
        number = -1
        merged = latest_per_key(batch, ["time", "city"], "temperature").select("time", "city", "temperature", "ingested_at")
    return spark.read.parquet(write_version(merged, table_dir, number + 1))


# --- classification, quarantine and curation ---------------------------------


def quarantine_invalid_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set invalid rows aside and pass the others on; returns the rows per feed and reason, which add up to the feeds.

    Tables under ``out_dir`` (a new scratch folder when not given): ``quarantine`` holds each row that isn't valid,
    with its feed and reason, and ``valid/<feed>`` the feed's others, unchanged.
    """
    root = out_dir or scratch_folder(spark, "quarantine-")
    classified = {f: classify(read_feed(spark, data_dir, f), f) for f in FEEDS}
    invalid = reduce(DataFrame.unionByName, (set_aside(rows, f, [*QUARANTINE_REASONS, "missing_value"]) for f, rows in classified.items()))
    counts = [spark.read.parquet(write_next(invalid, f"{root}/quarantine")).select("feed", "reason")]
    for feed, rows in classified.items():
        valid = rows.where("reason = 'valid'").select("datetime", "city", feed, "ingested_at")
        counts.append(spark.read.parquet(write_next(valid, f"{root}/valid/{feed}")).select(F.lit(feed).alias("feed"), F.lit("valid").alias("reason")))
    return reduce(DataFrame.unionByName, counts).groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rows"))


def curate_observations_frame(feeds: dict[str, DataFrame]) -> DataFrame:
    """The curated observation table from raw feeds (see ``operators.quality``)."""
    kept = {name: accepted(classify(df, name)) for name, df in feeds.items()}
    return curate(kept).select("time", "city", *feeds, "ingested_at")


def curate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean observation per (time, city) across the four feeds."""
    return curate_observations_frame({f: read_feed(spark, data_dir, f) for f in FEEDS})


def write_curated(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the curated table and the quarantine table under ``out_dir`` and return their paths.

    Each run adds a version (see ``sources.tables``), equal to the one before if the input is the same.
    """
    classified = {f: classify(read_feed(spark, data_dir, f), f) for f in FEEDS}
    quarantine = reduce(DataFrame.unionByName, (quarantined(c, f) for f, c in classified.items()))
    curated = curate({f: accepted(c) for f, c in classified.items()}).select("time", "city", *FEEDS, "ingested_at")
    return write_next(curated, f"{out_dir}/observations"), write_next(quarantine, f"{out_dir}/quarantine")


def curated_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the curated and the quarantine table and return the curated one as stored."""
    return spark.read.parquet(write_curated(spark, data_dir, out_dir or scratch_folder(spark, "curated-"))[0])


# --- reports over the raw feeds ----------------------------------------------


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings sent more than once with different values, with first and last value."""
    parts = [
        valid_times(read_feed(spark, data_dir, f)).select(
            F.lit(f).alias("feed"), "time", "city", F.col(f).alias("value"), "ingested_at"
        )
        for f in NUMERIC_FEEDS
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    order = F.struct("ingested_at", "value")
    grouped = rows.groupBy("feed", "time", "city").agg(
        F.count(F.lit(1)).alias("versions"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("last_value"),
    )
    return grouped.where(F.col("distinct_values") >= 2)


def reading_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, city and UTC month: rows, NULLs, exact repeats and observed hours."""
    rows = _tagged_feeds(spark, data_dir)
    distinct_rows = rows.groupBy("feed", "city", "datetime", "time", "number", "text", "ingested_at").agg(
        F.count(F.lit(1)).alias("copies")
    )
    parted = with_utc_parts(distinct_rows).withColumn("slot", hour_slot("time"))
    out = parted.groupBy("feed", "city", "year", "month").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(_has_value(), 0).otherwise(F.col("copies"))).alias("null_values"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_distinct(F.when(_has_value(), F.col("slot"))).alias("observed_hours"),
    )
    first = F.make_date("year", "month", F.lit(1))
    expected = (F.dayofmonth(F.last_day(first)) * 24).cast("int")
    return out.withColumn("expected_hours", expected).withColumn(
        "completeness", F.col("observed_hours") / F.col("expected_hours")
    )


def missing_hour_gaps(spark: SparkSession, data_dir: str, min_hours: int = MIN_GAP_HOURS) -> DataFrame:
    """Outages of at least ``min_hours`` consecutive UTC hours inside each feed's reporting period."""
    rows = _tagged_feeds(spark, data_dir).where(_has_value())
    hours = rows.select("feed", "city", hour_number(hour_slot("time")).alias("h"))
    # A day's hours are the bits of one number, so that tasks hold and sort a row per day instead of one per hour.
    bit = F.pow(F.lit(2), F.pmod("h", F.lit(24))).cast("int")
    days = hours.groupBy("feed", "city", F.floor(F.col("h") / 24).alias("day")).agg(F.bit_or(bit).alias("observed"), F.max("h").alias("last"))
    before = F.lag("last").over(Window.partitionBy("feed", "city").orderBy("day"))
    held = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda k: F.getbit("observed", k) == 1)
    days = days.withColumn("before", before).withColumn("held", F.transform(held, lambda k: F.col("day") * 24 + k))
    steps = F.transform("held", lambda h, n: F.struct(F.when(n == 0, F.col("before")).otherwise(F.get("held", n - 1)).alias("prev"), h.alias("h")))
    gaps = days.select("feed", "city", F.inline(F.filter(steps, lambda s: s["h"] - s["prev"] - 1 >= min_hours)))
    return gaps.select(
        "feed",
        "city",
        hour_start(F.col("prev") + 1).alias("gap_start"),
        hour_start(F.col("h") - 1).alias("gap_end"),
        (F.col("h") - F.col("prev") - 1).cast("int").alias("hours"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and city: how late rows arrive after their reading time."""
    rows = _tagged_feeds(spark, data_dir).withColumn("delay", seconds_between("ingested_at", "time"))
    return rows.groupBy("feed", "city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > LATE_SECONDS).alias("late_rows"),
        F.avg("delay").alias("avg_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
        F.count_if(F.col("delay") < 0).alias("early_rows"),
    )


def feed_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, how many (time, city) keys appear in one, two, three or four feeds."""
    # Feeds are bits of one number: tasks hold a row per key, where distinct feeds would take one per key and feed.
    bit = F.element_at(F.create_map(*(F.lit(x) for n, f in enumerate(FEEDS) for x in (f, 1 << n))), F.col("feed"))
    keys = _tagged_feeds(spark, data_dir).groupBy("time", "city").agg(F.bit_count(F.bit_or(bit)).alias("coverage"))
    counts = [F.count_if(F.col("coverage") == n).alias(f"in_{n}") for n in range(1, len(FEEDS) + 1)]
    return keys.groupBy("city").agg(*counts, F.count(F.lit(1)).alias("keys"))


def _sql_tagged(feeds=FEEDS) -> str:
    return " UNION ALL ".join(
        f"SELECT '{f}' AS feed, datetime, {PARSED_TIME} AS time, city, CAST({f} AS VARCHAR) AS value, ingested_at FROM {f}"
        for f in feeds
    )


# DuckDB statement of the de-duplicated temperature feed.
LATEST_READINGS_SQL = f"""
WITH r AS (SELECT {PARSED_TIME} AS time, city, temperature, ingested_at FROM temperature),
o AS (SELECT *, count(*) OVER (PARTITION BY time, city) AS versions,
             row_number() OVER (PARTITION BY time, city ORDER BY ingested_at DESC, temperature DESC NULLS LAST) AS rn
      FROM r WHERE time IS NOT NULL)
SELECT time, city, temperature, ingested_at, versions FROM o WHERE rn = 1
"""

# DuckDB statement of the row counts per feed and classification reason.
QUARANTINE_INVALID_READINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feed, reason, count(*) AS rows FROM (
      SELECT CASE WHEN time IS NULL THEN 'bad_time'
                  WHEN time < TIMESTAMP '2016-01-01 00:00:00' OR time > TIMESTAMP '2017-12-31 23:59:59' THEN 'out_of_span'
                  {"" if f == "weather_description" else f"WHEN v IS NOT NULL AND NOT (v BETWEEN {lo} AND {hi}) THEN 'implausible'"}
                  WHEN v IS NULL THEN 'missing_value' ELSE 'valid' END AS reason
      FROM (SELECT {PARSED_TIME} AS time, {f} AS v FROM {f})) GROUP BY reason"""
    for f, (lo, hi) in [
        ("temperature", (180, 340)),
        ("pressure", (850, 1100)),
        ("humidity", (1, 100)),
        ("weather_description", (0, 0)),
    ]
)

_CURATED_PARTS = " UNION ALL ".join(
    f"""SELECT time, city, '{f}' AS feed, ingested_at,
         {"v" if f == "temperature" else "NULL"}::DOUBLE AS temperature,
         {"v" if f == "pressure" else "NULL"}::DOUBLE AS pressure,
         {"v" if f == "humidity" else "NULL"}::DOUBLE AS humidity,
         {"v" if f == "weather_description" else "NULL"}::VARCHAR AS weather_description
       FROM (SELECT {PARSED_TIME} AS time, city, {f} AS v, ingested_at FROM {f})
       WHERE time IS NOT NULL AND time BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2017-12-31 23:59:59'
         {"" if f == "weather_description" else f"AND (v IS NULL OR v BETWEEN {lo} AND {hi})"}"""
    for f, (lo, hi) in [
        ("temperature", (180, 340)),
        ("pressure", (850, 1100)),
        ("humidity", (1, 100)),
        ("weather_description", (0, 0)),
    ]
)

# DuckDB statement of the curated observation table.
CURATE_OBSERVATIONS_SQL = f"""
WITH u AS ({_CURATED_PARTS}),
w AS (
  SELECT *, row_number() OVER (PARTITION BY feed, time, city ORDER BY ingested_at DESC,
            coalesce(temperature, pressure, humidity) DESC NULLS LAST, weather_description DESC NULLS LAST) AS rn
  FROM u)
SELECT time, city, max(temperature) AS temperature, max(pressure) AS pressure, max(humidity) AS humidity,
       max(weather_description) AS weather_description, max(ingested_at) AS ingested_at
FROM w WHERE rn = 1 GROUP BY time, city
"""

# DuckDB statement of the conflicting re-sends.
CONFLICTING_DUPLICATES_SQL = f"""
WITH r AS ({" UNION ALL ".join(f"SELECT '{f}' AS feed, {PARSED_TIME} AS time, city, {f} AS value, ingested_at FROM {f}" for f in NUMERIC_FEEDS)}),
g AS (
  SELECT feed, time, city, count(*) AS versions,
         count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values
  FROM r WHERE time IS NOT NULL GROUP BY 1, 2, 3),
o AS (
  SELECT feed, time, city, value,
         row_number() OVER (PARTITION BY feed, time, city ORDER BY ingested_at, value NULLS FIRST) AS first_rn,
         row_number() OVER (PARTITION BY feed, time, city ORDER BY ingested_at DESC, value DESC NULLS LAST) AS last_rn
  FROM r WHERE time IS NOT NULL)
SELECT g.feed, g.time, g.city, g.versions, g.distinct_values,
       max(CASE WHEN o.first_rn = 1 THEN o.value END) AS first_value,
       max(CASE WHEN o.last_rn = 1 THEN o.value END) AS last_value
FROM g JOIN o USING (feed, time, city)
WHERE g.distinct_values >= 2
GROUP BY 1, 2, 3, 4, 5
"""

# DuckDB statement of the completeness report.
READING_COMPLETENESS_SQL = f"""
WITH r AS (SELECT * FROM ({_sql_tagged()}) WHERE time IS NOT NULL),
d AS (SELECT feed, city, datetime, time, value, ingested_at, count(*) AS copies FROM r GROUP BY ALL)
SELECT feed, city, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       sum(copies) AS rows,
       sum(CASE WHEN value IS NULL THEN copies ELSE 0 END) AS null_values,
       sum(copies - 1) AS repeated_rows,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN date_trunc('hour', time) END) AS observed_hours,
       CAST(day(last_day(min(time))) * 24 AS INTEGER) AS expected_hours,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN date_trunc('hour', time) END) / (day(last_day(min(time))) * 24.0)
         AS completeness
FROM d GROUP BY 1, 2, 3, 4
"""

# DuckDB statement of the outages of three hours or more.
MISSING_HOUR_GAPS_SQL = f"""
WITH s AS (SELECT DISTINCT feed, city, date_trunc('hour', time) AS h
           FROM ({_sql_tagged()}) WHERE time IS NOT NULL AND value IS NOT NULL),
l AS (SELECT feed, city, h, lag(h) OVER (PARTITION BY feed, city ORDER BY h) AS prev FROM s)
SELECT feed, city, prev + INTERVAL 1 HOUR AS gap_start, h - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev, h) - 1 AS INTEGER) AS hours
FROM l WHERE date_diff('hour', prev, h) - 1 >= 3
"""

# DuckDB statement of the arrival delays per feed and city.
LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (SELECT feed, city, epoch_us(ingested_at) / 1e6 - epoch_us(time) / 1e6 AS delay
           FROM ({_sql_tagged()}) WHERE time IS NOT NULL)
SELECT feed, city, count(*) AS rows, count(*) FILTER (WHERE delay > 86400) AS late_rows,
       avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE delay < 0) AS early_rows
FROM r GROUP BY 1, 2
"""

# DuckDB statement of the key coverage across feeds.
FEED_KEY_OVERLAP_SQL = f"""
WITH k AS (SELECT time, city, count(DISTINCT feed) AS coverage FROM ({_sql_tagged()}) WHERE time IS NOT NULL GROUP BY 1, 2)
SELECT city, count(*) FILTER (WHERE coverage = 1) AS in_1, count(*) FILTER (WHERE coverage = 2) AS in_2,
       count(*) FILTER (WHERE coverage = 3) AS in_3, count(*) FILTER (WHERE coverage = 4) AS in_4, count(*) AS keys
FROM k GROUP BY city
"""
