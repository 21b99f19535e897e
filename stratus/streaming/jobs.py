"""The streaming jobs: curated ingestion (with snapshot compaction), daily
clear hours, the latest reading per city, and country statistics over the
streamed feeds (computed from the landed rows when read)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.rules import CLEAR_LABEL
from stratus.functions.time import seconds_between, utc_date
from stratus.operators.quality import accepted, classify, curate, latest_per_key, quarantined
from stratus.operators.temporal import valid_times
from stratus.plans.country_stats import COUNTRY_MONTHLY_STATS_SQL, country_monthly_stats_frame
from stratus.plans.quality import CURATE_OBSERVATIONS_SQL
from stratus.sources.feeds import DESCRIPTION_FEED, FEEDS, NUMERIC_FEEDS, feed_schema, read_registry, read_zones
from stratus.sources.tables import last_version, scratch_folder, write_version
from stratus.streaming.common import (
    batch_ids,
    latest_state,
    read_batches,
    read_feed_stream,
    run_file_sink,
    run_stream,
    write_batch,
)

LATENESS_SECONDS = 48 * 3600


# --- curated ingestion ---------------------------------------------------------


def _winner_schema(feed: str) -> T.StructType:
    value_type = T.StringType() if feed == DESCRIPTION_FEED else T.DoubleType()
    return T.StructType(
        [
            T.StructField("time", T.TimestampType()),
            T.StructField("city", T.StringType()),
            T.StructField(feed, value_type),
            T.StructField("ingested_at", T.TimestampType()),
        ]
    )


def start_ingest(spark: SparkSession, data_dir: str, out_dir: str, available_now: bool = True, max_files=None):
    """Start one stream per feed into ``out_dir``.

    Per batch: rows are classified; quarantined rows go to
    ``quarantine/<feed>``; accepted rows are reduced to the batch's latest
    receipt per (time, city) and written to ``accepted/<feed>``.
    """
    queries = []
    for feed in FEEDS:

        def on_batch(df: DataFrame, batch_id: int, feed: str = feed) -> None:
            classified = classify(df, feed)
            write_batch(quarantined(classified, feed), os.path.join(out_dir, "quarantine", feed), batch_id)
            winners = latest_per_key(accepted(classified), ["time", "city"], feed).select(
                "time", "city", feed, "ingested_at"
            )
            write_batch(winners, os.path.join(out_dir, "accepted", feed), batch_id)

        stream = read_feed_stream(spark, data_dir, feed, max_files)
        checkpoint = os.path.join(out_dir, "_checkpoints", feed)
        queries.append(run_stream(stream, checkpoint, on_batch, available_now))
    return queries


def _accepted_rows(spark: SparkSession, out_dir: str, feed: str, upto: int | None = None) -> DataFrame:
    """A feed's accepted winners: its latest snapshot plus the batches written
    after it (up to batch ``upto`` when given)."""
    schema = _winner_schema(feed)
    snapshots_root = os.path.join(out_dir, "snapshots", feed)
    batches = read_batches(spark, os.path.join(out_dir, "accepted", feed), schema, with_batch=True)
    if upto is not None:
        batches = batches.where(F.col("batch") <= upto)
    snapshot = last_version(spark, snapshots_root)
    if not snapshot:
        return batches.drop("batch")
    covered, path = snapshot
    newer = batches.where(F.col("batch") > covered).drop("batch")
    return spark.read.schema(schema).parquet(path).unionByName(newer)


def compact_ingest(spark: SparkSession, out_dir: str, stream_stopped: bool = False) -> dict[str, int]:
    """Fold each feed's batch outputs into a new snapshot of its winners.

    The snapshot is written beside the batches, numbered by the highest
    batch it covers; nothing is deleted, and readers switch to it once it
    is complete. Micro-batches run in order, so every batch but the newest
    is committed; the newest one may still be in flight or about to be
    replayed, and is left to the next compaction unless the caller knows
    the stream has stopped. Returns the covered batch id per feed.
    """
    covered = {}
    for feed in FEEDS:
        ids = batch_ids(spark, os.path.join(out_dir, "accepted", feed))
        if not stream_stopped:
            ids = ids[:-1]
        snapshots_root = os.path.join(out_dir, "snapshots", feed)
        done = last_version(spark, snapshots_root)
        if not ids or (done and done[0] >= ids[-1]):
            continue
        upto = ids[-1]
        current = _accepted_rows(spark, out_dir, feed, upto)
        winners = latest_per_key(current, ["time", "city"], feed).select("time", "city", feed, "ingested_at")
        write_version(winners, snapshots_root, upto)
        covered[feed] = upto
    return covered


def curated_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The curated observation table from everything ingested so far."""
    feeds = {f: _accepted_rows(spark, out_dir, f) for f in FEEDS}
    return curate(feeds).select("time", "city", *FEEDS, "ingested_at")


def stream_ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four feeds as streams and return the curated table."""
    out_dir = scratch_folder(spark, "ingest-")
    for q in start_ingest(spark, data_dir, out_dir):
        q.awaitTermination()
    return curated_table(spark, out_dir)


# --- daily clear hours with a lateness cut-off -----------------------------------------

_CLEAR_COUNTS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("clear_hours", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)


def start_daily_clear_hours(spark: SparkSession, data_dir: str, out_dir: str, available_now: bool = True, max_files=None):
    """Count clear readings per city and UTC day as the description feed streams in.

    A row is late when received more than 48 hours after its reading time.
    Two queries share the feed: a streaming aggregation per (city, date),
    kept in the state store and emitted in update mode, counts on-time and
    late clear rows; the file sink appends the late clear rows themselves
    to ``late_rows`` exactly once. The state holds one row per city and day
    and is never evicted, so rows arriving any time later are still counted
    on the right side.
    """
    stream = read_feed_stream(spark, data_dir, DESCRIPTION_FEED, max_files)
    clear = valid_times(stream).where(F.col(DESCRIPTION_FEED) == CLEAR_LABEL)
    clear = clear.withColumn("late", seconds_between("ingested_at", "time") > LATENESS_SECONDS)
    counts = clear.groupBy("city", utc_date("time").alias("date")).agg(
        F.count_if(~F.col("late")).alias("clear_hours"), F.count_if(F.col("late")).alias("late_rows")
    )

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, os.path.join(out_dir, "counts"), batch_id)

    checkpoints = os.path.join(out_dir, "_checkpoints")
    late = run_file_sink(
        clear.where("late").drop("late"), os.path.join(out_dir, "late_rows"), os.path.join(checkpoints, "late"),
        available_now,
    )
    tally = run_stream(counts, os.path.join(checkpoints, "clear"), on_batch, available_now, output_mode="update")
    return [tally, late]


def daily_clear_hours_table(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = latest_state(spark, os.path.join(out_dir, "counts"), _CLEAR_COUNTS, ["city", "date"])
    return counts.where(F.col("clear_hours") > 0)


def stream_daily_clear_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the description feed and return the daily clear-hour table."""
    out_dir = scratch_folder(spark, "clear-")
    for q in start_daily_clear_hours(spark, data_dir, out_dir):
        q.awaitTermination()
    return daily_clear_hours_table(spark, out_dir)


# --- latest reading per city -----------------------------------------------------------

_LATEST_CITY = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


def _latest_by_city(rows: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("time", "temperature", "ingested_at"), F.struct("time", "ingested_at", "temperature"))
    return rows.groupBy("city").agg(best.alias("b")).select(
        "city", F.col("b.time").alias("time"), F.col("b.temperature").alias("temperature"),
        F.col("b.ingested_at").alias("ingested_at"),
    )


def start_latest_reading_per_city(spark: SparkSession, data_dir: str, out_dir: str, available_now: bool = True, max_files=None):
    """Keep each city's most recent reading (greatest time, then latest receipt,
    then greater value) as temperature rows stream in.

    A streaming aggregation per city holds the current winner in the state
    store (one row per city); each batch emits the cities it changed, which
    are upserted into ``latest`` by city.
    """
    stream = read_feed_stream(spark, data_dir, "temperature", max_files)
    winners = _latest_by_city(valid_times(stream).where(F.col("temperature").isNotNull()))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, os.path.join(out_dir, "latest"), batch_id)

    checkpoint = os.path.join(out_dir, "_checkpoints", "latest")
    return [run_stream(winners, checkpoint, on_batch, available_now, output_mode="update")]


def latest_reading_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_state(spark, os.path.join(out_dir, "latest"), _LATEST_CITY, ["city"])


def stream_latest_reading_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the temperature feed and return each city's latest reading."""
    out_dir = scratch_folder(spark, "latest-")
    for q in start_latest_reading_per_city(spark, data_dir, out_dir):
        q.awaitTermination()
    return latest_reading_table(spark, out_dir)


# --- country statistics over streamed feeds ----------------------------------------------


def start_feed_landing(spark: SparkSession, data_dir: str, out_dir: str, available_now: bool = True, max_files=None):
    """Land the three numeric feeds as they stream in, one folder per batch."""
    queries = []
    for feed in NUMERIC_FEEDS:

        def on_batch(df: DataFrame, batch_id: int, feed: str = feed) -> None:
            write_batch(df, os.path.join(out_dir, "landed", feed), batch_id)

        stream = read_feed_stream(spark, data_dir, feed, max_files)
        queries.append(run_stream(stream, os.path.join(out_dir, "_checkpoints", feed), on_batch, available_now))
    return queries


def country_stats_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Country monthly statistics over every landed row, late rows included."""
    feeds = {f: read_batches(spark, os.path.join(out_dir, "landed", f), feed_schema(f)) for f in NUMERIC_FEEDS}
    return country_monthly_stats_frame(feeds, read_registry(spark, data_dir), read_zones(spark, data_dir))


def stream_country_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the numeric feeds and return the country statistics over them."""
    out_dir = scratch_folder(spark, "stats-")
    for q in start_feed_landing(spark, data_dir, out_dir):
        q.awaitTermination()
    return country_stats_table(spark, data_dir, out_dir)


_PARSED = (
    "CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END"
)

# DuckDB statement of the final daily clear-hour table.
STREAM_DAILY_CLEAR_HOURS_SQL = f"""
WITH r AS (SELECT city, time, epoch_us(ingested_at) - epoch_us(time) > 172800000000 AS late
           FROM (SELECT {_PARSED} AS time, city, weather_description, ingested_at FROM weather_description)
           WHERE time IS NOT NULL AND weather_description = 'sky is clear')
SELECT city, CAST(time AS DATE) AS date, count(*) FILTER (WHERE NOT late) AS clear_hours,
       count(*) FILTER (WHERE late) AS late_rows
FROM r GROUP BY 1, 2 HAVING count(*) FILTER (WHERE NOT late) > 0
"""

# DuckDB statement of each city's latest reading.
STREAM_LATEST_READING_PER_CITY_SQL = f"""
SELECT city, time, temperature, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY time DESC, ingested_at DESC, temperature DESC) AS rn
  FROM (SELECT {_PARSED} AS time, city, temperature, ingested_at FROM temperature)
  WHERE time IS NOT NULL AND temperature IS NOT NULL) WHERE rn = 1
"""

# DuckDB statement of the curated table the ingestion ends with (the batch curation).
STREAM_INGEST_OBSERVATIONS_SQL = CURATE_OBSERVATIONS_SQL

# DuckDB statement of the statistics over every streamed row (the batch statistics, unordered).
STREAM_COUNTRY_MONTHLY_STATS_SQL = COUNTRY_MONTHLY_STATS_SQL.rsplit("ORDER BY", 1)[0]
