"""Readings through time: every version with its period, and stations followed through changes of name."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.time import utc_wall_clock
from stratus.operators.quality import curate
from stratus.operators.temporal import valid_times
from stratus.plans.sql_snippets import PARSED_TIME
from stratus.sources.feeds import DESCRIPTION_FEED, FEEDS, read_feed, read_station_names

KEY = ("feed", "city", "time")


def version_periods(receipts: DataFrame) -> DataFrame:
    """The versions of each reading with the period in which each was the known one.

    `receipts` holds feed, city, time, ingested_at, value and description. Rows received at the same instant are one
    version with their greatest value, NULL lowest. A version equal to the one before it is no change. A reading's
    last version has a NULL known_to.
    """
    at_once = receipts.groupBy(*KEY, "ingested_at").agg(F.max("value").alias("value"), F.max("description").alias("description"))
    order = Window.partitionBy(*KEY).orderBy("ingested_at")
    before = F.lag(F.struct("value", "description")).over(order)
    changes = at_once.withColumn("before", before).where("before IS NULL OR NOT (value <=> before.value AND description <=> before.description)")
    return changes.select(*KEY, F.col("ingested_at").alias("known_from"), F.lead("ingested_at").over(order).alias("known_to"), "value", "description")


def known_at(history: DataFrame, instant: datetime.datetime) -> DataFrame:
    """Each reading received by that instant, as it was known then: feed, city, time, value, description."""
    then = F.lit(instant).cast("timestamp")
    return history.where((F.col("known_from") <= then) & (F.col("known_to").isNull() | (F.col("known_to") > then))).select(*KEY, "value", "description")


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every reading of the four feeds, so that past reports can be reproduced as of their date."""
    receipts = None
    for feed in FEEDS:
        text = feed == DESCRIPTION_FEED
        rows = valid_times(read_feed(spark, data_dir, feed)).select(
            F.lit(feed).alias("feed"), "city", "time", "ingested_at",
            (F.lit(None).cast("double") if text else F.col(feed)).alias("value"), (F.col(feed) if text else F.lit(None).cast("string")).alias("description"),
        )
        receipts = rows if receipts is None else receipts.unionByName(rows)
    return version_periods(receipts)


def stations_of_months(names: DataFrame, months: DataFrame) -> DataFrame:
    """The periods of station names, once for each month that they touch and that has readings: city, month, station_id, valid_from, valid_to.

    `months` holds (city, month), months as text 'YYYY-MM'. Readings are then joined by month, and compared only with
    the few periods of their own.
    """
    month_of = lambda c: F.date_format(utc_wall_clock(c), "yyyy-MM")
    touches = (F.col("valid_from").isNull() | (month_of("valid_from") <= F.col("month"))) & (F.col("valid_to").isNull() | (F.col("month") <= month_of("valid_to")))
    return names.distinct().join(months.distinct(), "city").where(touches)


def station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and time with the reading of each feed, whatever name the station reported under.

    A reading belongs to every station that held its city's name at its time. Where a station has several readings of a
    feed for one time, the one received last counts, ties going to the greater value, NULL lowest.
    """
    month = F.substring("datetime", 1, 7).alias("month")
    feeds = {feed: valid_times(read_feed(spark, data_dir, feed)) for feed in FEEDS}
    months = None
    for rows in feeds.values():
        held = rows.select("city", month).distinct()
        months = held if months is None else months.union(held)
    periods = stations_of_months(read_station_names(spark, data_dir), months)
    within = (F.col("valid_from").isNull() | (F.col("time") >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to")))
    owned = {
        feed: rows.select("city", "time", month, "ingested_at", feed).join(periods, ["city", "month"]).where(within).select("station_id", "time", "ingested_at", feed)
        for feed, rows in feeds.items()
    }
    return curate(owned, keys=("station_id", "time")).select("station_id", "time", *FEEDS)


_VERSIONS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, city, {PARSED_TIME} AS time, ingested_at, "
    + (f"NULL::DOUBLE AS value, {feed} AS description" if feed == DESCRIPTION_FEED else f"{feed} AS value, NULL::VARCHAR AS description")
    + f" FROM {feed}"
    for feed in FEEDS
)

OBSERVATION_HISTORY_SQL = f"""
WITH receipts AS ({_VERSIONS}),
at_once AS (
    SELECT feed, city, time, ingested_at, max(value) AS value, max(description) AS description
    FROM receipts WHERE time IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, row_number() OVER w AS place, lag(value) OVER w AS old_value, lag(description) OVER w AS old_description
    FROM at_once WINDOW w AS (PARTITION BY feed, city, time ORDER BY ingested_at)
),
changes AS (
    SELECT * FROM compared
    WHERE place = 1 OR value IS DISTINCT FROM old_value OR description IS DISTINCT FROM old_description
)
SELECT feed, city, time, ingested_at AS known_from,
    lead(ingested_at) OVER (PARTITION BY feed, city, time ORDER BY ingested_at) AS known_to, value, description
FROM changes
"""

_OWNED = ", ".join(
    f"""{feed}_owned AS (
    SELECT n.station_id, r.time, arg_max({{'v': r.{feed}}}, (r.ingested_at, r.{feed} IS NOT NULL, r.{feed})).v AS {feed}
    FROM (SELECT *, {PARSED_TIME} AS time FROM {feed}) r JOIN station_names n ON r.city = n.city
        AND (n.valid_from IS NULL OR r.time >= n.valid_from) AND (n.valid_to IS NULL OR r.time < n.valid_to)
    WHERE r.time IS NOT NULL GROUP BY ALL
)"""
    for feed in FEEDS
)

STATION_RECORDS_SQL = f"""
WITH {_OWNED}
SELECT station_id, time, temperature, pressure, humidity, weather_description
FROM temperature_owned FULL JOIN pressure_owned USING (station_id, time)
    FULL JOIN humidity_owned USING (station_id, time) FULL JOIN weather_description_owned USING (station_id, time)
"""
