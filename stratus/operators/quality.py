"""Feed hygiene: row classification, latest-receipt de-duplication and curation.

Every feed row gets exactly one reason, the first that applies:
``bad_time`` (text is not a real ``YYYY-MM-DD HH:MM:SS`` time),
``out_of_span`` (outside the span the feeds cover), ``implausible`` (a
non-NULL reading outside its physical range), ``missing_value`` (NULL
reading) or ``valid``. Rows with the first three reasons are quarantined;
rows with a NULL reading stay, because a re-sent NULL replaces an earlier
value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.rules import PLAUSIBLE_RANGES, SPAN_END, SPAN_START, plausible
from stratus.functions.time import parse_utc, utc_wall_clock

QUARANTINE_REASONS = ("bad_time", "out_of_span", "implausible")


def reason(feed: str, time: Column | str = "time") -> Column:
    """The single classification reason of a row of ``feed``."""
    time = F.col(time) if isinstance(time, str) else time
    wall = utc_wall_clock(time)
    value = F.col(feed)
    rule = F.when(time.isNull(), "bad_time").when(
        (wall < F.lit(SPAN_START).cast("timestamp_ntz")) | (wall > F.lit(SPAN_END).cast("timestamp_ntz")),
        "out_of_span",
    )
    if feed in PLAUSIBLE_RANGES:
        rule = rule.when(value.isNotNull() & ~plausible(value, feed), "implausible")
    return rule.when(value.isNull(), "missing_value").otherwise("valid")


def classify(rows: DataFrame, feed: str) -> DataFrame:
    """Add ``time``, ``feed`` and ``reason`` to every row of a feed."""
    timed = rows.withColumn("time", parse_utc("datetime"))
    return timed.withColumn("feed", F.lit(feed)).withColumn("reason", reason(feed))


def accepted(classified: DataFrame) -> DataFrame:
    """Rows that are not quarantined (NULL readings included)."""
    return classified.where(~F.col("reason").isin(list(QUARANTINE_REASONS)))


def set_aside(classified: DataFrame, feed: str, reasons: Sequence[str]) -> DataFrame:
    """Rows with one of the reasons in a feed-independent layout: the reading as text."""
    return classified.where(F.col("reason").isin(list(reasons))).select(
        "feed", "reason", "datetime", "city", F.col(feed).cast("string").alias("value"), "ingested_at"
    )


def quarantined(classified: DataFrame, feed: str) -> DataFrame:
    """Quarantined rows of a feed."""
    return set_aside(classified, feed, QUARANTINE_REASONS)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], value: str, received: str = "ingested_at"
) -> DataFrame:
    """One row per key: the latest receipt wins, ties to the greater value (NULL lowest).

    Returns ``keys, value, received, versions`` where ``versions`` counts the
    key's rows, repeats included. One grouped aggregation, combined map-side.
    """
    winner = F.max_by(F.struct(F.col(value).alias("v"), F.col(received).alias("r")), F.struct(received, value))
    return (
        rows.groupBy(*keys)
        .agg(winner.alias("_w"), F.count(F.lit(1)).alias("versions"))
        .select(*keys, F.col("_w.v").alias(value), F.col("_w.r").alias(received), "versions")
    )


def curate(accepted_feeds: Mapping[str, DataFrame], keys: Sequence[str] = ("time", "city")) -> DataFrame:
    """One observation per key from several feeds' accepted rows.

    Each feed contributes its latest receipt per key (ties to the greater
    value, NULL lowest); ``ingested_at`` is the latest among the winners. All
    feeds are combined in a single grouped aggregation, so the rows are
    shuffled once.
    """
    names = list(accepted_feeds)
    keys = list(keys)
    types = {n: accepted_feeds[n].schema[n].dataType for n in names}
    parts = []
    for name in names:
        cols = [F.col(k) for k in keys] + [F.lit(name).alias("feed"), F.col("ingested_at")]
        cols += [(F.col(o) if o == name else F.lit(None).cast(types[o])).alias(o) for o in names]
        parts.append(accepted_feeds[name].select(*cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    aggs = [
        F.max_by(F.col(n), F.when(F.col("feed") == n, F.struct("ingested_at", n))).alias(n) for n in names
    ]
    return union.groupBy(*keys).agg(*aggs, F.max("ingested_at").alias("ingested_at"))
