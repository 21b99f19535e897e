"""Trailing time windows over a station's readings without a per-station task.

A window partitioned by station alone would send all readings of a busy
station to one task. Instead, readings are bucketed by (station, day) and
each row is also copied, as context only, into the following bucket(s)
that its trailing window can reach. Every bucket then holds everything its
own rows look back on, the window runs per (station, bucket), and only the
bucket's own rows are kept. A bucket's size is bounded by one station-day
plus the lookback, however many rows a station sends overall.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000


def trailing_window(
    rows: DataFrame,
    series: str,
    time_col: str,
    lookback_seconds: int,
    measures: Callable[[Window], dict[str, Column]],
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Add ``measures`` computed over each row's trailing window.

    ``measures`` receives a window spec ordered by the row's epoch
    microseconds within its (series, bucket) partition and returns named
    column expressions; frames are expressed with ``rangeBetween`` on
    microseconds and may look back at most ``lookback_seconds``.

    Buckets default to four lookbacks (at least a day), so only the rows in
    the last quarter of a bucket are copied into the next one.
    """
    if bucket_seconds is None:
        bucket_seconds = max(86_400, 4 * lookback_seconds)
    bucket_us = F.lit(bucket_seconds * _MICROS_PER_SECOND)
    lookback_us = F.lit(lookback_seconds * _MICROS_PER_SECOND)
    us = F.unix_micros(F.col(time_col))
    with_us = rows.withColumn("_us", us).withColumn("_home", F.floor(F.col("_us") / bucket_us))
    # a row serves its own bucket and, as context, every bucket its lookback reaches
    last = F.floor((F.col("_us") + lookback_us) / bucket_us)
    expanded = with_us.withColumn("_bucket", F.explode(F.sequence(F.col("_home"), last)))
    w = Window.partitionBy(series, "_bucket").orderBy("_us")
    measured = expanded.withColumns(measures(w))
    return measured.where(F.col("_bucket") == F.col("_home")).drop("_us", "_home", "_bucket")
