"""Reading times: parsing, UTC calendar parts and local wall-clock time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import local_wall_clock, parse_utc, utc_wall_clock
from stratus.operators.stations import attach_zone


def with_time(readings: DataFrame, text_col: str = "datetime", time_col: str = "time") -> DataFrame:
    """Add the UTC instant named by the exported text; unparseable text gives NULL."""
    return readings.withColumn(time_col, parse_utc(text_col))


def valid_times(readings: DataFrame, text_col: str = "datetime", time_col: str = "time") -> DataFrame:
    """Readings whose text names a real UTC time, with that time as ``time_col``."""
    return with_time(readings, text_col, time_col).where(F.col(time_col).isNotNull())


def with_utc_parts(readings: DataFrame, time_col: str = "time") -> DataFrame:
    """Add UTC ``date``, ``year`` and ``month`` of ``time_col``."""
    wall = utc_wall_clock(time_col)
    return readings.withColumns(
        {"date": F.to_date(wall), "year": F.year(wall), "month": F.month(wall)}
    )


def with_local_time(readings: DataFrame, time_col: str = "time", zone_col: str = "timezone") -> DataFrame:
    """Add ``datetime_local`` (``TIMESTAMP_NTZ``) and its ``year, month, hour``.

    All four are NULL when the time or the zone is NULL.
    """
    local = local_wall_clock(time_col, zone_col)
    return (
        readings.withColumn("datetime_local", local)
        .withColumn("year", F.year("datetime_local"))
        .withColumn("month", F.month("datetime_local"))
        .withColumn("hour", F.hour("datetime_local"))
    )


def localize(readings: DataFrame, zones: DataFrame, how: str = "left", time_col: str = "time") -> DataFrame:
    """Attach each city's zone and its local wall-clock time, year, month and hour.

    ``how="inner"`` drops cities without a zone; ``"left"`` keeps them with
    NULL local parts.
    """
    return with_local_time(attach_zone(readings, zones, how), time_col)
