"""Runs of consecutive steps (days or hours) per series: the gaps-and-islands pattern.

Input rows are already collapsed to one row per series and step (one per
city and day, or per city and hour slot), so a series is bounded by the
calendar it covers, never by how many readings a station sends. Each run
gets an island id ``step - row_number()``, which is constant exactly along
consecutive steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.time import MICROS_PER_HOUR


def day_number(date: Column | str) -> Column:
    """Days since 1970-01-01 of a date."""
    date = F.col(date) if isinstance(date, str) else date
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def hour_number(slot: Column | str) -> Column:
    """Hours since the epoch of an hour slot."""
    slot = F.col(slot) if isinstance(slot, str) else slot
    return F.floor(F.unix_micros(slot) / F.lit(MICROS_PER_HOUR))


def with_island(steps: DataFrame, series: Sequence[str], step_col: str, island_col: str = "island") -> DataFrame:
    """Add an island id that is equal along each run of consecutive integer steps."""
    w = Window.partitionBy(*series).orderBy(step_col)
    return steps.withColumn(island_col, F.col(step_col) - F.row_number().over(w))
