"""Domain rules shared by the analyses: plausible ranges, seasons, labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Physically plausible reading ranges, bounds inclusive: Kelvin, hPa, percent.
PLAUSIBLE_RANGES = {
    "temperature": (180.0, 340.0),
    "pressure": (850.0, 1100.0),
    "humidity": (1.0, 100.0),
}

# The span the feeds cover, UTC, bounds inclusive.
SPAN_START = "2016-01-01 00:00:00"
SPAN_END = "2017-12-31 23:59:59"

# The description that marks a clear hour, compared exactly.
CLEAR_LABEL = "sky is clear"

# Descriptions that count as rain.
RAIN_LABELS = ("drizzle", "steady rain", "downpour", "thunder and rain")

# Seasons by month: January-April cold, June-September hot; other months belong to none.
SEASONS = {"cold": (1, 2, 3, 4), "hot": (6, 7, 8, 9)}

FREEZING_K = 273.15


def plausible(value: Column | str, feed: str) -> Column:
    """True when a reading lies in its feed's plausible range (NULL stays NULL)."""
    lo, hi = PLAUSIBLE_RANGES[feed]
    value = F.col(value) if isinstance(value, str) else value
    return value.between(lo, hi)


def season_of(month: Column | str, seasons: Mapping[str, Iterable[int]] = SEASONS) -> Column:
    """Season label of a month number, NULL for months in no season."""
    month = F.col(month) if isinstance(month, str) else month
    label = None
    for name, months in seasons.items():
        cond = month.isin(list(months))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label
