"""Station dimension and the joins that attach it to readings.

The registry and the zone lookup grow with the number of stations, never with
the number of readings. The joins carry no hints: Spark broadcasts a dimension
whose size in bytes is below its threshold, so that readings aren't shuffled, and
otherwise plans a shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def station_dimension(registry: DataFrame, zones: DataFrame) -> DataFrame:
    """Every registry row with its zone: ``city, country, latitude, longitude, timezone``.

    Registry rows are kept as shipped (repeats included); the zone comes from
    the lookup row with exactly the same city, NULL when there is none.
    The lookup holds each city once, so the row count equals the registry's.
    """
    zone = zones.select("city", "timezone")
    return registry.join(zone, "city", "left").select(
        "city", "country", "latitude", "longitude", "timezone"
    )


def attach_zone(readings: DataFrame, zones: DataFrame, how: str = "left") -> DataFrame:
    """Add ``timezone`` to readings by exact city match.

    ``how="left"`` keeps readings of cities without a zone (NULL zone);
    ``how="inner"`` drops them, together with cities whose zone is NULL.
    """
    zone = zones.select("city", "timezone")
    if how == "inner":
        zone = zone.where(F.col("timezone").isNotNull())
    elif how != "left":
        raise ValueError("how must be 'left' or 'inner'")
    return readings.join(zone, "city", how)


def attach_country(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``country`` from every registry row with exactly the same city.

    A city listed twice yields two rows, one per registry row; a city with no
    registry row keeps a NULL country (all unknown cities form one NULL group
    downstream).
    """
    return readings.join(registry.select("city", "country"), "city", "left")


def attach_registry(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep readings of registered cities only, with every registry attribute.

    Pairs each reading with every registry row of the same city; readings of
    unknown cities are dropped.
    """
    return readings.join(registry, "city", "inner")
