"""Nearest neighbours on the sphere by a multi-resolution grid search.

Each location is compared only with the locations in its own and the eight
surrounding latitude/longitude cells, found by an equi-join on the cell.
Its best candidate is final when it is strictly closer than any point
outside that 3x3 block can be; otherwise the location moves on to a grid
with four to five times coarser cells. The coarsest grid (120-degree cells) makes
every block cover the whole sphere, so it settles whatever remains: the
isolated locations and those near a pole where cells narrow. The answer is
the same as comparing all pairs, without ever doing so.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Sizes that divide 360: the last cell before the date line is then as wide as all others.
CELL_DEGREES = (0.5, 2.0, 8.0, 40.0, 120.0)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere of ``radius`` km (haversine formula)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _block_clearance_km(lat: Column, lon: Column, size: float, radius: float) -> Column:
    """Smallest distance from a point to any point outside its 3x3 cell block.

    The outside is everything south or north of the block's latitude band
    (reached along the meridian) or beyond its two bounding meridians
    (reached along a perpendicular great circle; the meridians lie within
    90 degrees for every grid except the coarsest, which has none).
    """
    inf = F.lit(float("inf"))
    row, col = F.floor(lat / size), F.floor(lon / size)
    south, north = (row - 1) * size, (row + 2) * size
    to_south = F.when(south > -90, lat - south).otherwise(inf)
    to_north = F.when(north < 90, north - lat).otherwise(inf)
    clearance = F.least(to_south, to_north)
    if 3 * size < 360:
        west, east = (col - 1) * size, (col + 2) * size
        dlon = F.least(lon - west, east - lon)
        to_meridian = F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.radians(dlon)) * F.cos(F.radians(lat)))))
        clearance = F.least(clearance, to_meridian)
    return F.radians(F.greatest(clearance, F.lit(0.0))) * F.lit(radius)


def nearest_other(
    points: DataFrame,
    key: str = "city",
    lat: str = "latitude",
    lon: str = "longitude",
    cells: Sequence[float] = CELL_DEGREES,
    radius: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """For each distinct point, the nearest point with a different ``key``.

    Ties go to the smallest key, then latitude, then longitude. Returns
    ``key, lat, lon, neighbor, neighbor_<lat>, neighbor_<lon>, distance_km``;
    a point with no other key anywhere is absent.
    """
    if 3 * cells[-1] < 360:
        raise ValueError("the coarsest grid must cover the sphere (cells of at least 120 degrees)")
    if any(360 % size for size in cells):
        raise ValueError("cell sizes must divide 360 degrees")
    mine = points.select(F.col(key).alias("p_key"), F.col(lat).alias("p_lat"), F.col(lon).alias("p_lon")).distinct()
    theirs = mine.select(F.col("p_key").alias("q_key"), F.col("p_lat").alias("q_lat"), F.col("p_lon").alias("q_lon"))
    shifts = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr in (-1, 0, 1) for dc in (-1, 0, 1)])
    order = F.struct("d", "q_key", "q_lat", "q_lon")
    pending = mine
    settled = []
    for size in cells:
        ncols = int(math.ceil(360.0 / size))
        p = pending.withColumns(
            {"row": F.floor(F.col("p_lat") / size), "col": F.pmod(F.floor(F.col("p_lon") / size), F.lit(ncols))}
        )
        # every location is offered to the nine cells whose block contains it
        q = (
            theirs.withColumn("s", F.explode(shifts))
            .withColumns(
                {
                    "row": F.floor(F.col("q_lat") / size) + F.col("s.dr"),
                    "col": F.pmod(F.floor(F.col("q_lon") / size) + F.col("s.dc"), F.lit(ncols)),
                }
            )
            .select("q_key", "q_lat", "q_lon", "row", "col")
            .distinct()
        )
        pairs = p.join(q, ["row", "col"], "inner").where(F.col("p_key") != F.col("q_key"))
        pairs = pairs.withColumn("d", haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("q_lat"), F.col("q_lon"), radius))
        best = pairs.groupBy("p_key", "p_lat", "p_lon").agg(F.min(order).alias("best"))
        judged = pending.join(best, ["p_key", "p_lat", "p_lon"], "left").withColumn(
            "clear", _block_clearance_km(F.col("p_lat"), F.col("p_lon"), size, radius)
        )
        final = F.col("best").isNotNull() & (F.col("best.d") < F.col("clear"))
        settled.append(judged.where(final).select("p_key", "p_lat", "p_lon", "best"))
        pending = judged.where(~final & F.col("clear").isNotNull()).select("p_key", "p_lat", "p_lon")
        if 3 * size >= 360:
            break
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.select(
        F.col("p_key").alias(key),
        F.col("p_lat").alias(lat),
        F.col("p_lon").alias(lon),
        F.col("best.q_key").alias("neighbor"),
        F.col("best.q_lat").alias(f"neighbor_{lat}"),
        F.col("best.q_lon").alias(f"neighbor_{lon}"),
        F.col("best.d").alias("distance_km"),
    )
