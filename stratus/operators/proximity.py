"""Places near each other on the sphere, found by a grid of cubes around its centre.

A place is a point in space, and the straight line between two places is never
longer than the way along the surface. Places within a distance therefore lie in
the same cube of that size or in neighbouring ones. The poles and the date line
need no special treatment, and cubes are joined by equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.geo import EARTH_RADIUS_KM, haversine_km
from stratus.sources.tables import checkpointed

#: Cube sizes that the search for neighbours tries in turn; the last one's neighbours cover the whole sphere.
SEARCH_KM = (100.0, 400.0, 1600.0, 12800.0)


def cube(km: float, latitude: str = "latitude", longitude: str = "longitude") -> dict[str, Column]:
    """The cube of side `km` that holds a place, as three numbers."""
    north, east = F.radians(latitude), F.radians(longitude)
    axes = {"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)}
    return {f"cube_{name}": F.floor(axis * EARTH_RADIUS_KM / km) for name, axis in axes.items()}


def pairs_within(left: DataFrame, right: DataFrame, km: float, farthest: float | None = None, alike: Sequence[str] = ()) -> DataFrame:
    """Pairs of places at most `farthest` (by default `km`) apart that meet in cubes of side `km`.

    Both sides have `latitude` and `longitude`. Returns the left side's columns, the right side's others and
    distance_km. All pairs within `km` are found; farther ones only where their cubes touch. Pairs must agree in the
    columns `alike`, which both sides have.
    """
    cubes = ["cube_x", "cube_y", "cube_z"]
    around = F.array(*(F.lit(d) for d in (-1, 0, 1)))
    theirs = right.withColumnsRenamed({"latitude": "their_latitude", "longitude": "their_longitude"})
    theirs = theirs.withColumns(cube(km, "their_latitude", "their_longitude"))
    for name in cubes:
        theirs = theirs.withColumn("shift", F.explode(around)).withColumn(name, F.col(name) + F.col("shift")).drop("shift")
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("their_latitude"), F.col("their_longitude"))
    pairs = left.withColumns(cube(km)).join(theirs, [*cubes, *alike]).withColumn("distance_km", distance)
    return pairs.where(F.col("distance_km") <= (km if farthest is None else farthest)).drop(*cubes, "their_latitude", "their_longitude")


def straight_km(distance_km: Column | str) -> Column:
    """Length of the straight line between two places that are so far apart along the surface."""
    return 2 * EARTH_RADIUS_KM * F.sin((F.col(distance_km) if isinstance(distance_km, str) else distance_km) / (2 * EARTH_RADIUS_KM))


def nearest_cities(places: DataFrame, count: int) -> DataFrame:
    """The `count` nearest other cities of each city, or all if there are fewer: city, neighbor, distance_km.

    `places` holds (city, latitude, longitude). A city may have several places, and two cities are as far apart as
    their closest ones. Ties go to the smaller name. A city is done once its last neighbour is nearer than
    anything outside the cubes that were searched; only the others go on to larger cubes.
    """
    places = checkpointed(places.select("city", "latitude", "longitude").distinct())
    others = places.withColumnRenamed("city", "neighbor")
    order = Window.partitionBy("city").orderBy("distance_km", "neighbor")
    open_, found = places, []
    for km in SEARCH_KM:
        last = km == SEARCH_KM[-1]
        near = pairs_within(open_, others, km, farthest=float("inf")).where("city != neighbor").groupBy("city", "neighbor").agg(F.min("distance_km").alias("distance_km"))
        best = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)
        if not last:
            # Outside the searched cubes, the straight line to a place is longer than a cube's side.
            best = best.withColumn("done", F.max(F.when(F.col("place") == count, straight_km("distance_km") < km)).over(Window.partitionBy("city"))).where("done")
        found.append(checkpointed(best.select("city", "neighbor", "distance_km")))
        if last:
            break
        open_ = checkpointed(open_.join(found[-1].select("city").distinct(), "city", "left_anti"))
        if open_.isEmpty():
            break
    result = found[0]
    for part in found[1:]:
        result = result.union(part)
    return result
