"""Time zones for cities that the zone lookup leaves out, taken from the nearest city of their country."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.proximity import SEARCH_KM, pairs_within, straight_km
from stratus.plans.network import locations
from stratus.plans.sql_snippets import great_circle_km
from stratus.sources.feeds import ZONES, read_registry, read_zones, table_path
from stratus.sources.tables import checkpointed, scratch_folder

#: Marks places that are compared with those of all countries.
ANYWHERE = ""


def nearest_donors(registry: DataFrame, zoned: DataFrame) -> DataFrame:
    """For each registered city that isn't in `zoned`, the nearest city that is: city, neighbor, distance_km.

    Only cities that share a country count, or all for a city without one. Ties go to the smaller name. Cities
    whose nearest donor lies farther than the searched cubes reach go on to larger ones.
    """
    places = locations(registry)
    region = registry.where("country IS NOT NULL").select("city", F.concat(F.lit("in "), "country").alias("region")).distinct()
    takers = places.join(zoned, "city", "left_anti").join(region, "city", "left").fillna({"region": ANYWHERE})
    donors = places.join(zoned, "city", "left_semi")
    donors = checkpointed(donors.join(region, "city").unionByName(donors.withColumn("region", F.lit(ANYWHERE))).withColumnRenamed("city", "neighbor"))
    # A region without any donor would send its cities through every search in vain.
    open_ = checkpointed(takers.join(donors.select("region").distinct(), "region", "left_semi"))
    found = []
    for km in SEARCH_KM:
        near = pairs_within(open_, donors, km, farthest=float("inf"), alike=["region"])
        best = near.groupBy("city").agg(F.min(F.struct("distance_km", "neighbor")).alias("best")).select("city", "best.*")
        found.append(checkpointed(best if km == SEARCH_KM[-1] else best.where(straight_km("distance_km") < km)))
        open_ = checkpointed(open_.join(found[-1], "city", "left_anti"))
        if open_.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def fill_missing_time_zones(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete the zone lookup, so that no city drops out of reports by local time for want of a zone.

    Returns one row per registered city: city, timezone, source, neighbor, distance_km. ``source`` is `lookup`
    for zones that were known, `nearest` for those taken from the nearest city with a known one, and `none`
    where there is no such city. The completed lookup is written under ``out_dir`` (a new scratch folder when not given), where
    ``read_zones(spark, out_dir)`` finds it; it also keeps the zones of cities that aren't registered.
    """
    root = out_dir or scratch_folder(spark, "zones-")
    registry = read_registry(spark, data_dir)
    known = read_zones(spark, data_dir).where("timezone IS NOT NULL").groupBy("city").agg(F.min("timezone").alias("timezone"))
    donors = nearest_donors(registry, known.select("city"))
    taken = donors.join(known.withColumnsRenamed({"city": "neighbor", "timezone": "taken"}), "neighbor")
    cities = registry.select("city").distinct().withColumn("registered", F.lit(True))
    completed = cities.join(known, "city", "full").join(taken, "city", "left").select(
        "city", F.coalesce("timezone", "taken").alias("timezone"),
        F.when(F.col("timezone").isNotNull(), "lookup").when(F.col("taken").isNotNull(), "nearest").otherwise("none").alias("source"),
        "neighbor", "distance_km", F.col("registered").isNotNull().alias("registered"),
    )
    path = table_path(root, ZONES)
    completed.write.parquet(path)
    return spark.read.parquet(path).where("registered").drop("registered")


FILL_MISSING_TIME_ZONES_SQL = f"""
WITH cities AS (SELECT DISTINCT City AS city FROM city_attributes),
known AS (SELECT DISTINCT city, timezone FROM city_timezones WHERE timezone IS NOT NULL),
places AS (SELECT DISTINCT City AS city, Latitude AS lat, Longitude AS lon FROM city_attributes
           WHERE Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180),
countries AS (SELECT DISTINCT City AS city, Country AS country FROM city_attributes WHERE Country IS NOT NULL),
distances AS (
  SELECT a.city, b.city AS neighbor, min({great_circle_km('a.lat', 'a.lon', 'b.lat', 'b.lon')}) AS distance_km
  FROM places a JOIN places b ON a.city != b.city
  WHERE a.city NOT IN (SELECT city FROM known) AND b.city IN (SELECT city FROM known)
    AND (a.city NOT IN (SELECT city FROM countries)
         OR EXISTS (SELECT 1 FROM countries c JOIN countries d ON c.country = d.country WHERE c.city = a.city AND d.city = b.city))
  GROUP BY ALL),
nearest AS (SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY city ORDER BY distance_km, neighbor) = 1)
SELECT c.city, coalesce(k.timezone, t.timezone) AS timezone,
       CASE WHEN k.timezone IS NOT NULL THEN 'lookup' WHEN t.timezone IS NOT NULL THEN 'nearest' ELSE 'none' END AS source,
       n.neighbor, n.distance_km
FROM cities c LEFT JOIN known k ON k.city = c.city LEFT JOIN nearest n ON n.city = c.city LEFT JOIN known t ON t.city = n.neighbor
"""
