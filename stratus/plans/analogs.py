"""Earlier days with a similar pressure pattern over a country's stations, to see what weather followed then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.rules import plausible
from stratus.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from stratus.operators.temporal import valid_times
from stratus.plans.sql_snippets import PARSED_TIME
from stratus.sources.feeds import read_feed, read_registry
from stratus.sources.tables import checkpointed

#: Stations of a country whose pressures stand in one array.
BLOCK = 64


def noon_pressures(pressure: DataFrame) -> DataFrame:
    """Each city's last plausible pressure after 11:00 and up to 12:00 UTC: city, date, pressure.

    Of readings at the same time the one received last counts, then the greatest.
    """
    clock = F.pmod(F.unix_micros("time"), F.lit(MICROS_PER_DAY))
    noon = valid_times(pressure).where(plausible("pressure", "pressure") & (clock > 11 * MICROS_PER_HOUR) & (clock <= 12 * MICROS_PER_HOUR))
    return noon.groupBy("city", utc_date("time").alias("date")).agg(F.max(F.struct("time", "ingested_at", "pressure"))["pressure"].alias("pressure"))


def pressure_patterns(noon: DataFrame, registry: DataFrame) -> DataFrame:
    """Noon pressures side by side: country, block, date, pressures. A station has the same place in all arrays of its block."""
    members = registry.where("country IS NOT NULL").select("country", "city").distinct()
    number = F.row_number().over(Window.partitionBy("country").orderBy("city")) - 1
    members = members.join(noon.select("city").distinct(), "city", "left_semi").withColumn("number", number)
    seated = noon.join(members, "city").select("country", F.floor(F.col("number") / BLOCK).alias("block"), "date", (F.col("number") % BLOCK).alias("seat"), "pressure")
    rows = seated.groupBy("country", "block", "date").agg(F.map_from_entries(F.collect_list(F.struct("seat", "pressure"))).alias("by_seat"), F.max("seat").alias("last"))
    return rows.select("country", "block", "date", F.transform(F.sequence(F.lit(0), "last"), lambda seat: F.try_element_at("by_seat", seat)).alias("pressures"))


def analog_days(spark: SparkSession, data_dir: str, count: int = 5, apart_days: int = 7) -> DataFrame:
    """Per country and date, the `count` most similar dates that lie at least `apart_days` before it.

    One row per country, date and rank: analog_date, distance (root mean square difference of the noon pressures, in
    hPa) and cities (how many stations it rests on). A date is only compared if at least half of the stations with a noon
    pressure on the later date have one on it too. Ties go to the later date.

    Pairs of dates are compared by arrays of stations, so their number grows with the calendar
    and with every `BLOCK` stations, not with each station.
    """
    patterns = checkpointed(pressure_patterns(noon_pressures(read_feed(spark, data_dir, "pressure")), read_registry(spark, data_dir)))
    earlier = patterns.withColumnsRenamed({"date": "analog_date", "pressures": "then"})
    pairs = patterns.join(earlier, ["country", "block"]).where(F.col("analog_date") <= F.date_sub("date", apart_days))
    squares = F.array_compact(F.zip_with("pressures", "then", lambda now, then: (now - then) * (now - then)))
    compared = pairs.select("country", "date", "analog_date", squares.alias("squares")).groupBy("country", "date", "analog_date").agg(
        F.sum(F.aggregate("squares", F.lit(0.0), lambda total, square: total + square)).alias("total"), F.sum(F.size("squares")).alias("cities"),
    )
    present = patterns.groupBy("country", "date").agg(F.sum(F.size(F.array_compact("pressures"))).alias("present"))
    similar = compared.join(present, ["country", "date"]).where("cities > 0 AND 2 * cities >= present").withColumn("distance", F.sqrt(F.col("total") / F.col("cities")))
    order = Window.partitionBy("country", "date").orderBy("distance", F.desc("analog_date"))
    return similar.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("country", "date", "rank", "analog_date", "distance", "cities")


ANALOG_DAYS_SQL = f"""
WITH noon AS (
  SELECT city, CAST(time AS DATE) AS date, pressure
  FROM (SELECT *, {PARSED_TIME} AS time FROM pressure)
  WHERE pressure BETWEEN 850 AND 1100 AND CAST(time AS TIME) > TIME '11:00:00' AND CAST(time AS TIME) <= TIME '12:00:00'
  QUALIFY row_number() OVER (PARTITION BY city, CAST(time AS DATE) ORDER BY time DESC, ingested_at DESC, pressure DESC) = 1),
listed AS (
  SELECT country, n.* FROM noon n JOIN (SELECT DISTINCT City AS city, Country AS country FROM city_attributes WHERE Country IS NOT NULL) USING (city)),
present AS (SELECT country, date, count(*) AS present FROM listed GROUP BY ALL),
compared AS (
  SELECT a.country, a.date, b.date AS analog_date, sqrt(avg((a.pressure - b.pressure) ** 2)) AS distance, count(*) AS cities
  FROM listed a JOIN listed b ON a.country = b.country AND a.city = b.city AND b.date <= a.date - 7 GROUP BY ALL)
SELECT country, date, CAST(row_number() OVER (PARTITION BY country, date ORDER BY distance, analog_date DESC) AS INTEGER) AS rank, analog_date, distance, cities
FROM compared JOIN present USING (country, date) WHERE 2 * cities >= present QUALIFY rank <= 5
"""
