"""What the stations of a region say together: maps, regional heat waves, and stations that disagree with the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.time import utc_date
from stratus.operators.components import connected_components
from stratus.operators.proximity import nearest_cities, pairs_within
from stratus.operators.temporal import valid_times
from stratus.plans.climate import usable_temperatures
from stratus.plans.series import heat_wave_spells
from stratus.plans.sql_snippets import PARSED_TIME, great_circle_km
from stratus.sources.feeds import read_feed, read_registry
from stratus.sources.tables import checkpointed

#: How far a reading speaks for its surroundings, in km.
REACH_KM = 300.0


def daily_means(readings: DataFrame) -> DataFrame:
    """Mean temperature per city and UTC date; repeated readings count each time."""
    return readings.groupBy("city", utc_date("time").alias("date")).agg(F.avg("temperature").alias("mean_temperature"))


def locations(registry: DataFrame) -> DataFrame:
    """The distinct places of each city that lie on the globe: city, latitude, longitude."""
    return registry.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select("city", "latitude", "longitude").distinct()


def grid_centres(spark: SparkSession) -> DataFrame:
    """The centres of all cells of one degree."""
    cell = F.col("id")
    return spark.range(180 * 360).select((F.floor(cell / 360) - 89.5).alias("latitude"), (cell % 360 - 179.5).alias("longitude"))


def daily_temperature_map(spark: SparkSession, data_dir: str, reach_km: float = REACH_KM) -> DataFrame:
    """Temperature per date and grid cell of one degree, from the stations at most `reach_km` from the cell's centre.

    Stations count by the inverse square of their distance in km, but none as nearer than 1 km. Cells without a
    station in reach that reported on a date have no row for it.
    """
    daily = daily_means(usable_temperatures(read_feed(spark, data_dir, "temperature")))
    near = pairs_within(grid_centres(spark), locations(read_registry(spark, data_dir)), reach_km)
    weighted = near.withColumn("weight", 1 / F.pow(F.greatest("distance_km", F.lit(1.0)), 2)).join(daily, "city")
    return weighted.groupBy("date", "latitude", "longitude").agg(
        (F.sum(F.col("weight") * F.col("mean_temperature")) / F.sum("weight")).alias("temperature"), F.count("*").alias("stations"),
    )


def regional_heat_waves(spark: SparkSession, data_dir: str, reach_km: float = REACH_KM) -> DataFrame:
    """Heat waves of cities at most `reach_km` apart that share a day, joined into regional ones.

    One row per group of linked city heat waves: first_city (the smallest name among those where it began),
    start_date, end_date, cities, spells and peak_temperature.
    """
    # A spell is named by its start and city, so the smallest name of a group tells where and when it began.
    spells = checkpointed(heat_wave_spells(spark, data_dir).withColumn("spell", F.struct("start_date", "city")))
    places = locations(read_registry(spark, data_dir)).join(spells.select("city").distinct(), "city", "left_semi")
    near = pairs_within(places, places.withColumnRenamed("city", "neighbor"), reach_km).where("city < neighbor").select("city", "neighbor").distinct()
    days = spells.select("city", "spell", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    theirs = days.select(F.col("city").alias("neighbor"), F.col("spell").alias("other"), "date")
    links = days.join(near, "city").join(theirs, ["neighbor", "date"]).select("spell", "other").distinct()
    found = connected_components(links, "spell", "other")
    waves = spells.join(found, F.col("spell") == F.col("node"), "left").withColumn("wave", F.coalesce("component", "spell"))
    return waves.groupBy("wave").agg(
        F.max("end_date").alias("end_date"), F.count_distinct("city").alias("cities"), F.count("*").alias("spells"), F.max("peak_temperature").alias("peak_temperature"),
    ).select(F.col("wave.city").alias("first_city"), "wave.start_date", "end_date", "cities", "spells", "peak_temperature")


def country_references(daily: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily means with `reference`, the mean on that date of all other cities that share a country with the city.

    A city listed under several countries has neighbours in each, every one counted once. Cities are
    summed per set of countries, so no city is compared with another. Dates without other cities drop out.
    """
    listed = registry.where(F.col("country").isNotNull() & F.col("city").isNotNull()).groupBy("city").agg(F.array_sort(F.collect_set("country")).alias("countries"))
    totals = checkpointed(daily.join(listed, "city").groupBy("countries", "date").agg(F.sum("mean_temperature").alias("total"), F.count("*").alias("n")))
    sets = totals.select("countries").distinct()
    member = sets.select("countries", F.explode("countries").alias("country"))
    related = member.join(member.withColumnRenamed("countries", "others"), "country").select("countries", "others").distinct()
    shared = related.join(totals.withColumnRenamed("countries", "others"), "others").groupBy("countries", "date").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    own = F.col("mean_temperature")
    return daily.join(listed, "city").join(shared.where("n > 1"), ["countries", "date"]).select("city", "date", "mean_temperature", ((F.col("total") - own) / (F.col("n") - 1)).alias("reference"))


def station_level_shifts(spark: SparkSession, data_dir: str, least_days: int = 365) -> DataFrame:
    """For each city, the date at which its level shifted most against the other cities of its country.

    The difference to their mean, less what is usual for the calendar month, is standardised over the city's dates.
    For each date, `statistic` compares its mean before that date and from it on; the date where it is
    greatest is the break. Cities of fewer than `least_days` dates, or without any variation, are left out.
    """
    daily = daily_means(usable_temperatures(read_feed(spark, data_dir, "temperature")))
    compared = country_references(daily, read_registry(spark, data_dir)).withColumn("difference", F.col("mean_temperature") - F.col("reference"))
    month = Window.partitionBy("city", F.month("date"))
    series, until = Window.partitionBy("city"), Window.partitionBy("city").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    unusual = compared.select("city", "date", (F.col("difference") - F.avg("difference").over(month)).alias("q"))
    scaled = unusual.withColumns({"n": F.count("*").over(series), "mean": F.avg("q").over(series), "spread": F.stddev_pop("q").over(series)})
    z = ((F.col("q") - F.col("mean")) / F.col("spread")).alias("z")
    sums = scaled.where((F.col("n") >= least_days) & (F.col("spread") > 1e-9)).select("city", "date", "n", "spread", z)
    sums = sums.withColumns({"k": F.count("*").over(until), "before": F.sum("z").over(until), "total": F.sum("z").over(series)}).where("k > 0")
    left, right = F.col("before") / F.col("k"), (F.col("total") - F.col("before")) / (F.col("n") - F.col("k"))
    breaks = sums.select("city", "n", "date", (F.col("k") * left * left + (F.col("n") - F.col("k")) * right * right).alias("statistic"), ((right - left) * F.col("spread")).alias("shift"))
    best = F.max_by(F.struct("date", "statistic", "shift"), F.struct("statistic", -F.unix_date("date"))).alias("best")
    return breaks.groupBy("city").agg(F.first("n").alias("days"), best).select("city", "days", F.col("best.date").alias("break_date"), "best.statistic", "best.shift")


def neighbor_disagreement_days(spark: SparkSession, data_dir: str, neighbors: int = 5, limit_k: float = 6.0) -> DataFrame:
    """Days on which a city's mean temperature departs from its nearest cities' by over `limit_k` more than is usual.

    Each city is compared with the median of its `neighbors` nearest cities that ever report; what is usual is
    the median of that difference in the same month. Implausible readings stay in, as they are what is sought.
    """
    readings = valid_times(read_feed(spark, data_dir, "temperature")).where(F.col("temperature").isNotNull())
    daily = checkpointed(daily_means(readings))
    places = read_registry(spark, data_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    nearest = nearest_cities(places.join(daily.select("city").distinct(), "city", "left_semi"), neighbors).select("city", "neighbor")
    theirs = daily.select(F.col("city").alias("neighbor"), "date", F.col("mean_temperature").alias("theirs"))
    around = nearest.join(theirs, "neighbor").groupBy("city", "date").agg(F.median("theirs").alias("neighbor_temperature"))
    compared = daily.join(around, ["city", "date"]).withColumn("difference", F.col("mean_temperature") - F.col("neighbor_temperature"))
    month = ["city", F.trunc("date", "month").alias("month")]
    usual = compared.groupBy(*month).agg(F.median("difference").alias("usual_difference"))
    judged = compared.withColumn("month", F.trunc("date", "month")).join(usual, ["city", "month"])
    return judged.where(F.abs(F.col("difference") - F.col("usual_difference")) > limit_k).select(
        "city", "date", "mean_temperature", "neighbor_temperature", "difference", "usual_difference"
    )


_PLAUSIBLE_DAILY = f"""daily AS (
    SELECT city, CAST(time AS DATE) AS date, avg(temperature) AS mean_temperature
    FROM (SELECT *, {PARSED_TIME} AS time FROM temperature)
    WHERE time IS NOT NULL AND temperature BETWEEN 180 AND 340 GROUP BY ALL
)"""

DAILY_TEMPERATURE_MAP_SQL = f"""
WITH {_PLAUSIBLE_DAILY},
places AS (
    SELECT DISTINCT City AS city, Latitude AS lat, Longitude AS lon FROM city_attributes
    WHERE Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
),
centres AS (SELECT a.i - 89.5 AS latitude, o.i - 179.5 AS longitude FROM range(180) a(i), range(360) o(i)),
near AS (
    SELECT latitude, longitude, city, {great_circle_km("latitude", "longitude", "lat", "lon")} AS km FROM centres, places
    WHERE {great_circle_km("latitude", "longitude", "lat", "lon")} <= 300
)
SELECT date, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
    sum(mean_temperature / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS temperature, count(*) AS stations
FROM near JOIN daily USING (city) GROUP BY date, latitude, longitude
"""

STATION_LEVEL_SHIFTS_SQL = f"""
WITH {_PLAUSIBLE_DAILY},
related AS (
    SELECT DISTINCT a.City AS city, b.City AS other FROM city_attributes a JOIN city_attributes b
    ON a.Country = b.Country AND a.City != b.City
),
compared AS (
    SELECT d.city, d.date, any_value(d.mean_temperature) - avg(o.mean_temperature) AS difference
    FROM daily d JOIN related r ON d.city = r.city JOIN daily o ON o.city = r.other AND o.date = d.date GROUP BY ALL
),
unusual AS (SELECT city, date, difference - avg(difference) OVER (PARTITION BY city, month(date)) AS q FROM compared),
scaled AS (
    SELECT *, count(*) OVER w AS n, (q - avg(q) OVER w) / nullif(stddev_pop(q) OVER w, 0) AS z
    FROM unusual WINDOW w AS (PARTITION BY city)
),
cuts AS (
    SELECT city, n, date, count(*) OVER a AS k, avg(z) OVER a AS za, avg(z) OVER b AS zb, avg(q) OVER b - avg(q) OVER a AS shift
    FROM scaled WHERE n >= 365 AND z IS NOT NULL
    WINDOW a AS (PARTITION BY city ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        b AS (PARTITION BY city ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT city, n AS days, date AS break_date, k * za * za + (n - k) * zb * zb AS statistic, shift FROM cuts WHERE k > 0
QUALIFY row_number() OVER (PARTITION BY city ORDER BY statistic DESC, date) = 1
"""

NEIGHBOR_DISAGREEMENT_DAYS_SQL = f"""
WITH daily AS (
    SELECT city, CAST(time AS DATE) AS date, avg(temperature) AS mean_temperature
    FROM (SELECT *, {PARSED_TIME} AS time FROM temperature) WHERE time IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
),
places AS (
    SELECT DISTINCT City AS city, Latitude AS lat, Longitude AS lon FROM city_attributes
    WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND City IN (SELECT city FROM daily)
),
distances AS (
    SELECT a.city, b.city AS neighbor, min({great_circle_km("a.lat", "a.lon", "b.lat", "b.lon")}) AS km
    FROM places a JOIN places b ON a.city != b.city GROUP BY ALL
),
nearest AS (SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY city ORDER BY km, neighbor) <= 5),
around AS (
    SELECT n.city, d.date, median(d.mean_temperature) AS neighbor_temperature
    FROM nearest n JOIN daily d ON d.city = n.neighbor GROUP BY ALL
),
compared AS (
    SELECT *, mean_temperature - neighbor_temperature AS difference FROM daily JOIN around USING (city, date)
),
usual AS (SELECT city, date_trunc('month', date) AS month, median(difference) AS usual_difference FROM compared GROUP BY ALL)
SELECT c.city, date, mean_temperature, neighbor_temperature, difference, usual_difference
FROM compared c JOIN usual u ON c.city = u.city AND date_trunc('month', c.date) = u.month
WHERE abs(difference - usual_difference) > 6
"""
