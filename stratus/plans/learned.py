"""Models learned from the feeds: clear hours, the next day's temperature, missing temperatures and climate zones.

Readings count if their time is valid and lies in the span of the feeds and their value is plausible. They are
first reduced to one row per city and hour or day, so what the models are fitted to grows with the number of
cities and the calendar, not with how often a station reports. Each model is judged on rows that it did not
learn from. Features that a row lacks take their usual value. Without rows to learn from, results are empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.base import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.rules import CLEAR_LABEL, RAIN_LABELS
from stratus.functions.time import hour_slot, local_wall_clock, utc_wall_clock
from stratus.operators.proximity import nearest_cities
from stratus.operators.quality import classify
from stratus.operators.stations import attach_zone
from stratus.plans.network import locations
from stratus.sources.feeds import DESCRIPTION_FEED, FEEDS, read_feed, read_registry, read_zones
from stratus.sources.tables import checkpointed

MEASURES = ("temperature", "pressure", "humidity", "clear", "rain")


def hourly_weather(spark: SparkSession, data_dir: str, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Means per city and UTC hour (`time`) of the feeds' valid readings; `clear` and `rain` are shares of descriptions."""
    told = F.col(DESCRIPTION_FEED)
    parts = []
    for feed in feeds:
        values = {feed: F.col(feed)} if feed != DESCRIPTION_FEED else {"clear": (told == CLEAR_LABEL).cast("double"), "rain": told.isin(list(RAIN_LABELS)).cast("double")}
        valid = classify(read_feed(spark, data_dir, feed), feed).where("reason = 'valid'")
        parts.append(valid.select("city", hour_slot("time").alias("time"), *(values.get(m, F.lit(None).cast("double")).alias(m) for m in MEASURES)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    return rows.groupBy("city", "time").agg(*(F.avg(m).alias(m) for m in MEASURES))


def on_circle(name: str, value: Column, period: float) -> dict[str, Column]:
    """Two features that put a repeating value, such as an hour of the day, on a circle."""
    angle = value * (2 * math.pi / period)
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def assembled(rows: DataFrame, names: Sequence[str], learn: Column) -> DataFrame:
    """Rows with `features`, a vector of the named columns; missing ones take the mean of the rows to learn from."""
    means = rows.where(learn).agg(*(F.avg(n).alias(n) for n in names)).first()
    filled = [F.coalesce(F.col(n), F.lit(means[n] or 0.0)).alias(f"feature_{n}") for n in names]
    inputs = [f"feature_{n}" for n in names]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(rows.select("*", *filled)).drop(*inputs)


def predicted(rows: DataFrame, learner: Estimator, names: Sequence[str], learn: Column) -> DataFrame:
    """The rows outside `learn` with the learner's predictions, fitted to the others; none if it has nothing to learn from."""
    rows = checkpointed(rows.withColumn("learn", F.coalesce(learn, F.lit(False))))
    vectors = assembled(rows, names, F.col("learn"))
    training, others = vectors.where("learn"), vectors.where("not learn")
    if training.isEmpty():
        nothing = others.where("false").withColumn("prediction", F.lit(0.0))
        return nothing.withColumn("probability", F.col("features"))
    return learner.fit(training).transform(others)


def clear_sky_classifier(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """For every held-out hour, the probability that its sky is clear, and whether it was.

    One in `folds` local days of each city is held out as a whole, so that no hour is judged by a model that knows
    the hours beside it. An hour is clear if more than half of its descriptions are. Cities without a zone drop out.
    """
    hours = attach_zone(hourly_weather(spark, data_dir).where("clear IS NOT NULL"), read_zones(spark, data_dir), how="inner")
    local = hours.withColumn("local", local_wall_clock("time", "timezone")).withColumn("is_clear", (F.col("clear") > 0.5).cast("double"))
    cycles = on_circle("hour", F.hour("local"), 24) | on_circle("month", F.month("local"), 12)
    held_out = F.pmod(F.crc32(F.concat_ws("|", "city", F.to_date("local").cast("string"))), F.lit(folds)) == 0
    names = ["temperature", "pressure", "humidity", *cycles]
    scored = predicted(local.withColumns(cycles), LogisticRegression(labelCol="is_clear", regParam=1e-4), names, ~held_out)
    return scored.select(
        "city", "time", (F.col("is_clear") == 1).alias("is_clear"), vector_to_array("probability")[1].alias("probability"), (F.col("prediction") == 1).alias("predicted_clear"),
    )


def next_day_temperature_forecast(spark: SparkSession, data_dir: str, learn_share: float = 0.8) -> DataFrame:
    """Forecasts of each city's mean temperature on the next local day: city, date, forecast, actual, day_before.

    The model learns how the mean changes overnight from the first `learn_share` of the time span, and
    forecasts every later day from the days before it alone. `actual` is null where the day has no readings, as
    is the day after a city's last one; `day_before` is the mean of the day the forecast was made on.
    """
    hours = attach_zone(hourly_weather(spark, data_dir, ("temperature", "pressure", "humidity")), read_zones(spark, data_dir), how="inner")
    today = F.to_date(local_wall_clock("time", "timezone"))
    daily = hours.groupBy("city", today.alias("today")).agg(*(F.avg(m).alias(m) for m in ("temperature", "pressure", "humidity")))
    series = Window.partitionBy("city").orderBy(F.unix_date("today"))

    def around(measure: str, first: int, last: int) -> Column:
        return F.avg(measure).over(series.rangeBetween(first, last))

    changes = {
        f"{measure}_{name}": F.col(measure) - around(measure, first, last)
        for measure in ("temperature", "pressure", "humidity")
        for name, first, last in (("yesterday", -1, -1), ("two_days", -2, -2), ("week", -7, -1), ("month", -30, -1))
    }
    cycle = on_circle("season", F.dayofyear("today"), 365.25)
    lagged = daily.withColumns(changes | cycle | {"actual": around("temperature", 1, 1)}).where("temperature IS NOT NULL")
    lagged = checkpointed(lagged.withColumns({"date": F.date_add("today", 1), "change": F.col("actual") - F.col("temperature")}))
    span = lagged.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    split = span["first"] + (span["last"] - span["first"]) * learn_share if span["first"] else None
    early = F.col("date") <= F.lit(split).cast("date")
    known = lagged.where(~early | F.col("change").isNotNull())
    forecast = predicted(known, LinearRegression(labelCol="change", regParam=1e-3), [*changes, *cycle], early)
    return forecast.select("city", "date", (F.col("temperature") + F.col("prediction")).alias("forecast"), "actual", F.col("temperature").alias("day_before"))


def hourly_grid(spans: DataFrame) -> DataFrame:
    """Every hour (`time`) of each city from its `first` to its `last` second, a full hour.

    The spans are few, but their hours aren't. A given number of partitions keeps Spark from merging them into one task.
    """
    partitions = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = F.transform(F.sequence("first", "last", F.lit(3600).cast("long")), F.timestamp_seconds)
    return spans.repartition(partitions, "city", "first").select("city", F.explode(starts).alias("time"))


def temperature_gap_imputation_model(spark: SparkSession, data_dir: str, neighbors: int = 5, folds: int = 10) -> DataFrame:
    """Estimates for the hours without a temperature between a city's first and last reading: city, time, estimate, actual.

    What is usual for a city, month and hour of the day is corrected by how far the hour's pressure, humidity and
    sky, and the temperatures of the `neighbors` nearest cities, depart from what is usual there. One in `folds`
    known hours is hidden from all of this and estimated too; only those have an `actual`.
    """
    hours = checkpointed(hourly_weather(spark, data_dir))
    second = F.unix_seconds("time")
    spans = hours.where("temperature IS NOT NULL").groupBy("city").agg(F.min(second).alias("first"), F.max(second).alias("last"))
    grid = hourly_grid(spans)
    hidden = F.pmod(F.crc32(F.concat_ws("|", "city", second.cast("string"))), F.lit(folds)) == 0
    seen = grid.join(hours, ["city", "time"], "left").withColumn("actual", F.col("temperature")).withColumn("temperature", F.when(~hidden, F.col("temperature")))
    wall = utc_wall_clock("time")
    seen = seen.withColumns({"month": F.month(wall), "hour": F.hour(wall)})
    usual = seen.groupBy("city", "month", "hour").agg(*(F.avg(m).alias(f"usual_{m}") for m in MEASURES))
    overall = seen.groupBy("city").agg(F.avg("temperature").alias("overall"))
    departures = {f"{m}_departure": F.coalesce(F.col(m) - F.col(f"usual_{m}"), F.lit(0.0)) for m in MEASURES[1:]}
    compared = seen.join(usual, ["city", "month", "hour"]).join(overall, "city").withColumns(
        departures | {"usual": F.coalesce("usual_temperature", "overall"), "departure": F.col("temperature") - F.col("usual_temperature")}
    )
    compared = checkpointed(compared.select("city", "time", "actual", "usual", "departure", *departures))
    nearest = nearest_cities(locations(read_registry(spark, data_dir)).join(spans, "city", "left_semi"), neighbors).select("city", "neighbor")
    theirs = compared.where("departure IS NOT NULL").select(F.col("city").alias("neighbor"), "time", F.col("departure").alias("theirs"))
    # Cities that share an hour are kept together, so that each mean is formed where its readings are.
    nearby = theirs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "time").join(F.broadcast(nearest), "neighbor").groupBy("city", "time").agg(F.avg("theirs").alias("nearby"))
    rows = compared.join(nearby, ["city", "time"], "left").withColumn("nearby", F.coalesce("nearby", F.lit(0.0)))
    estimated = predicted(rows, LinearRegression(labelCol="departure", regParam=1e-3), ["nearby", *departures], F.col("departure").isNotNull())
    return estimated.select("city", "time", (F.col("usual") + F.col("prediction")).alias("estimate"), "actual")


def climate_zone_clusters(spark: SparkSession, data_dir: str, zones: int = 5) -> DataFrame:
    """Each city's climate zone, from its mean temperature, humidity and share of clear hours in the twelve UTC months.

    Zones are numbered from 1, the coldest; there are fewer than `zones` if fewer cities differ. Also returns the
    city's means over its months.
    """
    measures = ("temperature", "humidity", "clear")
    hours = hourly_weather(spark, data_dir, ("temperature", "humidity", DESCRIPTION_FEED))
    months = hours.groupBy("city", F.month(utc_wall_clock("time")).alias("month")).agg(*(F.avg(m).alias(m) for m in measures))
    profile = {f"{m}_{n}": F.avg(F.when(F.col("month") == n, F.col(m))) for m in measures for n in range(1, 13)}
    cities = checkpointed(months.groupBy("city").agg(*(F.avg(m).alias(f"avg_{m}") for m in measures), *(value.alias(name) for name, value in profile.items())))
    columns = ["city", "zone", "avg_temperature", "avg_humidity", F.col("avg_clear").alias("clear_share")]
    if cities.isEmpty():
        return cities.withColumn("zone", F.lit(0)).select(*columns)
    vectors = assembled(cities, list(profile), F.lit(True))
    scaled = StandardScaler(inputCol="features", outputCol="scaled", withMean=True).fit(vectors).transform(vectors)
    # Only the solver by rows copes with fewer different cities than zones.
    found = checkpointed(KMeans(featuresCol="scaled", k=max(zones, 2), seed=1, solver="row").fit(scaled).transform(scaled))
    warmth = found.groupBy("prediction").agg(F.avg("avg_temperature").alias("warmth")).orderBy("warmth", "prediction").collect()
    number = F.array_position(F.array(*(F.lit(r["prediction"]) for r in warmth)), F.col("prediction")).cast("int")
    return found.withColumn("zone", number).select(*columns)
