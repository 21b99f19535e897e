"""Import of the city file into a registry that joins can rely on: one row per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.sources.city_file import read_city_file
from stratus.sources.tables import scratch_folder, write_next

NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def number(text: str) -> Column:
    """The number that a text spells, else NULL."""
    return F.when(F.col(text).rlike(NUMBER), F.col(text).try_cast("double"))


def judged_records(records: DataFrame) -> DataFrame:
    """City file records with their numbers and ``reason``, NULL for those that can be used.

    ``no_city``: no name. ``half_a_place``: only one coordinate. ``bad_place``: a coordinate that is no number
    or lies off the globe. ``ambiguous``: the city has other usable records that differ from this one.
    """
    place = [F.col("latitude").isNotNull(), F.col("longitude").isNotNull()]
    sound = F.coalesce(number("latitude").between(-90, 90) & number("longitude").between(-180, 180), F.lit(False))
    reason = (
        F.when(F.coalesce(F.col("city"), F.lit("")) == "", "no_city").when(place[0] != place[1], "half_a_place").when(place[0] & ~sound, "bad_place")
    )
    judged = records.withColumn("reason", reason).withColumn("record", F.when(F.col("reason").isNull(), F.struct("country", number("latitude").alias("latitude"), number("longitude").alias("longitude"))))
    same = Window.partitionBy("city")
    return judged.withColumn("reason", F.when(F.col("record").isNotNull() & (F.min("record").over(same) != F.max("record").over(same)), "ambiguous").otherwise(F.col("reason")))


def import_city_file(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load a city file; returns the registry as stored, one row per city: city, country, latitude, longitude.

    Tables under ``out_dir`` (a new scratch folder when not given): ``registry``, and ``quarantine`` with every record
    that was set aside, as delivered, and its reason. Equal records of a city count once. Of records that
    differ, nothing tells which is right, so all are set aside.
    """
    root = out_dir or scratch_folder(spark, "registry-")
    judged = judged_records(read_city_file(spark, path))
    write_next(judged.where("reason IS NOT NULL").drop("record"), f"{root}/quarantine")
    registry = judged.where("reason IS NULL").select("city", "record.*").distinct()
    return spark.read.parquet(write_next(registry, f"{root}/registry"))
