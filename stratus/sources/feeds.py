"""Declared-schema readers for the Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:

* four reading feeds, ``temperature``, ``pressure``, ``humidity`` and
  ``weather_description``, each ``datetime string`` (UTC text),
  ``city string``, the reading, and ``ingested_at timestamp``;
* ``city_attributes``, the station registry (``City, Country, Latitude,
  Longitude``; any capitalisation);
* ``city_timezones``, the zone lookup (``city, timezone``);
* ``station_names``, which station reported under which name, and when
  (``station_id, city, valid_from, valid_to``; an open end is NULL).

Schemas are declared rather than inferred, so a scan reads only the footer
and the columns a query needs, and a type drift fails loudly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_FEEDS = ("temperature", "pressure", "humidity")
DESCRIPTION_FEED = "weather_description"
FEEDS = NUMERIC_FEEDS + (DESCRIPTION_FEED,)

REGISTRY = "city_attributes"
ZONES = "city_timezones"
STATION_NAMES = "station_names"


def feed_schema(feed: str) -> T.StructType:
    value_type = T.StringType() if feed == DESCRIPTION_FEED else T.DoubleType()
    return T.StructType(
        [
            T.StructField("datetime", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField(feed, value_type),
            T.StructField("ingested_at", T.TimestampType()),
        ]
    )


REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

ZONES_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("timezone", T.StringType())]
)

STATION_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def _read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema and lower-case column names.

    Under Spark's default case-insensitive resolution the declared names
    bind to the files' columns whatever their capitalisation, so the dataset
    is listed once. In a case-sensitive session the files' own names are
    looked up first (one footer read) and bound explicitly.
    """
    if spark.conf.get("spark.sql.caseSensitive", "false").lower() != "true":
        return spark.read.schema(schema).parquet(path)
    actual = {name.lower(): name for name in spark.read.parquet(path).columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in actual]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    file_schema = T.StructType(
        [T.StructField(actual[f.name.lower()], f.dataType, f.nullable) for f in schema.fields]
    )
    df = spark.read.schema(file_schema).parquet(path)
    return df.select([F.col(actual[f.name.lower()]).alias(f.name.lower()) for f in schema.fields])


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """One reading feed: ``datetime, city, <feed>, ingested_at``."""
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {FEEDS}")
    return _read_declared(spark, table_path(data_dir, feed), feed_schema(feed))


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station registry with lower-case names: ``city, country, latitude, longitude``."""
    return _read_declared(spark, table_path(data_dir, REGISTRY), REGISTRY_SCHEMA)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup: ``city, timezone`` (IANA zone id, NULL for some cities)."""
    return _read_declared(spark, table_path(data_dir, ZONES), ZONES_SCHEMA)


def read_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which station held which name: ``station_id, city, valid_from, valid_to`` (exclusive; NULL is open)."""
    return _read_declared(spark, table_path(data_dir, STATION_NAMES), STATION_NAMES_SCHEMA)
