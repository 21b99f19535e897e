"""Edge cases of the operators, on small frames built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stratus.functions.rules import season_of
from stratus.functions.time import local_wall_clock, parse_utc
from stratus.operators.quality import latest_per_key
from stratus.operators.ranking import top_n_per_group
from stratus.plans.clear_sky import clear_spring_cities_frame
from stratus.plans.excursion import excursion_leaders_yoy_frame


def test_parse_utc_rejects_malformed_text(spark):
    # deliberately malformed time texts, made up for the test
    texts = ["2016-02-29 10:00:00", "2016-02-30 10:00:00", "31/03/2017 14:00", "", "n/a", "--", None,
             "1970-01-01 00:00:00", "2017-03-05 24:00:00", " 2017-03-05 01:02:03", "2017-3-5 01:02:03", "2017-03-05 01:02:03\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.u for r in df.select(F.unix_micros(parse_utc("t")).alias("u")).collect()]
    assert got[0] == 1456740000000000
    assert got[7] == 0
    assert [g is None for g in got] == [False, True, True, True, True, True, True, False, True, True, True, True]


# UTC instant, zone, expected local wall clock.
ZONE_CASES = [
    ("2021-03-01 12:00:00", "America/New_York", "2021-03-01 07:00:00"),
    ("2021-03-01 12:00:00", "America/Los_Angeles", "2021-03-01 04:00:00"),
    ("2017-03-12 06:00:00", "America/New_York", "2017-03-12 01:00:00"),
    ("2017-03-12 07:00:00", "America/New_York", "2017-03-12 03:00:00"),
    ("2017-11-05 05:00:00", "America/New_York", "2017-11-05 01:00:00"),
    ("2017-11-05 06:00:00", "America/New_York", "2017-11-05 01:00:00"),
    ("2017-01-01 03:00:00", "America/Vancouver", "2016-12-31 19:00:00"),
    ("2016-12-31 22:00:00", "Asia/Jerusalem", "2017-01-01 00:00:00"),
    ("2017-07-01 19:00:00", "America/Phoenix", "2017-07-01 12:00:00"),
    ("2017-07-01 16:00:00", "America/Montreal", "2017-07-01 12:00:00"),
    ("2017-07-01 12:00:00", "Asia/Kathmandu", "2017-07-01 17:45:00"),
    ("2017-07-01 12:00:00", None, None),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_local_time_does_not_depend_on_session_zone(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame(ZONE_CASES, "t string, z string, want string")
        got = df.select(local_wall_clock(parse_utc("t"), "z").cast("string").alias("l"), "want").collect()
        for row in got:
            assert row.l == row.want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_seasons(spark):
    df = spark.createDataFrame([(m,) for m in [1, 4, 5, 6, 9, 10, 12, None]], "m int")
    assert [r.s for r in df.select(season_of("m").alias("s")).collect()] == [
        "cold", "cold", None, "hot", "hot", None, None, None
    ]


def _spring(city, year, hours_per_day, days, months=(3, 4, 5), label="sky is clear"):
    rows = []
    for m in months:
        for d in range(1, days + 1):
            for h in range(hours_per_day):
                rows.append((f"{year}-{m:02d}-{d:02d} {h:02d}:00:00", city, label))
    return rows


def test_clear_spring_thresholds(spark):
    rows = (
        _spring("Edge", 2021, 18, 15)
        + _spring("ShortHours", 2021, 17, 15)
        + _spring("ShortDays", 2021, 18, 14)
        + _spring("NoMay", 2021, 18, 15, months=(3, 4))
        + _spring("Cased", 2021, 18, 15, label="Sky is clear")
    )
    # the same nine hours listed twice still make 18 clear readings
    rows += [r for r in _spring("Twice", 2021, 9, 15)] * 2
    df = spark.createDataFrame(rows, "datetime string, city string, weather_description string")
    got = sorted((r.year, r.city) for r in clear_spring_cities_frame(df).collect())
    assert got == [(2021, "Edge"), (2021, "Twice")]


def test_top_n_breaks_ties_by_city_and_ranks_nulls_last(spark):
    df = spark.createDataFrame(
        [("X", "d", 5.0), ("X", "c", 5.0), ("X", "a", None), ("X", "b", 9.0), ("Y", "e", 1.0)],
        "country string, city string, score double",
    )
    out = top_n_per_group(df, ["country"], [F.col("score").desc_nulls_last(), F.col("city")], 3).collect()
    x = [r.city for r in sorted(out, key=lambda r: (r.country, r["rank"])) if r.country == "X"]
    assert x == ["b", "c", "d"]


def test_latest_per_key_prefers_late_receipt_then_greater_value(spark):
    t0 = dt.datetime(2020, 1, 1)
    rows = [
        ("k1", 1.0, t0), ("k1", 2.0, t0 + dt.timedelta(minutes=5)), ("k1", None, t0 + dt.timedelta(minutes=9)),
        ("k2", 3.0, t0), ("k2", 4.0, t0), ("k2", None, t0),
    ]
    df = spark.createDataFrame(rows, "k string, v double, ingested_at timestamp")
    got = {r.k: (r.v, r.versions) for r in latest_per_key(df, ["k"], "v").collect()}
    assert got == {"k1": (None, 3), "k2": (4.0, 3)}


def test_excursion_yoy_rank_rules(spark):
    # made-up midday readings in two years for cities of one made-up country
    zones = spark.createDataFrame([(c, "UTC") for c in "ABCDN"], "city string, timezone string")
    registry = spark.createDataFrame(
        [(c, "Land", 0.0, 0.0) for c in "ABCD"] + [("N", None, 0.0, 0.0)],
        "city string, country string, latitude double, longitude double",
    )
    def readings(year, city, cold, hot):
        out = []
        if cold is not None:
            out.append((f"{year}-02-01 12:00:00", city, cold))
        if hot is not None:
            out.append((f"{year}-07-01 13:00:00", city, hot))
        return out
    rows = []
    # 2016: D 4th (cut), A, B, C lead; 2017: D first
    for city, cold, hot in [("A", 0.0, 30.0), ("B", 0.0, 20.0), ("C", 0.0, 10.0), ("D", 0.0, 5.0), ("N", 0.0, 50.0)]:
        rows += readings(2016, city, cold, hot)
    for city, cold, hot in [("D", 0.0, 40.0), ("A", 0.0, 30.0), ("B", 10.0, 5.0), ("C", 0.0, None), ("N", 0.0, 60.0)]:
        rows += readings(2017, city, cold, hot)
    temperature = spark.createDataFrame(rows, "datetime string, city string, temperature double")
    out = {r.city: r for r in excursion_leaders_yoy_frame(temperature, registry, zones).collect()}
    assert (out["D"].rank_2017, out["D"].rank_2016) == (1, None)
    assert (out["A"].rank_2017, out["A"].rank_2016) == (2, 1)
    assert (out["B"].rank_2017, out["B"].rank_2016, out["B"].thermal_excursion) == (3, 2, -5.0)
    assert "C" not in out
    assert (out["N"].country, out["N"].rank_2017, out["N"].rank_2016) == (None, 1, None)
    assert not math.isnan(out["A"].hot)


def test_zone_of_literal_mapping(spark):
    from stratus.functions.time import zone_of

    df = spark.createDataFrame([("A",), ("B",), (None,)], "city string")
    got = [r.z for r in df.select(zone_of("city", {"A": "Asia/Jerusalem"}).alias("z")).collect()]
    assert got == ["Asia/Jerusalem", None, None]


def test_registry_binds_capitalised_columns_in_both_session_modes(spark):
    import os

    from stratus.sources.feeds import read_registry
    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    lenient = read_registry(spark, odd).collect()
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        strict = read_registry(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    assert lenient == strict
    assert all(r.city is not None for r in strict)


def test_materialise_without_a_folder_keeps_the_plan(spark, tmp_path):
    from stratus.operators.robust import materialise

    df = spark.range(5).withColumn("x", F.col("id") * 2)
    assert materialise(df, None) is df
    cut = materialise(df, str(tmp_path))
    assert sorted(r.x for r in cut.collect()) == [0, 2, 4, 6, 8]
