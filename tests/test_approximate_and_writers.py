"""Approximate summaries within their bounds; table writers that can be re-run."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.operators.robust import iterative_trim, robust_z_scores
from stratus.operators.temporal import valid_times, with_utc_parts
from stratus.plans import quality, robust, stations
from stratus.sources.feeds import FEEDS, read_feed, read_registry
from stratus.sources.tables import last_version, write_version
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def _monthly(spark, data_dir):
    rows = valid_times(read_feed(spark, data_dir, "temperature")).where(F.col("temperature").isNotNull())
    return with_utc_parts(rows)


def test_quantiles_are_within_the_rank_bound(spark, odd):
    reg = read_registry(spark, odd).select("city", "country")
    values = _monthly(spark, odd).join(reg, "city", "left").groupBy("country", "year", "month").agg(
        F.sort_array(F.collect_list("temperature")).alias("v")
    )
    truth = {(r.country, r.year, r.month): np.array(r.v) for r in values.collect()}
    got = robust.approx_temperature_quantiles(spark, odd).collect()
    assert len(got) == len(truth)
    for r in got:
        v = truth[(r.country, r.year, r.month)]
        n = len(v)
        assert r.readings == n
        for q, x in [(0.05, r.p05), (0.5, r.p50), (0.95, r.p95)]:
            ranks = np.nonzero(v == x)[0] + 1
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r, q)


def test_distinct_hours_within_five_percent(spark, odd):
    rows = _monthly(spark, odd).withColumn("hour", F.date_trunc("hour", "time"))
    exact = {r.city: (r.h, r.n) for r in rows.groupBy("city").agg(
        F.count_distinct("hour").alias("h"), F.count(F.lit(1)).alias("n")).collect()}
    for r in robust.approx_distinct_reporting_hours(spark, odd).collect():
        h, n = exact[r.city]
        assert r.rows == n
        assert abs(r.hours - h) <= 0.05 * h
        if h < 100:
            assert r.hours == h


def test_small_counts_are_exact(spark, tmp_path):
    folder = tmp_path / "data"
    folder.mkdir()
    t0 = dt.datetime(2017, 1, 1)
    # made-up feed: a station with 57 distinct hours, several readings in some
    rows = [(f"2017-01-{1 + h // 24:02d} {h % 24:02d}:{m:02d}:00", "Few", 280.0, t0) for h in range(57) for m in (0, 30)]
    spark.createDataFrame(rows, "datetime string, city string, temperature double, ingested_at timestamp") \
        .write.parquet(str(folder / "temperature.parquet"))
    got = robust.approx_distinct_reporting_hours(spark, str(folder)).collect()
    assert [(r.city, r.hours, r.rows) for r in got] == [("Few", 57, 114)]


def test_trimming_matches_brute_force_on_odd_rows(spark, odd):
    groups = _monthly(spark, odd).groupBy("city", "year", "month").agg(F.collect_list("temperature").alias("v"))
    want = {}
    for r in groups.collect():
        v = np.array(r.v, dtype=float)
        total, rounds = len(v), 0
        while len(v) >= 3 and v.std(ddof=1) > 0:
            keep = np.abs(v - v.mean()) <= 3 * v.std(ddof=1)
            if keep.all():
                break
            v, rounds = v[keep], rounds + 1
        want[(r.city, r.year, r.month)] = (len(v), total - len(v), v.mean(), rounds)
    got = robust.iterative_outlier_trimming(spark, odd).collect()
    assert len(got) == len(want)
    for r in got:
        kept, removed, mean, rounds = want[(r.city, r.year, r.month)]
        assert (r.kept, r.removed, r.rounds) == (kept, removed, rounds)
        assert abs(r.mean - mean) < 1e-9


def test_curated_tables_are_the_same_after_a_rerun(spark, odd):
    out = tempfile.mkdtemp(prefix="stratus-curated-")
    cur, qua = quality.write_curated(spark, odd, out)
    first = (spark.read.parquet(cur).count(), spark.read.parquet(qua).count())
    again_cur, again_qua = (spark.read.parquet(path) for path in quality.write_curated(spark, odd, out))
    assert last_version(spark, f"{out}/observations")[0] == 1
    assert (again_cur.count(), again_qua.count()) == first
    assert again_cur.exceptAll(quality.curate_observations(spark, odd)).count() == 0
    reasons = {r.reason for r in again_qua.select("reason").distinct().collect()}
    assert reasons <= {"bad_time", "out_of_span", "implausible"}


def test_every_feed_row_is_set_aside_or_passed_on(spark, odd):
    out = tempfile.mkdtemp(prefix="stratus-quarantine-")
    counts = {(r.feed, r.reason): r.rows for r in quality.quarantine_invalid_readings(spark, odd, out).collect()}
    for feed in FEEDS:
        rows = read_feed(spark, odd, feed)
        assert sum(n for (f, _), n in counts.items() if f == feed) == rows.count()
        valid = spark.read.parquet(last_version(spark, f"{out}/valid/{feed}")[1])
        assert valid.columns == rows.columns and valid.count() == counts[feed, "valid"] and valid.exceptAll(rows).count() == 0
    invalid = spark.read.parquet(last_version(spark, f"{out}/quarantine")[1])
    assert {(r.feed, r.reason): r["count"] for r in invalid.groupBy("feed", "reason").count().collect()} == {k: n for k, n in counts.items() if k[1] != "valid"}


def test_dimension_writer_keeps_every_registry_row(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="stratus-dim-"), "stations")
    stations.write_station_dimension(spark, odd, out)
    stations.write_station_dimension(spark, odd, out)
    written = spark.read.parquet(out)
    assert written.columns == ["city", "country", "latitude", "longitude", "timezone"]
    assert written.count() == read_registry(spark, odd).count()


def test_merging_a_batch_twice_changes_nothing(spark, tmp_path):
    t0 = dt.datetime(2017, 1, 1)
    # made-up readings: a correction, a late NULL re-send and a new key
    old = spark.createDataFrame(
        [("2017-01-01 00:00:00", "A", 1.0, t0), ("2017-01-01 01:00:00", "A", 2.0, t0)],
        "datetime string, city string, temperature double, ingested_at timestamp",
    )
    new = spark.createDataFrame(
        [("2017-01-01 00:00:00", "A", 5.0, t0 + dt.timedelta(days=3)),
         ("2017-01-01 01:00:00", "A", None, t0 + dt.timedelta(days=4)),
         ("2017-01-01 02:00:00", "A", 7.0, t0 + dt.timedelta(days=4)),
         ("bad", "A", 9.0, t0)],
        "datetime string, city string, temperature double, ingested_at timestamp",
    )
    table = str(tmp_path / "readings")
    quality.upsert_readings_table(spark, quality.reading_batch(old), table)
    once = quality.upsert_readings_table(spark, quality.reading_batch(new), table)
    twice = quality.upsert_readings_table(spark, quality.reading_batch(new), table)
    rows = sorted((r.city, str(r.time), r.temperature) for r in once.collect())
    assert [t for _, _, t in rows] == [5.0, None, 7.0]
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_an_unfinished_version_is_passed_over(spark, tmp_path):
    table = str(tmp_path / "numbers")
    assert last_version(spark, table) is None
    first = write_version(spark.range(3), table, 0)
    # made-up remains of a run that was killed before it entered its version in the log
    spark.range(1).write.parquet(f"{table}/data/killed")
    assert last_version(spark, table) == (0, first)
    second = write_version(spark.range(5), table, 1)
    assert last_version(spark, table) == (1, second)
    assert (spark.read.parquet(first).count(), spark.read.parquet(second).count()) == (3, 5)


def test_building_robust_statistics_needs_no_checkpoint_folder(spark):
    # made-up readings: removing 1000 makes 40 an outlier in its turn
    values = [float(v) for v in [10, 11] * 20] + [40.0, 1000.0]
    rows = spark.createDataFrame([("A", v) for v in values] + [("B", 5.0)], "g string, v double")
    got = {r.g: (r.kept, r.removed, r.mean, r.rounds) for r in iterative_trim(rows, ["g"], "v").collect()}
    assert got == {"A": (40, 2, 10.5, 2), "B": (1, 0, 5.0, 0)}
    scores = {r.v: (r.median, r.mad) for r in robust_z_scores(rows, ["g"], "v").where("g = 'A'").collect()}
    assert set(scores.values()) == {(11.0, 1.0)}  # deviations: twenty of 0, twenty of 1, 29 and 989
