"""Wide exports, trailing windows, trimming and streaming restarts."""

import datetime as dt
import os
import shutil
import tempfile
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratus.operators.robust import iterative_trim
from stratus.operators.windows import trailing_window
from stratus.streaming import jobs
from tests.conftest import data_root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stratus-test-")


def test_trailing_window_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    base = pd.Timestamp("2017-01-01")
    # made-up irregular readings of two stations over five days
    times = sorted(base + pd.to_timedelta(rng.integers(0, 5 * 86400, 400), unit="s"))
    pdf = pd.DataFrame({"city": rng.choice(["A", "B"], 400), "time": times, "v": rng.normal(280, 5, 400)})
    pdf = pdf.drop_duplicates(["city", "time"])
    df = spark.createDataFrame(pdf, "city string, time timestamp, v double")
    day = 86_400_000_000
    got = trailing_window(
        df, "city", "time", 86_400, lambda w: {"m": F.avg("v").over(w.rangeBetween(-day + 1, 0)),
                                             "n": F.count(F.lit(1)).over(w.rangeBetween(-day + 1, 0))},
    ).toPandas()
    assert len(got) == len(pdf)
    for _, r in got.sample(50, random_state=1).iterrows():
        same = pdf[(pdf.city == r.city) & (pdf.time > r.time - pd.Timedelta(days=1)) & (pdf.time <= r.time)]
        assert r.n == len(same)
        assert abs(r.m - same.v.mean()) < 1e-9


def test_iterative_trim_matches_brute_force(spark):
    # made-up readings with planted outliers
    rng = np.random.default_rng(3)
    values = list(rng.normal(280, 2, 60)) + [330.0, 200.0, 290.0]
    rows = [("g", float(v)) for v in values] + [("small", 1.0), ("small", 50.0), ("flat", 5.0), ("flat", 5.0), ("flat", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in iterative_trim(df, ["g"], "v").collect()}
    v = np.array(values)
    rounds = 0
    while len(v) >= 3 and v.std(ddof=1) > 0:
        keep = np.abs(v - v.mean()) <= 3 * v.std(ddof=1)
        if keep.all():
            break
        v, rounds = v[keep], rounds + 1
    assert (got["g"].kept, got["g"].removed, got["g"].rounds) == (len(v), len(values) - len(v), rounds)
    assert abs(got["g"].mean - v.mean()) < 1e-9
    assert (got["small"].kept, got["small"].rounds) == (2, 0)
    assert (got["flat"].kept, got["flat"].std) == (3, 0.0)


def _drop_file(spark, frame, folder, name, scratch):
    """Add one Parquet file holding ``frame`` (pandas or Spark) to a dataset folder."""
    staging = os.path.join(scratch, f"staging-{name}-{uuid.uuid4().hex}")
    df = frame if hasattr(frame, "sparkSession") else spark.createDataFrame(frame)
    df.coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    shutil.copy(os.path.join(staging, part), os.path.join(folder, name + ".parquet"))


def test_stream_restart_gives_the_batch_result(spark, scratch):
    source = os.path.join(data_root(), "odd")
    data = os.path.join(scratch, "data")
    feed = spark.read.parquet(os.path.join(source, "weather_description.parquet")).toPandas()
    first, second = feed.iloc[: len(feed) // 2], feed.iloc[len(feed) // 2 :]
    target = os.path.join(data, "weather_description.parquet")
    os.makedirs(target)
    _drop_file(spark, first, target, "part-a", scratch)
    out = os.path.join(scratch, "out")
    _run(jobs.start_daily_clear_hours(spark, data, out))
    # rows arriving after a restart are picked up from the checkpoint onwards
    _drop_file(spark, second, target, "part-b", scratch)
    _run(jobs.start_daily_clear_hours(spark, data, out))
    _run(jobs.start_daily_clear_hours(spark, data, out))
    got = jobs.daily_clear_hours_table(spark, out).toPandas().sort_values(["city", "date"]).reset_index(drop=True)
    whole = jobs.daily_clear_hours_table(spark, _single_run(spark, source)).toPandas()
    whole = whole.sort_values(["city", "date"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, whole, check_dtype=False)
    from stratus.functions.time import seconds_between
    from stratus.operators.temporal import valid_times

    raw = valid_times(spark.read.parquet(os.path.join(source, "weather_description.parquet")))
    late_raw = raw.where((F.col("weather_description") == "sky is clear") & (seconds_between("ingested_at", "time") > 172800))
    assert spark.read.parquet(os.path.join(out, "late_rows")).count() == late_raw.count()


def _run(queries):
    for q in queries:
        q.awaitTermination()


def _single_run(spark, source):
    out = tempfile.mkdtemp(prefix="stratus-test-whole-")
    _run(jobs.start_daily_clear_hours(spark, source, out))
    return out


def test_ingest_with_compaction_equals_the_batch_curation(spark, scratch):
    from stratus.plans.quality import curate_observations

    source = os.path.join(data_root(), "odd")
    data = os.path.join(scratch, "feeds")
    halves = {}
    split = F.abs(F.xxhash64("datetime", "city", "ingested_at")) % 2 == 0
    for feed in ("temperature", "pressure", "humidity", "weather_description"):
        frame = spark.read.parquet(os.path.join(source, f"{feed}.parquet"))
        os.makedirs(os.path.join(data, f"{feed}.parquet"))
        halves[feed] = (frame.where(split), frame.where(~split))
        _drop_file(spark, halves[feed][0], os.path.join(data, f"{feed}.parquet"), "part-a", scratch)
    out = os.path.join(scratch, "ingest")
    _run(jobs.start_ingest(spark, data, out))
    covered = jobs.compact_ingest(spark, out, stream_stopped=True)
    assert set(covered) == {"temperature", "pressure", "humidity", "weather_description"}
    for feed, (_, second) in halves.items():
        _drop_file(spark, second, os.path.join(data, f"{feed}.parquet"), "part-b", scratch)
    _run(jobs.start_ingest(spark, data, out))
    got = jobs.curated_table(spark, out)
    want = curate_observations(spark, source)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    jobs.compact_ingest(spark, out)
    jobs.compact_ingest(spark, out, stream_stopped=True)
    again = jobs.curated_table(spark, out)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
