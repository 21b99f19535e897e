"""Shapes of the physical plans: what Spark runs, not just what it returns."""

import contextlib
import importlib
import io
import os

import pytest

from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = {
    "stratus.plans.clear_sky": ["daily_clear_hours", "clear_spring_cities", "spring_clear_day_ranking", "longest_clear_spell"],
    "stratus.plans.climate": ["city_monthly_stats", "country_daily_stats", "country_stats_rollup", "country_year_extremes",
                              "temperature_humidity_correlation", "top_cities_per_country_monthly", "city_yearly_summary"],
    "stratus.plans.excursion": ["excursion_leaders", "excursion_leaders_yoy"],
    "stratus.plans.quality": ["latest_readings", "curate_observations", "reading_completeness", "missing_hour_gaps"],
    "stratus.plans.series": ["condition_transitions", "rain_events", "rolling_24h_mean_temperature", "pressure_drop_alerts",
                             "gap_fill_interpolation"],
    "stratus.plans.stations": ["country_month_slice", "station_nearest_neighbors"],
    "stratus.plans.robust": ["outlier_flags", "approx_temperature_quantiles"],
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize(
    "module,name", [(m, n) for m, names in BATCH_JOBS.items() for n in names], ids=lambda v: str(v).rsplit(".", 1)[-1]
)
def test_no_python_evaluation(spark, odd, module, name):
    plan = plan_text(getattr(importlib.import_module(module), name)(spark, odd))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_dimensions_are_broadcast(spark, odd):
    from stratus.plans import climate, excursion

    for df in (climate.country_daily_stats(spark, odd), excursion.excursion_leaders(spark, odd)):
        plan = plan_text(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan


def test_excursion_reads_the_temperature_feed_once(spark, odd):
    from stratus.plans import excursion

    plan = plan_text(excursion.excursion_leaders(spark, odd))
    assert plan.count("temperature.parquet") == 1


def test_time_ranges_reach_the_scan(spark, odd):
    from stratus.plans import excursion, stations

    slice_plan = plan_text(stations.country_month_slice(spark, odd))
    assert "GreaterThanOrEqual(datetime,2017-09-01)" in slice_plan
    assert "LessThan(datetime,2017-10-01)" in slice_plan
    yearly = plan_text(excursion.excursion_leaders(spark, odd, year=2017))
    assert "GreaterThanOrEqual(datetime,2016-12-31)" in yearly


def test_scans_read_only_needed_columns(spark, odd):
    from stratus.plans import clear_sky

    plan = plan_text(clear_sky.clear_spring_cities(spark, odd))
    assert "ReadSchema: struct<datetime:string,city:string,weather_description:string>" in plan


def test_trailing_means_keep_running_totals(spark, odd):
    from stratus.plans import series

    # A frame that starts anew at every row is summed anew, so its cost would grow with the readings in a day.
    plan = plan_text(series.rolling_24h_mean_temperature(spark, odd))
    assert plan.count("specifiedwindowframe(") == plan.count("specifiedwindowframe(RangeFrame, unboundedpreceding$()") > 0
