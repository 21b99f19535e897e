"""Every analysis that has a DuckDB statement beside it returns the same rows.

Statements are found by name: ``<NAME>_SQL`` in a plans module checks the
function ``<name>(spark, data_dir)`` of the same module.
"""

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows

MODULES = [
    "stratus.plans.analogs",
    "stratus.plans.clear_sky",
    "stratus.plans.climate",
    "stratus.plans.configured",
    "stratus.plans.country_stats",
    "stratus.plans.excursion",
    "stratus.plans.history",
    "stratus.plans.month_report",
    "stratus.plans.network",
    "stratus.plans.quality",
    "stratus.plans.robust",
    "stratus.plans.series",
    "stratus.plans.stations",
    "stratus.plans.sunshine",
    "stratus.plans.zone_filling",
    "stratus.streaming.jobs",
]

# Statements that state an exact count where the analysis may approximate.
APPROXIMATE = {"approx_distinct_reporting_hours"}


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if name in APPROXIMATE or not hasattr(mod, name):
                    continue
                yield pytest.param(mod, name, getattr(mod, attr), id=f"{mod_name.rsplit('.', 1)[-1]}.{name}")


@pytest.mark.parametrize("mod,name,sql", list(_cases()))
def test_matches_sql_on_odd_rows(spark, mod, name, sql):
    data_dir = os.path.join(data_root(), "odd")
    ordered = "ORDER BY" in sql.upper().split(")")[-1]
    assert_same_rows(getattr(mod, name)(spark, data_dir), sql, data_dir, rel=1e-9, abs_=1e-7, ordered=ordered)
