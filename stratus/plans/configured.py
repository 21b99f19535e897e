"""Reports described in a configuration file, so that a new one needs no new code.

The file is a JSON object with one entry per report, named by its key::

    "midday_warmth": {"metric": "temperature", "place": "country", "period": "year", "statistic": "avg",
                      "hours": [12, 15], "months": [6, 9]}

``hours`` and ``months`` are the first and last local ones that count; without them, all do. ``reports.json``
beside this module holds the standard reports.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.stations import attach_country
from stratus.operators.temporal import localize, valid_times
from stratus.plans.sql_snippets import PARSED_TIME, local_time
from stratus.sources.feeds import NUMERIC_FEEDS, read_feed, read_registry, read_zones

STANDARD_REPORTS = Path(__file__).with_name("reports.json")

PERIOD_START = {"day": F.to_date, "month": lambda time: F.trunc(time, "month"), "year": lambda time: F.trunc(time, "year")}
STATISTICS = {"avg": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
CHOICES = {"metric": NUMERIC_FEEDS, "place": ("city", "country"), "period": tuple(PERIOD_START), "statistic": tuple(STATISTICS)}


@dataclass(frozen=True)
class Report:
    name: str
    metric: str
    place: str
    period: str
    statistic: str
    hours: tuple[int, int] = (0, 23)
    months: tuple[int, int] = (1, 12)

    def __post_init__(self):
        for setting, choices in CHOICES.items():
            if getattr(self, setting) not in choices:
                raise ValueError(f"report {self.name!r}: unknown {setting} {getattr(self, setting)!r}; expected one of {choices}")
        for setting, (low, high) in {"hours": (0, 23), "months": (1, 12)}.items():
            first, last = getattr(self, setting)
            if not low <= first <= last <= high:
                raise ValueError(f"report {self.name!r}: {setting} must be a first and a last one from {low} to {high}")

    def group(self) -> Column:
        """The report's name, statistic and period for a reading that it counts, else NULL."""
        counts = F.col("hour").between(*self.hours) & F.col("month").between(*self.months)
        start = PERIOD_START[self.period](F.col("datetime_local"))
        return F.when(counts, F.struct(F.lit(self.name).alias("report"), F.lit(self.statistic).alias("statistic"), start.alias("period_start")))


def read_reports(path: str | Path) -> list[Report]:
    """The reports of a configuration file; anything unknown in it is an error."""
    return [Report(name, **settings) for name, settings in json.loads(Path(path).read_text("utf-8")).items()]


def configured_reports(spark: SparkSession, data_dir: str, config: str | Path = STANDARD_REPORTS) -> DataFrame:
    """Compute all reports of a configuration file: report, place, period_start (local), value.

    Readings without a valid time, zone or value don't count. A city listed in several countries counts in each,
    and cities without a country form one group. All reports on a metric and kind of place
    share one scan of its feed and one exchange.
    """
    kinds = defaultdict(list)
    for report in read_reports(config):
        kinds[report.metric, report.place].append(report)
    zones, registry = read_zones(spark, data_dir), read_registry(spark, data_dir)
    results = []
    for (metric, place), reports in kinds.items():
        readings = localize(valid_times(read_feed(spark, data_dir, metric)).where(F.col(metric).isNotNull()), zones, how="inner")
        if place == "country":
            readings = attach_country(readings, registry)
        groups = readings.select(F.col(place).alias("place"), metric, F.explode(F.array_compact(F.array(*(r.group() for r in reports)))).alias("group"))
        used = sorted({r.statistic for r in reports})
        summary = groups.groupBy("group", "place").agg(F.count("*").alias("n"), *(STATISTICS[s](metric).alias(s) for s in used))
        value = F.coalesce(*(F.when(F.col("group.statistic") == s, F.col(s)) for s in used))
        results.append(summary.select("group.report", "place", "group.period_start", value.alias("value")))
    if not results:
        return spark.createDataFrame([], "report string, place string, period_start date, value double")
    return reduce(DataFrame.unionByName, results)


def _report_sql(name: str, metric: str, place: str, period: str, statistic: str, where: str = "true") -> str:
    countries = "LEFT JOIN (SELECT City AS city, Country AS country FROM city_attributes) USING (city)" if place == "country" else ""
    return f"""
SELECT '{name}' AS report, {place} AS place, CAST(date_trunc('{period}', local) AS DATE) AS period_start, {statistic}({metric}) AS value
FROM (SELECT city, {metric}, {local_time()} AS local
      FROM (SELECT *, {PARSED_TIME} AS time FROM {metric}) JOIN city_timezones USING (city)
      WHERE time IS NOT NULL AND timezone IS NOT NULL AND {metric} IS NOT NULL) {countries}
WHERE {where} GROUP BY ALL"""


# DuckDB statement of the standard reports.
CONFIGURED_REPORTS_SQL = " UNION ALL ".join(
    [
        _report_sql("midday_warmth", "temperature", "country", "year", "avg", "hour(local) BETWEEN 12 AND 15 AND month(local) BETWEEN 6 AND 9"),
        _report_sql("pressure_spread", "pressure", "city", "month", "stddev_samp"),
        _report_sql("daily_peak", "temperature", "city", "day", "max"),
        _report_sql("night_humidity", "humidity", "country", "month", "avg", "hour(local) BETWEEN 0 AND 5"),
    ]
)
