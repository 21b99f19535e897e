"""Aggregate expressions shared by the statistics jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def metric_summary(metrics: Sequence[str]) -> list[Column]:
    """Mean, sample standard deviation, minimum and maximum of each metric.

    Each metric skips its own NULLs; the standard deviation of one value is
    NULL, and a group with no value for a metric gets NULLs for it.
    """
    exprs: list[Column] = []
    for m in metrics:
        exprs += [
            F.avg(m).alias(f"avg_{m}"),
            F.stddev_samp(m).alias(f"std_{m}"),
            F.min(m).alias(f"min_{m}"),
            F.max(m).alias(f"max_{m}"),
        ]
    return exprs
