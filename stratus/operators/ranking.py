"""Top-N per group, period-over-period rank comparison and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows within each group by ``order`` from 1 and keep the first ``n``.

    Written as ``row_number() <= n`` so Spark plans a group limit on both
    sides of the shuffle: each task forwards at most ``n`` rows per group,
    however large a group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def previous_rank(
    current: DataFrame,
    previous: DataFrame,
    keys: Sequence[str],
    rank_col: str,
    prev_rank_col: str,
    guard: str | None = None,
) -> DataFrame:
    """Attach the rank a row with the same ``keys`` had in ``previous``.

    Left join: rows absent from ``previous`` get NULL, and several matches
    give one row each. Rows whose ``guard`` column is NULL never match.
    """
    prev = previous.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col(rank_col).alias(prev_rank_col))
    cond = [F.col(k) == F.col(f"_p_{k}") for k in keys]
    if guard is not None:
        cond.append(F.col(guard).isNotNull())
    joined = current.join(prev, cond, "left")
    return joined.drop(*[f"_p_{k}" for k in keys])


def ordered_preview(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """The first ``rows`` rows by ascending ``keys`` (NULLs first), as one sorted frame."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(rows)
