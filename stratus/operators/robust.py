"""Robust and iterative statistics per group, without a task per group.

Readings are first reduced to counts per distinct value. Medians are exact
percentiles of these counts, and iterative trimming runs on them alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAD_SCALE = 1.4826


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder when one is set.

    The folder comes from ``spark.checkpoint.dir``, which on a cluster names
    shared storage; without it the frame is returned as is.
    """
    folder = df.sparkSession.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return materialise(df, folder)


def materialise(df: DataFrame, folder: str | None) -> DataFrame:
    """``df`` checkpointed into ``folder``, or unchanged when there is no folder."""
    if not folder:
        return df
    df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def value_counts(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """``group, v, n``: how often each value occurs in each group.

    Readings are rounded when they are taken, so a busy station adds counts here, not rows.
    """
    return rows.groupBy(*group, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))


def robust_z_scores(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Add ``median``, ``mad`` and ``robust_z = (value - median) / (1.4826 * mad)``.

    ``mad`` is the median absolute deviation from the group median;
    ``robust_z`` is NULL when ``mad`` is 0. Rows with a NULL group column are dropped.
    """
    group = list(group)
    counts = value_counts(rows, group, value)
    medians = counts.groupBy(*group).agg(F.percentile("v", F.lit(0.5), F.col("n")).alias("median"))
    deviation = F.abs(F.col("v") - F.col("median"))
    spreads = counts.join(medians, group).groupBy(*group, "median").agg(F.percentile(deviation, F.lit(0.5), F.col("n")).alias("mad"))
    z = F.when(F.col("mad") != 0, (F.col(value) - F.col("median")) / (F.lit(MAD_SCALE) * F.col("mad")))
    return rows.join(spreads, group).withColumn("robust_z", z)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _summary(values: Column) -> Column:
    """``values`` (pairs of value and count) with their number, mean and sample standard deviation."""

    def total(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda done, x: done + term(x) * x["n"])

    def spread(s: Column) -> Column:
        squares = total(lambda x: (x["v"] - s["mean"]) * (x["v"] - s["mean"]))
        std = F.when(s["kept"] > 1, F.sqrt(squares / (s["kept"] - 1)))
        return F.struct(values.alias("values"), s["kept"].alias("kept"), s["mean"].alias("mean"), std.alias("std"))

    count = total(lambda x: F.lit(1.0))
    return _with(F.struct(count.alias("kept"), (total(lambda x: x["v"]) / count).alias("mean")), spread)


def iterative_trim(rows: DataFrame, group: Sequence[str], value: str, k: float = 3.0) -> DataFrame:
    """Per group, repeatedly drop values beyond ``k`` sample standard deviations
    of the remaining mean until a round drops nothing, fewer than 3 values
    remain, or the standard deviation is 0 or NULL.

    Returns ``group, kept, removed, mean, std, rounds``. The rows are read once and reduced to
    counts per value; all rounds of a group then run on its counts, within one expression.
    """
    group = list(group)
    pairs = value_counts(rows, group, value).groupBy(*group).agg(
        F.sum("n").alias("total"), F.array_sort(F.collect_list(F.struct(F.col("v").cast("double").alias("v"), "n"))).alias("values")
    )

    def state(summary: Column, rounds: Column, done: Column) -> Column:
        return F.struct(summary.alias("now"), rounds.cast("int").alias("rounds"), F.coalesce(done, F.lit(True)).alias("done"))

    def finished(summary: Column) -> Column:
        return (summary["kept"] < 3) | summary["std"].isNull() | (summary["std"] == 0)

    def trim(before: Column) -> Column:
        now = before["now"]
        left = F.filter(now["values"], lambda x: F.abs(x["v"] - now["mean"]) <= k * now["std"])
        return _with(left, lambda kept: F.when(F.size(kept) == F.size(now["values"]), state(now, before["rounds"], F.lit(True))).otherwise(
            _with(_summary(kept), lambda after: state(after, before["rounds"] + 1, finished(after)))
        ))

    first = _with(_summary(F.col("values")), lambda s: state(s, F.lit(0), finished(s)))
    # every round but the last drops a value, so there are no more rounds than values
    last = F.aggregate(F.sequence(F.lit(1), F.size("values")), first, lambda before, _: F.when(before["done"], before).otherwise(trim(before)))
    return pairs.select(*group, "total", last.alias("last")).select(
        *group,
        F.col("last.now.kept").cast("long").alias("kept"),
        (F.col("total") - F.col("last.now.kept").cast("long")).alias("removed"),
        F.col("last.now.mean").alias("mean"),
        F.col("last.now.std").alias("std"),
        F.col("last.rounds").alias("rounds"),
    )
