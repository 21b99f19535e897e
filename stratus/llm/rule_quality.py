"""Text quality by a sparse ensemble of rules.

Small boosted trees over text statistics propose rules: every path from a root
to a node is a conjunction of thresholds. A logistic regression with a lasso
penalty keeps the few rules that matter and weighs them. The rules are then
compiled into a Spark column expression, so all texts are scored without Python.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import id_fold, table

#: A rule is a tuple of conditions (statistic, whether above, threshold).
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; those of a null or empty text are those of no words."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, "\\s+"), lambda w: w != "")
    count = F.greatest(F.size(words), F.lit(1))
    share = lambda kept: F.length(F.regexp_replace(text, kept, "")) / chars
    return {
        "words": F.size(words).cast("double"), "word_length": chars / count, "distinct_words": F.size(F.array_distinct(words)) / count,
        "upper": share("[^\\p{Lu}]+"), "digits": share("[^\\p{N}]+"), "symbols": share("[\\p{L}\\p{N}\\s.,;:'\"?()-]+"), "stops": share("[^.,;:?]+"),
        "lines": F.length(F.regexp_replace(text, "[^\\n]+", "")) / count,
    }


def best_split(column: np.ndarray, residual: np.ndarray, weight: np.ndarray, least: int) -> tuple[float, float]:
    """Gain and threshold of the best split of one statistic, among its quantiles."""
    cuts = np.unique(np.quantile(column, np.linspace(0, 1, 34)[1:-1]))
    at = np.searchsorted(cuts, column, side="left")
    sums, weights, counts = (np.cumsum(np.bincount(at, w, len(cuts) + 1))[:-1] for w in (residual, weight, np.ones(len(at))))
    total, all_weight = residual.sum(), weight.sum()
    gain = sums**2 / (weights + 1) + (total - sums) ** 2 / (all_weight - weights + 1) - total**2 / (all_weight + 1)
    gain[(counts < least) | (len(column) - counts < least)] = -1
    best = int(np.argmax(gain))
    return float(gain[best]), float(cuts[best])


def grow(data: np.ndarray, names: list[str], residual, weight, rows: np.ndarray, path: Rule, depth: int, least: int) -> list[tuple[Rule, np.ndarray, float]]:
    """All nodes below the root of a tree as (rule, its rows, its value); leaves have values."""
    value = float(residual[rows].sum() / (weight[rows].sum() + 1))
    split = max(((*best_split(data[rows, k], residual[rows], weight[rows], least), k) for k in range(len(names))), default=(0, 0, 0)) if depth and len(rows) >= 2 * least else (0, 0, 0)
    if split[0] <= 1e-6:
        return [(path, rows, value)]
    _, cut, k = split
    above = data[rows, k] > cut
    nodes = [(path, rows, math.nan)] if path else []
    return nodes + [n for up in (False, True) for n in grow(data, names, residual, weight, rows[above == up], (*path, (names[k], up, cut)), depth - 1, least)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_rules(data: np.ndarray, names: list[str], labels: np.ndarray, trees: int = 20, depth: int = 3, rate: float = 0.3, penalty: float = 0.002, steps: int = 600) -> tuple[float, dict[Rule, float]]:
    """Intercept and weighted rules. Labels of one kind only, or none, give that kind's share (a half) and no rules."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    intercept = math.log(share / (1 - share))
    if not 0 < labels.sum() < len(labels):
        return intercept, {}
    margin, rules = np.full(len(labels), intercept), {}
    for _ in range(trees):
        p = sigmoid(margin)
        for rule, rows, value in grow(data, names, labels - p, p * (1 - p), np.arange(len(labels)), (), depth, max(5, len(labels) // 500)):
            if rule:
                rules[rule] = rows
            if not math.isnan(value):
                margin[rows] += rate * value
    matrix = np.zeros((len(labels), len(rules)), np.float32)
    for column, rows in enumerate(rules.values()):
        matrix[rows, column] = 1
    weights, ahead, momentum = np.zeros(len(rules)), np.zeros(len(rules)), 1.0
    step = 4 * len(labels) / max(np.linalg.norm(matrix, 2) ** 2, 1)
    for _ in range(steps):  # accelerated proximal gradient
        error = (sigmoid(matrix @ ahead + intercept) - labels) / len(labels)
        new = ahead - step * (matrix.T @ error)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        intercept -= 2 * error.sum()
        faster = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / faster * (new - weights), new, faster
    return float(intercept), {rule: float(w) for rule, w in zip(rules, weights) if w}


def rule_score(intercept: float, rules: dict[Rule, float]) -> Column:
    """The ensemble as a column expression over statistics columns: a probability."""
    holds = lambda rule: reduce(Column.__and__, ((F.col(name) > cut) if above else (F.col(name) <= cut) for name, above, cut in rule))
    margin = reduce(Column.__add__, (F.when(holds(rule), w).otherwise(0.0) for rule, w in rules.items()), F.lit(intercept))
    return 1 / (1 + F.exp(-margin))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", most_labels: int = 20_000) -> DataFrame:
    """The documents, in a struct column `doc`, with the probability that their label is 1 as `score`.

    `labels` says which documents to learn from. At most `most_labels` of them, chosen by a hash of their ids, are
    fitted; null labels and ids don't count, and of several labels of a document the mean does. Null and empty texts
    are scored by the statistics of no words.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(F.avg(label_column).alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(most_labels)
    sample = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(known), "id")
    statistics = text_statistics(F.col("text"))
    rows = np.array([list(r) for r in sample.select("label", *(c.alias(n) for n, c in statistics.items())).collect()], float).reshape(-1, len(statistics) + 1)
    rows = rows[np.lexsort(rows.T)]  # the same model whatever order the rows come in
    intercept, rules = fit_rules(rows[:, 1:], list(statistics), (rows[:, 0] >= 0.5).astype(float))
    measured = docs.select(F.struct("*").alias("doc"), *(c.alias(n) for n, c in text_statistics(F.col(text_column)).items()))
    return measured.select("doc", rule_score(intercept, rules).alias("score"))


#: Documents that score lower are taken for junk.
KEEP_FROM = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels of four fifths of them."""
    labels = table(spark, data_dir, "labels").where(id_fold(F.col("doc_id"), 5) != 0)
    scored = score_quality(table(spark, data_dir, "documents"), labels)
    doc_id = F.col("doc.doc_id")
    return scored.select(doc_id.alias("doc_id"), (id_fold(doc_id, 5) == 0).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
