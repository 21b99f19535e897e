"""Scoring of texts by an n-gram language model, run as a weighted backoff automaton.

A state stands for the last words read, as far as the training texts hold them
in that order. An arc reads one more word at its smoothed probability. Where a
state has no arc for a word, its failure arc leads to the state with one word
less, at the weight that smoothing leaves for unseen words.

The automaton of a whole corpus fits no machine, and no text needs all of it.
So documents are dealt out in blocks, each block asks for the counts of the
n-grams that it holds, and gets them back in the order of its own sorted n-grams
(a few bits each). It then builds the states and arcs that its texts can reach.
Counts are exchanged as packed arrays, one per block and shard of the n-grams; a
block names an n-gram once, so a frequent one weighs no more than a rare one.
"""

from __future__ import annotations

from math import isnan

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratus.llm.common import id_fold, mixed, packed, shuffle_partitions, spaced_words, table, unpacked, word_hashes

#: Hashes of the marks before the first and after the last word; no word is white space.
START, END = word_hashes([b" ", b"\n"])

COUNTS = T.StructType([
    T.StructField("shard", T.LongType()), T.StructField("block", T.LongType()),
    T.StructField("words", T.BinaryType()), T.StructField("word_counts", T.BinaryType()),  # uint64, uint32
    T.StructField("grams", T.BinaryType()), T.StructField("gram_counts", T.BinaryType()),  # uint32, uint32
])
TOTALS = T.StructType([
    T.StructField("shard", T.LongType()), T.StructField("block", T.LongType()), T.StructField("word_counts", T.BinaryType()), T.StructField("gram_counts", T.BinaryType()),
    *(T.StructField(name, T.LongType()) for name in ("tokens", "distinct", "once", "twice")),
])


class Grams:
    """The n-grams of some texts. Position i of level k holds the n-gram of k+1 words that ends there."""

    def __init__(self, texts: list[bytes | None], order: int, shards: int):
        words = [spaced_words(t) for t in texts]
        self.lengths = np.array([len(w) + 2 for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        tokens = np.full(int(self.lengths.sum()), END, np.uint64)
        place = np.arange(len(tokens)) - np.repeat(self.starts, self.lengths)
        inner = (place > 0) & (place < np.repeat(self.lengths, self.lengths) - 1)
        tokens[inner] = word_hashes([w for doc in words for w in doc])
        tokens[self.starts] = START
        self.place, self.shards = place, shards
        self.levels = []  # (distinct n-grams by shard, index of each position's n-gram among them)
        hashes = tokens
        for k in range(order):
            if k:
                hashes = np.concatenate([hashes[:1], mixed(hashes[:-1] * np.uint64(31) + tokens[1:])])
            distinct, at = np.unique(hashes[place >= k], return_inverse=True)
            by_shard = np.argsort(distinct % np.uint64(shards), kind="stable")
            rank = np.empty(len(distinct), np.int64)
            rank[by_shard] = np.arange(len(distinct))
            index = np.full(len(tokens), -1, np.int64)
            index[place >= k] = rank[at]
            self.levels.append((distinct[by_shard], index))

    def bounds(self, k: int) -> np.ndarray:
        return np.searchsorted(self.levels[k][0] % np.uint64(self.shards), np.arange(self.shards + 1, dtype=np.uint64))


def count_block(order: int, shards: int):
    """A block's n-grams and their counts in its training texts, one row per shard."""
    schema = to_arrow_schema(COUNTS)

    def run(block: pa.Table) -> pa.Table:
        grams = Grams(block["text"].to_pylist(), order, shards)
        trains = np.repeat(block["trains"].to_numpy(), grams.lengths)
        counts, bounds = [], [grams.bounds(k) for k in range(order)]
        for distinct, index in grams.levels:
            counts.append(np.bincount(index[trains & (index >= 0)], minlength=len(distinct)).astype(np.uint32))
        rows = []
        for s in range(shards):
            part = [slice(b[s], b[s + 1]) for b in bounds]
            # A shard tells its longer n-grams apart by the upper 32 bits of their hashes. They are sorted, so steps are small.
            high = np.concatenate([np.zeros(1, np.uint32), *((d[p] >> np.uint64(32)).astype(np.uint32) for (d, _), p in zip(grams.levels[1:], part[1:]))])
            rows.append({
                "shard": s, "block": block["block"][0].as_py(), "words": grams.levels[0][0][part[0]].tobytes(), "word_counts": packed(counts[0][part[0]]),
                "grams": packed(np.diff(high)), "gram_counts": packed(np.concatenate([counts[0][:0], *(c[p] for c, p in zip(counts[1:], part[1:]))])),
            })
        return pa.Table.from_pylist(rows, schema=schema)

    return run


def summed(keys: list[np.ndarray], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Distinct keys of all blocks, their total counts, and for each block the totals of its keys in its order."""
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, np.concatenate([unpacked(c, np.uint32) for c in counts]), len(distinct)).astype(np.uint32)
    return distinct, totals, [packed(x) for x in np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])]


def total_counts(shard: pa.Table) -> pa.Table:
    """Counts of one shard's n-grams over all blocks, for each block that asked, with the shard's share of the corpus figures."""
    words, totals, word_counts = summed([np.frombuffer(k, np.uint64) for k in shard["words"].to_pylist()], shard["word_counts"].to_pylist())
    _, _, gram_counts = summed([np.cumsum(unpacked(k, np.uint32), dtype=np.uint32) for k in shard["grams"].to_pylist()], shard["gram_counts"].to_pylist())
    predicted = totals[words != START]
    figures = [predicted.sum(), (predicted > 0).sum(), (predicted == 1).sum(), (predicted == 2).sum()]
    size = shard.num_rows
    return pa.table([shard["shard"], shard["block"], pa.array(word_counts, pa.binary()), pa.array(gram_counts, pa.binary()), *(pa.array([int(x)] * size, pa.int64()) for x in figures)], schema=to_arrow_schema(TOTALS))


class Automaton:
    """States, arcs and failure arcs that the texts of one block can reach.

    arcs[n][i] is the log10 weight of the arc that reads word i in a state of n words, NaN where there is none;
    failures[n][i] that of the failure arc of the state of n words before word i.
    """

    def __init__(self, grams: Grams, counts: list[np.ndarray], tokens: int, distinct: int, once: int, twice: int, strength: float):
        discount = once / (once + 2 * twice) if once and once + 2 * twice > once else 0.5
        at = [np.append(counts[k], np.uint32(0))[index] for k, (_, index) in enumerate(grams.levels)]  # index -1: no such n-gram
        unseen = discount * distinct / tokens if tokens else 1.0
        weight = np.where(at[0] > 0, (at[0] - discount) / max(tokens, 1), unseen)
        self.arcs, self.failures = [np.log10(weight)], [np.zeros(len(weight))]
        for k in range(1, len(at)):
            history = np.concatenate([[0], at[k - 1][:-1]]).astype(np.float64)
            weight = (at[k] + strength * weight) / (history + strength)
            self.arcs.append(np.where(at[k] > 0, np.log10(weight), np.nan))
            self.failures.append(np.log10(strength / (history + strength)))
        self.known = at[0] > 0

    def score(self, first: int, last: int) -> float:
        """log10 probability of the words first to last - 1, read from left to right."""
        arcs, failures = [a[first:last].tolist() for a in self.arcs], [f[first:last].tolist() for f in self.failures]
        known, longest = self.known[first:last].tolist(), len(arcs) - 1
        total, state = 0.0, min(1, longest)
        for i in range(last - first):
            while isnan(weight := arcs[state][i]):
                total += failures[state][i]
                state -= 1
            total += weight
            state = min(state + 1, longest) if known[i] else 0
        return total


def score_block(order: int, shards: int, strength: float, schema: pa.Schema):
    def run(block: pa.Table, totals: pa.Table) -> pa.Table:
        if not block.num_rows:
            return schema.empty_table()
        grams = Grams(block["text"].to_pylist(), order, shards)
        totals = totals.sort_by("shard")
        tokens, distinct, once, twice = (sum(totals[c].to_pylist()) for c in ("tokens", "distinct", "once", "twice"))
        counts = [np.concatenate([unpacked(c, np.uint32) for c in totals["word_counts"].to_pylist()])]
        bounds, parts = [grams.bounds(k) for k in range(1, order)], [[] for _ in range(1, order)]
        for s, raw in enumerate(totals["gram_counts"].to_pylist()):
            held, at = unpacked(raw, np.uint32), 0
            for part, b in zip(parts, bounds):
                part.append(held[at : at + b[s + 1] - b[s]])
                at += b[s + 1] - b[s]
        counts += [np.concatenate(p) for p in parts]
        automaton = Automaton(grams, counts, tokens, distinct, once, twice, strength)
        seen = counts[0][grams.levels[0][1]]
        base = np.log10((seen + 0.1) / (tokens + 0.1 * (distinct + 1)))
        firsts, ends = grams.starts + 1, grams.starts + grams.lengths
        return pa.table([
            block["id"], pa.array(grams.lengths - 1), pa.array([int((seen[a:b] > 0).sum()) for a, b in zip(firsts, ends)], pa.int64()),
            pa.array([tokens] * block.num_rows, pa.int64()), pa.array([float(base[a:b].sum()) for a, b in zip(firsts, ends)]),
            pa.array([automaton.score(a, b) for a, b in zip(firsts, ends)], pa.float64()), block["trains"],
        ], schema=schema)

    return run


def score_texts(docs: DataFrame, trains: Column, order: int = 3, strength: float = 5.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which `trains` holds (null: does not).

    One row per document: id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by single tokens with 0.1 added to each count), score (by the model) and trains.
    Null and empty texts are an end alone; repeated documents are scored, and counted, one by one. Without
    training texts, every token has the probability of an unseen one, which is then 1 in the model.

    Single tokens are smoothed by absolute discounting, whose discounts go to unseen words as one class. An n-gram's
    probability is (count + strength * that of its last n-1 words) / (count of its history + strength).
    Counts of longer n-grams may mix two that agree in about 40 bits of their hashes; those of words may not.
    """
    partitions = shuffle_partitions(docs.sparkSession)
    blocks = shards = 2 * partitions
    schema = T.StructType([
        T.StructField("id", docs.schema[id_column].dataType), *(T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")),
        T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType()), T.StructField("trains", T.BooleanType()),
    ])
    block = docs.select(
        F.pmod(F.xxhash64(F.col(id_column).cast("string"), text_column), F.lit(blocks)).alias("block"),
        F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"),
    )
    totals = block.groupBy("block").applyInArrow(count_block(order, shards), COUNTS).groupBy("shard").applyInArrow(total_counts, TOTALS)
    return block.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score_block(order, shards, strength, to_arrow_schema(schema)), schema)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to a model of nine tenths of the documents; the others are held out."""
    scored = score_texts(table(spark, data_dir, "documents"), id_fold(F.col("doc_id"), 10) != 0)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
