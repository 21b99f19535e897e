"""Hard negatives for embedding training, from an R-tree over all vectors.

The tree is packed by sort-tile-recursive: rows are cut into subtrees by label and
first coordinate, and each subtree sorts and slices its rows by one coordinate after
another until a slice fits a leaf. For a query and the bounding box of a node, each
coordinate adds an interval to the inner product, so the box has a lowest and a
highest score. A best-first queue opens the most promising box, and drops boxes
outside the wanted window of scores or strictly below the k-th best found.

Spark deals subtrees to tasks. A task loads one subtree and lets the queries
stream past it in batches that share a queue, so memory doesn't grow with their
number. Scores are integers and exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratus.llm.common import checkpointed, mixed, shuffle_partitions, table

#: Most rows of a subtree, which one task holds; rows of a leaf; nodes below an inner node; coordinates that slice.
SUBTREE, LEAF, FANOUT, SLICED = 1 << 19, 256, 16, 4
#: Queries that share a queue.
TOGETHER = 1024
LEAST, MOST = -(1 << 63), (1 << 63) - 1
#: Largest component: with it, scores of vectors of up to a few thousand components fit a long.
LARGEST = float(1 << 24)


def tiles(vectors: np.ndarray, rows: np.ndarray, coordinates: list[int]) -> Iterator[np.ndarray]:
    """The rows cut into leaves: sorted and sliced by the first coordinate, each slice by the next."""
    if len(rows) <= LEAF:
        yield rows
        return
    leaves = -(-len(rows) // LEAF)
    per_slice = LEAF * math.ceil(leaves / math.ceil(leaves ** (1 / len(coordinates))))
    rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    for a in range(0, len(rows), per_slice):
        yield from tiles(vectors, rows[a : a + per_slice], coordinates[1:] or coordinates)


def narrow(vectors: np.ndarray) -> bytes:
    """Integers in the fewest bytes that hold them all."""
    largest = int(np.abs(vectors).max(initial=0))
    return vectors.astype(next(k for k, most in (("<i2", 1 << 15), ("<i4", 1 << 31), ("<i8", 1 << 63)) if largest < most)).tobytes()


def widened(raw: bytes, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(raw, f"<i{len(raw) // (rows * width)}").reshape(rows, width)


class Subtree:
    """A packed tree in memory: per level, from the leaves up, its nodes' lowest and highest corners and labels."""

    def __init__(self, leaves: list[tuple[list, list, np.ndarray]]):
        self.ids, self.labels = [np.array(x[0], np.int64) for x in leaves], [np.array(x[1], np.int64) for x in leaves]
        self.vectors = [x[2] for x in leaves]
        low, high = np.array([v.min(axis=0) for v in self.vectors], np.int64), np.array([v.max(axis=0) for v in self.vectors], np.int64)
        first, last = np.array([x.min() for x in self.labels]), np.array([x.max() for x in self.labels])
        self.levels = [(low, high, first, last)]
        while len(low) > 1:
            cuts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            first, last = np.minimum.reduceat(first, cuts), np.maximum.reduceat(last, cuts)
            self.levels.append((low, high, first, last))
        self.largest = int(max(np.abs(low).max(initial=0), np.abs(high).max(initial=0)))

    def best(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> tuple[np.ndarray, ...]:
        """(query, id, score) of the k best rows of each query within its window, ties by smaller id.

        With `same`, only rows of the query's label count, otherwise only those of other labels. Rows with the
        query's own id never count.
        """
        # Numbers are exact in the narrowest type that holds every sum of products.
        most = int(np.abs(vectors).sum(axis=1).max(initial=0)) * self.largest
        kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
        vectors, kth, high = vectors.astype(kind), low.astype(kind), high.astype(kind)
        positive, negative = np.maximum(vectors, 0), np.minimum(vectors, 0)
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)]
        queue: list[tuple] = []

        def enqueue(level: int, nodes: slice) -> None:
            lowest, highest, first, last = (x[nodes] for x in self.levels[level])
            lowest, highest = lowest.T.astype(kind), highest.T.astype(kind)
            top, bottom = positive @ highest + negative @ lowest, positive @ lowest + negative @ highest
            mine = labels[:, None]
            fits = (first <= mine) & (mine <= last) if same else (first != mine) | (last != mine)
            fits &= (bottom <= high[:, None]) & (top >= kth[:, None])
            for i in np.flatnonzero(fits.any(axis=0)):
                asks = np.flatnonzero(fits[:, i])
                promise = np.minimum(top[asks, i], high[asks]).max()
                heapq.heappush(queue, (-promise, level, nodes.start + int(i), asks, top[asks, i]))

        enqueue(len(self.levels) - 1, slice(0, len(self.levels[-1][0])))
        while queue:
            _, level, node, asks, top = heapq.heappop(queue)
            asks = asks[top >= kth[asks]]
            if not len(asks):
                continue
            if level:
                enqueue(level - 1, slice(node * FANOUT, min((node + 1) * FANOUT, len(self.levels[level - 1][0]))))
                continue
            scores = vectors[asks] @ self.vectors[node].T.astype(kind)
            alike = self.labels[node] == labels[asks, None]
            counts = (scores >= kth[asks, None]) & (scores <= high[asks, None]) & (alike if same else ~alike) & (self.ids[node] != ids[asks, None])
            q, row = np.nonzero(counts)
            if not len(q):
                continue
            query, hit, score = (np.concatenate(x) for x in zip(found, (asks[q], self.ids[node][row], scores[q, row])))
            order = np.lexsort((hit, -score, query))
            query, hit, score = query[order], hit[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            found = [x[place < k] for x in (query, hit, score)]
            full = place == k - 1
            kth[query[full]] = score[full]
        return found[0], found[1], found[2].astype(np.int64)


ROW = T.StructType([
    T.StructField("subtree", T.IntegerType()), T.StructField("query", T.BooleanType()), T.StructField("key", T.LongType()), T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("labels", T.ArrayType(T.LongType())), T.StructField("vectors", T.BinaryType()), T.StructField("low", T.ArrayType(T.LongType())), T.StructField("high", T.ArrayType(T.LongType())),
])


def pack_tree(rows: DataFrame, width: int, subtrees: int) -> DataFrame:
    """The leaves of the tree over rows (id, label, vector): one row per leaf, with the number of its subtree.

    Rows that repeat id, label and vector are one.
    """
    arrow = to_arrow_schema(ROW)

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        out, lengths = np.zeros((batch.num_rows, width), np.int64), batch.column("vector").value_lengths().to_numpy()
        out[np.arange(width) < lengths[:, None]] = batch.column("vector").flatten().to_numpy()
        return out

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("id").to_numpy(), b.column("label").to_numpy(), matrix(b)) for b in batches if b.num_rows]
        if not parts:
            return
        ids, labels, vectors = (np.concatenate(x) for x in zip(*parts))
        content = np.zeros(len(ids), np.uint64)
        for c in vectors.T:
            content = mixed(content * np.uint64(31) + c.astype(np.uint64))
        order = np.lexsort((content, ids, labels))
        again = np.zeros(len(ids), bool)
        again[order[1:]] = np.all([x[order[1:]] == x[order[:-1]] for x in (labels, ids, content)], axis=0)
        widest = np.argsort(-vectors.std(axis=0), kind="stable")[:SLICED].tolist()
        number = TaskContext.get().partitionId()
        for label in np.unique(labels):
            for leaf in tiles(vectors, np.flatnonzero((labels == label) & ~again), widest):
                yield pa.RecordBatch.from_pylist([{"subtree": number, "query": False, "ids": ids[leaf], "labels": labels[leaf], "vectors": narrow(vectors[leaf])}], schema=arrow)

    return rows.repartitionByRange(subtrees, "label", F.get("vector", F.lit(0)), "id").mapInArrow(pack, ROW)


def search_tree(tree: DataFrame, queries: DataFrame, width: int, subtrees: int, k: int, same: bool) -> DataFrame:
    """(key, window, id, score) of each query's k best rows per window of scores.

    Queries have the columns of the tree's rows, with one id and label, and `low` and `high` of each window.
    """
    result = T.StructType([T.StructField(c, T.LongType()) for c in ("key", "window", "id", "score")])
    arrow = to_arrow_schema(result)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, leaves, subtree = None, [], None
        for batch in batches:
            rows, asked = batch.to_pylist(), []
            for row in [*rows, None]:
                if asked and (row is None or row["subtree"] != number or len(asked) == TOGETHER):
                    subtree = subtree or Subtree(leaves)
                    yield answers(subtree, asked)
                    asked = []
                if row is None:
                    break
                if row["subtree"] != number:
                    number, leaves, subtree = row["subtree"], [], None
                if row["query"]:
                    asked.append(row)
                else:
                    leaves.append((row["ids"], row["labels"], widened(row["vectors"], len(row["ids"]), width)))

    def answers(subtree: Subtree, asked: list[dict]) -> pa.RecordBatch:
        windows = np.array([len(r["low"]) for r in asked])
        of = np.repeat(np.arange(len(asked)), windows)
        vectors = np.array([widened(r["vectors"], 1, width)[0] for r in asked], np.int64)[of]
        ids, labels = (np.array([r[c][0] for r in asked], np.int64)[of] for c in ("ids", "labels"))
        low, high = (np.array([x for r in asked for x in r[c]], np.int64) for c in ("low", "high"))
        query, hit, score = subtree.best(vectors, ids, labels, low, high, k, same)
        keys, window = np.array([r["key"] for r in asked], np.int64)[of], np.arange(len(of)) - (np.cumsum(windows) - windows)[of]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (keys[query], window[query], hit, score)], schema=arrow)

    held = tree.select("subtree", F.explode(F.array_distinct("labels")).alias("label")).distinct()
    if same:  # only subtrees that hold the query's label
        sent = queries.drop("subtree").withColumn("label", F.get("labels", F.lit(0))).join(held, "label")
    else:
        sent = queries.withColumn("subtree", F.explode(F.sequence(F.lit(0), F.lit(subtrees - 1))))
    both = tree.unionByName(sent.select(*ROW.names)).repartitionById(subtrees, F.col("subtree")).sortWithinPartitions("subtree", "query")
    found = both.mapInArrow(search, result)
    place = F.row_number().over(Window.partitionBy("key", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels whose score is close to the positive's.

    Components become floor(scale * x), and a score is the inner product with the anchor. Positives are the anchor's
    best other rows of its label. A negative scores from `least_percent` to `most_percent` of its positive. Higher
    scores come first, ties by smaller id. Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    `is_anchor` is a condition on the columns of `vectors`. Rows with a null id, label or vector, with null or
    non-finite components, or with components that reach 2^24 after scaling take no part. Rows that repeat
    wholly are one. Rows that share an id but differ are rows of their own, never positives or negatives of each other.
    Shorter vectors count as if filled up with zeros.
    """
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST)
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.forall(vector, sound)).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    count, width = rows.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()
    subtrees = max(shuffle_partitions(vectors.sparkSession), -(-2 * count // SUBTREE))
    tree = checkpointed(pack_tree(rows.drop("anchor"), width, subtrees))

    def as_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [narrow(np.pad(np.array(v, np.int64), (0, width - len(v)))) for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), batch.column("label"), pa.array(packed, pa.binary())], names=["key", "id", "label", "vectors"])

    anchors = rows.where("anchor").select(F.xxhash64("id", "label", "vector").alias("key"), "id", "label", "vector").dropDuplicates(["key"])
    anchors = checkpointed(anchors.mapInArrow(as_queries, "key long, id long, label long, vectors binary"))
    query = lambda frame, low, high: frame.select(
        F.lit(0).alias("subtree"), F.lit(True).alias("query"), "key", F.array("id").alias("ids"), F.array("label").alias("labels"), "vectors", low.alias("low"), high.alias("high"),
    )
    best = search_tree(tree, query(anchors, F.array(F.lit(LEAST)), F.array(F.lit(MOST))), width, subtrees, positives, same=True)
    best = checkpointed(best.select("key", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    bound = lambda name: F.transform("scores", lambda x: x[name])
    score = F.col("positive_score")
    lowest, highest = F.ceil((least_percent * score).cast("decimal(38,0)") / 100), F.floor((most_percent * score).cast("decimal(38,0)") / 100)
    windows = best.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("window", lowest.cast("long").alias("low"), highest.cast("long").alias("high")))).alias("scores"))
    close = search_tree(tree, query(anchors.join(windows, "key"), bound("low"), bound("high")), width, subtrees, negatives, same=False)
    return close.join(best, ["key", "window"]).join(anchors.select("key", F.col("id").alias("anchor_id")), "key").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding. Every seventh has its label moved on by one, as labels to be told apart."""
    vectors = table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)
