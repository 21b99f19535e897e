"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by three fast Hadamard transforms with random signs, and
hashed to the nearest vertex of the cross-polytope: the axis on which it is
longest, and its direction there. A few such hashes make a bucket. Every vector
also enters the buckets of its second-best vertices (multiprobe). Vectors that
share a bucket are compared exactly. More hashes make buckets smaller and chances
to meet rarer, so the number of tables grows with them.

A pair may share several buckets, so it counts in the first of them alone. Large
buckets are cut into chunks, and pairs of chunks are compared by different
tasks. Equal vectors are one vector with a weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratus.llm.common import checkpointed, shuffle_partitions, table
from stratus.llm.components import connected_components

#: Vectors of a bucket that one task compares with as many others at a time.
CHUNK = 1024


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, whose length is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(rows), width)
        half *= 2
    return rows / np.sqrt(width)


def buckets(unit: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Bucket numbers of each vector: per table its own, then one for each hash taken at its second-best vertex."""
    width = 1 << max(1, (unit.shape[1] - 1).bit_length())
    padded = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
    out = []
    for t in range(tables):
        vertices = []
        for h in range(hashes):
            turned = padded
            for signs in np.random.default_rng([t, h]).choice([-1.0, 1.0], (3, width)):
                turned = hadamard(turned * signs)
            best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            vertices.append(2 * best + (np.take_along_axis(turned, best, axis=1) < 0))
        own = sum(v[:, 0] * (2 * width) ** h for h, v in enumerate(vertices))
        codes = [own, *(own + (v[:, 1] - v[:, 0]) * (2 * width) ** h for h, v in enumerate(vertices))]
        out += [c * tables + t for c in codes]
    return np.stack(out, axis=1).astype(np.int64)


def tables_for(recall: float, threshold: float, width: int, hashes: int) -> int:
    """How many tables bring that share of pairs just at the threshold together, from trials with random pairs."""
    trials, pairs = 16, max(200, (1 << 17) // width)
    x, y = np.random.default_rng(width).standard_normal((2, pairs, width))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(axis=1)[:, None] * x
    y = threshold * x + math.sqrt(max(0.0, 1 - threshold**2)) * y / np.maximum(np.linalg.norm(y, axis=1), 1e-300)[:, None]
    a, b = (buckets(v, trials, hashes).reshape(pairs, trials, -1) for v in (x, y))
    meet = (a[..., :, None] == b[..., None, :]).any(axis=(2, 3)).mean()
    return 1 if meet == 1 else math.ceil(math.log(1 - recall) / math.log(1 - max(meet, 1 / (pairs * trials))))


def compare(threshold: float, schema: pa.Schema):
    """For the buckets of one shard: each vector's links that no earlier bucket has counted, and a smallest linked vector."""

    def groups(rows: pa.Table) -> Iterator[tuple]:
        bucket, i, j, node, copies, chunk = (rows[c].to_numpy() for c in ("bucket", "i", "j", "node", "copies", "chunk"))
        order = np.lexsort((node, chunk, j, i, bucket))
        key = np.stack([bucket, i, j], axis=1)[order]
        edges = np.append(np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1))), len(order))
        vectors, codes = rows["unit"].to_pylist(), rows["codes"].to_pylist()
        for a, b in zip(edges[:-1], edges[1:]):
            at = order[a:b]
            yield key[a], node[at], copies[at], chunk[at], np.frombuffer(b"".join(vectors[x] for x in at), np.float64).reshape(len(at), -1), np.frombuffer(b"".join(codes[x] for x in at), np.int64).reshape(len(at), -1)

    def run(rows: pa.Table) -> pa.Table:
        out = []
        for (bucket, i, j), node, copies, chunk, unit, codes in groups(rows):
            left = slice(0, int((chunk == i).sum())) if i != j else slice(0, len(node))
            right = slice(left.stop, len(node)) if i != j else left
            x, y = np.nonzero(unit[left] @ unit[right].T >= threshold)
            y = y + right.start
            x, y = (x[x < y], y[x < y]) if i == j else (x, y)
            if not len(x):
                continue
            first = np.full(len(x), np.iinfo(np.int64).max)
            for c in codes.T:  # the smallest bucket that both are in
                first = np.where((codes[y] == c[x][:, None]).any(axis=1), np.minimum(first, c[x]), first)
            new = first == bucket
            links = np.bincount(x[new], copies[y[new]], len(node)) + np.bincount(y[new], copies[x[new]], len(node))
            label = np.arange(len(node))
            while True:
                low = label.copy()
                np.minimum.at(low, x, label[y])
                np.minimum.at(low, y, label[x])
                low = low[low]
                if (low == label).all():
                    break
                label = low
            some = np.flatnonzero((links > 0) | (label != np.arange(len(node))))
            out.append((node[some], links[some].astype(np.int64), node[label[some]]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, tables: int = 8, recall: float = 0.999, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links between vectors with a cosine of at least `threshold`, computed in double precision.

    One row per row of the input: id (an integer), n_links (other rows linked directly) and component, the
    smallest id that links reach. Vectors that are null, zero, or hold nulls or values that aren't finite link with nothing. So
    do vectors of different lengths. Repeated rows link with each other. Equal vectors are told by a 64-bit hash.

    A bucket joins as many hashes as keep buckets small at the number of vectors. There are at least `tables` tables, and
    as many more as it takes to find about `recall` of the pairs just at the threshold, whatever the number of vectors.
    Of closer pairs more are found; none below the threshold is ever linked.
    """
    row = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    row = row.withColumn("node", F.when(sound, F.xxhash64("vector")))
    distinct = checkpointed(row.where("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.any_value("vector").alias("vector")))

    count, widest = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    hashes = max(1, round(math.log(max(count, 2)) / math.log(2 * max(widest or 2, 2))))
    tables = max(tables, tables_for(recall, threshold, max(widest or 2, 2), hashes))

    hashed_type = T.StructType([T.StructField("node", T.LongType()), T.StructField("copies", T.LongType()), T.StructField("unit", T.BinaryType()), T.StructField("codes", T.BinaryType()), T.StructField("buckets", T.ArrayType(T.LongType()))])
    hashed_arrow = to_arrow_schema(hashed_type)

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                matrix = part.column("vector").flatten().to_numpy().reshape(-1, length)
                matrix = matrix / np.abs(matrix).max(axis=1)[:, None]
                unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
                codes = buckets(unit, tables, hashes) * 4099 + length  # vectors of different lengths never meet
                yield pa.RecordBatch.from_arrays([
                    part.column("node"), part.column("copies"), pa.array([u.tobytes() for u in unit], pa.binary()),
                    pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(list(codes), pa.list_(pa.int64())),
                ], schema=hashed_arrow)

    hashed = distinct.select("node", "copies", "vector").mapInArrow(hash_vectors, hashed_type)
    entries = hashed.select("node", F.explode(F.array_distinct("buckets")).alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK)
    dealt = entries.join(sizes, "bucket").select("node", "bucket", F.pmod(F.xxhash64("node"), chunks).alias("chunk"), F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("other"))
    shards = 4 * shuffle_partitions(vectors.sparkSession)
    dealt = dealt.select("node", "bucket", "chunk", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"))
    dealt = dealt.join(hashed.drop("buckets"), "node").withColumn("shard", F.pmod(F.xxhash64("bucket", "i", "j"), F.lit(shards)))
    found_type = T.StructType([T.StructField(c, T.LongType()) for c in ("node", "links", "linked")])
    found = checkpointed(dealt.groupBy("shard").applyInArrow(compare(threshold, to_arrow_schema(found_type)), found_type))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    component = connected_components(found, "node", "linked")
    nodes = distinct.join(links, "node", "left").join(component, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"),
    )
    linked = row.select("id", "node").join(nodes, "node", "left")
    smallest = linked.where("node IS NOT NULL").groupBy("component").agg(F.min("id").alias("smallest"))
    return linked.join(smallest, "component", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("node").isNotNull(), F.col("smallest")).otherwise(F.col("id")).alias("component"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links and group; the group's smallest vec_id is the one to keep."""
    found = similar_vectors(table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))
