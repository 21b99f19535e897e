"""Similarity join of documents by the Jaccard similarity of their word n-grams.

The join follows prefix filtering. All documents order their n-grams by the same
rule, rarest first. Two sets can only be similar enough if their prefixes, the
rarest quarter or so of each, share an n-gram. Documents therefore meet by the
n-grams of their prefixes, and pairs are dropped early by their sizes (length
filter), by what can still follow the shared n-gram (positional filter), and by
how the n-grams after it spread over parts of the hash space (suffix filter).
The pairs that remain are verified on their whole sets, once each.

Equal sets are one node from the start. An n-gram that a single set holds can
match nothing, so after counting, only the shared ones travel on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratus.llm.common import checkpointed, mixed, run_hashes, shuffle_partitions, slices, spaced_words, table, word_hashes
from stratus.llm.components import connected_components

#: n-grams that a task gathers before it deals them out.
GATHERED = 2_000_000
#: Earlier n-grams of its prefix that each n-gram of a set carries along; a fixed number, so that long texts stay linear.
REMEMBERED = 16
#: Bit masks that put the nodes of an n-gram in different orders; the first of each order is tried with all the others.
PIVOTS = (0, -1, 0x5555555555555555, 0x3333333333333333)


def ngram_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams; of fewer words, the whole sequence is one."""
    return np.unique(run_hashes(words, min(n, len(words)))) if len(words) else np.zeros(0, np.uint64)


def node_of(grams: np.ndarray) -> int:
    """A 64-bit identity of a set of n-grams."""
    with np.errstate(over="ignore"):
        return int(mixed(np.array([mixed(grams).sum() * np.uint64(31) + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def deal_out(n: int, shards: int, schema: pa.Schema):
    """Sets of n-grams, dealt to shards by n-gram: per shard the nodes, how many n-grams each has there, and these."""

    def rows(docs: list[tuple], sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        nodes, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()], np.int64)
        grams = np.concatenate([*sets.values(), np.zeros(0, np.uint64)])
        shard, owner = (grams % np.uint64(shards)).astype(np.int64), np.repeat(np.arange(len(nodes)), sizes)
        order = np.argsort(shard, kind="stable")
        bounds = np.searchsorted(shard[order], np.arange(shards + 1))
        low, owner = (grams[order] // np.uint64(shards)).astype(np.uint32), owner[order]
        members: dict[int, list] = {}
        for doc in docs:
            members.setdefault(doc[1] % shards, []).append(doc)
        out = []
        for s in range(shards):
            part = slice(bounds[s], bounds[s + 1])
            held, counts = np.unique(owner[part], return_counts=True)
            if len(held) or s in members:
                out.append({"shard": s, "nodes": nodes[held].tobytes(), "counts": counts.astype(np.uint32).tobytes(), "grams": low[part].tobytes(), "docs": [dict(zip(("id", "node", "size"), d)) for d in members.get(s, [])]})
        return pa.RecordBatch.from_pylist(out, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, sets, gathered = [], {}, 0
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lo, hi in slices(texts):
                words = [spaced_words(t) for t in texts[lo:hi]]
                hashes = np.split(word_hashes([w for doc in words for w in doc]), np.cumsum([len(w) for w in words])[:-1])
                for doc, held in zip(ids[lo:hi], hashes):
                    grams = ngram_set(held, n)
                    node = node_of(grams)
                    docs.append((doc, node, len(grams)))
                    if len(grams) and node not in sets:
                        sets[node] = grams
                        gathered += len(grams)
                if gathered >= GATHERED:
                    yield rows(docs, sets)
                    docs, sets, gathered = [], {}, 0
        if docs:
            yield rows(docs, sets)

    return run


def joined_columns(table: pa.Table, *columns: tuple[str, type]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in columns]


def count_sets(shards: int, schema: pa.Schema):
    """For one shard: the n-grams that several nodes hold, with the number of nodes, dealt to shards by node."""

    def run(shard: pa.Table) -> pa.Table:
        number = shard["shard"][0].as_py()
        nodes, counts, grams = joined_columns(shard, ("nodes", np.int64), ("counts", np.uint32), ("grams", np.uint32))
        nodes = np.repeat(nodes, counts)
        order = np.lexsort((nodes, grams))
        nodes, grams = nodes[order], grams[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (nodes[1:] != nodes[:-1])  # the same set may come from several tasks
        nodes, grams = nodes[new], grams[new]
        _, at, spread = np.unique(grams, return_inverse=True, return_counts=True)
        spread = spread[at]
        shared = spread > 1
        nodes, grams, spread = nodes[shared], grams[shared].astype(np.int64) * shards + number, spread[shared].astype(np.uint32)
        to = nodes % shards
        order = np.lexsort((nodes, to))
        nodes, grams, spread = nodes[order], grams[order], spread[order]
        bounds = np.searchsorted(to[order], np.arange(shards + 1))
        docs = [d for row in shard["docs"].to_pylist() for d in row]
        out = []
        for s in range(shards):
            part = slice(bounds[s], bounds[s + 1])
            if bounds[s] < bounds[s + 1] or s == number and docs:
                held, counts = np.unique(nodes[part], return_counts=True)
                out.append({"shard": s, "nodes": held.tobytes(), "counts": counts.astype(np.uint32).tobytes(), "grams": grams[part].tobytes(), "spread": spread[part].tobytes(), "docs": docs if s == number else []})
        return pa.Table.from_pylist(out, schema=schema)

    return run


def suffix_spread(grams: np.ndarray, prefix: int) -> np.ndarray:
    """For each n-gram of the prefix, how those after it spread over eight parts: eight 16-bit counts in two integers."""
    parts = np.eye(8, dtype=np.int64)[mixed(grams.astype(np.uint64)) % np.uint64(8)] if len(grams) else np.zeros((0, 8), np.int64)
    after = np.minimum(parts.sum(axis=0) - np.cumsum(parts[:prefix], axis=0), 0x7FFF)
    return np.stack([(after[:, k : k + 4] << np.arange(0, 64, 16)).sum(axis=1) for k in (0, 4)], axis=1)


def order_sets(percent: int, schema: pa.Schema):
    """For one shard of nodes: every document, and once per node its shared n-grams, rarest first, with its prefix."""

    def run(shard: pa.Table) -> pa.Table:
        nodes, counts, grams, spread = joined_columns(shard, ("nodes", np.int64), ("counts", np.uint32), ("grams", np.int64), ("spread", np.uint32))
        nodes = np.repeat(nodes, counts)
        order = np.lexsort((grams, spread, nodes))
        nodes, grams = nodes[order], grams[order]
        held, firsts, lengths = np.unique(nodes, return_index=True, return_counts=True)
        where = {n: (a, a + c) for n, a, c in zip(held.tolist(), firsts.tolist(), lengths.tolist())}
        out = []
        for doc in (d for row in shard["docs"].to_pylist() for d in row):
            a, b = where.pop(doc["node"], (0, 0))
            size = doc["size"]
            alone = size - (b - a)  # n-grams that no other node holds come first and match nothing
            prefix = max(0, size - -(-percent * size // 100) + 1 - alone) if b > a else 0
            row = doc | {"alone": alone, "grams": None, "prefix": None}
            if prefix:
                row |= {"grams": grams[a:b], "prefix": [{"gram": g, "place": i, "low": x, "high": y} for i, (g, (x, y)) in enumerate(zip(grams[a : a + prefix].tolist(), suffix_spread(grams[a:b], prefix).tolist()))]}
            out.append(row)
        return pa.Table.from_pylist(out, schema=schema)

    return run


def suffix_bound(a: str, b: str):
    """The most n-grams that two suffixes can share, by their spreads; a full count stands for any number."""
    count = lambda side, half, k: F.shiftright(F.col(f"{side}.{half}"), 16 * k).bitwiseAND(0x7FFF)
    least = lambda half, k: F.least(count(a, half, k), count(b, half, k))
    return sum((F.when(least(h, k) == 0x7FFF, 1 << 40).otherwise(least(h, k)) for h in ("low", "high") for k in range(4)), F.lit(0))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""
    side = lambda x: sets.select(F.col("node").alias(x), F.col("size").alias(f"{x}_size"), F.col("grams").alias(f"{x}_grams"))
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= percent * (F.col("a_size") + F.col("b_size") - both)).select("a", "b")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by n-gram sets with a Jaccard similarity of at least `percent` in a hundred.

    One row per document: id, size (of its set) and component, the smallest id that links reach. A text of fewer
    words than n is one n-gram; null and empty texts have none and stay alone, as do null ids among themselves
    unless their texts link. Repeated rows are each returned, in the same component.

    Links are sought in two steps, so that a group of thousands of near copies isn't compared pair by pair: first
    each set against up to four per n-gram of its prefix, then only sets that are still in different components.
    Every pair of different components that passes the filters is verified, so no link between them is lost.
    """
    shards = 2 * shuffle_partitions(docs.sparkSession)
    member = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("node", T.LongType()), T.StructField("size", T.LongType())])
    packed = lambda *names: T.StructType([T.StructField("shard", T.LongType()), *(T.StructField(x, T.BinaryType()) for x in names), T.StructField("docs", T.ArrayType(member))])
    dealt, counted = packed("nodes", "counts", "grams"), packed("nodes", "counts", "grams", "spread")
    place = T.StructType([T.StructField(x, T.LongType()) for x in ("gram", "place", "low", "high")])
    ordered = T.StructType([*member.fields, T.StructField("alone", T.LongType()), T.StructField("grams", T.ArrayType(T.LongType())), T.StructField("prefix", T.ArrayType(place))])

    text = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    members = checkpointed(
        text.mapInArrow(deal_out(n, shards, to_arrow_schema(dealt)), dealt)
        .groupBy("shard").applyInArrow(count_sets(shards, to_arrow_schema(counted)), counted)
        .groupBy("shard").applyInArrow(order_sets(percent, to_arrow_schema(ordered)), ordered)
    )
    sets = members.where("prefix IS NOT NULL").select("node", "size", "alone", "grams", "prefix")
    postings = sets.select("node", "size", "alone", F.explode("prefix").alias("p")).select("node", "size", "alone", "p.*")

    # Four orders of the nodes, each by other bits, so that sets unlike one of the chosen are tried with others.
    chosen = [F.min(F.col("node").bitwiseXOR(F.lit(m))).bitwiseXOR(F.lit(m)) for m in PIVOTS]
    first = postings.groupBy("gram").agg(F.array_distinct(F.array(*chosen)).alias("a"), F.count("*").alias("n")).where("n > 1").select("gram", F.explode("a").alias("a"))
    tried = checkpointed(postings.select("gram", F.col("node").alias("b")).join(first, "gram").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = checkpointed(similar_pairs(tried, sets, percent))
    found = connected_components(links)

    labelled = postings.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = labelled.groupBy("gram").agg(F.min("component").alias("a"), F.max("component").alias("z")).where("a < z").select("gram")
    # Pairs that meet in several n-grams count where they meet first, as far as the last few before it tell.
    lately = Window.partitionBy("node").orderBy("place").rowsBetween(-REMEMBERED, -1)
    open_ = labelled.join(apart, "gram").withColumn("before", F.collect_list("gram").over(lately))
    overlap_needed = F.ceil(percent * (F.col("x.size") + F.col("y.size")) / (100 + percent))
    pairs = open_.alias("x").join(open_.alias("y"), "gram").where(
        (F.col("x.component") < F.col("y.component"))
        & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
        & (F.least(F.col("x.size") - F.col("x.alone") - F.col("x.place"), F.col("y.size") - F.col("y.alone") - F.col("y.place")) >= overlap_needed)
        & (1 + suffix_bound("x", "y") >= overlap_needed)
        & ~F.arrays_overlap("x.before", "y.before")
    ).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    more = similar_pairs(pairs.join(tried, ["a", "b"], "left_anti"), sets, percent)
    found = connected_components(found.select("node", "component").union(more), "node", "component")

    grouped = members.select("id", "node", "size").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.where("size > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select("id", "size", F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, named after its smallest doc_id."""
    found = similar_documents(table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
