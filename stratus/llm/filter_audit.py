"""How text filters interact: what each one removes, and what others would have removed anyway, in every order.

One pass of a finite-state transducer reads the UTF-8 bytes of a text. Its tables
map a byte to a class, and the state (between words or inside one) with the class
to what is counted there: beginnings and ends of words, capitals, code points,
symbols. The words it finds go into a hash table, and words with equal hashes
are compared byte by byte, so that distinct words are counted exactly.

A filter's effect depends only on which filters a document fails. The corpus is
therefore reduced to counts per set of failed filters before any order is tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratus.llm.common import mixed, slices, table

#: Filters in the order of their letters: too few words, too repetitive, too many capitals, symbols, copies.
FILTERS = "ABCDE"

OTHER, SPACE, CAPITAL, SYMBOL, CONTINUATION = range(5)
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[list(b" \t\n\v\f\r")] = SPACE
BYTE_CLASS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = CAPITAL
BYTE_CLASS[list(b"#$%&*|")] = SYMBOL
BYTE_CLASS[0x80:0xC0] = CONTINUATION

BEGINS, ENDS, IS_CAPITAL, IS_POINT, IS_SYMBOL = 1, 2, 4, 8, 16
#: What is counted at a byte of each class, between words (row 0) and inside a word (row 1).
EMITS = np.array([
    [BEGINS | IS_POINT, IS_POINT, BEGINS | IS_CAPITAL | IS_POINT, BEGINS | IS_SYMBOL | IS_POINT, BEGINS],
    [IS_POINT, ENDS | IS_POINT, IS_CAPITAL | IS_POINT, IS_SYMBOL | IS_POINT, 0],
], np.uint8)

#: Words of more bytes are hashed and compared one by one.
LONG_WORD = 64


def eight_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, k: int) -> np.ndarray:
    """Bytes 8k to 8k+7 of each word as one integer, zero beyond its end. The data has eight spare bytes."""
    anywhere = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    left = np.clip(lengths - 8 * k, 0, 8)
    piece = anywhere[np.where(left > 0, starts + 8 * k, 0)]
    return np.where(left > 0, piece & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (8 * (8 - np.maximum(left, 1))).astype(np.uint64)), np.uint64(0))


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The number of distinct words of each text, by a hash table whose entries are verified."""
    lengths = ends - starts
    spelled = np.minimum(lengths, LONG_WORD)
    hashes = lengths.astype(np.uint64)
    for k in range(-(-int(spelled.max(initial=0)) // 8)):
        some = np.flatnonzero(spelled > 8 * k)
        hashes[some] = mixed(hashes[some] * np.uint64(31) + eight_bytes(data, starts[some], spelled[some], k))
    word = lambda i: data[starts[i] : ends[i]].tobytes()
    for i in np.flatnonzero(lengths > LONG_WORD):
        hashes[i] = int.from_bytes(blake2b(word(i), digest_size=8).digest(), "little")

    order = np.lexsort((hashes, owner))
    a, b = order[:-1], order[1:]
    same = (hashes[a] == hashes[b]) & (owner[a] == owner[b])
    a, b = a[same], b[same]
    equal = lengths[a] == lengths[b]
    for k in range(LONG_WORD // 8):
        some = np.flatnonzero(equal & (lengths[a] > 8 * k))
        equal[some] = eight_bytes(data, starts[a[some]], lengths[a[some]], k) == eight_bytes(data, starts[b[some]], lengths[b[some]], k)
    for i in np.flatnonzero(equal & (lengths[a] > LONG_WORD)):
        equal[i] = word(a[i]) == word(b[i])
    counts = np.bincount(owner, minlength=texts) - np.bincount(owner[b], minlength=texts)
    for text in np.unique(owner[b[~equal]]):  # different words under one hash
        counts[text] = len({word(i) for i in np.flatnonzero(owner == text)})
    return counts


def text_counts(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """Words, distinct words, capitals, code points and symbols of each text; null is empty.

    Words are separated by ASCII white space. Bytes that continue a character are no code points of their own.
    """
    sizes = np.array([len(t or b"") + 1 for t in texts], np.int64)
    data = np.frombuffer(b"\n".join([*(t or b"" for t in texts), bytes(8)]), np.uint8)  # a line break ends every text
    classes = BYTE_CLASS[data[:-8]]
    inside = np.zeros(len(classes), np.uint8)
    inside[1:] = classes[:-1] != SPACE
    emitted = EMITS[inside, classes]
    first = np.cumsum(sizes) - sizes
    count = lambda bit: np.add.reduceat(emitted & bit != 0, first, dtype=np.int64)
    starts, ends = np.flatnonzero(emitted & BEGINS), np.flatnonzero(emitted & ENDS)
    owner = np.searchsorted(first, starts, side="right") - 1
    return {
        "words": np.bincount(owner, minlength=len(texts)), "distinct": distinct_words(data, starts, ends, owner, len(texts)),
        "capitals": count(IS_CAPITAL), "points": count(IS_POINT) - 1, "symbols": count(IS_SYMBOL),
    }


def failed_filters(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang", least_words: int = 100) -> DataFrame:
    """Per document: id, part, digest (of the text) and fails, the letters of the filters A to D that it fails.

    A: under `least_words` words. B: distinct words are under 80 % of all. C: A-Z make up over 10 % of the code points.
    D: holds one of # $ % & * |. A null text is empty, a null part the empty string.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), *(T.StructField(c, T.StringType()) for c in ("part", "digest", "fails"))])
    arrow = to_arrow_schema(schema)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            fails = []
            for lo, hi in slices(texts):
                n = text_counts(texts[lo:hi])
                conditions = [n["words"] < least_words, 100 * n["distinct"] < 80 * n["words"], 100 * n["capitals"] > 10 * n["points"], n["symbols"] > 0]
                fails += ["".join(letter for letter, failed in zip(FILTERS, row) if failed) for row in zip(*conditions)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), batch.column("digest"), pa.array(fails, pa.string())], schema=arrow)

    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    part = F.coalesce(F.col(part_column).cast("string"), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), part.alias("part"), F.sha2(text, 256).alias("digest"), text.alias("text")).mapInArrow(audit, schema)


def with_copies(rows: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Documents counted per part and set of failed filters, E among them: (part, fails, n, good, toxic).

    A document fails E if a smaller id has the same text anywhere in the table. Rows that repeat an id count one by
    one and don't fail for each other's sake. Null ids come after all others. Labels are those of the id; of
    several, any 1 counts.
    """
    marks = labels.groupBy(F.col(id_column).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["digest", "part", "fails", "good", "toxic"]
    per_id = rows.join(marks, "id", "left").groupBy("id", *kind).agg(F.count("*").alias("rows"))
    order = F.struct(F.col("id").isNull().alias("none"), "id")
    per_text = per_id.groupBy(*kind).agg(F.sum("rows").alias("n"), F.min(F.struct(order.alias("order"), "rows")).alias("first"))
    is_first = F.col("first.order") == F.min("first.order").over(Window.partitionBy("digest"))
    firsts = F.when(is_first, F.col("first.rows")).otherwise(0)
    per_text = per_text.withColumn("firsts", firsts)
    split = F.array(F.struct(F.col("fails"), F.col("firsts").alias("n")), F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - F.col("firsts")).alias("n")))
    counted = per_text.select("part", "good", "toxic", F.explode(split).alias("x")).select("part", "good", "toxic", "x.*").where("n > 0")
    return counted.groupBy("part", "fails").agg(F.sum("n").alias("n"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")))


def filter_interactions(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For each part, order of the filters and step: what that step's filter does to what the steps before it left.

    `cells` holds counts per part and set of failed filters: (part, fails, n, good, toxic). Every part has all orders.
    """
    orders = F.array(*(F.lit("".join(p)) for p in permutations(filters)))
    steps = cells.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    steps = steps.withColumn("letter", F.expr("substr(filter_order, step, 1)")).withColumn("before", F.expr("substr(filter_order, 1, step - 1)"))
    reached, fails = F.expr("translate(fails, before, '') = fails"), F.contains("fails", "letter")
    total = lambda condition, what="n": F.sum(F.when(condition, F.col(what)).otherwise(0)).cast("long")
    counted = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"), total(~reached & fails).alias("redundant"),
        total(F.col("fails") == F.col("letter")).alias("unique_fails"), total(reached & fails, "good").alias("good_lost"), total(reached & fails, "toxic").alias("toxic_lost"),
    )
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five filters over all documents, per language."""
    return filter_interactions(with_copies(failed_filters(table(spark, data_dir, "documents")), table(spark, data_dir, "labels")))
