"""Benchmark decontamination with a positional inverted index.

Documents are indexed in segments. A segment stores, for some consecutive
documents, every term with the sorted list of its positions, so a search never
reads the texts. A phrase is looked up from its rarest term on: that term's
positions, less its offset in the phrase, are the possible starts, and each
further list, adjusted by its own offset, keeps the starts that it confirms.
Segments are independent of each other: the index is distributed by document,
no list is longer than its segment, and a term or passage that fills the corpus
loads all tasks alike.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratus.llm.common import mixed, slices, table, word_hashes

#: Words are runs of 0-9, a-z and everything beyond ASCII; A-Z count as a-z, all else separates.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def index_words(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


def segment_schema(id_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("ids", T.ArrayType(id_type)),
        T.StructField("ends", T.BinaryType()),  # int32: where each document ends among the segment's words
        T.StructField("terms", T.BinaryType()),  # uint64: sorted hashes of the terms
        T.StructField("lists", T.BinaryType()),  # int32: where each term's positions end
        T.StructField("positions", T.BinaryType()),  # int32: sorted positions, term after term
    ])


def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The index segments of batches of (id, text)."""
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lo, hi in slices(texts):
            words = [index_words(t) for t in texts[lo:hi]]
            hashes = word_hashes([w for doc in words for w in doc])
            terms, counts = np.unique(hashes, return_counts=True)
            packed = {
                "ends": np.cumsum([len(w) for w in words]).astype(np.int32), "terms": terms, "lists": np.cumsum(counts).astype(np.int32),
                "positions": np.argsort(hashes, kind="stable").astype(np.int32),
            }
            yield {"ids": ids[lo:hi]} | {k: v.tobytes() for k, v in packed.items()}


def to_index(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Index segments of all documents. The frame can be written as a table and searched again later.

    A null or empty text has no words and no postings, but stays listed.
    """
    schema = segment_schema(docs.schema[id_column].dataType)
    arrow = to_arrow_schema(schema)
    index = lambda batches: (pa.RecordBatch.from_pylist([segment], schema=arrow) for segment in index_texts(batches))
    return to_index(docs, id_column, text_column).mapInArrow(index, schema)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(31) + second)


class Phrases:
    """The distinct phrases of some items as rows of term hashes, padded at the right, with the items that hold each."""

    def __init__(self, items: list[tuple[object, bytes | None]], window: int):
        holders: dict[tuple, dict] = defaultdict(dict)
        for item_id, text in items:
            hashes = word_hashes(index_words(text)).tolist()
            for at in range(max(1, len(hashes) - window + 1)) if hashes else ():
                holders[tuple(hashes[at : at + window])][item_id] = None
        self.items = [list(ids) for ids in holders.values()]
        self.lengths = np.array([len(phrase) for phrase in holders], np.int32)
        self.terms = np.zeros((len(holders), window), np.uint64)
        for row, phrase in enumerate(holders):
            self.terms[row, : len(phrase)] = phrase
        # Phrases in order of their first two terms, so that a segment looks up only those that begin in it.
        self.single = np.flatnonzero(self.lengths == 1)
        longer = np.flatnonzero(self.lengths > 1)
        pairs = pair_hashes(self.terms[longer, 0], self.terms[longer, 1]) if len(longer) else np.zeros(0, np.uint64)
        self.by_pair = longer[np.argsort(pairs, kind="stable")]
        self.pairs, counts = np.unique(pairs, return_counts=True)
        self.pair_ends = np.cumsum(counts)

    def beginning_in(self, terms: np.ndarray, lists: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Rows of the phrases whose first two terms follow each other in a segment, and of those of one term."""
        words = np.empty(len(positions), np.uint64)
        words[positions] = np.repeat(terms, np.diff(lists, prepend=0))
        there = np.unique(pair_hashes(words[:-1], words[1:]))
        at = np.searchsorted(self.pairs, there)
        met = at[(at < len(self.pairs)) & (self.pairs[np.minimum(at, len(self.pairs) - 1)] == there)] if len(self.pairs) else at[:0]
        starts = self.pair_ends[met - 1] * (met > 0)
        return np.concatenate([self.single, *(self.by_pair[a:b] for a, b in zip(starts, self.pair_ends[met]))])


def starts_of(lists: list[np.ndarray], slop: int) -> np.ndarray:
    """Starts at which all offset-adjusted position lists agree within `slop`; the first list is the rarest term's.

    Rows of (lowest, highest) adjusted position; the two are equal in an exact match.
    """
    start = low = high = lists[0]
    for there in lists[1:]:
        near = np.searchsorted(there, start)
        after, before = there[np.minimum(near, len(there) - 1)], there[np.maximum(near - 1, 0)]
        closest = np.where(np.abs(after - start) <= np.abs(before - start), after, before)
        keep = np.abs(closest - start) <= slop
        start, closest = start[keep], closest[keep]
        low, high = np.minimum(low[keep], closest), np.maximum(high[keep], closest)
        if not len(start):
            break
    return np.stack([low, high], axis=1)


def search_segment(phrases: Phrases, slop: int, ends, terms, lists, positions) -> dict[tuple[int, object], list[tuple[int, int, bool]]]:
    """Matches in a segment: (document's index, item id) to a list of (first word, end, exact) among the segment's words."""
    found: dict = defaultdict(list)
    if not len(terms) or not len(phrases.terms):
        return found
    rows = np.arange(len(phrases.terms)) if slop else phrases.beginning_in(terms, lists, positions)
    wanted, lengths = phrases.terms[rows], phrases.lengths[rows]
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    padding = np.arange(wanted.shape[1]) >= lengths[:, None]
    sizes = np.diff(lists, prepend=0)
    for place in np.flatnonzero(((terms[at] == wanted) | padding).all(axis=1)):
        row, length = rows[place], lengths[place]
        slots = at[place, :length]
        rarest_first = np.argsort(sizes[slots], kind="stable")
        low, high = starts_of([positions[lists[t] - sizes[t] : lists[t]] - np.int32(i) for i, t in zip(rarest_first, slots[rarest_first])], slop).T
        doc, last = np.searchsorted(ends, np.maximum(low, 0), "right"), high + length - 1
        inside = (low >= 0) & (last < ends[-1]) & (np.searchsorted(ends, last, "right") == doc)
        for d, a, b in zip(doc[inside].tolist(), low[inside].tolist(), high[inside].tolist()):
            for item_id in phrases.items[row]:
                found[d, item_id].append((a, b + int(length), a == b))
    return found


def merged(spans: list[tuple[int, int, bool]]) -> list[list]:
    """Overlapping spans as one, exact if all of its parts are."""
    out: list[list] = []
    for first, end, exact in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
            out[-1][2] = out[-1][2] and exact
        else:
            out.append([first, end, exact])
    return out


def query_blocks(items: DataFrame, window: int, item_id_column: str, text_column: str, block_bytes: int) -> list[Broadcast]:
    """The items' phrases in blocks of about `block_bytes` of text each."""
    item = items.select(F.col(item_id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    blocks = max(1, math.ceil((item.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    rows = lambda k: item.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
    phrases = (Phrases([(r["id"], None if r["text"] is None else bytes(r["text"])) for r in rows(k)], window) for k in range(blocks))
    return [items.sparkSession.sparkContext.broadcast(p) for p in phrases]


def report_schema(id_type: T.DataType, item_id_type: T.DataType) -> T.StructType:
    match = T.StructType([T.StructField("item_id", item_id_type), T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType()), T.StructField("exact", T.BooleanType())])
    return T.StructType([T.StructField("id", id_type), T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("matches", T.ArrayType(match))])


def search_segments(segments: Iterator[dict], blocks: list[Broadcast], slop: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each document of the segments, with its matches from all blocks."""
    for segment in segments:
        ends, lists, positions = (np.frombuffer(segment[k], np.int32) for k in ("ends", "lists", "positions"))
        terms, matches = np.frombuffer(segment["terms"], np.uint64), defaultdict(list)
        for block in blocks:
            for (doc, item_id), spans in search_segment(block.value, slop, ends, terms, lists, positions).items():
                before = int(ends[doc - 1]) if doc else 0
                matches[doc] += [{"item_id": item_id, "start": a - before, "length": b - a, "exact": e} for a, b, e in merged(spans)]
        yield pa.RecordBatch.from_pylist([{
            "id": i, "n_words": n, "matches": matches[d],
            "n_hit": sum(b - a for a, b, _ in merged([(m["start"], m["start"] + m["length"], True) for m in matches[d]])),
        } for d, (i, n) in enumerate(zip(segment["ids"], np.diff(ends, prepend=0).tolist()))], schema=schema)


def find_matches(
    index: DataFrame, items: DataFrame, window: int = 13, slop: int = 0,
    item_id_column: str = "item_id", text_column: str = "text", block_bytes: int = 8 << 20,
) -> DataFrame:
    """Search an index for the phrases of items: one row per indexed document with id, n_words, n_hit and matches.

    A phrase is `window` consecutive words of an item; an item of fewer words is one phrase, an item without
    words (or null) none. With `slop` 0 only exact phrases match. Otherwise a phrase also matches in
    proximity: each of its words lies at most `slop` positions from its place relative to the rarest one.
    `matches` lists (item_id, start, length, exact) in words, overlapping ones of an item merged, and `n_hit`
    counts the words inside any of them. Repeated documents are reported one by one; repeated items under
    their own ids.

    The items are a query set that every segment answers. They reach the executors in blocks of about
    `block_bytes` of text, so no single broadcast grows with them.
    """
    blocks = query_blocks(items, window, item_id_column, text_column, block_bytes)
    schema = report_schema(index.schema["ids"].dataType.elementType, items.schema[item_id_column].dataType)
    arrow = to_arrow_schema(schema)
    segments = lambda batches: (segment for batch in batches for segment in batch.to_pylist())
    return index.mapInArrow(lambda batches: search_segments(segments(batches), blocks, slop, arrow), schema)


def search_documents(
    docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 0, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text", block_bytes: int = 8 << 20,
) -> DataFrame:
    """The same as `find_matches` over a new index of the documents, each segment searched where it is made and then dropped."""
    blocks = query_blocks(items, window, item_id_column, item_text_column, block_bytes)
    schema = report_schema(docs.schema[id_column].dataType, items.schema[item_id_column].dataType)
    arrow = to_arrow_schema(schema)
    return to_index(docs, id_column, text_column).mapInArrow(lambda batches: search_segments(index_texts(batches), blocks, slop, arrow), schema)


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """A document is contaminated when at least a twentieth of its words lie inside benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document quotes, how many of its words they cover, and whether that contaminates it."""
    found = search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "matches",
    )
