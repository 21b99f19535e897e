"""Packing of tokenized documents into training sequences by harmonic classes.

A piece longer than C/(k+1) and at most C/k, where C is the sequence length,
belongs to class k, and a sequence of class k holds exactly k pieces. Workers
therefore fill their own sequences without knowing of each other. A document is
cut only where its rest would leave its class's sequences less than 97 % full.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratus.llm.common import slices, table

#: Least share of a sequence that the pieces of one class fill.
FILL = 0.97
#: Workers whose unfinished sequences are completed together.
WORKERS_TOGETHER = 16
#: Words that the tokenizer gets in one call.
WORDS_TOGETHER = 200
#: Words of Latin letters, with up to two punctuation marks after them, in UTF-8.
PLAIN = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([.,;:!?]{0,2})")


def byte_letters() -> dict[int, int]:
    """The byte-level alphabet: visible Latin-1 characters stand for themselves, the other bytes for those from U+0100 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + i for i, b in enumerate(hidden)}


BYTE_LETTERS = byte_letters()


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document, in order."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        piece = rest if k * rest >= FILL * capacity else capacity // (k + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


class WordTokenizer:
    """Token ids of texts, by a tokenizer whose tokens never span white space.

    A text's ids are those of its words, joined. Words met lately are remembered: when the newer half of the memory
    is full, it becomes the older half, and what was in that is forgotten unless it was met again.

    Many tokenizers take Latin letters as one piece in small letters, spell its bytes in the usual byte-level alphabet, and
    take the punctuation after it as the next piece. Where a trial on all these letters shows so, such words go to
    the tokenizer's model at once, past the much slower steps that normalise and split text.
    """

    def __init__(self, path: str, most_words: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer, self.half, self.tails = Tokenizer.from_file(path), most_words // 2, {b"": b""}
        self.forget()
        self.mark = self.ids(b"\1")[0]
        letters = [c for c in map(chr, range(0x100)) if PLAIN.fullmatch(c.encode())]
        trials = [f"{a}{c}{b}{tail}".encode() for c in letters for a, b, tail in (("a", "", ""), ("", "B", ","), ("th", "en", "?!"))]
        self.plain = all(self.piece(PLAIN.fullmatch(w)) == np.array(self.ids(w), "<u4").tobytes() for w in trials)

    def forget(self) -> None:
        self.newer, self.older = {}, {}

    def piece(self, word: re.Match) -> bytes:
        """The ids of a plain word: those of its letters, then those of the punctuation after them."""
        stem, tail = word.groups()
        known = self.newer.get(stem)
        if known is None:
            spelled = stem.decode().lower().encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = [t.id for t in self.tokenizer.model.tokenize(spelled)]
            known = struct.pack(f"<{len(ids)}I", *ids)
        if tail not in self.tails:
            self.tails[tail] = np.array(self.ids(tail), "<u4").tobytes()
        return known + self.tails[tail]

    def encode(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Words with their ids. They are encoded as one text, in which a mark follows each word."""
        ids = np.array(self.ids(b" \1 ".join([*words, b""])), "<u4")
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) != len(words):  # a word holds the mark itself
            return ((w, np.array(self.ids(w), "<u4").tobytes()) for w in words)
        raw, ends = ids.tobytes(), (4 * marks).tolist()
        return ((w, raw[a:b]) for w, a, b in zip(words, [0, *(e + 4 for e in ends)], ends))

    def ids(self, text: bytes) -> list[int]:
        return self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)[0].ids

    def __call__(self, texts: list[bytes | None], end_id: int) -> list[bytes]:
        """Each text's ids and the end id, as little-endian unsigned 32-bit integers."""
        words, newer = [t.split() if t else [] for t in texts], self.newer
        new = []
        for word in set().union(*words) - newer.keys():
            if word in self.older:
                newer[word] = self.older[word]
            elif self.plain and (match := PLAIN.fullmatch(word)):
                newer[word] = self.piece(match)
            else:
                new.append(word)
        for k in range(0, len(new), WORDS_TOGETHER):
            newer.update(self.encode(new[k : k + WORDS_TOGETHER]))
        if len(newer) > self.half:
            self.older, self.newer = newer, {}
        end = struct.pack("<I", end_id)
        return [b"".join([*map(newer.__getitem__, doc), end]) for doc in words]


@cache
def tokenizer_at(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a worker process runs."""
    return WordTokenizer(path)


PIECE = [
    T.StructField("start", T.LongType()), T.StructField("tokens", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
]


class Sequences:
    """Sequences in the making: one per class, each complete with its class's number of pieces."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id, self.open = capacity, first_id, {}

    def close(self, pieces: list[dict]) -> list[dict]:
        offset = 0
        for piece in pieces:
            piece |= {"sequence_id": self.next_id, "offset": offset}
            offset += len(piece["tokens"]) // 4
        self.next_id += 1
        return pieces

    def add(self, piece: dict) -> list[dict]:
        """The pieces of the sequence that this one completes, if it does."""
        k = self.capacity // (len(piece["tokens"]) // 4)
        pieces = self.open.setdefault(k, [])
        pieces.append(piece)
        return self.close(self.open.pop(k)) if len(pieces) == k else []

    def rest(self) -> Iterator[list[dict]]:
        """Pieces of unfinished sequences of all classes, the longest first, each put where it leaves the least room."""
        bins: list[tuple[int, list[dict]]] = []
        for piece in sorted((p for pieces in self.open.values() for p in pieces), key=lambda p: -len(p["tokens"])):
            size = len(piece["tokens"]) // 4
            best = min((i for i, (room, _) in enumerate(bins) if room >= size), key=lambda i: bins[i][0], default=None)
            if best is None:
                bins.append((self.capacity - size, [piece]))
            else:
                bins[best] = (bins[best][0] - size, [*bins[best][1], piece])
        self.open = {}
        for _, pieces in bins:
            yield self.close(pieces)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document's tokens, with an end token, into sequences of at most `capacity` tokens.

    One row per piece: the document's id, start (its tokens before the piece), tokens (little-endian unsigned
    32-bit ids), doc_tokens, sequence_id and offset in that sequence. Null and empty texts are an end token
    alone. Repeated documents are packed one by one.

    Each task fills sequences from its own documents. What is left unfinished, less than one sequence per class
    and task, is completed by a second set of tasks, each for up to sixteen of the first.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), *PIECE, T.StructField("group", T.LongType())])
    arrow = to_arrow_schema(schema)
    names = ["id", *(f.name for f in PIECE), "group"]

    def rows(pieces: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([p[n] for p in pieces], arrow.field(n).type) for n in names], schema=arrow)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, worker = tokenizer_at(tokenizer_path), TaskContext.get().partitionId()
        sequences = Sequences(capacity, (2 * worker) << 32)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lo, hi in slices(texts):
                done: list[dict] = []
                for doc, tokens in zip(ids[lo:hi], encode(texts[lo:hi], end_id)):
                    start, count = 0, len(tokens) // 4
                    for size in cut(count, capacity):
                        piece = {"id": doc, "start": start, "tokens": tokens[4 * start : 4 * (start + size)], "doc_tokens": count, "group": worker}
                        done += sequences.add(piece)
                        start += size
                if done:
                    yield rows(done)
        encode.forget()  # the worker may wait for its next task for long
        left = [p | {"sequence_id": None, "offset": None, "group": -1 - worker // WORKERS_TOGETHER} for pieces in sequences.open.values() for p in pieces]
        if left:
            yield rows(left)

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences(capacity, (2 * TaskContext.get().partitionId() + 1) << 32)
        for batch in batches:
            unfinished = batch.filter(pa.compute.is_null(batch.column("sequence_id")))
            yield batch.filter(pa.compute.is_valid(batch.column("sequence_id")))
            done = [p for piece in unfinished.to_pylist() for p in sequences.add(piece)]
            if done:
                yield rows(done)
        for pieces in sequences.rest():
            yield rows(pieces)

    text = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    # Within a group the order is fixed, so that a repeated task makes the same sequences.
    pieces = text.mapInArrow(tokenize, schema).repartition("group").sortWithinPartitions("group", "sequence_id", "offset", "id", "start")
    return pieces.mapInArrow(complete, schema).drop("group")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return piece_report(pack_documents(table(spark, data_dir, "documents"), path))


def piece_report(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("length"), F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
