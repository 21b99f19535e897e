"""Helpers shared by the corpus operators: shared folders, words, word hashes, packed exchanges."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the cluster's checkpoint folder, which driver and executors share.

    Where the session names no checkpoint folder, one is made for it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = tempfile.mkdtemp(prefix="stratus-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame, computed once and kept in the shared checkpoint folder."""
    shared_folder(frame.sparkSession, "checkpoint")
    return frame.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def id_fold(id_column: Column, folds: int) -> Column:
    """crc32 of the id's text, modulo the number of folds; null ids count as empty text."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % folds


def spaced_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.zeros(0, np.uint64)
    held = np.empty(len(words), object)
    held[:] = words
    return pd.util.hash_array(held)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of `length` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = mixed(out * np.uint64(31) + words[i : i + count])
    return out


def slices(texts: list, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive groups of texts of about `most_bytes` each; a longer text is a group of its own."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or b"") > most_bytes:
            yield first, i
            first, size = i, 0
        size += len(text or b"") + 64
    if first < len(texts):
        yield first, len(texts)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, the lowest byte of all first: the zeros of small ones then lie together and compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(raw: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
