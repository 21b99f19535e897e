"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the embedded bytes of a window, each keeps
its largest response, and a softmax layer turns these into languages. Training
runs in numpy on a bounded sample. All windows of a text are read, and their
evidence is averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratus.llm.common import id_fold, slices, table

WINDOW = 128
WIDTHS = (2, 3, 4)
#: Windows that are read together: few enough for their responses to stay in the processor's cache.
TOGETHER = 16


def windows_of(text: bytes | None) -> np.ndarray:
    """The bytes of a text, A-Z in lower case, in rows of a fixed length; the last row is filled up with zeros."""
    data = np.frombuffer((text or b"").lower(), np.uint8)
    return np.pad(data, (0, -len(data) % WINDOW)).reshape(-1, WINDOW)


class ByteNetwork:
    def __init__(self, languages: list[str], filters: int = 24, depth: int = 8, seed: int = 0):
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: (random.normal(size=shape) * scale).astype(np.float32)
        self.languages = languages
        self.weights = {"bytes": normal(256, depth, scale=0.5), "out": normal(filters * len(WIDTHS), len(languages), scale=0.1), "bias": np.zeros(len(languages), np.float32)}
        self.weights |= {w: normal(w * depth, filters, scale=(w * depth) ** -0.5) for w in WIDTHS}

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Response of every filter at every place of each window, in one matrix product; minus infinity where a filter would reach past the end."""
        (count, length), depth, widest = windows.shape, self.weights["bytes"].shape[1], max(WIDTHS)
        embedded = np.zeros((count, length + widest - 1, depth), np.float32)
        embedded[:, :length] = self.weights["bytes"][windows]
        runs = np.lib.stride_tricks.sliding_window_view(embedded.reshape(count, -1), widest * depth, axis=1)[:, ::depth]
        filters = np.concatenate([np.pad(self.weights[w], ((0, (widest - w) * depth), (0, 0))) for w in WIDTHS], axis=1)
        found = (runs.reshape(count * length, -1) @ filters).reshape(count, length, -1)
        for width, part in zip(WIDTHS, np.split(found, len(WIDTHS), axis=2)):
            part[:, length - width + 1 :] = -np.inf
        return found

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter in each window, not below zero, and where it lies."""
        found = self.responses(windows)
        places = found.argmax(axis=1)
        return np.maximum(np.take_along_axis(found, places[:, None], axis=1)[:, 0], 0), np.split(places, len(WIDTHS), axis=1)

    def evidence(self, windows: np.ndarray) -> np.ndarray:
        return np.maximum(self.responses(windows).max(axis=1), 0) @ self.weights["out"] + self.weights["bias"]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict:
        pooled, places = self.pooled(windows)
        error = softmax(pooled @ self.weights["out"] + self.weights["bias"])
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights["out"].T) * (pooled > 0)
        out = {"out": pooled.T @ error, "bias": error.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        for width, place, part in zip(WIDTHS, places, np.split(back, len(WIDTHS), axis=1)):
            seen = windows[np.arange(len(windows))[:, None, None], place[:, :, None] + np.arange(width)]  # window, filter, byte
            patches = self.weights["bytes"][seen].reshape(*place.shape, -1)
            out[width] = np.einsum("nf,nfd->df", part, patches)
            np.add.at(out["bytes"], seen, (part[:, :, None] * self.weights[width].T).reshape(*seen.shape, -1))
        return out

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 700, batch: int = 128, rate: float = 0.01, seed: int = 0) -> None:
        random, first, second = np.random.default_rng(seed), {}, {}
        for step in range(1, steps + 1):
            rows = random.integers(0, len(windows), batch)
            for name, g in self.gradients(windows[rows], labels[rows]).items():  # Adam
                first[name] = 0.9 * first.get(name, 0) + 0.1 * g
                second[name] = 0.99 * second.get(name, 0) + 0.01 * g * g
                change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_network(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", most_texts: int = 1000) -> ByteNetwork | None:
    """A network trained on three windows of each of up to `most_texts` different texts per language, chosen by hash.

    Rows without a text or a language are left out; without any other, there is no network.
    """
    # The first texts of a language are among the first of its shares, so no task gets all that the scans send.
    share, first = F.pmod("text", F.lit(256)), ["text", "parts"]
    of_share, of_language = (F.row_number().over(Window.partitionBy("lang", *by).orderBy(*first)) for by in ([share], []))
    known = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    part = lambda share: F.substring(F.col("text"), (F.length("text") * share).cast("int") + 1, F.lit(WINDOW)).cast("binary")
    known = known.select("lang", F.array(*(part(x) for x in (0.0, 0.4, 0.8))).alias("parts"), F.xxhash64("text").alias("text")).distinct()
    chosen = known.withColumn("rank", of_share).where(F.col("rank") <= most_texts).withColumn("rank", of_language).where(F.col("rank") <= most_texts)
    sample = sorted((r["lang"], bytes(p)) for r in chosen.collect() for p in r["parts"] if p)
    if not sample:
        return None
    languages = sorted({lang for lang, _ in sample})
    network = ByteNetwork(languages)
    windows = np.concatenate([windows_of(part)[:1] for _, part in sample])
    groups = [np.flatnonzero([lang == x for lang, _ in sample]) for x in languages]
    most = max(len(g) for g in groups)
    rows = np.concatenate([np.resize(g, most) for g in groups])  # rare languages repeat, so that all weigh the same
    network.train(windows[rows], np.repeat(np.arange(len(languages)), most))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, lang (`und` for texts that are null or have no letter, or without a network) and score, its probability."""
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, letters = batch.column("text").to_pylist(), batch.column("letters").to_pylist()
            languages, scores = [], []
            for lo, hi in slices(texts):
                parts = [windows_of(t) if has and network else np.zeros((0, WINDOW), np.uint8) for t, has in zip(texts[lo:hi], letters[lo:hi])]
                rows = np.concatenate(parts)
                evidence = [network.evidence(rows[k : k + TOGETHER]) for k in range(0, len(rows), TOGETHER)]
                sums = np.split(np.concatenate(evidence), np.cumsum([len(p) for p in parts])[:-1]) if evidence else parts
                for held in sums:
                    chances = softmax(held.mean(axis=0)) if evidence and len(held) else None
                    languages.append("und" if chances is None else network.languages[int(chances.argmax())])
                    scores.append(0.0 if chances is None else float(min(1.0, chances.max())))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], schema=arrow)

    letters = F.coalesce(F.col(text_column).rlike("\\p{L}"), F.lit(False))
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"), letters.alias("letters")).mapInArrow(identify, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    network = train_network(docs.where(id_fold(F.col("doc_id"), 4) != 2))
    found = identify_languages(docs, network)
    return found.select(F.col("id").alias("doc_id"), (id_fold(F.col("id"), 4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score")
