"""Secrets in texts: known forms by pattern, others by how random their characters are.

Every longer run of letters and digits is tested. Its encoding is the smallest
alphabet that holds its characters. A key drawn at random from that alphabet
passes three tests: its characters are spread evenly (chi-squared), they move
above and below the alphabet's middle as often as chance has it (runs), and none
predicts the next (serial correlation). Short ordinary text can pass as well. The
second question is therefore how likely ordinary text of this length would change
between capitals, small letters and digits so often. False finds are controlled
over the whole corpus, per encoding and length, by the Benjamini-Hochberg rule.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratus.llm.common import checkpointed, table

#: Known forms in the order in which spans of one start are listed: pattern, the group that counts, its least length.
KNOWN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
RANDOM = "random"

DIGITS, SMALL, LARGE = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets from the smallest to the largest.
ENCODINGS = {
    "hex": DIGITS + "abcdef", "upper hex": DIGITS + "ABCDEF", "base32": LARGE + "234567", "base36": DIGITS + SMALL, "upper base36": DIGITS + LARGE,
    "base64": LARGE + SMALL + DIGITS + "+/", "base64url": LARGE + SMALL + DIGITS + "-_",
}
PLACES = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()}
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Steps of the scale on which chances are counted, per power of ten, and its last step.
STEPS, LAST_STEP = 4, 1200


def two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def looks_random(places: np.ndarray, size: int, error: float = 0.001) -> bool:
    """Whether places in an alphabet of that size pass all three tests; a random string fails with the chance `error`."""
    n = len(places)
    groups = min(16, size, max(2, n // 5))  # five characters are expected in each
    group_of = np.arange(size) * groups // size
    expected = np.bincount(group_of) * n / size
    spread, free = float(((np.bincount(group_of[places], minlength=groups) - expected) ** 2 / expected).sum()), groups - 1
    narrow = 2 / (9 * free)
    even = math.erfc(((spread / free) ** (1 / 3) - 1 + narrow) / math.sqrt(2 * narrow)) / 2  # Wilson and Hilferty's approximation
    changes = np.count_nonzero(np.diff(places >= size / 2))
    runs = two_sided((2 * changes - (n - 1)) / math.sqrt(n - 1))
    centred = places - places.mean()
    power = float((centred**2).sum())
    serial = two_sided(float((centred[1:] * centred[:-1]).sum()) / power * math.sqrt(n)) if power else 0.0
    return 3 * min(even, runs, serial) >= error


def rarity(text: str, usual: float = 0.1) -> int:
    """How rarely ordinary text changes so often between capitals, small letters and digits, in steps of its power of ten.

    `usual` is the share of places at which ordinary text changes. The chance is Chernoff's bound, so longer texts
    need a smaller share of changes to be as rare.
    """
    kinds = np.frombuffer(re.sub("[^A-Za-z0-9]", "", text).encode(), np.uint8) // 32  # digits 1, capitals 2, small letters 3
    n = len(kinds) - 1
    share = np.count_nonzero(np.diff(kinds)) / n if n > 0 else 0
    if share <= usual:
        return 0
    surprise = share * math.log(share / usual) + ((1 - share) * math.log((1 - share) / (1 - usual)) if share < 1 else 0)
    return min(LAST_STEP, int(STEPS * n * surprise / math.log(10)))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in KNOWN, end) of all known forms, in order."""
    found = []
    for place, (pattern, group, least) in enumerate(KNOWN.values()):
        found += [(m.start(), place, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def tested_spans(text: str, known: list[tuple[int, int, int]], runs: re.Pattern) -> Iterator[dict]:
    """Runs of letters and digits outside the known spans, with their class (encoding and length) and rarity."""
    for m in runs.finditer(text):
        run = m.group().rstrip("=")
        if run.isdigit() or UUID.fullmatch(run) or any(a < m.end() and m.start() < b for a, _, b in known):
            continue
        held = set(run)
        encoding = next((e for e, places in PLACES.items() if held <= places.keys()), None)
        if encoding:
            rare = rarity(run)
            if rare and not looks_random(np.array([PLACES[encoding][c] for c in run]), len(ENCODINGS[encoding])):
                rare = 0
            yield {"start": m.start(), "end": m.end(), "class": f"{encoding} {len(run).bit_length()}", "rarity": rare}


def scan(docs: DataFrame, least: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, known (start, kind, end) and tested (start, end, class, rarity) spans, in code points."""
    long, text = T.LongType(), T.StringType()
    known = T.StructType([T.StructField("start", long), T.StructField("kind", text), T.StructField("end", long)])
    tested = T.StructType([T.StructField("start", long), T.StructField("end", long), T.StructField("class", text), T.StructField("rarity", long)])
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("known", T.ArrayType(known)), T.StructField("tested", T.ArrayType(tested))])
    arrow, kinds = to_arrow_schema(schema), list(KNOWN)
    runs = re.compile(rf"[A-Za-z0-9+/_-]{{{least},}}={{0,2}}")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, others = [], []
            for raw in batch.column("text"):
                content = (raw.as_py() or b"").decode("utf-8", "replace")
                found = known_spans(content)
                spans.append([{"start": a, "kind": kinds[k], "end": b} for a, k, b in found])
                others.append(list(tested_spans(content, found, runs)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, arrow.field("known").type), pa.array(others, arrow.field("tested").type)], schema=arrow)

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")).mapInArrow(find, schema)


def rarity_needed(found: DataFrame, false_share: float) -> dict[str, int]:
    """Per class, the least rarity at which at most that share of the finds is expected to be ordinary text.

    One entry per encoding and power of two of the length, whatever the size of the corpus.
    """
    counts = found.select(F.explode("tested").alias("x")).groupBy("x.class", "x.rarity").agg(F.count("*").alias("n"))
    all_, rarer = Window.partitionBy("class"), Window.partitionBy("class").orderBy(F.desc("rarity"))
    expected = F.pow(F.lit(10.0), -F.col("rarity") / STEPS) * F.sum("n").over(all_)
    enough = counts.select("class", "rarity", (expected <= false_share * F.sum("n").over(rarer)).alias("enough")).where("enough AND rarity > 0")
    return {r["class"]: r["least"] for r in enough.groupBy("class").agg(F.min("rarity").alias("least")).collect()}


def find_secrets(docs: DataFrame, false_share: float = 0.001, least: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets in every document: id, known and random, both lists of (start, kind, end) in code points, end exclusive.

    `random` holds runs of at least `least` characters that pass for random. They don't overlap the known ones. Plain
    numbers and UUIDs are no secrets. A null text is empty and holds none. Each repeated row is returned.
    """
    found = checkpointed(scan(docs, least, id_column, text_column))
    needed = rarity_needed(found, false_share)
    span = lambda x: F.struct(x["start"].alias("start"), F.lit(RANDOM).alias("kind"), x["end"].alias("end"))
    if not needed:
        return found.select("id", "known", F.transform(F.slice("tested", 1, 0), span).alias("random"))
    least_rarity = F.create_map(*(F.lit(x) for item in needed.items() for x in item))
    return found.select("id", "known", F.transform(F.filter("tested", lambda x: x["rarity"] >= least_rarity[x["class"]]), span).alias("random"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a checksum and the places of the secrets in each document."""
    found = find_secrets(table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    order = F.array_sort(F.concat("known", "random"), lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0))
    return found.select(F.col("id").alias("doc_id"), *map(count, KNOWN), F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(order).alias("spans"))
