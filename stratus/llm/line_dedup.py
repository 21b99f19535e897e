"""Removal of repeated runs of lines, by a suffix array over line numbers.

Equal lines get equal numbers, in sorted order. Prefix doubling then ranks every
suffix of a document's lines by its first 2, 4, 8, ... lines: the rank of twice
the length is that of the pair of ranks. A suffix whose beginning occurs only
once drops out, so each round handles repeated text alone. Suffixes with the
same first m lines form an interval of the suffix array whose common prefix is
at least m long. Two overlapping ranks name it, for any m. Within an interval,
the first run in document order stays, and the later copies are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import checkpointed, table

#: All characters that count as white space at the ends of lines.
SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def ranked(suffixes: DataFrame, *keys: str) -> DataFrame:
    """The suffixes whose keys occur more than once, with the keys' rank in sorted order in their place."""
    repeated = suffixes.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    ranks = repeated.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("rank", F.monotonically_increasing_id())
    return suffixes.join(ranks, list(keys)).drop(*keys)


def line_words(line: Column) -> Column:
    return F.size(F.filter(F.split(line, "\\s+"), lambda w: w != ""))


def fewest_lines(words: Column, first: Column, min_words: int, step: int) -> Column:
    """How many lines from `first` on (backwards for step -1) hold `min_words` words; null if all that follow hold fewer."""
    reach = F.slice(words, first + 1, F.lit(min_words)) if step > 0 else F.reverse(F.slice(words, F.greatest(F.lit(1), first + 2 - min_words), F.least(first + 1, F.lit(min_words))))
    found = F.aggregate(
        reach, F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")),
        lambda done, w: F.when(done["words"] >= min_words, done).otherwise(F.struct((done["words"] + w).alias("words"), (done["lines"] + 1).alias("lines"))),
    )
    return F.when(found["words"] >= min_words, found["lines"])


def deduplicate_lines(docs: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Delete every later copy of a run of lines that holds at least `min_words` words.

    Returns each document in a struct column `doc`, its remaining `text`, and `deleted_lines`. Copies are found between and
    within documents; the one of the smallest id stays (nulls last, ties by a hash of the text), within a document
    the first. A copy that overlaps the one that stays is no later copy. Lines are equal if they are so without white space at their ends; blank lines between deleted ones
    stay. Null texts stay null. Rows that repeat both id and text are the same document, so each of them keeps
    what that document keeps. A text that consists of later copies alone becomes empty.
    """
    text = F.col(text_column)
    docs = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(F.col(id_column).cast("string"), text).alias("key"))
    lines = docs.select("key", "id", F.filter(F.transform(F.split("text", "\n"), lambda x: F.struct(F.xxhash64(F.trim(x, F.lit(SPACES))).alias("line"), line_words(x).alias("words"))), lambda x: x["words"] > 0).alias("lines"))
    run = lambda first, length: F.struct(first.alias("first"), length.alias("length"))
    words = F.col("lines.words")
    runs = F.transform("lines", lambda x, i: F.struct(
        i.alias("place"), x["line"].alias("line"),
        # The shortest runs of enough words that begin or end here. Any longer repeated run is a union of such ones.
        F.array_distinct(F.filter(F.array(
            run(i, fewest_lines(words, i, min_words, 1)), run(i + 1 - fewest_lines(words, i, min_words, -1), fewest_lines(words, i, min_words, -1)),
        ), lambda r: r["length"].isNotNull())).alias("runs"),
    ))
    lines = lines.select("key", "id", F.explode(runs).alias("x")).select("key", "id", "x.*").distinct()
    first = checkpointed(ranked(lines, "line"))
    runs = first.select("key", "id", F.explode("runs").alias("r")).select("key", "id", "r.*").distinct()
    longest = runs.agg(F.max("length")).first()[0] or 0

    level = first.select("key", "place", "rank")
    levels, span = level.withColumn("span", F.lit(1)), 1
    while 2 * span <= longest:
        after = level.select("key", (F.col("place") - span).alias("place"), F.col("rank").alias("next"))
        level = checkpointed(ranked(level.withColumnRenamed("rank", "this").join(after, ["key", "place"]), "this", "next"))
        span *= 2
        levels = levels.union(level.select("key", "place", "rank", F.lit(span).alias("span")))

    runs = runs.withColumn("span", F.pow(F.lit(2), F.floor(F.log2(F.col("length").cast("double") + 0.5))).cast("int"))
    head = levels.select("key", F.col("place").alias("first"), "span", F.col("rank").alias("head"))
    tail = levels.select("key", F.col("place").alias("last"), "span", F.col("rank").alias("tail"))
    named = runs.join(head, ["key", "first", "span"]).withColumn("last", F.col("first") + F.col("length") - F.col("span")).join(tail, ["key", "last", "span"])
    order = F.struct(F.col("id").isNull().alias("none"), "id", "key", "first")
    interval = ["length", "head", "tail"]
    kept = named.groupBy(*interval).agg(F.min(order).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    overlaps = (F.col("key") == F.col("kept.key")) & (F.col("first") < F.col("kept.first") + F.col("length"))
    copies = named.join(kept, interval).where(~overlaps)
    deleted = copies.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", F.col("first") + F.col("length") - 1)))).alias("deleted"))

    split = F.split("text", "\n")
    worded = F.filter(F.transform(split, lambda x, i: F.when(line_words(x) > 0, i)), lambda i: i.isNotNull())
    gone = F.transform("deleted", lambda p: F.get(F.col("worded"), p))
    stays = F.array_except(F.sequence(F.lit(0), F.size(F.col("split")) - 1), gone)
    found = docs.join(deleted, "key", "left").withColumn("split", F.when(F.col("deleted").isNotNull(), split)).withColumn("worded", F.when(F.col("deleted").isNotNull(), worded))
    rest = F.array_join(F.transform(stays, lambda i: F.get(F.col("split"), i)), "\n")
    emptied = F.size("deleted") == F.size("worded")
    return found.select(
        "doc", F.when(F.col("deleted").isNull(), F.col("text")).when(emptied, "").otherwise(rest).alias("text"),
        F.when(F.col("deleted").isNull(), 0).otherwise(F.size("deleted")).alias("deleted_lines"),
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of repeated passages."""
    found = deduplicate_lines(table(spark, data_dir, "documents"))
    return found.select("doc.doc_id", "text", "deleted_lines")
