"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
their columns; the last one returns the packed pieces. `run` writes the result of
every stage to the shared checkpoint folder and goes on from there.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import shared_folder, table
from stratus.llm.decontamination import contaminated, search_documents
from stratus.llm.line_dedup import deduplicate_lines
from stratus.llm.ngram_join import similar_documents
from stratus.llm.packing import pack_documents, piece_report
from stratus.llm.rule_quality import KEEP_FROM, score_quality


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart even where ids repeat; equal rows have equal keys."""
    return F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, learnt from all labels, takes for junk."""
    return score_quality(docs, table(spark, data_dir, "labels")).where(F.col("score") >= KEEP_FROM).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of passages of at least 50 words, and documents of which nothing is left."""
    found = deduplicate_lines(docs).where((F.col("deleted_lines") == 0) | (F.col("text") != ""))
    text = F.when(F.col("deleted_lines") > 0, F.col("text")).otherwise(F.col("doc.text"))
    changed = {"text": text} | ({"n_chars": F.when(F.col("deleted_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("doc.n_chars"))} if "n_chars" in docs.columns else {})
    return found.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies; of equal rows, one."""
    row = docs.select(F.struct("*").alias("doc"), row_key(docs).alias("key"))
    groups = similar_documents(row.select(F.struct(F.col("doc.doc_id").alias("doc_id"), "key").alias("row"), "doc.text"), id_column="row")
    kept = groups.where(F.col("id") == F.col("component")).select("id.key").distinct()
    return row.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth are passages of the benchmark."""
    row = docs.select(F.struct("*").alias("doc"), row_key(docs).alias("key"))
    found = search_documents(row.select("key", "doc.text"), table(spark, data_dir, "benchmark"), id_column="key")
    return row.join(found.where(contaminated()).select(F.col("id").alias("key")), "key", "left_anti").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 2048 tokens."""
    return piece_report(pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = shared_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
