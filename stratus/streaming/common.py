"""Shared plumbing: file-stream sources and idempotent per-batch outputs."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.sources.feeds import feed_schema, table_path
from stratus.sources.tables import nothing_written


def stream_source_path(data_dir: str, table: str) -> str:
    """A glob matching the table's Parquet dataset, whether file or folder.

    File streams need a folder or a glob; a one-character class keeps the
    pattern exact.
    """
    path = table_path(data_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(spark: SparkSession, data_dir: str, feed: str, max_files: int | None = None) -> DataFrame:
    """A feed as a stream of new files, with its declared schema."""
    reader = spark.readStream.schema(feed_schema(feed))
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(data_dir, feed))


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:09d}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's output to its own folder, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema, with_batch: bool = False) -> DataFrame:
    """All batch outputs under ``root`` (empty when nothing has been written yet).

    With ``with_batch`` the batch id each row came from is kept as ``batch``.
    """
    names = [f.name for f in schema.fields] + (["batch"] if with_batch else [])
    try:
        written = spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("batch", F.lit(None).cast("int")) if with_batch else empty
    return written.select(*names)


def latest_state(spark: SparkSession, root: str, schema, keys) -> DataFrame:
    """The current rows of a stateful aggregation written in update mode:
    per key, the row from the latest batch that emitted it."""
    rows = read_batches(spark, root, schema, with_batch=True)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), F.col("batch"))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    available_now: bool = True,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``stream`` with a foreachBatch sink and a checkpoint folder.

    With ``available_now`` the query processes what is there and stops.
    """
    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_file_sink(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder with the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Batch ids written under ``root`` (from the folder names, one listing)."""
    try:
        files = spark.read.parquet(root).inputFiles()
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return []
    return sorted({int(m.group(1)) for f in files if (m := re.search(r"/batch=(\d+)/", f))})
