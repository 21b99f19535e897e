"""Tables kept in versions: a reader sees the last complete one, whatever a crash left behind.

Each version is written to a folder of its own, under a new name. Then one row
is added to the table's log, which names the folder. A version without its row
was never finished: readers pass over it, and a retry writes another folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version long, folder string"
_NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def nothing_written(error: AnalysisException) -> bool:
    """Whether a read failed because its folder is missing or holds no data; any other failure is a real one."""
    return error.getCondition() in _NOTHING_WRITTEN


def last_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and path of the last complete version under ``root``, or None."""
    root = root.rstrip("/")
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{root}/log")
    except AnalysisException as error:
        if nothing_written(error):
            return None
        raise
    last = log.agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
    return (last["version"], f"{root}/{last['folder']}") if last else None


def write_version(table: DataFrame, root: str, version: int) -> str:
    """Write ``table`` as the given version under ``root`` and return its path."""
    root, folder = root.rstrip("/"), f"data/{uuid.uuid4().hex}"
    table.write.parquet(f"{root}/{folder}")
    entry = table.sparkSession.range(1, numPartitions=1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
    entry.write.mode("append").parquet(f"{root}/log")
    return f"{root}/{folder}"


def write_next(table: DataFrame, root: str) -> str:
    """Write ``table`` as the version after the last one under ``root`` and return its path."""
    before = last_version(table.sparkSession, root)
    return write_version(table, root, before[0] + 1 if before else 0)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder name for a run's outputs.

    It lies under ``spark.checkpoint.dir``, which a cluster has to set to
    shared storage; only local sessions can do without it and get a folder in
    the local temporary directory.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        return tempfile.mkdtemp(prefix=prefix)
    return f"{base.rstrip('/')}/{prefix}{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame, computed once and kept in the session's checkpoint folder; one is made where the session has none."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(scratch_folder(frame.sparkSession, "checkpoints-"))
    return frame.checkpoint()
