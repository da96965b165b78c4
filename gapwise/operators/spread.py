"""Shuffle rows into tasks whose memory does not grow with the input."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame

from gapwise.config import hadoop_file

# Parquet input per task.  That is about 400,000 activity records, whose
# de-duplication and sessions take some 300 MB of memory.
TASK_INPUT_BYTES = 8 * 1024 * 1024


def input_bytes(frame: DataFrame) -> int:
    """Size of the files that a frame reads."""
    size = 0
    for name in frame.inputFiles():
        files, place = hadoop_file(frame.sparkSession, unquote(name))
        size += files.getFileStatus(place).getLen()
    return size


def task_count(frame: DataFrame) -> int | None:
    """Number of tasks for a shuffle of a frame's rows, or None if the usual number will do.

    It follows from the size of the files that the frame reads, and keeps all cores busy.
    A stream has no size yet.
    """
    if frame.isStreaming:
        return None
    tasks = -(-input_bytes(frame) // TASK_INPUT_BYTES)
    return max(tasks, frame.sparkSession.sparkContext.defaultParallelism) if tasks > 1 else None


def spread(rows: DataFrame, tasks: int | None, *columns: str) -> DataFrame:
    """Bring rows with equal ``columns`` together, in ``tasks`` tasks if given.

    Without a number Spark merges small shuffle partitions, up to a size in
    bytes at which compact rows are millions in one task.
    """
    return rows.repartition(*columns) if tasks is None else rows.repartition(tasks, *columns)
