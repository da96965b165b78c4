"""Job settings and the shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Session rules of the activity job: a 5 s inactivity gap and 5 s of tolerated
# event-time disorder.
DEFAULT_GAP_MS = 5_000
DEFAULT_WATERMARK_DELAY_MS = 5_000

# Salting granularity for sessionization.  Each user's events are first
# sessionized inside fixed event-time buckets of this width, so one very busy
# user spreads over many tasks; sessions that cross a bucket edge are stitched
# together afterwards.  Smaller buckets split hot users finer, larger ones leave
# fewer sessions to stitch.
DEFAULT_BUCKET_MS = 60_000

# Broker-time block width used to spread the arrival-order scan of the late
# event audit over many tasks; one task orders the blocks, one row each.
DEFAULT_ARRIVAL_BLOCK_MS = 10_000

# Results tables store user ids of at most this many characters.
MAX_USER_ID_CHARS = 255

# Event times must fall in years 1 to 9999 UTC.
MIN_EVENT_MS = -62_135_596_800_000
MAX_EVENT_MS = 253_402_300_799_999

# Plain-insert sink settings: rows per JDBC batch, longest wait before a
# flush, and retries of a failed batch.
JDBC_BATCH_ROWS = 100
JDBC_FLUSH_INTERVAL = "200 milliseconds"
JDBC_MAX_RETRIES = 5


@dataclass(frozen=True)
class SessionSettings:
    """Parameters of a session job; defaults are the activity job's."""

    gap_ms: int = DEFAULT_GAP_MS
    watermark_delay_ms: int = DEFAULT_WATERMARK_DELAY_MS
    bucket_ms: int = DEFAULT_BUCKET_MS

    @property
    def gap_interval(self) -> str:
        return f"{self.gap_ms} milliseconds"

    @property
    def delay_interval(self) -> str:
        return f"{self.watermark_delay_ms} milliseconds"


def hadoop_file(spark: SparkSession, path: str):
    """The file system of a path, whichever Spark can reach, and the path on it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    files, place = hadoop_file(spark, path)
    return files.exists(place)


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and written tables.

    The folder comes from ``spark.checkpoint.dir``.  A local session that names
    none gets a fresh folder on this machine; on a cluster that would hide
    written tables from the executors, so there a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gapwise-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
