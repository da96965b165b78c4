"""Session streams in which every topic partition has a watermark of its own.

With one watermark for the whole topic, events of a partition that lags behind
the others are late.  Here each partition is a stream with its own watermark, and
Spark takes the smallest one, so the slowest partition decides when sessions
close.  A partition that has not sent anything yet holds all of them open.

A partition that has fallen silent must not do so for good.  After a set time,
:class:`SilentPartitions` writes a beat for it: a row with the time of the
newest event of all partitions.  Beats move the watermark of their partition and
are not counted as events.  A partition that sends again decides again, from the
time of its last beat on.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapwise.config import SessionSettings, hadoop_file
from gapwise.streaming.handover import open_sessions
from gapwise.streaming.sessions import closed_sessions, event_clock, run_until_quiet

DEFAULT_SILENCE_MS = 10_000
_BEAT = "partition int, timestamp_ms long"


def _metric(partition: int) -> str:
    return f"partition_{partition}"


def sessions_of_partitions(
    partitions: Mapping[int, DataFrame], beats: str, settings: SessionSettings = SessionSettings()
) -> DataFrame:
    """Sessions emitted once each, when the slowest partition's watermark passes their end.

    ``partitions`` maps each partition's number to the stream of its typed events,
    without a watermark.  ``beats`` is the folder that :class:`SilentPartitions` fills.
    """
    spark = next(iter(partitions.values())).sparkSession
    files, folder = hadoop_file(spark, beats)
    files.mkdirs(folder)
    beat = spark.readStream.schema(_BEAT).parquet(beats)
    timed = []
    for number, events in partitions.items():
        seen = events.select("user_id", "timestamp_ms", F.lit(True).alias("_event"))
        seen = seen.observe(_metric(number), F.max("timestamp_ms").alias("newest"))
        own = beat.where(F.col("partition") == number).select(F.lit(None).cast("string").alias("user_id"), "timestamp_ms", F.lit(False).alias("_event"))
        both = seen.union(own).withColumn("_clock", event_clock(F.col("timestamp_ms")))
        timed.append(both.withWatermark("_clock", settings.delay_interval))
    # A condition that does not read the clock would be applied before the watermark sees the beats.
    counted = reduce(DataFrame.union, timed).where(F.when(F.col("_clock").isNotNull(), F.col("_event")))
    return closed_sessions(counted, settings)


class SilentPartitions:
    """Releases the partitions of a running session stream that have fallen silent.

    Call :meth:`release` again and again while the stream runs, but not while a
    partition is known to have records that the stream has yet to read.
    ``checkpoint`` is the query's own folder.
    """

    def __init__(self, query: StreamingQuery, checkpoint: str, partitions: list[int], beats: str, silence_ms: int = DEFAULT_SILENCE_MS):
        self.query = query
        self.checkpoint = checkpoint
        self.beats = beats
        self.silence_ms = silence_ms
        self._heard = dict.fromkeys(partitions, time.monotonic())
        self._released: dict[int, int] = {}
        self._newest: int | None = None
        self._batch = -1

    def _listen(self) -> None:
        """Note which partitions sent events in the micro-batches since the last call."""
        for progress in self.query.recentProgress:
            if progress["batchId"] <= self._batch:
                continue
            self._batch = progress["batchId"]
            for number in self._heard:
                row = progress["observedMetrics"].get(_metric(number))
                if row is not None and row["newest"] is not None:
                    self._heard[number] = time.monotonic()
                    self._newest = max(row["newest"], self._newest or row["newest"])

    def release(self, spark: SparkSession, settings: SessionSettings = SessionSettings()) -> bool:
        """Write the beats that are due; returns whether all partitions are silent and released."""
        self._listen()
        now = time.monotonic()
        silent = [number for number, heard in self._heard.items() if (now - heard) * 1000 >= self.silence_ms]
        if silent and self._newest is None:
            # Nothing was sent since a restart: the newest event lies in a session that is still open.
            end = open_sessions(spark, self.checkpoint).agg(F.max("end_ms")).first()[0]
            if end is None:
                return len(silent) == len(self._heard)
            self._newest = end - settings.gap_ms
        due = [(number, self._newest) for number in silent if self._released.get(number) != self._newest]
        if due:
            spark.createDataFrame(due, _BEAT).coalesce(1).write.mode("append").parquet(self.beats)
            self._released.update(due)
        return len(silent) == len(self._heard)

    def run_until_released(self, spark: SparkSession, *, poll_s: float = 0.5, timeout_s: float = 600) -> None:
        """Let the stream run until all partitions are silent and what they allow to close is closed."""
        deadline = time.monotonic() + timeout_s
        while not self.release(spark):
            if self.query.exception() is not None:
                raise self.query.exception()
            if time.monotonic() > deadline:
                raise TimeoutError(f"partitions still send after {timeout_s} s")
            time.sleep(poll_s)
        run_until_quiet(self.query)
