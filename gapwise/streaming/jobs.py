"""Runnable session stream jobs: source, decode, sessions, sinks.

``SessionStreamJob`` wires one record stream into two streaming queries that
share the same checkpoint folder:

* the session query: watermark and session windows, then a
  ``foreachBatch`` sink that projects each micro-batch of emitted sessions
  (session results, aggregated counts, durations or bare windows), prints the
  console lines, sets aside rows the table refuses (ids over 255 characters)
  and appends or upserts the rest into the results table;
* the quarantine query: refused records with their reasons, inserted once per
  record id into the quarantine table.

Both sinks are idempotent per micro-batch, so a query restarted from its
checkpoint neither loses nor doubles rows.  The results table is a Parquet
folder (``BatchFolders`` for plain inserts, ``DatedTable`` for upserts) or a JDBC
table; plain inserts over JDBC need a target with a ``batch_log`` for this.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapwise.config import JDBC_FLUSH_INTERVAL, JDBC_MAX_RETRIES, SessionSettings
from gapwise.operators import sessions as S
from gapwise.operators.merge import split_refused
from gapwise.schemas import (
    AGGREGATED_COUNT_KEY,
    AGGREGATED_COUNT_SCHEMA,
    REJECT_SCHEMA,
    SESSION_RESULT_KEY,
    SESSION_RESULT_SCHEMA,
)
from gapwise.sinks import jdbc
from gapwise.sinks.console import format_sessions, print_on_executors
from gapwise.sinks.tables import BatchFolders, DatedTable, DuplicateKeyError
from gapwise.streaming.sessions import (
    closed_sessions,
    decode_stream,
    run_until_quiet,
    watermarked_events,
)
from gapwise.streaming.silence import run_until_read, sessions_closed_by_silence, with_start_signal


# A task merges the sessions of a busy user before the shuffle, and state lives
# on disk instead of the heap.  Closed sessions leave markers in the state, over
# which each look-up of a user would have to step; compaction removes them.
STREAM_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true",
}


@dataclass(frozen=True)
class OutputShape:
    """How emitted sessions become table rows."""

    name: str
    project: Callable[[DataFrame], DataFrame]
    id_column: str | None  # column the table length-checks, or None
    key: tuple[str, ...]
    gathered: dict[str, Column] = field(default_factory=dict)  # what the stream keeps of each session's events


def _durations(df: DataFrame) -> DataFrame:
    return S.session_durations(df)


SESSION_RESULTS = OutputShape("session_results", S.session_results, "user_id", SESSION_RESULT_KEY)
AGGREGATED_COUNTS = OutputShape("aggregated_counts", S.aggregated_counts, "group_key", AGGREGATED_COUNT_KEY)
SESSION_WINDOWS = OutputShape("session_windows", S.session_windows, None, SESSION_RESULT_KEY)
SESSION_DURATIONS = OutputShape("session_durations", _durations, None, SESSION_RESULT_KEY)


def session_function(fn: Callable[[Column], dict[str, Column]]) -> OutputShape:
    """Output of a per-session function, which gets the sorted events of each closed session.

    ``fn`` is as for :func:`gapwise.operators.sessions.apply_to_sessions`.
    """
    lists = {"_events": F.collect_list(S.listed_event("timestamp_ms"))}
    return OutputShape("session_function", lambda rows: S.with_session_function(rows, fn), None, SESSION_RESULT_KEY, lists)


@dataclass
class SessionStreamJob:
    """A session stream from a record stream to a results table and a quarantine."""

    records: DataFrame
    checkpoint_dir: str
    results: BatchFolders | DatedTable | jdbc.JdbcTarget
    shape: OutputShape = SESSION_RESULTS
    mode: str = "append"  # "append" (plain insert) or "upsert"
    quarantine: BatchFolders | None = None
    set_aside: BatchFolders | None = None
    console: bool = False
    settings: SessionSettings = field(default_factory=SessionSettings)
    trigger_interval: str = JDBC_FLUSH_INTERVAL
    available_now: bool = False  # one pass over what is there, then stop
    silence_ms: int | None = None  # close all sessions after this time without newer events
    dedupe_records: bool = False  # drop copies in the stream; costs state and late events
    emitted: DataFrame | None = None  # closed sessions, if they are not formed from ``records`` by one watermark
    part: str = ""  # sets apart the batches of streams that write to the same tables
    state_partitions: int | None = None  # fixed when the stream first starts
    queries: list[StreamingQuery] = field(default_factory=list)

    def _write_results(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; a failed write is tried again up to ``JDBC_MAX_RETRIES`` times."""
        for attempt in range(JDBC_MAX_RETRIES + 1):
            try:
                return self._write_once(rows, batch_id)
            except DuplicateKeyError:
                raise
            except Exception:
                if attempt == JDBC_MAX_RETRIES:
                    raise
                time.sleep(0.1 * 2**attempt)

    def _write_once(self, rows: DataFrame, batch_id: int) -> None:
        tag = f"{self.shape.name}-{self.part}{batch_id}"
        if isinstance(self.results, jdbc.JdbcTarget):
            if self.mode == "upsert":
                jdbc.upsert(rows, self.results, self.shape.key)
            else:
                jdbc.append(rows, self.results, batch=tag)
        elif self.mode == "upsert":
            self.results.upsert(rows)
        else:
            self.results.append(rows, tag)

    def _sink_sessions(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.shape.project(batch).persist()
        try:
            if rows.isEmpty():
                return
            if self.console and self.shape is SESSION_RESULTS:
                print_on_executors(format_sessions(rows))
            if self.shape.id_column is not None:
                accepted, refused = split_refused(rows, self.shape.id_column)
                if self.set_aside is not None and not refused.isEmpty():
                    self.set_aside.insert_new(refused, f"aside-{self.part}{batch_id}")
            else:
                accepted = rows
            self._write_results(accepted, batch_id)
        finally:
            rows.unpersist()

    def _sink_quarantine(self, batch: DataFrame, batch_id: int) -> None:
        if self.quarantine is None:
            return
        rows = batch.dropDuplicates(["topic", "partition", "offset"]).persist()
        try:
            if not rows.isEmpty():
                self.quarantine.insert_new(rows, f"quarantine-{self.part}{batch_id}")
        finally:
            rows.unpersist()

    def _trigger(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.trigger_interval)

    def start(self) -> list[StreamingQuery]:
        """Start the queries under ``STREAM_SETTINGS``; a query keeps the settings it started with."""
        conf = self.records.sparkSession.conf
        settings = dict(STREAM_SETTINGS)
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        before = {key: conf.get(key, None) for key in settings}
        for key, value in settings.items():
            conf.set(key, value)
        try:
            return self._start()
        finally:
            for key, value in before.items():
                conf.unset(key) if value is None else conf.set(key, value)

    def _start(self) -> list[StreamingQuery]:
        decoded = decode_stream(self.records)
        if self.emitted is not None:
            emitted = self.emitted
        elif self.silence_ms is None:
            events = watermarked_events(decoded.events, self.settings, dedupe=self.dedupe_records)
            emitted = closed_sessions(events, self.settings, gathered=self.shape.gathered)
        else:
            events = with_start_signal(decoded.events, os.path.join(self.checkpoint_dir, "starts"))
            emitted = sessions_closed_by_silence(events, self.settings, self.silence_ms)
        sessions_q = self._trigger(
            emitted.writeStream.outputMode("append")
            .foreachBatch(self._sink_sessions)
            .option("checkpointLocation", os.path.join(self.checkpoint_dir, "sessions"))
        ).start()
        self.queries = [sessions_q]
        if self.quarantine is not None:
            quarantine_q = self._trigger(
                decoded.refused.writeStream.outputMode("append")
                .foreachBatch(self._sink_quarantine)
                .option("checkpointLocation", os.path.join(self.checkpoint_dir, "quarantine"))
            ).start()
            self.queries.append(quarantine_q)
        return self.queries

    def run_until_quiet(self) -> None:
        """Start (if needed), consume all input, close what the watermark (or silence) closes, stop."""
        if not self.queries:
            self.start()
        try:
            for q in self.queries:
                if self.available_now:
                    q.awaitTermination()
                elif self.silence_ms is not None and q is self.queries[0]:
                    run_until_read(q, all_closed=True)
                else:
                    run_until_quiet(q)
        finally:
            self.stop()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()
        self.queries = []


def results_table(spark, path: str) -> BatchFolders:
    """Session results, for plain inserts."""
    return BatchFolders(spark, path, SESSION_RESULT_SCHEMA, SESSION_RESULT_KEY)


def updated_results_table(spark, path: str) -> DatedTable:
    """Session results, for upserts."""
    return DatedTable(spark, path, SESSION_RESULT_SCHEMA, SESSION_RESULT_KEY, F.unix_millis("session_start_time"))


def updated_counts_table(spark, path: str) -> DatedTable:
    """Aggregated counts, for upserts; the session's start is the last part of its key."""
    start = F.substring_index("group_key", "_", -1).try_cast("long")
    return DatedTable(spark, path, AGGREGATED_COUNT_SCHEMA, AGGREGATED_COUNT_KEY, start)


def quarantine_table(spark, path: str) -> BatchFolders:
    """Refused records with their reasons."""
    return BatchFolders(spark, path, REJECT_SCHEMA, ("topic", "partition", "offset"))
