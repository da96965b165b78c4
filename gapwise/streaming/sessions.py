"""Structured Streaming session jobs over the activity topic.

The live path is the activity job itself: read the topic from its earliest
offsets under a declared schema, decode records (refused ones go to a
quarantine), take event time from the payload with a bounded-disorder
watermark, group each user's events into gap-closed sessions and emit each
session once, when the watermark passes its end (append output mode; the
state of an emitted session is freed).  Offsets and state are checkpointed.

Late data follows Spark's watermark: an event whose own window already ends
at or before the watermark is dropped.  The progress metric
``numRowsDroppedByWatermark`` does not count such events but rows after partial
aggregation, in which events of one user may already be merged.  The watermark follows the newest event of the
whole source, so a silent or lagging topic partition cannot stall it.

Event-time clock.  Spark starts a stream with its watermark at the Unix
epoch, so in the first micro-batch an event before 1970 would already count
as late.  Sessions are therefore tracked on a clock that starts one day before
year 1 (the earliest accepted event time), i.e. epoch ms plus a fixed offset; gaps,
delays and the watermark are unchanged by the shift, which is removed again
on output.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapwise.config import MIN_EVENT_MS, SessionSettings
from gapwise.operators.decode import RECORD_ID, classify_records, refused_records, valid_events

CLOCK_OFFSET_MS = -MIN_EVENT_MS + 86_400_000


def event_clock(timestamp_ms) -> F.Column:
    """Event time on the stream clock (epoch ms shifted to start a day before year 1)."""
    return F.timestamp_millis(timestamp_ms + F.lit(CLOCK_OFFSET_MS))


def clock_to_epoch_ms(clock) -> F.Column:
    """Epoch ms of a stream-clock instant."""
    return F.unix_millis(clock) - F.lit(CLOCK_OFFSET_MS)


@dataclass
class DecodedStream:
    """A record stream split into typed events and refused records."""

    events: DataFrame
    refused: DataFrame


def decode_stream(records: DataFrame) -> DecodedStream:
    """Classify a record stream once and split it; no watermark is applied."""
    classified = classify_records(records)
    return DecodedStream(valid_events(classified), refused_records(classified))


def watermarked_events(
    events: DataFrame, settings: SessionSettings = SessionSettings(), *, dedupe: bool = False
) -> DataFrame:
    """Events with the stream clock and a watermark; optionally copies dropped.

    Copies of a record (the same topic, partition and offset, as overlapping
    file exports repeat them) carry the same event time, so they meet within
    the watermark delay and ``dropDuplicatesWithinWatermark`` drops them,
    its state purged as the watermark moves on.  That operator treats an
    event as late once its time is behind the watermark, one gap earlier than
    the session window would; a stream can hold only one watermark, so with
    ``dedupe`` an event later than the delay is dropped even if its own
    window is still open.  A Kafka source never delivers an offset twice
    (restarts resume from the checkpoint), so it can run with ``dedupe=False``
    and keep the session window's own lateness rule.
    """
    timed = events.withColumn("_clock", event_clock(F.col("timestamp_ms")))
    timed = timed.withWatermark("_clock", settings.delay_interval)
    if dedupe:
        timed = timed.dropDuplicatesWithinWatermark(list(RECORD_ID))
    return timed


def closed_sessions(
    events: DataFrame, settings: SessionSettings = SessionSettings(), *, gathered: dict[str, Column] | None = None
) -> DataFrame:
    """Sessions emitted once each, when the watermark passes their end.

    ``events`` is the output of :func:`watermarked_events`.  Returns
    ``user_id, start_ms, end_ms, total_clicks`` for append output mode, and a
    column for each aggregate in ``gathered``.  What an aggregate gathers is
    part of the stream's state until its session closes.
    """
    gathered = gathered or {}
    window = F.session_window(F.col("_clock"), settings.gap_interval)
    counted = events.groupBy("user_id", window.alias("_w")).agg(
        F.count(F.lit(1)).alias("total_clicks"), *[column.alias(name) for name, column in gathered.items()]
    )
    return counted.select(
        "user_id",
        clock_to_epoch_ms(F.col("_w.start")).alias("start_ms"),
        clock_to_epoch_ms(F.col("_w.end")).alias("end_ms"),
        "total_clicks",
        *gathered,
    )


def run_until_quiet(query: StreamingQuery, *, poll_s: float = 0.2, timeout_s: float | None = None) -> None:
    """Process all available input, then let the stream run until it goes idle.

    After the input is consumed, Spark runs no-data micro-batches while the
    watermark still closes sessions; the stream is quiet when no batch is
    active and the last batch id stops changing.  With ``timeout_s`` a stream
    that is still busy after that time raises ``TimeoutError``, as its results
    would be incomplete.
    """
    query.processAllAvailable()
    started = time.monotonic()
    last = None
    while True:
        if query.exception() is not None:
            raise query.exception()
        progress = query.lastProgress
        current = progress["batchId"] if progress else None
        active = query.status.get("isTriggerActive") or query.status.get("isDataAvailable")
        if current is not None and current == last and not active:
            return
        if timeout_s is not None and time.monotonic() - started >= timeout_s:
            raise TimeoutError(f"the stream is still busy after {timeout_s} s")
        last = current
        time.sleep(poll_s)
        query.processAllAvailable()


def open_session_events(spark: SparkSession, checkpoint: str) -> int:
    """Number of events in the sessions that a stopped session stream still holds open.

    ``checkpoint`` is the query's own folder; the stream must not drop copies
    itself, so that sessions are its only state.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.agg(F.sum("value.count")).first()[0] or 0
