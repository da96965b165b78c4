"""Event-time sessions: each user's events chained while at most a gap apart.

A session starts at its first event and ends at its last event plus the gap;
events exactly one gap apart share a session, and an event that bridges two
groups merges them.

Batch sessionization runs in two stages so one very busy user cannot pin a
single task:

1. Salted partial sessions.  Events are keyed by (user, event-time bucket) and
   sessionized inside each bucket with Spark's ``session_window``, which
   aggregates equal event times first.  A busy user's events spread over
   as many tasks as it has buckets.
2. Stitching.  A partial session whose first event is at least a gap after its
   bucket's start and whose last event is more than a gap before its bucket's
   end cannot touch any other bucket: it is final.  Only the others (at most
   the first and last partial of each user-bucket) are chained across buckets,
   per user, with a ``lag`` over their start times.  Their number per user is
   bounded by the user's time span over the bucket width, not by the user's
   event volume.

Both stages share one window exchange keyed so that final partials stay
spread by bucket while stitched ones meet per user.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwise.config import SessionSettings
from gapwise.functions.formatting import session_key, utc_wall_time
from gapwise.operators.spread import spread, task_count

SESSION_COLUMNS = ("user_id", "start_ms", "end_ms", "total_clicks")


@dataclass(frozen=True)
class Measure:
    """Something to gather about each session besides its bounds and count.

    ``gather`` aggregates the events of a partial session, ``merge`` the results
    of the partial sessions that make up a session.  ``columns`` are the event
    columns that ``gather`` reads; it finds the event time under ``_ms``.
    """

    gather: Column
    merge: Callable[[str], Column]
    columns: tuple[str, ...] = ()


def bucket_of(ms: Column, bucket_ms: int) -> Column:
    """Floor division of epoch ms by the bucket width, exact for negatives."""
    return (ms - F.pmod(ms, F.lit(bucket_ms))) / F.lit(bucket_ms)


def _bucketed(
    events: DataFrame,
    user_col: str,
    time_col: str,
    bucket_ms: int,
    distinct_by: tuple[str, ...],
    columns: tuple[str, ...],
    tasks: int | None,
) -> DataFrame:
    ms = F.col(time_col)
    out = events.where(ms.isNotNull()).select(
        F.col(user_col).alias("user_id"),
        ms.alias("_ms"),
        bucket_of(ms, bucket_ms).cast("bigint").alias("_bucket"),
        *dict.fromkeys(distinct_by + columns),
    )
    if distinct_by:
        # Copies of one record share user, time and bucket, so hashing on
        # (user, bucket) puts them in one task: the de-duplication and the
        # partial sessions then reuse this single exchange.
        out = spread(out, tasks, "user_id", "_bucket").distinct()
    elif tasks is not None:
        out = spread(out, tasks, "user_id", "_bucket")
    return out


def partial_sessions(
    events: DataFrame,
    settings: SessionSettings = SessionSettings(),
    *,
    user_col: str = "user_id",
    time_col: str = "timestamp_ms",
    distinct_by: tuple[str, ...] = (),
    measures: dict[str, Measure] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Stage 1: sessions of each (user, bucket), as first/last ms and a count."""
    gap = settings.gap_ms
    measures = measures or {}
    columns = tuple(c for m in measures.values() for c in m.columns)
    bucketed = _bucketed(events, user_col, time_col, settings.bucket_ms, distinct_by, columns, tasks)
    window = F.session_window(F.timestamp_millis(F.col("_ms")), settings.gap_interval)
    partial = bucketed.groupBy("user_id", "_bucket", window.alias("_w")).agg(
        F.count(F.lit(1)).alias("n"), *[m.gather.alias(name) for name, m in measures.items()]
    )
    return partial.select(
        "user_id",
        "_bucket",
        F.unix_millis(F.col("_w.start")).alias("first_ms"),
        (F.unix_millis(F.col("_w.end")) - F.lit(gap)).alias("last_ms"),
        "n",
        *measures,
    )


def sessionize(
    events: DataFrame,
    settings: SessionSettings = SessionSettings(),
    *,
    user_col: str = "user_id",
    time_col: str = "timestamp_ms",
    distinct_by: tuple[str, ...] = (),
    measures: dict[str, Measure] | None = None,
) -> DataFrame:
    """Sessions of each user's events.

    ``events`` needs a user column and an epoch-ms column; rows with a null
    time are ignored and null users form one user of their own.  When
    ``distinct_by`` names record-id columns, copies of a record count once;
    otherwise every row counts.  Returns ``user_id, start_ms, end_ms,
    total_clicks`` where ``end_ms`` is the last event plus the gap, and one
    column for each of ``measures``.
    """
    gap = settings.gap_ms
    width = settings.bucket_ms
    tasks = task_count(events)
    parts = partial_sessions(
        events, settings, user_col=user_col, time_col=time_col, distinct_by=distinct_by, measures=measures, tasks=tasks
    )
    lo = F.col("_bucket") * F.lit(width)
    stitch = (F.col("first_ms") - F.lit(gap) < lo) | (F.col("last_ms") + F.lit(gap) >= lo + width)
    # Final partials keep their bucket as window key; the rest meet per user.
    keyed = parts.withColumn("_wkey", F.when(stitch, F.lit(None)).otherwise(F.col("_bucket")))
    keyed = spread(keyed, tasks, "user_id", "_wkey")
    order = Window.partitionBy("user_id", "_wkey").orderBy("first_ms")
    prev_last = F.lag("last_ms").over(order)
    starts = keyed.withColumn(
        "_new",
        F.when(prev_last.isNull() | (F.col("first_ms") - prev_last > F.lit(gap)), 1).otherwise(0),
    ).withColumn(
        "_seq", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    merged = starts.groupBy("user_id", "_wkey", "_seq").agg(
        F.min("first_ms").alias("start_ms"),
        F.max("last_ms").alias("_last"),
        F.sum("n").alias("total_clicks"),
        *[m.merge(name).alias(name) for name, m in (measures or {}).items()],
    )
    return merged.select(
        "user_id",
        "start_ms",
        (F.col("_last") + F.lit(gap)).alias("end_ms"),
        F.col("total_clicks").cast("bigint").alias("total_clicks"),
        *(measures or {}),
    )


def session_windows(sessions: DataFrame) -> DataFrame:
    """Sessions with their bounds as instants."""
    return sessions.select(
        "user_id",
        F.timestamp_millis("start_ms").alias("session_start_time"),
        F.timestamp_millis("end_ms").alias("session_end_time"),
        "total_clicks",
    )


def session_results(sessions: DataFrame) -> DataFrame:
    """Rows of the session results table: user, event count, session start."""
    return sessions.select(
        "user_id",
        "total_clicks",
        F.timestamp_millis("start_ms").alias("session_start_time"),
    )


def session_durations(sessions: DataFrame, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """Sessions with ``duration_ms``: last event minus first, so one event lasts 0."""
    return sessions.select(
        "user_id",
        F.timestamp_millis("start_ms").alias("session_start_time"),
        F.timestamp_millis("end_ms").alias("session_end_time"),
        (F.col("end_ms") - F.col("start_ms") - F.lit(settings.gap_ms)).alias("duration_ms"),
        "total_clicks",
    )


def aggregated_counts(sessions: DataFrame) -> DataFrame:
    """Rows of the aggregated counts table: session key, count and window end."""
    return sessions.select(
        session_key(F.col("user_id"), F.col("start_ms")).alias("group_key"),
        F.col("total_clicks").alias("count_value"),
        utc_wall_time(F.col("end_ms")).alias("window_end_time"),
    )


def user_session_summary(
    sessions: DataFrame, settings: SessionSettings = SessionSettings()
) -> DataFrame:
    """Per user: session count, events, longest session and first/last event."""
    gap = settings.gap_ms
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("total_clicks").cast("bigint").alias("total_clicks"),
        F.max(F.col("end_ms") - F.col("start_ms") - F.lit(gap)).alias("max_duration_ms"),
        F.timestamp_millis(F.min("start_ms")).alias("first_event_time"),
        F.timestamp_millis(F.max("end_ms") - F.lit(gap)).alias("last_event_time"),
    )


def listed_event(time: str) -> Column:
    """An event as per-session functions see it; lists are sorted in this order."""
    return F.struct(F.col(time).alias("timestamp_ms"), "partition", "offset", "url")


def with_session_function(sessions: DataFrame, fn: Callable[[Column], dict[str, Column]], events: str = "_events") -> DataFrame:
    """Run a per-session function over sessions that hold the list of their events."""
    return sessions.select(
        "user_id",
        F.timestamp_millis("start_ms").alias("session_start_time"),
        F.timestamp_millis("end_ms").alias("session_end_time"),
        "total_clicks",
        *[col.alias(name) for name, col in fn(F.sort_array(events)).items()],
    )


def event_list(events: Column) -> dict[str, Column]:
    """A per-session function that returns the events themselves, with time and URL."""
    return {"events": F.transform(events, lambda e: F.struct(e["timestamp_ms"].alias("timestamp_ms"), e["url"].alias("url")))}


def apply_to_sessions(
    events: DataFrame,
    fn: Callable[[Column], dict[str, Column]],
    settings: SessionSettings = SessionSettings(),
    *,
    distinct_by: tuple[str, ...] = (),
) -> DataFrame:
    """Run a per-session function over each session's ordered event list.

    ``fn`` receives the session's events as an array column of
    ``struct(timestamp_ms, partition, offset, url)`` sorted in that order and
    returns a dict of output name to Column (built from Spark's array
    functions, so it runs JVM-side).  Output: the session's user, bounds and
    count, plus ``fn``'s columns.  The list of one session is one row, so it
    grows with that session's length.
    """
    lists = Measure(F.collect_list(listed_event("_ms")), lambda name: F.flatten(F.collect_list(name)), ("partition", "offset", "url"))
    sessions = sessionize(events, settings, distinct_by=distinct_by, measures={"_events": lists})
    return with_session_function(sessions, fn)
