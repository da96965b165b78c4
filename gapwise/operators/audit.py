"""Feed audits: event time against broker time, partition lag, late events, watermark delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwise.config import DEFAULT_ARRIVAL_BLOCK_MS, SessionSettings
from gapwise.operators.decode import EVENT_COLUMNS, classify_records, distinct_rows, rows_where
from gapwise.operators.sessions import Measure, sessionize
from gapwise.operators.spread import spread, task_count


def valid_with_broker_time(records: DataFrame) -> DataFrame:
    """Valid events with the broker timestamp (copies kept)."""
    with_broker = EVENT_COLUMNS + ("timestamp",)
    return rows_where(classify_records(records), F.col("reject_reason").isNull(), with_broker)


def distinct_valid_events(records: DataFrame) -> DataFrame:
    """Valid events with the broker timestamp, one row per distinct record."""
    return distinct_rows(valid_with_broker_time(records))


def event_time_view(records: DataFrame) -> DataFrame:
    """Each valid event's payload time next to its broker time.

    ``delay_ms`` is broker time (epoch ms, rounded down) minus event time; it
    is negative when the producer's clock runs ahead and huge for dirty times.
    """
    events = distinct_valid_events(records)
    return events.select(
        "topic",
        "partition",
        "offset",
        "user_id",
        "event_time",
        F.col("timestamp").alias("broker_time"),
        (F.unix_millis(F.col("timestamp")) - F.col("timestamp_ms")).alias("delay_ms"),
    )


def partition_watermark_lag(records: DataFrame) -> DataFrame:
    """How far each topic partition's newest event trails the source's newest.

    A partition-level aggregate (partial counts map-side) followed by a
    global max over one row per partition.
    """
    events = distinct_valid_events(records)
    per_part = events.groupBy("partition").agg(
        F.count(F.lit(1)).alias("valid_events"),
        F.min("timestamp_ms").alias("_min"),
        F.max("timestamp_ms").alias("_max"),
    )
    overall = F.max("_max").over(Window.partitionBy(F.lit(0)))
    return per_part.select(
        "partition",
        "valid_events",
        F.timestamp_millis("_min").alias("min_event_time"),
        F.timestamp_millis("_max").alias("max_event_time"),
        (overall - F.col("_max")).alias("lag_ms"),
    )


def events_in_arrival_order(records: DataFrame, block_ms: int = DEFAULT_ARRIVAL_BLOCK_MS) -> DataFrame:
    """Valid events with ``newest_ms``, the largest event time that arrived before each.

    Records are taken in broker order (timestamp, partition, offset); the first
    event has no ``newest_ms``.

    The running maximum over the whole arrival order is computed in two
    levels so no task sees the whole feed: a running max inside each
    broker-time block (one window partition per block), and an exclusive
    prefix max over the per-block maxima (one row per block), joined back.
    """
    good = valid_with_broker_time(records)
    arrival = F.unix_micros(F.col("timestamp"))
    block_us = block_ms * 1000
    events = good.select(
        "topic",
        "partition",
        "offset",
        "user_id",
        "timestamp_ms",
        arrival.alias("_arrival"),
        ((arrival - F.pmod(arrival, F.lit(block_us))) / F.lit(block_us)).cast("bigint").alias("_block"),
    )
    # Copies of a record share its broker time and so its block: one exchange
    # on the block serves the de-duplication, the window and the block maxima.
    events = spread(events, task_count(records), "_block").distinct()
    in_block = Window.partitionBy("_block").orderBy("_arrival", "partition", "offset")
    events = events.withColumn(
        "_prev_in_block", F.max("timestamp_ms").over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    )
    blocks = events.groupBy("_block").agg(F.max("timestamp_ms").alias("_block_max"))
    before = blocks.select(
        "_block",
        F.max("_block_max")
        .over(Window.partitionBy(F.lit(0)).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prev_blocks"),
    )
    seen = events.join(before, "_block", "left")
    return seen.select(
        "topic",
        "partition",
        "offset",
        "user_id",
        "timestamp_ms",
        F.greatest("_prev_blocks", "_prev_in_block").alias("newest_ms"),
    )


def late_event_audit(
    records: DataFrame,
    settings: SessionSettings = SessionSettings(),
    block_ms: int = DEFAULT_ARRIVAL_BLOCK_MS,
) -> DataFrame:
    """Valid events that a bounded-disorder watermark would drop, in arrival order.

    The watermark seen by an event is the largest event time of all earlier
    events minus the delay; an event is late when its own window
    ``[t, t + gap)`` already ends at or before it.
    """
    seen = events_in_arrival_order(records, block_ms).withColumn(
        "watermark_ms", F.col("newest_ms") - F.lit(settings.watermark_delay_ms)
    )
    late = seen.where(F.col("timestamp_ms") + F.lit(settings.gap_ms) <= F.col("watermark_ms"))
    return late.select(
        "topic",
        "partition",
        "offset",
        "user_id",
        "timestamp_ms",
        "watermark_ms",
        (F.col("watermark_ms") - F.col("timestamp_ms")).alias("lateness_ms"),
    )


def watermark_delay_tradeoff(
    records: DataFrame, delays_ms: Sequence[int], settings: SessionSettings = SessionSettings()
) -> DataFrame:
    """Late events, and sessions that hold any, at each watermark delay.

    One row per delay, with zeros where nothing is late.  Each session counts
    its late events for all delays at once, so the records are read once.
    """
    behind = F.col("newest_ms") - F.col("timestamp_ms") - F.lit(settings.gap_ms)
    events = events_in_arrival_order(records).withColumn("_behind", behind)
    late = {
        f"_late_{delay}": Measure(F.count_if(F.col("_behind") >= F.lit(delay)), F.sum, ("_behind",))
        for delay in delays_ms
    }
    sessions = sessionize(events, settings, measures=late)
    totals = sessions.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in late],
        *[F.count_if(F.col(name) > 0).alias(f"{name}_sessions") for name in late],
    )
    rows = [
        F.struct(
            F.lit(delay).cast("bigint").alias("delay_ms"),
            F.col(name).alias("late_events"),
            F.col(f"{name}_sessions").alias("affected_sessions"),
        )
        for delay, name in zip(delays_ms, late, strict=True)
    ]
    return totals.select(F.inline(F.array(*rows)))
