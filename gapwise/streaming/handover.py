"""Hand a stopped stream's open sessions over to a new stream.

Spark fixes the number of state partitions when a stream first starts.  To go on
with another number, a stream is stopped and a new one starts on a checkpoint of
its own.  The sessions that were open are read from the old state, written to a
folder, and read by the new stream as part of its input.

The newest event always lies in an open session, because the watermark trails
it.  So the open sessions also tell how far the old watermark had come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.config import SessionSettings
from gapwise.streaming.sessions import clock_to_epoch_ms, event_clock

# A piece of a session: events from ``at`` on that keep it open for ``length`` ms.
_PIECE = "user_id string, at long, length long, n long"


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions in a session stream's state (``user_id, start_ms, end_ms, total_clicks``).

    ``checkpoint`` is the query's own folder.
    """
    state = spark.read.format("statestore").load(checkpoint)
    counter = state.schema["value"].dataType.fieldNames()[-1]
    return state.select(
        "key.user_id",
        clock_to_epoch_ms(F.col("value.session_window.start")).alias("start_ms"),
        clock_to_epoch_ms(F.col("value.session_window.end")).alias("end_ms"),
        F.col("value")[counter].alias("total_clicks"),
    )


def hand_over(sessions: DataFrame, folder: str, settings: SessionSettings = SessionSettings()) -> None:
    """Write open sessions for :func:`resumed_sessions`.

    Each becomes two pieces: one that spans it and has its count, and one at its
    last event, from which the new stream's watermark starts.
    """

    def piece(at: Column, length: Column, n: Column) -> Column:
        return F.struct(at.cast("long").alias("at"), length.cast("long").alias("length"), n.cast("long").alias("n"))

    start, end, gap = F.col("start_ms"), F.col("end_ms"), F.lit(settings.gap_ms)
    pieces = F.array(piece(start, end - start, F.col("total_clicks")), piece(end - gap, gap, F.lit(0)))
    sessions.select("user_id", F.inline(pieces)).write.mode("overwrite").parquet(folder)


def resumed_sessions(events: DataFrame, folder: str, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """Sessions emitted once each by a stream that carries on with handed-over sessions.

    ``events`` are typed events that the old stream has not read, without a
    watermark.  Those that were late for the old stream are late here too.
    """
    spark, gap = events.sparkSession, settings.gap_ms
    newest = spark.read.schema(_PIECE).parquet(folder).agg(F.max("at")).first()[0]
    if newest is not None:
        events = events.where(F.col("timestamp_ms") + gap > newest - settings.watermark_delay_ms)
    single = events.select(
        "user_id", F.col("timestamp_ms").alias("at"), F.lit(gap).cast("long").alias("length"), F.lit(1).cast("long").alias("n")
    )
    pieces = single.unionByName(spark.readStream.schema(_PIECE).parquet(folder))
    timed = pieces.withColumn("_clock", event_clock(F.col("at"))).withWatermark("_clock", settings.delay_interval)
    window = F.session_window("_clock", F.concat(F.col("length").cast("string"), F.lit(" milliseconds")))
    return timed.groupBy("user_id", window.alias("_w")).agg(F.sum("n").alias("total_clicks")).select(
        "user_id",
        clock_to_epoch_ms(F.col("_w.start")).alias("start_ms"),
        clock_to_epoch_ms(F.col("_w.end")).alias("end_ms"),
        "total_clicks",
    )
