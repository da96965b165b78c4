"""Column expressions that render session results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_time(epoch_ms: Column) -> Column:
    """Epoch milliseconds as UTC wall-clock time without a zone.

    Built by adding milliseconds to the epoch as TIMESTAMP_NTZ, so the session
    time zone plays no part.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", epoch_ms, epoch)


def epoch_ms(ts: Column) -> Column:
    """An instant as epoch milliseconds, rounded down."""
    return F.unix_millis(ts)


def session_key(user_id: Column, start_ms: Column) -> Column:
    """The aggregated-counts key: user id, an underscore and the start in epoch ms."""
    return F.concat(user_id, F.lit("_"), start_ms.cast("string"))


def start_time_text(start_ms: Column) -> Column:
    """UTC wall time ``yyyy-MM-dd HH:mm:ss.f``: milliseconds without trailing zeros.

    At least one fraction digit stays, so whole seconds print as ``.0``.
    """
    # The text form of a time without a zone has no trailing zeros and needs no zone.
    text = utc_wall_time(start_ms).cast("string")
    return F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit(".0")))


def session_result_line(user_id: Column, total_clicks: Column, start_ms: Column) -> Column:
    """The console line printed for each emitted session result."""
    return F.concat(
        F.lit("SessionResult{userId='"),
        user_id,
        F.lit("', totalClicks="),
        total_clicks.cast("string"),
        F.lit(", sessionStartTime="),
        start_time_text(start_ms),
        F.lit("}"),
    )
