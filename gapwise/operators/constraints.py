"""Checks that results rows satisfy the results table's constraints.

The table refuses null key parts, user ids over 255 characters and a second
row for a key.  Checking before writing returns the offending rows with the
rule each breaks, instead of failing the write half-way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.config import MAX_USER_ID_CHARS, MAX_EVENT_MS, MIN_EVENT_MS, SessionSettings
from gapwise.operators.sessions import sessionize


def typed_event_sessions(typed: DataFrame, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """Sessions of typed events in range, user ids exactly as stored (nulls one group)."""
    ms = F.col("timestamp_ms")
    usable = typed.where(ms.isNotNull() & ms.between(MIN_EVENT_MS, MAX_EVENT_MS))
    return sessionize(usable, settings)


def violations(results: DataFrame) -> DataFrame:
    """One row per results row and broken rule.

    Rules: ``null_user_id``, ``user_id_too_long``, ``null_start`` and
    ``duplicate_key`` (another row has the same user and start).  Rows that
    break nothing are absent.  Keys are counted with a partial aggregate and
    joined back null-safely on the key.
    """
    key_counts = results.groupBy("user_id", "session_start_time").agg(F.count(F.lit(1)).alias("_n"))
    cond = results["user_id"].eqNullSafe(key_counts["user_id"]) & results[
        "session_start_time"
    ].eqNullSafe(key_counts["session_start_time"])
    tagged = results.join(key_counts, cond, "left").select(results["*"], key_counts["_n"])
    rules = F.array(
        F.when(F.col("user_id").isNull(), F.lit("null_user_id")),
        F.when(F.length("user_id") > MAX_USER_ID_CHARS, F.lit("user_id_too_long")),
        F.when(F.col("session_start_time").isNull(), F.lit("null_start")),
        F.when(F.col("_n") > 1, F.lit("duplicate_key")),
    )
    return (
        tagged.withColumn("violation", F.explode(F.filter(rules, lambda r: r.isNotNull())))
        .select("user_id", "session_start_time", "total_clicks", "violation")
    )


def typed_feed_quarantine(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed events into (valid, quarantined with a ``reason``).

    Valid rows have a non-null user id of at most 255 characters (the empty
    id included) and an event time in years 1 to 9999.
    """
    ms = F.col("timestamp_ms")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(F.length("user_id") > MAX_USER_ID_CHARS, F.lit("user_id_too_long"))
        .when(ms.isNull(), F.lit("null_timestamp"))
        .when(~ms.between(MIN_EVENT_MS, MAX_EVENT_MS), F.lit("timestamp_range"))
    )
    tagged = typed.withColumn("reason", reason)
    return (
        tagged.where(F.col("reason").isNull()).drop("reason"),
        tagged.where(F.col("reason").isNotNull()),
    )
