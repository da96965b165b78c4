"""Keyed merges of session results: upsert, delivery replay, repair, staleness.

These are DataFrame-to-DataFrame forms of what the results table does on
write; the sinks in ``gapwise.sinks`` persist them.  All are joins on the
table key (shuffled on the key, so no side is assumed small) plus unions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwise.config import MAX_USER_ID_CHARS, SessionSettings
from gapwise.operators.sessions import bucket_of
from gapwise.schemas import SESSION_RESULT_KEY


def fits_table(column: str = "user_id", limit: int = MAX_USER_ID_CHARS):
    """Rows a results table accepts: the id is at most ``limit`` characters."""
    return F.length(F.col(column)) <= F.lit(limit)


def split_refused(rows: DataFrame, column: str = "user_id") -> tuple[DataFrame, DataFrame]:
    """(stored, set aside): rows whose id the table accepts, and the rest."""
    ok = fits_table(column)
    return rows.where(ok), rows.where(~ok | F.col(column).isNull())


def latest_deliveries(deliveries: DataFrame, key: Sequence[str] = SESSION_RESULT_KEY) -> DataFrame:
    """For each key, the row of its last delivery by (batch_id, delivery_id).

    ``max_by`` over the ordering struct is a partial aggregate, so re-sent keys
    are collapsed map-side before the shuffle.
    """
    order = F.struct("batch_id", "delivery_id")
    values = [c for c in deliveries.columns if c not in key and c not in ("batch_id", "delivery_id")]
    return deliveries.groupBy(*key).agg(
        *[F.max_by(F.col(c), order).alias(c) for c in values]
    )


def reached_sessions(stored: DataFrame, new: DataFrame, settings: SessionSettings = SessionSettings()) -> DataFrame:
    """Stored sessions that new ones touch, overlap or bridge (``user_id, start_ms, end_ms, ...``).

    Both sides are listed under the time buckets they span, so sessions meet
    by user and bucket; a user has few sessions in a bucket.
    """

    def spans(sessions: DataFrame) -> DataFrame:
        buckets = F.sequence(*[bucket_of(F.col(c), settings.bucket_ms).cast("bigint") for c in ("start_ms", "end_ms")])
        return sessions.withColumn("_bucket", F.explode(buckets))

    n, s = spans(new).alias("n"), spans(stored).alias("s")
    meet = (
        (F.col("s.user_id") == F.col("n.user_id"))
        & (F.col("s._bucket") == F.col("n._bucket"))
        & (F.col("s.start_ms") <= F.col("n.end_ms"))
        & (F.col("n.start_ms") <= F.col("s.end_ms"))
    )
    return s.join(n, meet, "left_semi").drop("_bucket").distinct()


def chain_sessions(sessions: DataFrame) -> DataFrame:
    """Join each user's sessions that overlap or lie at most a gap apart.

    Takes and returns ``user_id, start_ms, end_ms, total_clicks, revised_on``;
    a joined session keeps its latest revision day.  A user's sessions are more
    than a gap apart in either input, so their number is bounded by time.
    """
    order = Window.partitionBy("user_id").orderBy("start_ms", "end_ms")
    reach = F.max("end_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reach.isNull() | (F.col("start_ms") > reach), 1).otherwise(0)
    chains = sessions.withColumn("_begins", begins).withColumn("_chain", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return chains.groupBy("user_id", "_chain").agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("total_clicks").alias("total_clicks"),
        F.max("revised_on").alias("revised_on"),
    ).drop("_chain")


def repair_sessions(
    stored: DataFrame,
    sessions: DataFrame,
    recomputed: DataFrame,
) -> DataFrame:
    """Replace each affected user's stored sessions in the recomputed range.

    For a user with events, stored rows starting within [first event, last
    event + gap] are dropped and all of the user's recomputed sessions are
    added; other rows stay.  ``sessions`` are all recomputed sessions with their
    bounds, ``recomputed`` the result rows of accepted ids.
    """
    ranges = sessions.groupBy("user_id").agg(
        F.timestamp_millis(F.min("start_ms")).alias("_lo"),
        F.timestamp_millis(F.max("end_ms")).alias("_hi"),
    )
    with_range = stored.join(ranges, "user_id", "left")
    kept = with_range.where(
        F.col("_lo").isNull() | ~F.col("session_start_time").between(F.col("_lo"), F.col("_hi"))
    ).select(*stored.columns)
    return kept.unionByName(recomputed.select(*stored.columns))


def stale_sessions(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Stored rows that current sessions do not confirm, with both counts.

    A stored row is stale when its key has no current session or its count
    differs (a null stored count always differs).
    """
    cur = current.select(
        "user_id", "session_start_time", F.col("total_clicks").alias("current_clicks")
    )
    joined = stored.join(cur, list(SESSION_RESULT_KEY), "left")
    stale = F.col("current_clicks").isNull() | ~F.col("total_clicks").eqNullSafe(
        F.col("current_clicks")
    )
    return joined.where(stale).select(
        "user_id",
        "session_start_time",
        F.col("total_clicks").alias("stored_clicks"),
        "current_clicks",
    )
