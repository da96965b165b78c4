"""Batch jobs over a data folder: decoding, sessions, merges and audits.

Each function takes a ``SparkSession`` and the folder holding the input
tables, and returns a DataFrame.  Jobs whose purpose is to write a table
write it under the session's shared folder (``spark.checkpoint.dir``) and
return what was written, read back.
"""

from __future__ import annotations

import os

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.config import SessionSettings, new_run_dir
from gapwise.functions.records import encode_key, encode_value
from gapwise.operators import audit, constraints, decode, merge, usage
from gapwise.operators import sessions as S
from gapwise.plans import inputs
from gapwise.schemas import RECORD_SCHEMA, SESSION_RESULT_SCHEMA
from gapwise.sinks import jdbc
from gapwise.sinks.console import format_sessions as render_lines
from gapwise.sinks.console import print_on_executors
from gapwise.sinks.tables import store
from gapwise.sinks.topic import as_exported_records
from gapwise.sources.tables import jdbc_time_bounds, read_jdbc_table
from gapwise.streaming import jobs

FIVE_SECONDS = SessionSettings()
# Wider buckets leave fewer partial sessions to stitch, and still split a busy user.
THIRTY_MINUTES = SessionSettings(gap_ms=30 * 60 * 1000, bucket_ms=10 * 60 * 1000)
SIX_HOURS = SessionSettings(gap_ms=6 * 60 * 60 * 1000, bucket_ms=2 * 60 * 60 * 1000)
# Watermark delays to compare: none, the job's own, and 1 minute to 1 day.
DELAYS_MS = (0, 5_000, 60_000, 600_000, 3_600_000, 21_600_000, 86_400_000)


@contextmanager
def reused(frame: DataFrame):
    """Keep a frame that several writes read (spilling to disk if needed).

    Lineage is kept, so blocks lost with an executor are recomputed.
    """
    kept = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


# -- decoding ------------------------------------------------------------------
def valid_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the well-formed activity records, copies of a record included."""
    return decode.valid_events(decode.classify_records(inputs.activity_records(spark, data_dir)))


def activity_sessions(spark: SparkSession, data_dir: str, settings: SessionSettings = FIVE_SECONDS) -> DataFrame:
    """Sessions of the valid activity events; copies of a record count once."""
    return S.sessionize(valid_activity(spark, data_dir), settings, distinct_by=decode.RECORD_ID)


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the well-formed activity records, one per distinct record."""
    return decode.parse_events(inputs.activity_records(spark, data_dir))


def refused_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed activity records to a quarantine, with the reason, and read it back."""
    return store(decode.rejected_records(inputs.activity_records(spark, data_dir)), f"{new_run_dir(spark, 'refused')}/quarantine")


def refusals_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused records per topic partition and reason."""
    return decode.reject_reason_summary(inputs.activity_records(spark, data_dir))


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event's payload time next to its broker time."""
    return audit.event_time_view(inputs.activity_records(spark, data_dir))


def encoded_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events encoded as keyed topic records (key user id, value user,ms,url)."""
    return encoded_events(inputs.typed_events(spark, data_dir))


def encoded_events(typed: DataFrame, *others: Column) -> DataFrame:
    """Typed events with a user and a time as keyed records, in a batch or a stream, with ``others`` beside them."""
    usable = typed.where(F.col("user_id").isNotNull() & F.col("timestamp_ms").isNotNull())
    return usable.select(
        encode_key(F.col("user_id")).alias("key"),
        encode_value(F.col("user_id"), F.col("timestamp_ms"), F.col("url")).alias("value"),
        *others,
    )


def publish_typed_events(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish typed events as keyed records to a folder; returns what was published.

    The write is one Spark job whose commit makes all files visible at once.
    Each record gets its place in a topic partition, so the folder can be read
    like an exported topic.  ``gapwise.sinks.topic`` publishes to Kafka.
    """
    target = target_dir or os.path.join(new_run_dir(spark, "published"), "records")
    as_exported_records(encoded_typed_events(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.schema(RECORD_SCHEMA).parquet(target).select("key", "value")


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each topic partition's event time trails the whole source."""
    return audit.partition_watermark_lag(inputs.activity_records(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events a 5 s bounded-disorder watermark would drop, in arrival order."""
    return audit.late_event_audit(inputs.activity_records(spark, data_dir))


def delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events lost, and sessions that lose any, at each of several watermark delays."""
    return audit.watermark_delay_tradeoff(inputs.activity_records(spark, data_dir), DELAYS_MS)


# -- sessions ------------------------------------------------------------------
def session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each user's events, closed by a 5 s inactivity gap."""
    return S.session_windows(activity_sessions(spark, data_dir))


def sessions_30_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions closed by a 30 minute inactivity gap."""
    return S.session_windows(activity_sessions(spark, data_dir, THIRTY_MINUTES))


def sessions_6_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions closed by a 6 hour inactivity gap."""
    return S.session_windows(activity_sessions(spark, data_dir, SIX_HOURS))


def session_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session results rows: user, event count and session start."""
    return S.session_results(activity_sessions(spark, data_dir))


def session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per session, duplicates and any URL included."""
    return activity_sessions(spark, data_dir).select(
        "user_id", F.timestamp_millis("start_ms").alias("session_start_time"), "total_clicks"
    )


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each session lasted, first to last event."""
    return S.session_durations(activity_sessions(spark, data_dir))


def aggregated_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregated counts rows: session key, event count and window end."""
    return S.aggregated_counts(activity_sessions(spark, data_dir))


def user_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: sessions, events, longest session, first and last event."""
    return S.user_session_summary(activity_sessions(spark, data_dir))


def session_event_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session with its full, ordered event list (time and URL)."""
    return S.apply_to_sessions(valid_activity(spark, data_dir), S.event_list, FIVE_SECONDS, distinct_by=decode.RECORD_ID)


def page_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users go from one page straight to the next within a session."""
    return usage.page_transitions(valid_activity(spark, data_dir))


def page_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page is seen, opens or ends a session, and how long users stay on it."""
    return usage.page_engagement(valid_activity(spark, data_dir))


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who first came on a day were active on later days."""
    return usage.user_retention(valid_activity(spark, data_dir))


def hourly_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most sessions open at one moment of each hour, and how many began in it."""
    return usage.peak_open_sessions(activity_sessions(spark, data_dir))


def session_console_lines(spark: SparkSession, data_dir: str, *, echo: bool = True) -> DataFrame:
    """Session results rendered as console lines; printed on the executors."""
    lines = render_lines(session_result_rows(spark, data_dir))
    if echo:
        print_on_executors(lines)
    return lines


# -- typed feed ------------------------------------------------------------------
def typed_feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed-feed sessions the results table would refuse, with the rule broken."""
    sessions = constraints.typed_event_sessions(inputs.typed_events(spark, data_dir))
    return constraints.violations(S.session_results(sessions))


def typed_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the typed feed: quarantine invalid rows, write the results table."""
    run = new_run_dir(spark, "typed-feed")
    valid, refused = constraints.typed_feed_quarantine(inputs.typed_events(spark, data_dir))
    refused.write.mode("overwrite").parquet(os.path.join(run, "quarantine"))
    return store(S.session_results(S.sessionize(valid, FIVE_SECONDS)), os.path.join(run, "session_results"))


# -- results tables ----------------------------------------------------------------
def batch_session_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session job in one batch: quarantine, results table, rows set aside."""
    return stored_session_results(inputs.activity_records(spark, data_dir), new_run_dir(spark, "batch-sessions"))


def combined_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed feed as activity records, then count sessions over both feeds together."""
    run = new_run_dir(spark, "combined-feed")
    published = os.path.join(run, "published")
    as_exported_records(encoded_typed_events(spark, data_dir), "typed_events").write.parquet(published)
    both = inputs.activity_records(spark, data_dir).unionByName(spark.read.schema(RECORD_SCHEMA).parquet(published))
    return stored_session_results(both, run)


def stored_session_results(records: DataFrame, run: str) -> DataFrame:
    """Write the sessions of some records under ``run``: quarantine, results table, rows set aside."""
    classified = decode.classify_records(records)
    store(decode.distinct_rows(decode.refused_records(classified)), os.path.join(run, "quarantine"))
    events = decode.valid_events(classified)
    rows = S.session_results(S.sessionize(events, FIVE_SECONDS, distinct_by=decode.RECORD_ID))
    with reused(rows) as kept:
        accepted, aside = merge.split_refused(kept)
        aside.write.mode("overwrite").parquet(os.path.join(run, "set_aside"))
        return store(accepted, os.path.join(run, "session_results"))


def mended_session_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantine with :func:`gapwise.operators.decode.mend_records`, and count sessions over all events.

    Writes the quarantine, what is left of it, and the results table with the
    mended events of each session.  It reads the records and writes new tables,
    so replaying again leads to the same rows.
    """
    run = new_run_dir(spark, "mended")
    classified = decode.classify_records(inputs.activity_records(spark, data_dir))
    quarantine = store(decode.distinct_rows(decode.refused_records(classified)), os.path.join(run, "quarantine"))
    replayed = store(decode.mend_records(quarantine), os.path.join(run, "replayed"))
    replayed.where("timestamp_ms IS NULL").select(*decode.REJECT_COLUMNS).write.parquet(os.path.join(run, "quarantine_left"))
    columns = (*decode.RECORD_ID, "user_id", "timestamp_ms")
    mended = replayed.where("timestamp_ms IS NOT NULL").select(*columns, F.lit(True).alias("mended"))
    events = decode.valid_events(classified).select(*columns, F.lit(False).alias("mended")).union(mended)
    count = {"mended_clicks": S.Measure(F.count_if("mended"), F.sum, ("mended",))}
    sessions = S.sessionize(events, FIVE_SECONDS, distinct_by=decode.RECORD_ID, measures=count)
    rows = sessions.select("user_id", "total_clicks", "mended_clicks", F.timestamp_millis("start_ms").alias("session_start_time"))
    with reused(rows) as kept:
        accepted, aside = merge.split_refused(kept)
        aside.write.parquet(os.path.join(run, "set_aside"))
        return store(accepted, os.path.join(run, "session_results"))


def merged_session_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert today's session results into the stored results table."""
    run = new_run_dir(spark, "upsert-sessions")
    table = jobs.updated_results_table(spark, os.path.join(run, "session_results"))
    table.fill(inputs.stored_sessions(spark, data_dir))
    with reused(session_result_rows(spark, data_dir)) as rows:
        accepted, aside = merge.split_refused(rows)
        aside.write.mode("overwrite").parquet(os.path.join(run, "set_aside"))
        table.upsert(accepted)
    return table.read()


def merged_aggregated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert today's aggregated counts into the stored counts table."""
    run = new_run_dir(spark, "upsert-counts")
    table = jobs.updated_counts_table(spark, os.path.join(run, "aggregated_counts"))
    table.fill(inputs.stored_counts(spark, data_dir))
    with reused(aggregated_count_rows(spark, data_dir)) as rows:
        accepted, aside = merge.split_refused(rows, "group_key")
        aside.write.mode("overwrite").parquet(os.path.join(run, "set_aside"))
        table.upsert(accepted)
    return table.read()


def applied_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply at-least-once session deliveries to the stored results table."""
    run = new_run_dir(spark, "deliveries")
    table = jobs.updated_results_table(spark, os.path.join(run, "session_results"))
    table.fill(inputs.stored_sessions(spark, data_dir))
    latest = merge.latest_deliveries(inputs.session_deliveries(spark, data_dir))
    with reused(latest.select(*SESSION_RESULT_SCHEMA.fieldNames())) as rows:
        accepted, aside = merge.split_refused(rows)
        aside.write.mode("overwrite").parquet(os.path.join(run, "set_aside"))
        table.upsert(accepted)
    return table.read()


def stale_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored session rows that today's recomputed sessions do not confirm."""
    return merge.stale_sessions(inputs.stored_sessions(spark, data_dir), session_result_rows(spark, data_dir))


def repaired_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each affected user's stored sessions in the recomputed range."""
    run = new_run_dir(spark, "repair")
    with reused(activity_sessions(spark, data_dir)) as sessions:
        accepted, aside = merge.split_refused(S.session_results(sessions))
        aside.write.mode("overwrite").parquet(os.path.join(run, "set_aside"))
        return store(merge.repair_sessions(inputs.stored_sessions(spark, data_dir), sessions, accepted), os.path.join(run, "session_results"))


# -- JDBC --------------------------------------------------------------------------
def embedded_database(spark: SparkSession, name: str) -> jdbc.JdbcTarget:
    """A fresh in-process Derby database (no server) holding a session results table."""
    url = f"jdbc:derby:memory:{name}_{os.urandom(4).hex()};create=true"
    target = jdbc.JdbcTarget(
        url=url,
        table="session_results",
        properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
        staging_string_type="VARCHAR(32672)",
    )
    jdbc.execute(spark, target, [jdbc.session_results_ddl(target.table)])
    return target


def jdbc_appended_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-insert session results into an empty JDBC results table, read back."""
    target = embedded_database(spark, "append")
    with reused(session_result_rows(spark, data_dir)) as rows:
        accepted, aside = merge.split_refused(rows)
        aside.write.parquet(f"{new_run_dir(spark, 'jdbc-append')}/set_aside")
        jdbc.append(accepted, target)
    return read_jdbc_table(spark, target.url, target.table, properties=target.properties).select(
        *SESSION_RESULT_SCHEMA.fieldNames()
    )


def stored_results_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored results into a JDBC table and read them back in parallel ranges."""
    target = embedded_database(spark, "readback")
    jdbc.append(inputs.stored_sessions(spark, data_dir), target)
    lo, hi = jdbc_time_bounds(spark, target.url, target.table, "session_start_time", target.properties)
    df = read_jdbc_table(
        spark,
        target.url,
        target.table,
        properties=target.properties,
        partition_column="session_start_time" if lo is not None else None,
        lower_bound=lo,
        upper_bound=hi,
        num_partitions=spark.sparkContext.defaultParallelism,
    )
    return df.select(*SESSION_RESULT_SCHEMA.fieldNames())
