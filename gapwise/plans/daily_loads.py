"""Keep session results current by loading each day's new records only.

A load sessionizes the records that arrived on one UTC day and joins them with
the stored sessions that they reach.  Late events may add, extend or merge
sessions; stored rows that this makes obsolete disappear.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.config import SessionSettings, new_run_dir, path_exists
from gapwise.operators import decode, merge
from gapwise.operators import sessions as S
from gapwise.plans import inputs
from gapwise.plans.batch import reused
from gapwise.schemas import REJECT_SCHEMA, SESSION_RESULT_KEY, SESSION_RESULT_SCHEMA
from gapwise.sinks.tables import BatchFolders, DatedTable

DAY_US = 86_400_000_000
RESULT_SCHEMA = T.StructType([*SESSION_RESULT_SCHEMA.fields, T.StructField("revised_on", T.DateType())])
STORED_SCHEMA = T.StructType([*RESULT_SCHEMA.fields, T.StructField("session_end_time", T.TimestampType())])


class DailySessionTables:
    """The tables that daily loads maintain under one folder.

    ``results`` is the published table, ``set_aside`` holds the sessions of ids it
    does not take, and ``quarantine`` the refused records.  Both session tables
    keep each session's end, so that a later load knows which sessions it reaches.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: SessionSettings = SessionSettings()):
        self.settings = settings
        start = F.unix_millis("session_start_time")
        self.results = DatedTable(spark, os.path.join(folder, "session_results"), STORED_SCHEMA, SESSION_RESULT_KEY, start)
        self.set_aside = DatedTable(spark, os.path.join(folder, "set_aside"), STORED_SCHEMA, SESSION_RESULT_KEY, start)
        self.quarantine = BatchFolders(spark, os.path.join(folder, "quarantine"), REJECT_SCHEMA, decode.RECORD_ID)

    def load(self, records: DataFrame, day: int) -> None:
        """Add the records that arrived on ``day`` (days since 1970).

        A load ends with its day's quarantine, so a day that has one is done and
        not loaded again.  A load that broke off is finished by running it
        again before the next one.  All sessions of a user are in one table, so
        each table can be brought up to date alone.
        """
        tag = f"day-{day}"
        if path_exists(records.sparkSession, f"{self.quarantine.path}/batch={tag}/_SUCCESS"):
            return
        arrived = records.where(on_day(day))
        classified = decode.classify_records(arrived)
        new = S.sessionize(decode.valid_events(classified), self.settings, distinct_by=decode.RECORD_ID)
        with reused(new.withColumn("revised_on", F.date_from_unix_date(F.lit(day)))) as new:
            for table, rows in zip((self.results, self.set_aside), merge.split_refused(new), strict=True):
                if not rows.isEmpty():
                    self._add(table, rows, tag)
        self.quarantine.insert_new(decode.distinct_rows(decode.refused_records(classified)), tag)

    def _add(self, table: DatedTable, new: DataFrame, tag: str) -> None:
        """Join new sessions with the stored ones that they reach."""
        bounds = [F.unix_millis(f"session_{end}_time").alias(f"{end}_ms") for end in ("start", "end")]
        stored = table.read().select("user_id", *bounds, "total_clicks", "revised_on")
        with reused(merge.reached_sessions(stored, new, self.settings)) as reached:
            with reused(merge.chain_sessions(new.unionByName(reached))) as current:
                table.upsert(_as_stored(current), obsolete=_as_stored(reached), change=tag)


def _as_stored(sessions: DataFrame) -> DataFrame:
    times = [F.timestamp_millis(f"{end}_ms").alias(f"session_{end}_time") for end in ("start", "end")]
    return sessions.select("user_id", "total_clicks", "revised_on", *times)


def on_day(day: int) -> Column:
    """Whether a record arrived on a UTC day (days since 1970), in a form that skips files by their statistics."""
    first, after = (F.timestamp_micros(F.lit(d * DAY_US)) for d in (day, day + 1))
    return (F.col("timestamp") >= first) & (F.col("timestamp") < after)


def arrival_days(records: DataFrame) -> list[int]:
    """The UTC days on which records arrived, as days since 1970, in order."""
    time = F.unix_micros("timestamp")
    day = ((time - F.pmod(time, F.lit(DAY_US))) / DAY_US).cast("int").alias("day")
    return [r.day for r in records.select(day).distinct().orderBy("day").collect()]


def daily_loaded_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the activity records day by day; returns the results table after the last load."""
    records = inputs.activity_records(spark, data_dir)
    tables = DailySessionTables(spark, new_run_dir(spark, "daily-loads"))
    for day in arrival_days(records):
        tables.load(records, day)
    return tables.results.read().select(*RESULT_SCHEMA.fieldNames())
