"""Cases in which rows used to get lost, and settings that only a cluster shows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gapwise.config import MAX_EVENT_MS, MIN_EVENT_MS
from gapwise.functions.formatting import start_time_text
from gapwise.operators import decode
from gapwise.plans import batch, inputs
from gapwise.schemas import RECORD_SCHEMA
from gapwise.sinks import topic as sink_topic
from gapwise.sinks.jdbc import session_results_ddl
from gapwise.sources.topic import declared_columns
from gapwise.streaming import jobs
from gapwise.streaming.sessions import run_until_quiet

BASE = 1_678_886_400_000


# Made-up records of invented users.
def records(spark, events):
    rows = [(None, f"{u},{t},/p".encode(), "t", 0, i, datetime.fromtimestamp(at, timezone.utc), 0) for i, (u, t, at) in enumerate(events)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_published_records_can_be_consumed(spark, small_dir, tmp_path):
    published = batch.publish_typed_events(spark, small_dir, str(tmp_path / "out"))
    assert published.columns == ["key", "value"]
    back = decode.parse_events(spark.read.parquet(str(tmp_path / "out")))
    # Decoding trims fields, splits at commas and refuses times out of range.
    unchanged = ~F.concat_ws(" ", F.lit("x"), "user_id", "url", F.lit("x")).rlike(r",|[\x00-\x20]{2}")
    typed = inputs.typed_events(spark, small_dir).where("user_id IS NOT NULL AND url IS NOT NULL")
    clean = typed.where(unchanged & F.col("timestamp_ms").between(MIN_EVENT_MS, MAX_EVENT_MS))
    assert clean.count() > 500
    assert clean.select("user_id", "timestamp_ms", "url").exceptAll(back.select("user_id", "timestamp_ms", "url")).count() == 0
    assert sink_topic.kafka_write_options("h:1", "t") == {"kafka.bootstrap.servers": "h:1", "topic": "t", "kafka.acks": "all"}


def test_sessions_merge_before_the_shuffle_and_settings_are_restored(spark, tmp_path):
    before = {k: spark.conf.get(k, None) for k in jobs.STREAM_SETTINGS}
    records(spark, [("a", BASE, 1)]).write.parquet(str(tmp_path / "in"))
    table = jobs.results_table(spark, str(tmp_path / "out"))
    stream = spark.readStream.schema(RECORD_SCHEMA).parquet(str(tmp_path / "in"))
    (query,) = jobs.SessionStreamJob(stream, str(tmp_path / "c"), table, available_now=True).start()
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "MergingSessions" in plan.split("Exchange")[-1]
    assert {k: spark.conf.get(k, None) for k in jobs.STREAM_SETTINGS} == before


def test_a_failed_write_is_tried_again(spark, monkeypatch):
    monkeypatch.setattr(jobs.time, "sleep", lambda s: None)
    calls = []

    class Table:
        def append(self, rows, batch):
            calls.append(batch)
            if len(calls) < 3:
                raise OSError("made-up failure")

    jobs.SessionStreamJob(None, "", Table())._write_results(None, 7)
    assert calls == ["session_results-7"] * 3


def test_an_expired_wait_raises():
    class Busy:
        lastProgress = {"batchId": 1}
        status = {"isTriggerActive": True}
        processAllAvailable = exception = lambda self: None

    with pytest.raises(TimeoutError):
        run_until_quiet(Busy(), poll_s=0, timeout_s=0)


def test_start_times_do_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(1_772_937_000_000,), (1_772_937_000_120,)], "ms long").select(start_time_text(F.col("ms")).alias("t")).collect()
        assert [r.t for r in rows] == ["2026-03-08 02:30:00.0", "2026-03-08 02:30:00.12"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_names_and_types_of_other_systems(spark):
    kafka = spark.createDataFrame([], "key binary, timestampType int")
    assert declared_columns(kafka).columns == ["key", "timestamp_type"]
    assert '"session_start_time" TIMESTAMP WITH TIME ZONE NOT NULL' in session_results_ddl(time_type="TIMESTAMP WITH TIME ZONE")
