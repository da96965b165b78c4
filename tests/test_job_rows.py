"""Rows of table and stream jobs against plain Python statements of their rules."""

from __future__ import annotations

import bisect
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from gapwise.operators import decode
from gapwise.plans import batch, inputs
from gapwise.sources.topic import read_record_stream
from gapwise.streaming.intake import RecordIntake

GAP = DELAY = 5_000
MAX_ID = 255


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    """Distinct valid records as (user, ms, record)."""
    rows = inputs.activity_records(spark, odd_dir).withColumn("timestamp", F.unix_micros("timestamp")).collect()
    parsed = [(brute.parse_value(r["value"]), r) for r in brute.distinct_records([r.asDict() for r in rows])]
    return [(p[0], p[1], r) for p, r in parsed if isinstance(p, tuple)]


@pytest.fixture(scope="module")
def sessions(records):
    return brute.sessions([r[:2] for r in records], GAP)


@pytest.fixture(scope="module")
def closed(records, sessions):
    """Sessions that end at or before the last watermark."""
    watermark = max(ms for _, ms, _ in records) - DELAY
    found = {key: value for key, value in sessions.items() if value[0] <= watermark}
    assert 0 < len(found) < len(sessions)
    return found


def _tuples(frame, *columns):
    return Counter(tuple(r) for r in frame.select(*columns).collect())


def _counts_table(frame):
    wall_time = F.unix_millis(F.col("window_end_time").cast("timestamp"))
    return {r[0]: (r[1], r[2]) for r in frame.select("group_key", "count_value", wall_time).collect()}


def _count_rows(sessions):
    rows = {f"{user}_{start}": (n, end) for (user, start), (end, n) in sessions.items()}
    return {key: value for key, value in rows.items() if len(key) <= MAX_ID}


def test_event_times(spark, odd_dir, records):
    want = Counter((r["partition"], r["offset"], user, ms, r["timestamp"], r["timestamp"] // 1000 - ms) for user, ms, r in records)
    times = (F.unix_millis("event_time"), F.unix_micros("broker_time"))
    assert _tuples(batch.event_times(spark, odd_dir), "partition", "offset", "user_id", *times, "delay_ms") == want


def test_merged_counts(spark, odd_dir, sessions):
    merged = batch.merged_aggregated_counts(spark, odd_dir)
    want = _counts_table(inputs.stored_counts(spark, odd_dir)) | _count_rows(sessions)
    assert _counts_table(merged) == want
    assert merged.count() == len(want)


def _event_lists(frame):
    times = (F.unix_millis("session_start_time").alias("start"), F.unix_millis("session_end_time").alias("end"))
    rows = frame.select("user_id", *times, "total_clicks", "events").collect()
    return {(r.user_id, r.start): (r.end, r.total_clicks, [tuple(e) for e in r.events]) for r in rows}


def _listed(records, sessions):
    """Sessions with their events in order of time, partition and offset."""
    found = {}
    ordered = sorted((user, ms, r["partition"], r["offset"], brute.parse_value(r["value"])[2]) for user, ms, r in records)
    for (user, start), (end, n) in sessions.items():
        low, high = (bisect.bisect_left(ordered, (user, ms)) for ms in (start, end))
        found[user, start] = (end, n, [(e[1], e[4]) for e in ordered[low:high]])
    return found


def test_event_lists(spark, odd_dir, records, sessions):
    assert _event_lists(batch.session_event_lists(spark, odd_dir)) == _listed(records, sessions)


def test_an_intake_stores_what_it_reports(spark, odd_dir, tmp_path):
    intake, records = RecordIntake(spark, str(tmp_path)), inputs.activity_records(spark, odd_dir)
    for batch in (0, 0):
        intake.take(records, batch)
    intake.take(records.limit(0), 1)
    (row,) = intake.report().collect()
    for stored, wanted in ((intake.events(), decode.parse_events(records)), (intake.refused(), decode.rejected_records(records))):
        assert stored.exceptAll(wanted.select(*stored.columns)).count() == 0
    assert (row.valid_events, row.refused_records) == (intake.events().count(), intake.refused().count())


def test_a_single_file_named_by_a_url_can_be_streamed(spark, tmp_path, odd_dir):
    inputs.activity_records(spark, odd_dir).limit(9).coalesce(1).write.parquet(str(tmp_path / "in"))
    (file,) = (tmp_path / "in").glob("*.parquet")
    query = read_record_stream(spark, file.as_uri()).writeStream.format("memory").queryName("one_file").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("one_file").count() == 9
