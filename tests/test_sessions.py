"""Sessions: gap boundaries, bridging, skew salting and brute-force agreement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import brute
from gapwise.config import SessionSettings
from gapwise.operators import decode
from gapwise.operators import sessions as S
from gapwise.plans import batch, inputs

CASES = [
    ([0, 4999], [(0, 9999, 2)]),
    ([0, 5000], [(0, 10000, 2)]),
    ([0, 5001], [(0, 5000, 1), (5001, 10001, 1)]),
    ([1, 1], [(1, 5001, 2)]),
    ([0, 8000, 4000], [(0, 13000, 3)]),
    ([-1000, 1000], [(-1000, 6000, 2)]),
]


@pytest.mark.parametrize("bucket_ms", [60_000, 3_000, 1_000])
@pytest.mark.parametrize("times,expected", CASES)
def test_gap_rules(spark, times, expected, bucket_ms):
    events = spark.createDataFrame([("u", t) for t in times], "user_id string, timestamp_ms long")
    got = S.sessionize(events, SessionSettings(bucket_ms=bucket_ms)).collect()
    assert sorted((r.start_ms, r.end_ms, r.total_clicks) for r in got) == expected


@pytest.mark.parametrize("bucket_ms", [1_000, 7_000, 60_000])
def test_long_session_across_many_buckets(spark, bucket_ms):
    # One busy user whose single session spans many salting buckets,
    # next to a quiet user, a null user and the empty user.
    rows = [("busy", t) for t in range(0, 200_000, 2_500)]
    rows += [("quiet", 0), ("quiet", 100_000), (None, 5), (None, 9), ("", 1)]
    events = spark.createDataFrame(rows, "user_id string, timestamp_ms long")
    got = S.sessionize(events, SessionSettings(bucket_ms=bucket_ms)).collect()
    want = brute.sessions([(u, t) for u, t in rows], 5000)
    assert {(r.user_id, r.start_ms): (r.end_ms, r.total_clicks) for r in got} == want


def test_demo_sessions(spark):
    demo = [("user_A", 0), ("user_B", 1000), ("user_A", 2000), ("user_A", 9000), ("user_B", 10000), ("user_A", 11000)]
    events = spark.createDataFrame(demo, "user_id string, timestamp_ms long")
    got = S.session_durations(S.sessionize(events)).collect()
    got = sorted((r.user_id, r.total_clicks, r.duration_ms) for r in got)
    assert got == [("user_A", 2, 2000), ("user_A", 2, 2000), ("user_B", 1, 0), ("user_B", 1, 0)]


@pytest.mark.parametrize("gap_ms", [5_000, 1_800_000, 21_600_000])
def test_activity_sessions_match_brute_force(spark, odd_dir, gap_ms):
    rows = [r.asDict() for r in inputs.activity_records(spark, odd_dir).collect()]
    events = []
    for r in brute.distinct_records(rows):
        parsed = brute.parse_value(r["value"])
        if isinstance(parsed, tuple):
            events.append((parsed[0], parsed[1]))
    want = brute.sessions(events, gap_ms)
    got = batch.activity_sessions(spark, odd_dir, SessionSettings(gap_ms=gap_ms)).collect()
    assert {(r.user_id, r.start_ms): (r.end_ms, r.total_clicks) for r in got} == want


def test_session_laws(spark, small_dir):
    five = batch.activity_sessions(spark, small_dir)
    valid = batch.parsed_events(spark, small_dir).count()
    assert five.agg(F.sum("total_clicks")).first()[0] == valid
    assert five.where("total_clicks < 1").count() == 0
    thirty = batch.activity_sessions(spark, small_dir, SessionSettings(gap_ms=1_800_000))
    inside = five.alias("f").join(
        thirty.alias("t"),
        (F.col("f.user_id") == F.col("t.user_id"))
        & (F.col("f.start_ms") >= F.col("t.start_ms"))
        & (F.col("f.end_ms") <= F.col("t.end_ms")),
    )
    assert inside.count() == five.count()


def test_session_event_lists(spark, odd_dir):
    lists = batch.session_event_lists(spark, odd_dir)
    bad = lists.where(
        (F.size("events") != F.col("total_clicks"))
        | (F.timestamp_millis(F.col("events")[0]["timestamp_ms"]) != F.col("session_start_time"))
    )
    assert bad.count() == 0
    assert lists.count() == batch.session_windows(spark, odd_dir).count()


def test_aggregated_counts_keys(spark, small_dir):
    counts = batch.aggregated_count_rows(spark, small_dir)
    assert counts.select("group_key").distinct().count() == counts.count()
    row = counts.first()
    assert row.group_key.rsplit("_", 1)[1].lstrip("-").isdigit()


def test_format_line(spark):
    rows = spark.createDataFrame(
        [("user_A", 2, 1678886401000), ("b", 1, 1678886401120), ("c", 3, 1678886401123)],
        "user_id string, total_clicks long, ms long",
    ).select("user_id", "total_clicks", F.timestamp_millis("ms").alias("session_start_time"))
    from gapwise.sinks.console import format_sessions

    lines = sorted(r.line for r in format_sessions(rows).collect())
    assert lines == [
        "SessionResult{userId='b', totalClicks=1, sessionStartTime=2023-03-15 13:20:01.12}",
        "SessionResult{userId='c', totalClicks=3, sessionStartTime=2023-03-15 13:20:01.123}",
        "SessionResult{userId='user_A', totalClicks=2, sessionStartTime=2023-03-15 13:20:01.0}",
    ]


def test_user_summary(spark, small_dir):
    summary = batch.user_summaries(spark, small_dir)
    sessions = batch.activity_sessions(spark, small_dir)
    assert summary.agg(F.sum("sessions")).first()[0] == sessions.count()
    assert summary.count() == sessions.select("user_id").distinct().count()
