"""Archives read back, and merged indexes against a plain sort."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gapwise.llm import web_archive as w


@pytest.mark.parametrize("count", [0, 1, 2, 3, 5, 8])
def test_loser_tree_merges_like_a_sort(count):
    rng = random.Random(count)
    runs = [sorted(((rng.choice("abc"), str(rng.randrange(5)), rng.choice([None, 1, 2])) for _ in range(rng.randrange(9))), key=w.order_of) for _ in range(count)]
    assert [w.order_of(r) for r in w.merge_runs(runs)] == sorted(w.order_of(r) for run in runs for r in run)


def test_captures_survive_the_archive(spark, monkeypatch):
    monkeypatch.setattr(w, "ROWS_PER_RANGE", 3)
    monkeypatch.setattr(w, "MAX_RECORDS_PER_FILE", 2)
    # Made-up pages; one holds what looks like the start of another record.
    trap = "a\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\né"
    pages = [(1, "http://b.org/x y\r\n", trap, 5), (2, None, None, 4), (3, "http://www.a.org/", "", 9), (4, "http://a.org/", trap, 1),
             (5, "http://a.org:80/?q", "c", None), (6, "http://[bad", "d", 2), (None, "http://a.org/", "c", 3)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, s long").withColumn("captured_at", F.timestamp_seconds("s"))
    got = w.archived_captures(rows).collect()
    assert [(r.url_key, r.captured_at) for r in got] == sorted((r.url_key, r.captured_at) for r in got)
    assert len(got) == len(pages)
    by_id = {r.page_id: r for r in got}
    assert {i: r.refers_to for i, r in by_id.items()} == {1: 4, 2: 3, 3: None, 4: None, 5: None, 6: None, None: None}
    for i, _, html, _ in pages:
        payload = (html or "").encode()
        assert (by_id[i].payload_bytes, by_id[i].payload_digest) == (len(payload), w.payload_digest(payload))
        assert by_id[i].record_type == ("revisit" if by_id[i].refers_to else "response")
    assert w.archived_captures(rows.where("false")).count() == 0


def test_times_are_in_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Clocks went back in New York between the last two.
        seconds = [0, -1, 1_793_510_000, 1_793_513_600]
        rows = spark.createDataFrame([(s,) for s in seconds], "s long").select(w._utc_text(F.timestamp_seconds("s")).alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.t for r in rows] == [datetime.fromtimestamp(s, timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ") for s in seconds]
