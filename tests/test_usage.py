"""Page steps, open sessions, watermark delays, combined feeds and daily loads against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from gapwise.operators import decode, usage
from gapwise.operators import sessions as S
from gapwise.plans import batch, daily_loads, inputs

GAP = 5_000


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    """Valid events of distinct records as (user, ms, partition, offset, url, broker time in us)."""
    rows = inputs.activity_records(spark, odd_dir).withColumn("timestamp", F.unix_micros("timestamp")).collect()
    parsed = [(brute.parse_value(r["value"]), r) for r in brute.distinct_records([r.asDict() for r in rows])]
    return [(p[0], p[1], r["partition"], r["offset"], p[2], r["timestamp"]) for p, r in parsed if isinstance(p, tuple)]


def test_page_transitions(spark, odd_dir, events):
    count, users = Counter(), defaultdict(set)
    ordered = sorted(events)
    for a, b in zip(ordered, ordered[1:]):
        if a[0] == b[0] and b[1] - a[1] <= GAP:
            count[a[4], b[4]] += 1
            users[a[4], b[4]].add(a[0])
    got = {(r.from_url, r.to_url): (r.transitions, r.users) for r in batch.page_steps(spark, odd_dir).collect()}
    assert got == {k: (n, len(users[k])) for k, n in count.items()}


def test_page_engagement(spark, odd_dir, events):
    want, users = defaultdict(Counter), defaultdict(set)
    ordered = sorted(events)
    for before, e, after in zip([None, *ordered], ordered, [*ordered[1:], None]):
        opens = before is None or before[0] != e[0] or e[1] - before[1] > GAP
        ends = after is None or after[0] != e[0] or after[1] - e[1] > GAP
        want[e[4]].update(views=1, entries=opens, exits=ends, bounces=opens and ends, viewing_ms=0 if ends else after[1] - e[1])
        users[e[4]].add(e[0])
    got = {r.url: r for r in batch.page_use(spark, odd_dir).collect()}
    columns = ("views", "entries", "exits", "bounces", "viewing_ms")
    assert {url: (len(users[url]), *[n[c] for c in columns]) for url, n in want.items()} == {url: (r.users, *[r[c] for c in columns]) for url, r in got.items()}


def test_user_retention(spark, odd_dir, events):
    days = defaultdict(set)
    for user, ms, *_ in events:
        days[user].add(ms // 86_400_000)
    active = Counter((min(d), day - min(d)) for d in days.values() for day in d)
    got = batch.returning_users(spark, odd_dir).select(F.unix_date("cohort_day"), "days_after", "active_users", "cohort_size").collect()
    assert Counter(tuple(r) for r in got) == Counter((first, later, n, active[first, 0]) for (first, later), n in active.items())


def test_mended_sessions(spark, odd_dir):
    rows = brute.distinct_records([r.asDict() for r in inputs.activity_records(spark, odd_dir).collect()])
    # Made-up records with times at the edge of what a long holds, in microseconds, and with commas.
    values = ["u,-9223372036854775808,/a", "u,-1,/a", "u,1770000000000000,/a,b", " u ,5, /a,,b,, ", "u,1,", "u,,1,/a", "u,9e3,/a,b", None]
    made = [{"value": None if v is None else v.encode(), "topic": "made", "partition": 0, "offset": i} for i, v in enumerate(values)]

    def mended(value):
        if value is None:
            return None
        fields = bytes(value).decode("utf-8", "replace").rstrip(",").split(",", 2)
        if len(fields) < 3:
            return None
        # A URL without commas leaves the rules for user and time as they are.
        found = brute.parse_value(",".join([*fields[:2], "x"]).encode())
        if found == "timestamp_range":
            found = brute.parse_value(f"{fields[0]},{int(fields[1].strip(brute.TRIM)) // 1000},x".encode())
        return (*found[:2], fields[2].strip(brute.TRIM)) if isinstance(found, tuple) else None

    refused = [r for r in rows + made if isinstance(brute.parse_value(r["value"]), str)]
    frame = spark.createDataFrame([(i, r["value"]) for i, r in enumerate(refused)], "i int, value binary").selectExpr("i", "make_valid_utf8(CAST(value AS STRING)) AS raw")
    got = {r.i: (r.user_id, r.timestamp_ms, r.url) for r in decode.mend_records(frame).where("timestamp_ms IS NOT NULL").collect()}
    assert got == {i: m for i, r in enumerate(refused) if (m := mended(r["value"]))}

    good = [p[:2] for r in rows if isinstance(p := brute.parse_value(r["value"]), tuple)]
    extra = [m[:2] for r in rows if isinstance(brute.parse_value(r["value"]), str) and (m := mended(r["value"]))]
    assert extra
    stretches = defaultdict(list)
    for (user, start), (end, n) in brute.sessions(good + extra, GAP).items():
        stretches[user].append((start, end, n))
    more = Counter((user, start) for user, ms in extra for start, end, _ in stretches[user] if start <= ms < end)
    want = Counter((u, n, more[u, start], start) for u, found in stretches.items() if len(u) <= 255 for start, _, n in found)
    table = batch.mended_session_results(spark, odd_dir)
    assert Counter(tuple(r) for r in table.select("user_id", "total_clicks", "mended_clicks", F.unix_millis("session_start_time")).collect()) == want


def test_page_transitions_across_bucket_edges(spark):
    # Made-up clicks: exactly a gap apart over an edge, in one millisecond, and too far apart.
    clicks = [("u", 59_000, 0, "/a"), ("u", 64_000, 1, "/b"), ("u", 64_000, 2, "/a"), ("u", 69_001, 3, "/c"), ("u", 59_000, 0, "/a")]
    rows = [(u, t, "t", 0, o, url) for u, t, o, url in clicks]
    frame = spark.createDataFrame(rows, "user_id string, timestamp_ms long, topic string, partition int, offset long, url string")
    got = sorted(tuple(r) for r in usage.page_transitions(frame).collect())
    assert got == [("/a", "/b", 1, 1), ("/b", "/a", 1, 1)]
    assert usage.page_transitions(frame.limit(0)).count() == 0


def test_peak_open_sessions(spark):
    hour = usage.HOUR_MS
    rows = [("a", 0, 6_000), ("b", 6_000, 12_000), ("c", 5_999, 6_001), ("d", hour - 10, 2 * hour), ("e", -5, 1)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "user_id string, start_ms long, end_ms long, total_clicks long")
    got = usage.peak_open_sessions(frame).select(F.unix_millis("hour_start").alias("h"), "peak_open", "sessions_started")
    assert {r.h // hour: (r.peak_open, r.sessions_started) for r in got.collect()} == {-1: (1, 1), 0: (2, 4), 1: (1, 0)}


def test_watermark_delay_tradeoff(spark, odd_dir, events):
    sessions = sorted((u, s, e) for (u, s), (e, _) in brute.sessions([e[:2] for e in events], GAP).items())
    behind, newest = [], None
    for user, ms, *_ in sorted(events, key=lambda e: (e[5], e[2], e[3])):
        if newest is not None:
            behind.append((user, ms, newest - ms - GAP))
        newest = ms if newest is None else max(newest, ms)
    want = {}
    for delay in batch.DELAYS_MS:
        late = defaultdict(list)
        for user, ms, by in behind:
            if by >= delay:
                late[user].append(ms)
        hit = sum(any(s <= ms < e for ms in late[u]) for u, s, e in sessions)
        want[delay] = (sum(map(len, late.values())), hit)
    got = {r.delay_ms: (r.late_events, r.affected_sessions) for r in batch.delay_tradeoff(spark, odd_dir).collect()}
    assert got == want and want[0][0] > 0


def _rows(frame, *more):
    start = F.unix_millis("session_start_time").alias("ms")
    return sorted(tuple(r) for r in frame.select("user_id", start, "total_clicks", *more).collect())


def test_combined_feeds_share_sessions(spark, odd_dir, events):
    both = [e[:2] for e in events]
    for r in inputs.typed_events(spark, odd_dir).collect():
        if r.user_id is not None and r.timestamp_ms is not None:
            parsed = brute.parse_value(f"{r.user_id},{r.timestamp_ms},{r.url or ''}".encode())
            if isinstance(parsed, tuple):
                both.append(parsed[:2])
    want = sorted((u, s, n) for (u, s), (_, n) in brute.sessions(both, GAP).items() if len(u) <= 255)
    assert _rows(batch.combined_feed_sessions(spark, odd_dir)) == want


def test_daily_loads_equal_one_batch(spark, odd_dir, tmp_path, events):
    records = inputs.activity_records(spark, odd_dir)
    tables = daily_loads.DailySessionTables(spark, str(tmp_path / "daily"))
    days = daily_loads.arrival_days(records)
    for day in days:
        tables.load(records, day)
    got = _rows(tables.results.read(), F.unix_date("revised_on"))
    days_of = defaultdict(list)
    for user, ms, _, _, _, at in events:
        days_of[user].append((ms, at // daily_loads.DAY_US))
    found = brute.sessions([e[:2] for e in events], GAP)
    want = [(u, s, n, max(d for ms, d in days_of[u] if s <= ms < e)) for (u, s), (e, n) in found.items() if len(u) <= 255]
    assert got == sorted(want)
    tables.load(records, days[0])
    assert _rows(tables.results.read(), F.unix_date("revised_on")) == got
    assert tables.quarantine.read().count() == decode.rejected_records(records).count()


def test_measures_are_gathered_over_bucket_edges(spark):
    frame = spark.createDataFrame([("u", t) for t in (59_000, 61_000, 64_000, 90_000)], "user_id string, timestamp_ms long")
    top = {"top": S.Measure(F.max("_ms"), F.max)}
    assert sorted(r.top for r in S.sessionize(frame, measures=top).collect()) == [64_000, 90_000]
