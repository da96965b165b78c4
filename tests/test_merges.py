"""Merges and audits checked against plain statements of their rules."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

import brute
from gapwise.plans import batch, duckdb_sql, inputs


def _duck(spark, data_dir, tables):
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{inputs.table_path(data_dir, name)}')")
    return con


def _sort_key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def _compare(spark_df, con, sql, columns):
    got = sorted((tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()), key=_sort_key)
    want = sorted(
        (tuple(r) for r in con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()), key=_sort_key
    )
    return got, want


def test_apply_deliveries_matches_sql(spark, small_dir):
    con = _duck(spark, small_dir, ["stored_sessions", "session_deliveries"])
    out = batch.applied_deliveries(spark, small_dir).select(
        "user_id", "total_clicks", F.unix_micros("session_start_time").alias("us")
    )
    sql = f"SELECT user_id, total_clicks, epoch_us(session_start_time) AS us FROM ({duckdb_sql.DELIVERIES_APPLIED})"
    got, want = _compare(out, con, sql, ["user_id", "total_clicks", "us"])
    assert got == want


def test_typed_feed_sessions_match_sql(spark, small_dir):
    con = _duck(spark, small_dir, ["typed_events"])
    out = batch.typed_feed_sessions(spark, small_dir).select(
        "user_id", "total_clicks", F.unix_micros("session_start_time").alias("us")
    )
    sql = f"SELECT user_id, total_clicks, epoch_us(session_start_time) AS us FROM ({duckdb_sql.TYPED_FEED_SESSIONS})"
    got, want = _compare(out, con, sql, ["user_id", "total_clicks", "us"])
    assert got == want


def test_typed_feed_violations_match_sql(spark, odd_dir):
    con = _duck(spark, odd_dir, ["typed_events"])
    out = batch.typed_feed_violations(spark, odd_dir).select(
        "user_id", "total_clicks", "violation", F.unix_micros("session_start_time").alias("us")
    )
    sql = f"SELECT user_id, total_clicks, violation, epoch_us(session_start_time) AS us FROM ({duckdb_sql.TYPED_FEED_VIOLATIONS})"
    got, want = _compare(out, con, sql, ["user_id", "total_clicks", "violation", "us"])
    assert got == want


def test_encoded_records_match_sql(spark, odd_dir):
    con = _duck(spark, odd_dir, ["typed_events"])
    got = sorted((bytes(r.key), bytes(r.value)) for r in batch.encoded_typed_events(spark, odd_dir).collect())
    want = sorted((bytes(k), bytes(v)) for k, v in con.execute(duckdb_sql.ENCODED_TYPED_EVENTS).fetchall())
    assert got == want


def test_upsert_sessions_keeps_unmatched_rows(spark, small_dir):
    merged = batch.merged_session_results(spark, small_dir)
    stored = inputs.stored_sessions(spark, small_dir)
    new = batch.session_result_rows(spark, small_dir).where(F.length("user_id") <= 255)
    key = ["user_id", "session_start_time"]
    assert merged.count() == merged.select(*key).distinct().count()
    assert merged.join(new, key, "left_anti").exceptAll(stored.join(new, key, "left_anti")).count() == 0
    assert new.exceptAll(merged).count() == 0


def test_repair_is_idempotent_and_complete(spark, small_dir):
    repaired = batch.repaired_sessions(spark, small_dir)
    key = ["user_id", "session_start_time"]
    assert repaired.count() == repaired.select(*key).distinct().count()
    current = batch.session_result_rows(spark, small_dir).where(F.length("user_id") <= 255)
    assert current.exceptAll(repaired).count() == 0


def test_stale_sessions(spark, small_dir):
    stale = batch.stale_sessions(spark, small_dir)
    stored = inputs.stored_sessions(spark, small_dir)
    current = batch.session_result_rows(spark, small_dir)
    confirmed = stored.join(current, ["user_id", "session_start_time", "total_clicks"], "left_semi")
    assert stale.count() + confirmed.count() == stored.count()


def test_late_event_audit_matches_brute_force(spark, odd_dir):
    rows = [r.asDict() for r in inputs.activity_records(spark, odd_dir).drop("key").collect()]
    events = []
    for r in brute.distinct_records(rows):
        parsed = brute.parse_value(r["value"])
        if isinstance(parsed, tuple):
            events.append((r["timestamp"], r["partition"], r["offset"], parsed[1]))
    events.sort()
    late, newest = {}, None
    for ts, part, off, ms in events:
        if newest is not None and ms + 5000 <= newest - 5000:
            late[(part, off)] = newest - 5000
        newest = ms if newest is None else max(newest, ms)
    got = {(r.partition, r.offset): r.watermark_ms for r in batch.late_events(spark, odd_dir).collect()}
    assert got == late


def test_partition_lag(spark, small_dir):
    lag = batch.partition_lag(spark, small_dir).collect()
    assert min(r.lag_ms for r in lag) == 0
    assert sum(r.valid_events for r in lag) == batch.parsed_events(spark, small_dir).count()
