"""Results-table sinks: plain insert, upsert and the JDBC path on embedded Derby."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from gapwise.schemas import AGGREGATED_COUNT_SCHEMA, SESSION_RESULT_KEY, SESSION_RESULT_SCHEMA
from gapwise.sinks import jdbc
from gapwise.sinks.tables import DuplicateKeyError
from gapwise.streaming import jobs

T0 = dt.datetime(2023, 3, 15, 13, 20, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def _rows(spark, rows):
    return spark.createDataFrame(rows, SESSION_RESULT_SCHEMA)


def _table(spark, tmp_path):
    return jobs.updated_results_table(spark, str(tmp_path / "results"))


US0 = int(T0.timestamp()) * 1_000_000


def _as_set(df):
    from pyspark.sql import functions as F

    rows = df.select("user_id", "total_clicks", F.unix_micros("session_start_time").alias("us")).collect()
    return {(r.user_id, r.total_clicks, r.us) for r in rows}


def test_plain_insert_fails_on_duplicate_key(spark, tmp_path):
    table = jobs.results_table(spark, str(tmp_path / "results"))
    table.append(_rows(spark, [("A", 2, T0)]), "0")
    for rows in ([("A", 2, T0)], [("B", 1, T0), ("B", 1, T0)]):
        with pytest.raises(DuplicateKeyError):
            table.append(_rows(spark, rows), "1")
    assert _as_set(table.read()) == {("A", 2, US0)}


def test_a_repeated_batch_replaces_itself(spark, tmp_path):
    table = jobs.results_table(spark, str(tmp_path / "results"))
    for batch in ("0", "1", "0"):
        table.append(_rows(spark, [(f"u{batch}", 2, T0)]), batch)
    for _ in range(2):
        table.insert_new(_rows(spark, [("u0", 9, T0), ("new", 1, T0)]), "2")
    assert sorted(r.user_id for r in table.read().collect()) == ["new", "u0", "u1"]


def test_upsert_twice_equals_once(spark, tmp_path):
    table = _table(spark, tmp_path)
    table.fill(_rows(spark, [("A", 2, T0), ("B", 1, T0)]))
    for _ in range(2):
        table.upsert(_rows(spark, [("A", 3, T0), ("C", 1, T0 + DAY)]))
        assert sorted(table.read().collect()) == sorted(_rows(spark, [("A", 3, T0), ("B", 1, T0), ("C", 1, T0 + DAY)]).collect())


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_upsert_rewrites_only_the_days_it_falls_on(spark, tmp_path):
    table = _table(spark, tmp_path)
    table.fill(_rows(spark, [("A", 1, T0), ("B", 1, T0 + DAY)]))
    first, second = (tmp_path / "results" / f"day=2023-03-{d}" for d in (15, 16))
    before = _files(first), _files(second)
    table.upsert(_rows(spark, [("B", 5, T0 + DAY)]))
    assert _files(first) == before[0] and _files(second) != before[1]
    assert _as_set(table.read()) == {("A", 1, US0), ("B", 5, US0 + 86_400_000_000)}


def test_upsert_removes_obsolete_rows(spark, tmp_path):
    table = _table(spark, tmp_path)
    table.fill(_rows(spark, [("A", 1, T0 + DAY), ("B", 1, T0)]))
    # Nothing is left of the day of the obsolete row.
    table.upsert(_rows(spark, [("A", 4, T0)]), obsolete=_rows(spark, [("A", 1, T0 + DAY)]))
    assert _as_set(table.read()) == {("A", 4, US0), ("B", 1, US0)}


def test_a_named_change_that_broke_off_is_finished(spark, tmp_path, monkeypatch):
    table = _table(spark, tmp_path)
    table.fill(_rows(spark, [("A", 1, T0)]))
    write = table._overwrite

    def fail(rows, path):
        if path == table.path:
            raise OSError("made-up failure")
        write(rows, path)

    monkeypatch.setattr(table, "_overwrite", fail)
    with pytest.raises(OSError):
        table.upsert(_rows(spark, [("A", 2, T0)]), change="c")
    monkeypatch.setattr(table, "_overwrite", write)
    table.upsert(_rows(spark, [("A", 2, T0)]), change="c")
    assert _as_set(table.read()) == {("A", 2, US0)}


def test_counts_keep_their_day(spark, tmp_path):
    table = jobs.updated_counts_table(spark, str(tmp_path / "counts"))
    later = dt.datetime(2023, 3, 20)
    table.fill(spark.createDataFrame([("a_b_1678886400000", 1, None), ("no time", 1, later)], AGGREGATED_COUNT_SCHEMA))
    table.upsert(spark.createDataFrame([("a_b_1678886400000", 7, later), ("no time", 3, None)], AGGREGATED_COUNT_SCHEMA))
    assert {(r.group_key, r.count_value) for r in table.read().collect()} == {("a_b_1678886400000", 7), ("no time", 3)}


def test_postgresql_upsert_statement():
    target = jdbc.JdbcTarget("jdbc:postgresql://db/x", "session_results", dialect="postgresql")
    sql = jdbc.merge_statement(target, "stage", ["user_id", "total_clicks", "session_start_time"], SESSION_RESULT_KEY)
    assert 'ON CONFLICT ("user_id", "session_start_time") DO UPDATE SET "total_clicks" = EXCLUDED."total_clicks"' in sql
