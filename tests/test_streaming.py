"""Session streams: emit-on-close, late data, restarts and the quarantine split."""

from __future__ import annotations

import os

from gapwise.operators import sessions as S
from gapwise.schemas import RECORD_SCHEMA
from gapwise.sources.topic import read_record_stream
from gapwise.streaming import jobs
from gapwise.streaming.sessions import closed_sessions, decode_stream, watermarked_events

BASE = 1_678_886_400_000


def _write_batch(spark, folder, name, events, first_offset=0):
    rows = [
        (None, f"{u},{t},{url}".encode(), "t", 0, first_offset + i, None, 0)
        for i, (u, t, url) in enumerate(events)
    ]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name)
    )


def _stream_rows(spark, tmp_path, batches, dedupe=False):
    """Feed micro-batches one by one through the session stream; return emitted rows."""
    source = tmp_path / "source"
    out = []
    emitted = None
    ckpt = str(tmp_path / "ckpt")
    for i, batch in enumerate(batches):
        _write_batch(spark, str(tmp_path / "staging"), f"b{i}", batch, first_offset=1000 * i)
        os.makedirs(source, exist_ok=True)
        os.rename(tmp_path / "staging" / f"b{i}", source / f"b{i}")
        records = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(str(source))
        emitted = closed_sessions(watermarked_events(decode_stream(records).events, dedupe=dedupe))
        q = (
            emitted.writeStream.outputMode("append")
            .foreachBatch(lambda df, _id: out.extend(df.collect()))
            .option("checkpointLocation", ckpt)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    return sorted((r.user_id, r.start_ms - BASE, r.end_ms - BASE, r.total_clicks) for r in out if r.user_id != "z")


def test_closing_boundary(spark, tmp_path):
    got = _stream_rows(spark, tmp_path, [[("A", BASE + 90000, "/a"), ("B", BASE + 90001, "/b"), ("z", BASE + 100000, "/z")], [("z", BASE + 100000, "/z")]])
    assert got == [("A", 90000, 95000, 1)]


def test_no_revision_after_close(spark, tmp_path):
    batches = [
        [("A", BASE + 89000, "/a"), ("z", BASE + 100000, "/z")],
        [("z", BASE + 100000, "/z")],
        [("A", BASE + 93000, "/a")],
        [("z", BASE + 900000, "/z")],
        [("z", BASE + 900000, "/z")],
    ]
    got = _stream_rows(spark, tmp_path, batches)
    assert got == [("A", 89000, 94000, 1), ("A", 93000, 98000, 1)]


def test_copies_of_a_record_count_once(spark, tmp_path):
    # The same record (same offset) exported twice, once late in the stream.
    source = tmp_path / "source"
    rows = [(None, f"A,{BASE + 1000},/a".encode(), "t", 0, 7, None, 0)]
    for i in range(2):
        spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(str(source / f"copy{i}"))
    rows = [(None, f"z,{BASE + 900000},/z".encode(), "t", 1, 1, None, 0)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(str(source / "z"))
    records = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(str(source))
    out = []
    q = (
        closed_sessions(watermarked_events(decode_stream(records).events, dedupe=True))
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, _id: out.extend(df.collect()))
        .option("checkpointLocation", str(tmp_path / "ckpt"))
        .trigger(processingTime="0 seconds")
        .start()
    )
    from gapwise.streaming.sessions import run_until_quiet

    run_until_quiet(q)
    q.stop()
    assert [(r.user_id, r.total_clicks) for r in out if r.user_id != "z"] == [("A", 1)]


def test_late_event_is_dropped(spark, tmp_path):
    batches = [
        [("z", BASE + 100000, "/z")],
        [("z", BASE + 100000, "/z")],
        [("A", BASE + 80000, "/a"), ("C", BASE + 90001, "/c")],
        [("z", BASE + 900000, "/z")],
        [("z", BASE + 900000, "/z")],
    ]
    got = _stream_rows(spark, tmp_path, batches)
    assert got == [("C", 90001, 95001, 1)]


def test_pre_epoch_events_in_first_batch(spark, tmp_path):
    batches = [[("A", -10000, "/a"), ("A", -7000, "/b"), ("z", 900000, "/z")], [("z", 900000, "/z")]]
    out = _stream_rows(spark, tmp_path, batches)
    assert [(u, s + BASE, e + BASE, n) for u, s, e, n in out] == [("A", -10000, -2000, 2)]


def test_stream_job_restart_equals_uninterrupted(spark, tmp_path, odd_dir):
    path = os.path.join(odd_dir, "activity_records.parquet")

    def run(folder, restarts):
        table = jobs.updated_results_table(spark, str(folder / "results"))
        for i in range(restarts + 1):
            job = jobs.SessionStreamJob(
                records=read_record_stream(spark, path),
                checkpoint_dir=str(folder / "ckpt"),
                results=table,
                mode="upsert",
                available_now=(i == 0 and restarts > 0),
            )
            job.run_until_quiet()
        return table.read()

    once = run(tmp_path / "once", 0)
    twice = run(tmp_path / "twice", 2)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_state_is_compacted_after_sessions_close(spark, tmp_path):
    # Made-up events; the last one closes the sessions of all other users.
    _write_batch(spark, str(tmp_path), "in", [*[(f"u{i}", BASE, "/a") for i in range(500)], ("z", BASE + 100_000, "/z")])
    job = jobs.SessionStreamJob(
        records=read_record_stream(spark, str(tmp_path / "in")),
        checkpoint_dir=str(tmp_path / "checkpoints"),
        results=jobs.results_table(spark, str(tmp_path / "results")),
        available_now=True,
    )
    (query,) = job.start()
    query.awaitTermination()
    assert job.results.read().count() == 500
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 1
    assert state["customMetrics"]["rocksdbTotalBytesReadByCompaction"] > 0
