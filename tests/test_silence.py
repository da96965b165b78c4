"""Waiting for a stream that closes its sessions after a silence, and its helpers."""

from __future__ import annotations

import time

from gapwise.schemas import RECORD_SCHEMA
from gapwise.sources.topic import read_record_stream
from gapwise.streaming import jobs


def test_open_sessions_close_after_a_stop_between_micro_batches(spark, tmp_path):
    rows = [(None, f"u{i},{1_678_886_400_000 + i},/a".encode(), "t", 0, i, None, 0) for i in range(3)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(str(tmp_path / "records"))
    table = jobs.results_table(spark, str(tmp_path / "results"))

    def job(interval):
        return jobs.SessionStreamJob(
            records=read_record_stream(spark, str(tmp_path / "records")),
            checkpoint_dir=str(tmp_path / "checkpoints"),
            results=table,
            silence_ms=2_000,
            trigger_interval=interval,
        )

    # The next micro-batch is due long after the stop, so none is cut short.
    first = job("1 hour")
    (query,) = first.start()
    while not query.lastProgress:
        time.sleep(0.1)
    first.stop()
    assert table.read().count() == 0
    job("200 milliseconds").run_until_quiet()
    assert sorted(r.user_id for r in table.read().collect()) == ["u0", "u1", "u2"]
