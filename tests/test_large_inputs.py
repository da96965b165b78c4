"""Jobs over inputs that are large for one task, with limits lowered to fit small rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from gapwise.operators import decode, spread
from gapwise.operators import sessions as S
from gapwise.plans import inputs


def test_sessions_take_more_tasks_as_the_input_grows(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "events")
    spark.range(20_000).select(
        F.concat(F.lit("u"), F.col("id") % 500).alias("user_id"), (F.col("id") * 700).alias("timestamp_ms"), F.lit("t").alias("topic"), "id"
    ).write.parquet(path)
    events = spark.read.parquet(path)
    for distinct_by in ((), ("topic", "id")):
        want = sorted(S.sessionize(events, distinct_by=distinct_by).collect())
        with monkeypatch.context() as patch:
            patch.setattr(spread, "TASK_INPUT_BYTES", 5_000)
            tasks = spread.task_count(events)
            sessions = S.sessionize(events, distinct_by=distinct_by)
            assert tasks > 8
            assert sessions.rdd.getNumPartitions() == tasks
            assert sorted(sessions.collect()) == want
