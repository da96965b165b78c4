"""Sketch estimates against exact sets of shingles."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gapwise.llm import fingerprints as f


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().replace("!", " ").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def pairs() -> list[tuple[int, str | None, str | None]]:
    rng = random.Random(1)
    rows: list[tuple[int, str | None, str | None]] = [(0, None, ""), (1, "a b", "A, b!"), (2, "a b", "a c"), (3, "", "x"), (4, "é " * 9, "é " * 40)]
    for i in range(5, 60):
        words = [f"w{rng.randrange(9999)}" for _ in range(rng.choice([20, 90, 2000]))]
        cut = rng.randrange(len(words))
        rows.append((i, " ".join(words), " ".join(words[:cut] + [f"x{rng.randrange(99)}" for _ in range(rng.randrange(90))])))
    return rows


@pytest.fixture(scope="module")
def sketches(spark):
    rows = spark.createDataFrame(pairs(), "id int, a string, b string")
    return rows.select("id", f.fingerprint(F.col("a")).alias("a"), f.fingerprint(F.col("b")).alias("b")).cache()


def test_estimates(sketches):
    a, b = F.col("a"), F.col("b")
    got = sketches.select("id", f.resemblance(a, b).alias("r"), f.containment(a, b).alias("c"), f.distinct_shingles(a).alias("n")).collect()
    for row, (_, x, y) in zip(sorted(got), pairs(), strict=True):
        x, y = shingles((x or "").replace(",", "")), shingles((y or "").replace(",", ""))
        exact = len(x | y) < f.SKETCH_SIZE
        assert row.r == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0, abs=1e-9 if exact else 0.18)
        assert row.c == pytest.approx(len(x & y) / len(x) if x else 1.0, abs=1e-9 if exact else 0.3)
        assert row.n == pytest.approx(len(x), rel=1e-9 if len(x) < f.SKETCH_SIZE else 0.35)


def test_merged_parts_equal_the_whole(spark, sketches):
    parts = sketches.select((F.col("id") % 3).alias("k"), F.col("a").alias("fingerprint"))
    parts = parts.union(spark.createDataFrame([(None, [])], parts.schema))
    wanted: dict = {None: set(), 0: set(), 1: set(), 2: set()}
    for r in parts.collect():
        wanted[r.k] |= set(r.fingerprint)
    got = {r.k: r.fingerprint for r in f.merge_fingerprints(parts, ["k"]).collect()}
    assert got == {k: sorted(v)[: f.SKETCH_SIZE] for k, v in wanted.items()}


def test_no_python_in_the_plan(sketches):
    plan = sketches._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
