"""SimHash fingerprints and their components against plain loops over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapwise.llm import simhash as s

MASK = 2**64 - 1


def turned(value: int, turn: int) -> int:
    bits = sum(s.PARTS[:turn])
    return ((value << bits) | (value >> (64 - bits))) & MASK


def components(prints: list[int]) -> list[int]:
    """For each fingerprint, the place of the first that can be reached."""
    roots = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= s.MAX_DIFFERENT_BITS and roots[i] != roots[j]:
                low, high = sorted((roots[i], roots[j]))
                roots = [low if r == high else r for r in roots]
    return roots


def scattered(rng: random.Random, count: int) -> list[int]:
    """Random fingerprints, many of them a few bits away from an earlier one."""
    prints = [0, MASK, 1 << 63]
    while len(prints) < count:
        value = rng.choice(prints) if rng.random() < 0.7 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randrange(8)):
            value ^= 1 << bit
        prints.append(value)
    return prints


def test_every_near_pair_meets_in_a_turn():
    rng = random.Random(3)
    for _ in range(3_000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randrange(1, 5)):
            b ^= 1 << bit
        linked = []
        for turn in range(len(s.PARTS)):
            values = np.array(sorted([turned(a, turn), turned(b, turn)]), np.uint64)
            linked.append(s.near_groups(values, turn).tolist() == [0, 0])
        assert any(linked)


@pytest.mark.parametrize("node_fingerprints", [s.NODE_FINGERPRINTS, 3])
def test_components_of_fingerprints(spark, monkeypatch, node_fingerprints):
    prints = scattered(random.Random(5), 600)
    # The fingerprints stand in for texts here.
    monkeypatch.setattr(s, "add_simhash", lambda docs: docs.withColumn("fingerprint", F.col("text").cast("long")))
    rows = [(i, str(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)]
    found = s.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), node_fingerprints=node_fingerprints)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(components(prints)))


def test_a_split_node_loses_no_link(spark):
    """All fingerprints begin alike, so they fall into one node, which is split."""
    rng = random.Random(8)
    prints = sorted({rng.getrandbits(10) << 36 | rng.getrandbits(10) for _ in range(400)})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    whole, split = (s._links(s._nodes(frame, n)).collect() for n in (10_000, 20))
    wanted = components(prints)
    for links in (whole, split):
        roots = {p: p for p in prints}

        def root(x: int, roots: dict[int, int] = roots) -> int:
            while roots[x] != x:
                x = roots[x]
            return x

        for a, b in links:
            low, high = sorted((root(a), root(b)))
            roots[high] = low
        assert [prints.index(root(p)) for p in prints] == wanted


def test_fingerprint_of_odd_texts(spark):
    words = [f"Wörd{i}" for i in range(900)]
    texts = [None, "", " \n\t", "One", "one two\tTHREE", "a b c d e", " ".join(words), "É É É É É é", "x" * 100_000]
    shingles = F.when(
        F.size("w") >= 4, F.transform(F.sequence(F.lit(0), F.size("w") - 4), lambda i: F.array_join(F.slice("w", i + 1, 4), " "))
    ).otherwise(F.array(F.array_join("w", " ")))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), upper, lower), r"[\x20\x09-\x0D]+"), "")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hashes = docs.select("doc_id", split.alias("w")).select("doc_id", F.size("w").alias("n"), F.transform(shingles, lambda x: F.xxhash64(x)).alias("h"))
    wanted = {}
    for r in hashes.collect():
        ones = [sum(h >> bit & 1 for h in r.h) for bit in range(64)]
        wanted[r.doc_id] = sum(1 << bit for bit, n in enumerate(ones) if 2 * n > len(r.h)) if r.n else 0
    assert {r.doc_id: r.fingerprint & MASK for r in s.add_simhash(docs).collect()} == wanted


def test_odd_rows(spark):
    copy = "one two three four five six seven"
    rows = [(7, copy, "x"), (None, copy, "x"), (3, copy, "y"), (3, copy, "y"), (9, None, None), (8, "", "z"), (None, "alone in here", "q")]
    found = s.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    got = sorted(((r.doc_id, r.component_id) for r in found.collect()), key=str)
    assert got == sorted([(7, 3), (None, 3), (3, 3), (3, 3), (9, 8), (8, 8), (None, None)], key=str)
    empty = s.near_duplicates(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.collect() == []
