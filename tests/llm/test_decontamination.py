"""Benchmark windows against a plain search over words."""

from __future__ import annotations

import re

import pytest

from gapwise.llm import decontamination as d

# Made-up benchmark items; the last one is shorter than a window.
ITEMS = [(1, "one two three four five"), (22, "three four five six"), (3, "Été é"), (4, "..."), (5, None), (None, "x y z")]


def brute(text, items, window):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    have, hit, ids = words(text), set(), set()
    for item_id, content in items:
        item = words(content)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if item else []:
            for j in range(len(have) - size + 1):
                if have[j : j + size] == item[i : i + size]:
                    hit |= set(range(j, j + size))
                    ids |= {str(item_id)} if item_id is not None else set()
    return len(have), len(hit), sorted(ids)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_hits_equal_a_plain_search(spark, benchmark):
    texts = [
        None, "", "!!", "One, two THREE\nfour", "two three four five six seven", "xone two three", "x y", "-x. y z-",
        "Été é Été É", "one two three " * 50, "a b three four five one two three", "one two three", "one two three",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS n_hit", "'a' AS ITEM_IDS")
    rows = d.find_benchmark_text(docs, benchmark, window=3).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.n_hit, row.item_ids) == brute(row.text, ITEMS, 3), row.text
        covered = [w for s in row.hit_spans for w in d.words_of(row.text[s.start : s.end])]
        assert len(covered) == row.n_hit


def test_clean_documents_keep_their_columns(spark, benchmark):
    docs = spark.createDataFrame([(1, "one two three four five", "a"), (2, "else", "b")], "doc_id long, text string, n_words string")
    kept = d.clean_documents(docs, benchmark)
    assert [tuple(r) for r in kept.collect()] == [(2, "else", "b")]
    assert d.clean_documents(docs, benchmark.where("false")).count() == 2
    assert d.clean_documents(docs.where("false"), benchmark).count() == 0


def test_several_automata_find_what_one_finds(spark, benchmark):
    texts = [None, "", "one, two three four five six", "Été é x y z", "three four five six. one two three four five", "else"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "row long, text string, n_hit string")
    one, several = (d.find_benchmark_text(docs, benchmark, window=3, automaton_bytes=size) for size in (1_000, 20))
    assert several.columns == one.columns
    assert sorted(several.collect()) == sorted(one.collect())
    joined = d.join_hits([4, 6, 20, 30, 0, 4, 0, 19, 1, 2, 5, 9, 8, 9, 40, 44])
    assert joined.tolist() == [[0, 6, 0, 30], [8, 9, 40, 44]]
