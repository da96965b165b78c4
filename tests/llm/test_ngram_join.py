"""Links against all pairs of small made-up corpora."""

from __future__ import annotations

import random

import pytest

from gapwise.llm import ngram_join as n
from gapwise.llm.components import connected_components
from gapwise.llm.decontamination import words_of


def brute(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        w = words_of(t or "")
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    result = {}
    for i in sets:
        seen, queue = {i}, [i]
        while queue:
            for j in linked[queue.pop()] - seen:
                seen.add(j)
                queue.append(j)
        result[i] = (min(seen), len(linked[i]))
    return result


def corpus() -> dict[int, str | None]:
    rng = random.Random(5)
    texts: dict[int, str | None] = {1: None, 2: "", 3: "...", 4: "two words", 5: "Two, words!", 6: "two", 7: "word " * 4000}
    for group in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for _ in range(rng.randint(1, 9)):
            words = list(words)
            if rng.random() < 0.7:
                words[rng.randrange(120)] = f"x{rng.randrange(99)}"
            texts[100 + len(texts)] = " ".join(words)
    return texts


@pytest.mark.parametrize("block", [3, 400])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(n, "BLOCK_DOCS", block)
    texts = corpus()
    docs = spark.createDataFrame([*texts.items(), *list(texts.items())[-3:]], "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in n.link_documents(docs).collect()}
    assert got == brute(texts)
    kept = n.keep_one_of_each_class(docs.selectExpr("*", "'a' AS kept_id"))
    assert kept.columns == ["doc_id", "text", "kept_id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in brute(texts).values()})


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "g h i j k l"), (1, "a b c d e f")], "doc_id long, text string")
    assert n.link_documents(docs.where("false")).count() == 0
    assert n.keep_one_of_each_class(docs).count() == 2


def test_rows_without_id_and_words_push_out_no_document(spark):
    # 42 is what a null hashes to.
    rows = [(42, "a b c d e f"), (None, None), (None, None), (None, " ."), (7, None)]
    kept = n.keep_one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows, key=str)


def test_components_of_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (5, 5)], "a long, b long")
    got = {r.id: r.root for r in connected_components(links, "chain").collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, 100: 90}


def test_bands_reach_the_target():
    bands, rows = n.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999
    assert bands * rows <= n.MAX_HASHES
