"""Removed bytes against a search for every string of a small made-up corpus."""

from __future__ import annotations

import random

from gapwise.llm import repeated_text as r


def brute(docs: dict[int, str | None]) -> dict[int, tuple[int, bytes]]:
    seen: set[bytes] = set()
    result = {}
    for i in sorted(docs):
        raw = (docs[i] or "").encode()
        covered = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                covered[p : p + 100] = b"\1" * 100
            seen.add(raw[p : p + 100])
        spans = sum(c and (k == 0 or not covered[k - 1]) for k, c in enumerate(covered))
        result[i] = (spans, bytes(b for b, c in zip(raw, covered, strict=True) if not c))
    return result


def corpus() -> dict[int, str | None]:
    rng = random.Random(6)
    text = lambda n: "".join(rng.choices("ab cdé\n", k=n))
    passages = [text(rng.randint(60, 400)) for _ in range(8)]
    docs: dict[int, str | None] = {0: None, 1: "", 2: "x" * 99, 3: "x" * 100, 4: "x" * 101, 5: "abc" * 300, 6: "For " * 200}
    for i in range(10, 90):
        docs[i] = "".join(rng.choice([text(rng.randint(0, 150)), rng.choice(passages)]) for _ in range(4))
    docs[90] = docs[91] = docs[20]
    return docs


def test_removed_bytes_equal_a_plain_search(spark):
    docs = corpus()
    rows = spark.createDataFrame([*docs.items(), (91, docs[91])], "doc_id long, text string")
    got = {x.doc_id: (len(x.removed), bytes(x.kept)) for x in r.remove_repeats(rows).collect()}
    assert got == brute(docs)


def test_empty_table_and_missing_id(spark):
    rows = spark.createDataFrame([(None, "a" * 300)], "doc_id long, text string")
    assert r.remove_repeats(rows.where("false")).count() == 0
    assert [len(x.kept) for x in r.remove_repeats(rows).collect()] == [1]


def test_phrases_that_differ_only_in_the_lower_half_of_their_hash_stay(spark):
    # Made-up text: with these two endings, the upper 32 bits of the whole texts' content hashes are equal.
    shared = "fxmofwmuwopmgvyaamcljgupyfkqulfkp rwwlnwtkfthhgsrzpnxdp iedatlwwaihhagjmo cdyhoiyzpcktphkbkwkmetlkuicrtbjxnkdhpyr lbjjbcyydc eigfamubndvyxodtbuiyhtngn"
    docs = {1: shared + "031454436", 2: shared + "439838853"}
    rows = spark.createDataFrame([*docs.items()], "doc_id long, text string")
    got = {x.doc_id: (len(x.removed), bytes(x.kept)) for x in r.remove_repeats(rows).collect()}
    assert got == brute(docs) == {1: (0, docs[1].encode()), 2: (1, b"439838853")}
