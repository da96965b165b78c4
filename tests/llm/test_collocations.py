"""Collocations against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from gapwise.llm import collocations as c


def ranked(rows: list[tuple[str | None, str | None]], min_count: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    sizes: Counter = Counter()
    for lang, text in rows:
        f = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            f.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        covered = Counter()
        for p, n in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i : i + k]] = max(covered[p[i : i + k]], n)
        rated = []
        for p, a in candidates.items():
            if 100 * covered[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rated)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(result)


def texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(2)
    phrases = ["New York", "to be or not", "é É ﬀ", "state of the art", "of the", "a a a a a"]
    words = ["a", "b", "The", "of", "é", "😀", "x y", "state", "art", "new"]
    rows: list[tuple[str | None, str | None]] = [("en", None), (None, ""), ("de", " .;\n\t")]
    for _ in range(300):
        parts = [rng.choice(phrases if rng.random() < 0.4 else words) + rng.choice(["", "", "", ".", ", ", "\n", "\t", "\x0b"]) for _ in range(30)]
        rows.append((rng.choice(["en", "en", "fr", None]), " ".join(parts)))
    return [*rows, *rows[:9]]


# A filter of few bits keeps many rare phrases.
@pytest.mark.parametrize(("filter_bits", "top"), [(c.FILTER_BITS, 40), (64, 10_000)])
def test_equals_plain_counting(spark, monkeypatch, filter_bits, top):
    monkeypatch.setattr(c, "FILTER_BITS", filter_bits)
    docs = spark.createDataFrame(texts(), "lang string, text string").selectExpr("*", "1 AS piece", "2 AS phrase")
    got = c.collocations(docs, min_count=12, top=top).collect()
    wanted = ranked(texts(), 12, top)
    assert len(wanted) > 100 and sorted(map(tuple, got)) == wanted


def test_no_documents(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_long_texts_are_cut_between_pieces(monkeypatch):
    texts = ["a b c. d e f g h i j k l m n o p q r s t, u v", "w x", "", "y z"]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    whole = [p for _, found in c.read_words(iter([batch])) for p in found.extended().phrase.to_pylist()]
    monkeypatch.setattr(c, "RUN_BYTES", 8)
    parts = [found.extended().phrase.to_pylist() for _, found in c.read_words(iter([batch]))]
    assert len(parts) > 1 and sum(parts, []) == whole
    assert whole == ["a b", "b c", *[f"{a} {b}" for a, b in zip("defghijklmnopqrs", "efghijklmnopqrst", strict=True)], "u v", "w x", "y z"]
