"""Spelling variants against a plain search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from gapwise.llm import spelling as s


def one_edit(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b}
    found |= {a + c + b[1:] for a, b in cuts if b for c in letters}
    found |= {a + c + b for a, b in cuts for c in letters}
    return found - {word}


def variants(occurrences: list[str | None]) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(w for w in occurrences if w).items() if len(w) >= s.MIN_CHARS and n >= s.MIN_COUNT}
    letters = "".join(sorted({c for w in counts for c in w}))
    near = {w: sorted(one_edit(w, letters) & counts.keys(), key=lambda x: (-counts[x], x)) for w in counts}
    forms = {w: near[w][0] if near[w] and counts[near[w][0]] >= s.MIN_RATIO * n else None for w, n in counts.items()}
    found = {}
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (form, root, counts[word], len(near[word]), counts.get(form))
    return found


def test_variants_equal_a_search_over_all_pairs(spark):
    rng = random.Random(4)
    letters = "abcé÷"
    words = ["".join(rng.choices(letters, k=rng.randrange(5, 10))) for _ in range(150)]
    for _ in range(700):
        words.append(rng.choice(sorted(one_edit(rng.choice(words), letters))))
    # Counts 5 or more times as large lead over several forms to a root.
    occurrences: list[str | None] = [w for w in words for _ in range(rng.choice([1, 5, 6, 25, 26, 130, 700]))]
    occurrences += [None, ""]
    rng.shuffle(occurrences)
    frame = spark.createDataFrame([(i, w) for i, w in enumerate(occurrences)], "n long, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in s.spelling_variants(frame).collect()}
    wanted = variants(occurrences)
    assert got == wanted
    assert any(form and root != form for form, root, *_ in wanted.values())


def test_each_near_pair_is_found_once(spark):
    # An insertion between the halves keeps both of them; repeated letters allow several edits with one result.
    words = ["aaaaaa", "aaaaaaa", "aaabaaa", "aaabbb", "aaacbbb", "aabbb", "straße", "strasse", "stras"]
    pairs = s.near_words(spark.createDataFrame([(w, 9) for w in words], "word string, n long")).collect()
    wanted = {(a, b) for a in words for b in words if b in one_edit(a, "abcrstß")}
    assert sorted((r.word, r.near) for r in pairs) == sorted(wanted)


def test_occurrences(spark):
    texts = [None, "", "Don't stop-it, ÉTÉ été x2y\nÀ×÷ÿ Ā", "a" * 100_000 + " B"]
    rows = s.word_occurrences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id").collect()
    upper = re.compile("[A-Z]")
    wanted = [(i, upper.sub(lambda m: m[0].lower(), w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(map(tuple, rows)) == sorted(wanted)


def test_no_words(spark):
    assert s.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
