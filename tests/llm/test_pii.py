"""Rules against plain regular expressions, and what the random field adds."""

from __future__ import annotations

import random
import re
import time

import pytest

from gapwise.llm import pii


def brute(text: str) -> list[tuple[str, int, int]]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and pii.passes_luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return pii.sort_spans((k, *m.span()) for k, (p, good) in rules.items() for m in re.finditer(p, text) if good(m[0]))


# Made-up sentences with invented secrets, addresses and numbers.
def sentence(rng: random.Random) -> str:
    word = lambda: "".join(rng.choices("abcdeilnorst", k=5))
    secret = "".join(rng.choices("0123456789abcdef", k=40))
    private = rng.choice(
        [f'token = "{secret}"', f"{word()}.{rng.randrange(99)}@mail.example.com", f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}",
         ".".join(str(rng.randrange(256)) for _ in range(4)), f"version {rng.randrange(9)}.{rng.randrange(9)}", word()]
    )
    return " ".join([word(), word(), word(), private, word(), word()])


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    return spark.createDataFrame([(i, sentence(rng), i) for i in range(300)], "doc_id long, text string, n_chars long")


@pytest.fixture(scope="module")
def field(docs):
    return pii.train_field(docs)


def test_rules_equal_plain_patterns():
    rng = random.Random(1)
    fixed = ["x@a.b@c.d", "@a.b@c.d", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713.", "0001.2.3.4", ""]
    for text in fixed + ["".join(rng.choices("ab019.@+-() 5", k=rng.randint(1, 60))) for _ in range(4000)]:
        assert pii.rule_spans(text) == brute(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 200_000, "a" * 200_000, "1." * 100_000, "@" * 200_000, "+1" * 50_000):
        pii.rule_spans(text)
        pii.stretches(text)


def test_many_addresses_take_linear_time(field):
    # Made-up addresses, apart from each other and side by side.
    for gap in (" and then ", " "):
        text = gap.join(f"a{i}@example.org" for i in range(100_000))
        ruled = pii.rule_spans(text)
        started = time.monotonic()
        assert len(ruled) == 100_000 and not pii.added_spans(field, text, ruled)
        assert time.monotonic() - started < 60


def test_touched_stretches():
    spans = [("ip", 2, 4), ("card", 3, 8), ("ip", 8, 9), ("phone", 12, 14), ("email", 30, 31)]
    taken = pii.covered(spans)
    assert taken == [(2, 9), (12, 14), (30, 31)]
    pieces = [(0, 2), (2, 3), (5, 13), (13, 20), (20, 30)]
    assert list(pii.touched(pieces, taken)) == [[t for t in taken if t[0] < b and a < t[1]] for a, b in pieces]


def test_long_texts_of_numbers_leave_room_for_secrets(spark, docs):
    # Made-up price lists, each with more numbers than a whole training sample.
    prices = [(1_000 + i, " ... ".join(f"{i}.{k % 100:02}" for k in range(2_000)), 0) for i in range(60)]
    check_secrets(pii.train_field(docs.union(spark.createDataFrame(prices, docs.schema))))


def test_field_finds_secrets_of_unseen_sentences(field):
    check_secrets(field)


def check_secrets(field):
    rng = random.Random(99)
    wanted = found = wrong = 0
    for _ in range(400):
        text = sentence(rng)
        spans = pii.added_spans(field, text, pii.rule_spans(text))
        place = re.search(r'token = "(\w+)"', text)
        wanted += bool(place)
        found += bool(place) and ("secret", *place.span(1)) in spans
        wrong += not place and bool(spans)
    assert found >= 0.9 * wanted and wrong <= 4


def test_chances_are_a_distribution(field):
    text = "mail 12 ab34@x.org 9"
    lattice = pii.build_lattice(text, 0, len(text))
    chances = field.chances(lattice)
    for token in range(lattice.tokens):
        covering = (lattice.first <= token) & (token < lattice.last)
        assert 0 <= chances[covering].sum() <= 1 + 1e-9


def test_frames(spark, field, docs):
    rows = [(1, None, 5), (2, "", 0), (3, "mail a.1@b.org or +1 (017) 555-7713", 35), (3, "mail a.1@b.org or +1 (017) 555-7713", 35)]
    odd = spark.createDataFrame(rows, docs.schema)
    found = [[(s.kind, s.start, s.end) for s in r.pii_spans] for r in pii.find_personal_data(odd, field).collect()]
    assert found[:2] == [[], []] and found[2] == found[3] == brute(rows[2][1])
    clean = pii.mask_personal_data(odd, field)
    assert clean.columns == odd.columns
    assert [tuple(r) for r in clean.collect()][:3] == [(1, None, None), (2, "", 0), (3, "mail [EMAIL] or [PHONE]", 23)]
    assert pii.mask_personal_data(odd.where("false"), pii.train_field(odd.where("false"))).count() == 0
