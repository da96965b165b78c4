"""Find personal data: exact rules, and a semi-Markov conditional random field.

The rules find e-mail addresses, IP addresses, card numbers and international
phone numbers.  The random field scores whole candidate spans, not single
words, and picks the best split of a stretch of text into spans and plain
text.  It learns from spans that rules are sure of, partly in disguise (phone
numbers without their plus sign), and so adds spans that no rule covers,
among them secrets such as access tokens.  Spans of the rules always stay.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.llm.common import add_text_columns, read_table

KINDS = ("email", "ip", "card", "phone", "secret")

Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run is entered only at its start; later starts would fail in the same way.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(
    r"\b(?:token|secret|password|passwd|api[_-]?key)\b[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_+/-]{16,200})(?![A-Za-z0-9_+/-])",
    re.IGNORECASE,
)
_MARK = re.compile(r"[0-9@]\S*")
_TOKEN = re.compile(r"[A-Za-z0-9_]+|\s+|.", re.DOTALL)

# What the random field learns from: texts in all, and stretches of each kind of example, in all and from one text.
TRAINING_ROWS = 4_000
STRETCHES_PER_KIND = 400
STRETCHES_PER_TEXT = 8
# Kinds of examples, with patterns of the texts that may hold them; plain stretches hold no personal data.
_EXAMPLES = {
    "secret": f"(?i){_SECRET.pattern}",
    "phone": r"\+[0-9](?:[ ().-]*[0-9]){8}",
    "other": r"@[A-Za-z0-9-]+\.|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[ -]?[0-9]){11}",
    "plain": "[0-9@]",
}
# Longest span in tokens; a token is a run of letters and digits, or one other character.
MAX_SPAN_TOKENS = 16
# Log-odds by which a span must beat plain text to be added.
MARGIN = 2.0

_BUCKETS = 1 << 14
_ROUNDS = 5


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else (2 * v - 9 if v > 4 else 2 * v) for i, v in enumerate(values)) % 10 == 0


def _emails(text: str) -> Iterable[Span]:
    free = 0
    for found in _DOMAIN.finditer(text):
        at = start = found.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            yield "email", start, found.end()
            free = found.end()


def rule_spans(text: str) -> list[Span]:
    """Spans of the exact rules by start, then kind; each kind is matched by itself, leftmost first."""
    spans = list(_emails(text)) if "@" in text else []
    for found in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 12:
            digits = found[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *found.span()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in found[0]) <= 15:
                spans.append(("phone", *found.span()))
    return sort_spans(spans)


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def covered(spans: Iterable[Span]) -> list[tuple[int, int]]:
    """The stretches that spans cover, in order and apart from each other."""
    found: list[tuple[int, int]] = []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def touched(pieces: Iterable[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """For each piece in turn, the taken stretches that it overlaps; both are in order and apart from each other."""
    first = 0
    for start, end in pieces:
        while first < len(taken) and taken[first][1] <= start:
            first += 1
        last = first
        while last < len(taken) and taken[last][0] < end:
            last += 1
        yield taken[first:last]


def stretches(text: str) -> list[tuple[int, int]]:
    """Stretches of text that can hold personal data: neighbouring words with a digit or an @ sign."""
    found: list[tuple[int, int]] = []
    free = 0
    for mark in _MARK.finditer(text):
        start = mark.start()
        while start > free and not text[start - 1].isspace():
            start -= 1
        if found and start - found[-1][1] <= 1:
            found[-1] = (found[-1][0], mark.end())
        else:
            found.append((start, mark.end()))
        free = mark.end()
    return found


def _span_features(text: str, start: int, end: int, tokens: int, before: str) -> list[int]:
    """Hashed features of a whole candidate span and of the words in front of it."""
    span = text[start:end]
    digits = sum(c.isdigit() for c in span)
    letters = sum(c.isalpha() for c in span)
    runs = re.findall(r"[A-Za-z0-9]+", span)
    longest = max(map(len, runs), default=0)
    signs = "".join(sorted(set(re.sub(r"[A-Za-z0-9]", "", span))))
    left = text[start - 1 : start] if start else ""
    edge = (left.isalnum() and span[0].isalnum()) or (text[end : end + 1].isalnum() and span[-1].isalnum())
    numbers = [r for r in runs if r.isdigit()]
    names = [
        "bias",
        f"digits {min(digits, 20)}",
        f"letters {min(letters, 6)} {digits > 0}",
        f"signs {signs}",
        f"tokens {tokens}",
        f"runs {'-'.join(str(min(len(r), 5)) for r in runs[:6])}",
        f"longest {min(longest // 4, 10)} {letters > 3}",
        f"ends {span[0] if not span[0].isalnum() else 'a'}{span[-1] if not span[-1].isalnum() else 'a'}",
        f"edge {edge}",
        f"luhn {len(numbers) == len(runs) and 12 <= digits <= 19 and passes_luhn(re.sub('[^0-9]', '', span))}",
        f"bytes {len(runs) == 4 == len(numbers) and all(len(n) <= 3 and int(n) <= 255 for n in numbers)}",
        f"at {'@' in span and '.' in span[span.rfind('@'):]} {span.count('@')}",
        f"left {left if not left.isalnum() else 'a'}",
        *[f"before {w}" for w in before.split()],
    ]
    return [zlib.crc32(n.encode()) % _BUCKETS for n in names]


@dataclass
class Lattice:
    """All candidate spans of one stretch: token bounds, offsets and feature ids."""

    tokens: int
    first: np.ndarray
    last: np.ndarray
    starts: list[int]
    ends: list[int]
    features: np.ndarray


def build_lattice(text: str, start: int, end: int, taken: list[tuple[int, int]] = ()) -> Lattice:
    """Candidates are runs of up to ``MAX_SPAN_TOKENS`` tokens with a digit or @, free of ``taken`` stretches."""
    cuts = [m.span() for m in _TOKEN.finditer(text, start, end)]
    marked = [any(c.isdigit() or c == "@" for c in text[a:b]) for a, b in cuts]
    free = [not found for found in touched(cuts, taken)]
    before = " ".join(re.findall(r"[a-z]+|[=:]", text[max(0, start - 24) : start].lower())[-3:])
    rows = []
    for i, (a, _) in enumerate(cuts):
        if text[a].isspace():
            continue
        has = False
        for j in range(i, min(i + MAX_SPAN_TOKENS, len(cuts))):
            if not free[j]:
                break
            has = has or marked[j]
            b = cuts[j][1]
            if has and not text[b - 1].isspace():
                rows.append((i, j + 1, a, b, _span_features(text, a, b, j + 1 - i, before)))
    width = max((len(r[4]) for r in rows), default=1)
    features = np.full((len(rows), width), _BUCKETS)
    for k, r in enumerate(rows):
        features[k, : len(r[4])] = r[4]
    return Lattice(len(cuts), np.array([r[0] for r in rows], int), np.array([r[1] for r in rows], int), [r[2] for r in rows], [r[3] for r in rows], features)


class SpanField:
    """A semi-Markov conditional random field over spans of ``KINDS``; plain text scores zero."""

    def __init__(self) -> None:
        self.weights = np.zeros((_BUCKETS + 1, len(KINDS)))

    def scores(self, lattice: Lattice) -> np.ndarray:
        """Log-potential of every candidate span as every kind."""
        return self.weights[lattice.features].sum(axis=1)

    def best(self, lattice: Lattice, margin: float = 0.0) -> list[tuple[int, int]]:
        """The best non-overlapping spans as (candidate, kind), by dynamic programming over token ends."""
        if not len(lattice.starts):
            return []
        scores = self.scores(lattice) - margin
        kinds, top = scores.argmax(axis=1), scores.max(axis=1)
        ending: dict[int, list[int]] = {}
        for k in np.flatnonzero(top > 0).tolist():
            ending.setdefault(int(lattice.last[k]), []).append(k)
        total, choice = [0.0] * (lattice.tokens + 1), [-1] * (lattice.tokens + 1)
        for at in range(1, lattice.tokens + 1):
            total[at] = total[at - 1]
            for k in ending.get(at, ()):
                value = total[lattice.first[k]] + top[k]
                if value > total[at]:
                    total[at], choice[at] = value, k
        spans, at = [], lattice.tokens
        while at > 0:
            k = choice[at]
            if k >= 0:
                spans.append((k, int(kinds[k])))
            at = int(lattice.first[k]) if k >= 0 else at - 1
        return spans[::-1]

    def chances(self, lattice: Lattice) -> np.ndarray:
        """Probability of every candidate span as every kind, by the forward-backward recursions."""
        scores = self.scores(lattice)
        whole = np.logaddexp.reduce(scores, axis=1)
        forward, backward = np.full(lattice.tokens + 1, -np.inf), np.full(lattice.tokens + 1, -np.inf)
        forward[0] = backward[-1] = 0.0
        by_last, by_first = np.argsort(lattice.last, kind="stable"), np.argsort(lattice.first, kind="stable")
        last_cuts = np.searchsorted(lattice.last[by_last], np.arange(lattice.tokens + 2))
        first_cuts = np.searchsorted(lattice.first[by_first], np.arange(lattice.tokens + 2))
        for at in range(1, lattice.tokens + 1):
            k = by_last[last_cuts[at] : last_cuts[at + 1]]
            forward[at] = np.logaddexp.reduce(np.append(forward[lattice.first[k]] + whole[k], forward[at - 1]))
        for at in range(lattice.tokens - 1, -1, -1):
            k = by_first[first_cuts[at] : first_cuts[at + 1]]
            backward[at] = np.logaddexp.reduce(np.append(backward[lattice.last[k]] + whole[k], backward[at + 1]))
        return np.exp(scores + (forward[lattice.first] + backward[lattice.last] - forward[-1])[:, None])

    def fit(self, examples: list[tuple[Lattice, np.ndarray]]) -> None:
        """Raise the likelihood of the given spans (candidates x kinds, 0 or 1) by gradient steps."""
        squares = np.full_like(self.weights, 1e-6)
        for _ in range(_ROUNDS):
            for lattice, wanted in examples:
                gap = wanted - self.chances(lattice)
                step = np.zeros_like(self.weights)
                np.add.at(step, lattice.features, gap[:, None, :])
                used = np.unique(lattice.features)
                change = step[used] - 1e-3 * self.weights[used]
                squares[used] += change**2
                self.weights[used] += 0.3 * change / np.sqrt(squares[used])
                self.weights[_BUCKETS] = 0.0


def sure_stretches(text: str, per_text: int) -> list[dict]:
    """The first ``per_text`` short stretches of each kind of example in a text, with the spans that rules are sure of."""
    sure = sort_spans([*rule_spans(text), *[("secret", *m.span(1)) for m in _SECRET.finditer(text)]])
    starts = [s[1] for s in sure]
    here: Counter[str] = Counter()
    found = []
    for start, end in stretches(text):
        if end - start > 200:
            continue
        inside = [s for s in sure[bisect_left(starts, start) : bisect_left(starts, end)] if s[2] <= end]
        kinds = {s[0] for s in inside}
        example = next((k for k in ("secret", "phone") if k in kinds), "other" if kinds else "plain")
        if here[example] < per_text:
            here[example] += 1
            spans = [{"kind": k, "start": a - start, "end": b - start} for k, a, b in inside]
            found.append({"example": example, "head": text[max(0, start - 24) : start], "body": text[start:end], "spans": spans})
    return found


_STRETCHES = "found array<struct<example string, head string, body string, spans array<struct<kind string, start int, end int>>>>"


def training_examples(texts: Iterable[list], per_kind: int = STRETCHES_PER_KIND) -> list[tuple[Lattice, np.ndarray]]:
    """What the field learns from the stretches of each text, in random order; up to ``per_kind`` of each kind of example."""
    examples = []
    taken: Counter[str] = Counter()
    for found in texts:
        for example, head, body, sure in found:
            if taken[example] >= per_kind:
                continue
            taken[example] += 1
            inside = [tuple(s) for s in sure]
            versions = [(head, body, inside)]
            if len(inside) == 1 and inside[0][0] == "phone":
                # The same number as it is written without its plus sign.
                head, body, [(kind, a, b)] = versions[0]
                versions.append((head, body[:a] + body[a + 1 :], [(kind, a, b - 1)]))
            for head, body, spans in versions:
                lattice = build_lattice(head + body, len(head), len(head) + len(body))
                places = {(s - len(head), e - len(head)): k for k, (s, e) in enumerate(zip(lattice.starts, lattice.ends, strict=True))}
                wanted = np.zeros((len(lattice.starts), len(KINDS)))
                covered = -1
                for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if a >= covered and (a, b) in places:
                        wanted[places[a, b], KINDS.index(kind)] = 1
                        covered = b
                if len(lattice.starts):
                    examples.append((lattice, wanted))
    random.Random(0).shuffle(examples)
    return examples


def added_spans(field: SpanField, text: str, ruled: list[Span]) -> list[Span]:
    """The spans that the random field finds beside those of the rules."""
    spans = []
    parts = stretches(text)
    for (start, end), near in zip(parts, touched(parts, covered(ruled)), strict=True):
        edges = [start, *[place for stretch in near for place in stretch], end]
        if any(_MARK.search(text, a, b) for a, b in zip(edges[::2], edges[1::2], strict=True)):
            lattice = build_lattice(text, start, end, near)
            spans += [(KINDS[kind], lattice.starts[k], lattice.ends[k]) for k, kind in field.best(lattice, MARGIN)]
    return spans


def train_field(
    docs: DataFrame,
    *,
    text: str = "text",
    max_rows: int = TRAINING_ROWS,
    per_kind: int = STRETCHES_PER_KIND,
    per_text: int = STRETCHES_PER_TEXT,
) -> SpanField:
    """Learn from a sample of the texts that has room for secrets, phone numbers, other personal data and plain numbers.

    Each of these four kinds of examples has an equal share of the at most
    ``max_rows`` distinct texts: those with the smallest hashes that may hold it.
    From them come up to ``per_kind`` stretches of each kind, and no more than
    ``per_text`` of a kind from one text, so long texts full of numbers leave
    room for others.

    Hashes are compared first, so that only the chosen texts are cut, and only
    their short stretches reach the driver.
    Without such texts the field is empty and adds nothing.
    """
    marked = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("hash")).where(F.col("text").rlike(_EXAMPLES["plain"]))
    fits = {kind: F.col("text").rlike(pattern) for kind, pattern in _EXAMPLES.items()}
    share = max_rows // len(fits)
    first = [marked.where(f).select("hash").distinct().orderBy("hash").limit(share).select(F.lit(k).alias("kind"), "hash") for k, f in fits.items()]
    lasts = reduce(DataFrame.union, first).groupBy("kind").agg(F.max("hash").alias("last")).collect()
    chosen = reduce(lambda a, b: a | b, [(F.col("hash") <= F.lit(r.last)) & fits[r.kind] for r in lasts], F.lit(False))
    rows = marked.where(chosen).groupBy("hash").agg(F.min("text").alias("text"))
    cut = add_text_columns(rows, "text", T.StructType.fromDDL(_STRETCHES), lambda: lambda texts: [[sure_stretches(t, per_text) for t in texts]])
    field = SpanField()
    field.fit(training_examples((r.found for r in cut.select("hash", "found").orderBy("hash").collect()), per_kind))
    return field


SPAN_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("ruled", T.BooleanType()),
        ]
    )
)


def find_personal_data(docs: DataFrame, field: SpanField, *, text: str = "text") -> DataFrame:
    """Add ``pii_spans`` (kind, start, end in code points, whether a rule found it) by start, then kind in the order of ``KINDS``.

    Null and empty texts have none.  Spans of different rules may overlap, as
    each rule is matched by itself; added spans overlap no other.  An existing
    ``pii_spans`` column is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def spans_of(text: str) -> list[dict]:
        ruled = rule_spans(text)
        spans = sort_spans([*ruled, *added_spans(sent.value, text, ruled)])
        exact = set(ruled)
        return [{"kind": k, "start": a, "end": b, "ruled": (k, a, b) in exact} for k, a, b in spans]

    def make(texts: list[str]) -> list[list]:
        return [[spans_of(t) for t in texts]]

    return add_text_columns(docs, text, T.StructType([T.StructField("pii_spans", SPAN_TYPE)]), lambda: make)


def masked(text: str, spans: Iterable[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            parts += [text[free:start], f"[{kind.upper()}]"]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def mask_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """The documents with personal data masked in ``text``, and ``n_chars`` brought up to date if there."""
    sent = docs.sparkSession.sparkContext.broadcast(field)
    rows = docs.select(F.struct("*").alias("row"), "text")
    added = T.StructType([T.StructField("clean", T.StringType())])

    def clean_text(text: str) -> str:
        ruled = rule_spans(text)
        return masked(text, [*ruled, *added_spans(sent.value, text, ruled)])

    make = lambda texts: [[clean_text(t) for t in texts]]
    clean = add_text_columns(rows, "text", added, lambda: make).select("row.*", F.when(F.col("text").isNotNull(), F.col("clean")).alias("_clean"))
    columns = {"text": F.col("_clean"), "n_chars": F.char_length("_clean").cast("long")}
    return clean.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document of a corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_field(docs))
    named = "concat_ws(':', s.kind, s.start, s.end)"
    ruled = "filter(pii_spans, s -> s.ruled)"
    count = lambda kind: F.expr(f"size(filter({ruled}, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:4]],
        F.sha2(F.array_join(F.expr(f"transform({ruled}, s -> {named})"), ","), 256).alias("base_sha256"),
        F.array_join(F.expr(f"transform(pii_spans, s -> {named})"), ",").alias("spans"),
    )
