"""Find benchmark questions and answers inside documents.

The benchmark's texts are cut into windows of consecutive words.  One
Aho-Corasick automaton holds all windows, and each document's normalised text
runs through it once.  Only a benchmark too large for one automaton is dealt
into several, which read the documents one after the other.  Word positions lead from a match back to offsets in
the original text.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
with A-Z lower-cased.  Punctuation, line breaks and spacing don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.llm.common import add_text_columns, read_table, written
from gapwise.llm.shingles import NORMAL_BYTES

WINDOW_WORDS = 10

# Benchmark text, in bytes, that one automaton holds; it takes about 400 times as much memory.
AUTOMATON_BYTES = 1_000_000

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
HIT_COLUMNS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("item_ids", T.ArrayType(T.StringType())),
        T.StructField(
            "hit_spans",
            T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])),
        ),
    ]
)


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", window: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_BYTES
) -> DataFrame:
    """Mark the words of each document that belong to a benchmark window.

    ``benchmark`` has ``item_id`` and ``text``.  A window is ``window``
    consecutive words of an item; an item of fewer words is one window, and
    an item without words has none.  Adds:

    * ``n_words``: words of the document (0 for a null or empty text)
    * ``n_hit``: words inside at least one occurrence of a window
    * ``item_ids``: ids, as sorted distinct strings, of items with a window here
    * ``hit_spans``: merged stretches of hit words as code-point offsets

    Windows shared by several items count for each; items with a null id mark
    words but are not listed.  An empty benchmark marks nothing.  Rows are
    independent, so repeated documents get equal results.

    Each executor holds one automaton at a time, over about ``automaton_bytes``
    of benchmark text (or one item, if that is longer).  With several, the
    documents are written to the shared folder between them.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // automaton_bytes)
    if parts <= 1:
        return add_text_columns(docs, text, HIT_COLUMNS, _scanner(items, window, lambda n, ids, hits: (n, len_of(hits), ids, spans_of(hits))))
    return _hits_of_several(docs, items, text, window, parts)


def _scanner(items: DataFrame, window: int, shape: Callable) -> Callable:
    """Send an automaton over the items to the executors, and give what it finds in texts the wanted shape."""
    automaton = items.sparkSession.sparkContext.broadcast(build_automaton(items.collect(), window))

    def prepare():
        found = automaton.value

        def make(texts: list[str]) -> list[list]:
            return [list(c) for c in zip(*[shape(*_scan(found, t)) for t in texts], strict=True)]

        return make

    return prepare


def _hits_of_several(docs: DataFrame, items: DataFrame, text: str, window: int, parts: int) -> DataFrame:
    """Scan the documents with one automaton after the other, and unite what they find."""
    names = {f.name.lower() for f in HIT_COLUMNS}
    kept = [c for c in docs.columns if c.lower() not in names]
    # The documents' columns are wrapped, so that no name clashes.
    found = docs.select(F.struct(*kept).alias("row"), F.col(text).alias("text"))
    for part in range(parts):
        share = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        added = T.StructType.fromDDL(f"n_words long, ids_{part} array<string>, hits_{part} array<long>")
        found = written(add_text_columns(found, "text", added, _scanner(share, window, lambda n, ids, hits: (n, ids, hits.ravel()))), "benchmark-hits")

    @F.pandas_udf("n_hit long, hit_spans array<struct<start: long, end: long>>")
    def united(all_hits: pd.Series) -> pd.DataFrame:
        hits = [join_hits(h) for h in all_hits]
        return pd.DataFrame({"n_hit": [len_of(h) for h in hits], "hit_spans": [spans_of(h) for h in hits]})

    ids = F.array_sort(F.array_distinct(F.concat(*[f"ids_{k}" for k in range(parts)])))
    hits = united(F.concat(*[f"hits_{k}" for k in range(parts)]))
    rows = found.select("row", "n_words", ids.alias("item_ids"), hits.alias("hits"))
    return rows.select("row.*", "n_words", "hits.n_hit", "item_ids", "hits.hit_spans")


def join_hits(hits: np.ndarray) -> np.ndarray:
    """Hit stretches of several automata as stretches that lie apart from each other."""
    joined: list[list[int]] = []
    for first, last, start, end in sorted(np.reshape(hits, (-1, 4)).tolist()):
        if joined and first <= joined[-1][1]:
            if last > joined[-1][1]:
                joined[-1][1::2] = last, end
        else:
            joined.append([first, last, start, end])
    return np.array(joined, np.int64).reshape(-1, 4)


def len_of(hits: np.ndarray) -> int:
    """Number of words in hit stretches."""
    return int((hits[:, 1] - hits[:, 0]).sum())


def spans_of(hits: np.ndarray) -> list[dict]:
    """Hit stretches as code-point offsets."""
    return [{"start": start, "end": end} for start, end in hits[:, 2:].tolist()]


def build_automaton(items: list, window: int) -> ahocorasick.Automaton:
    """An automaton over all windows; each carries its word count and item ids."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for item_id, content in items:
        words = words_of(content)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            piece = words[i : i + window]
            ids = windows.setdefault(f" {' '.join(piece)} ", (len(piece), set()))[1]
            if item_id is not None:
                ids.add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, value in windows.items():
        automaton.add_word(pattern, value)
    automaton.make_automaton()
    return automaton


def words_of(text: str) -> list[str]:
    """The normalised words of a text."""
    return [w.decode() for w in text.encode().translate(NORMAL_BYTES).split()]


def _scan(automaton: ahocorasick.Automaton, text: str) -> tuple[int, list[str], np.ndarray]:
    """A text's number of words, the items found in it, and its hit stretches: first word, word after the last, and their offsets."""
    none = np.empty((0, 4), np.int64)
    raw = text.encode()
    words = raw.translate(NORMAL_BYTES).split()
    if not words or not len(automaton):
        return len(words), [], none
    normal = f" {b' '.join(words).decode()} "
    matches = [(end, n, ids) for end, (n, ids) in automaton.iter(normal)]
    if not matches:
        return len(words), [], none
    # A match ends on the space after its last word; count the words up to there.
    ends = np.cumsum([len(w.decode()) + 1 for w in words])
    last = np.searchsorted(ends, [m[0] for m in matches])
    change = np.zeros(len(words) + 1, np.int64)
    for word, (_, n, _) in zip(last, matches, strict=True):
        change[word - n + 1] += 1
        change[word + 1] -= 1
    hit = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    places = [m.span() for m in _WORD.finditer(raw)]
    hits = [
        (a, b, len(raw[: places[a][0]].decode()), len(raw[: places[b - 1][1]].decode()))
        for a, b in zip(edges[::2], edges[1::2], strict=True)
    ]
    return len(words), sorted(set().union(*[m[2] for m in matches])), np.array(hits, np.int64)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return find_benchmark_text(rows, benchmark).where("n_hit = 0").select("row.*")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document of a corpus is benchmark text, and from which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hit_spans",
    )
