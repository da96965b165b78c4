"""Mine phrases whose words occur together far more often than apart.

Occurrences of phrases are kept as relations, sorted by piece of text and
position.  Phrases grow by one word per round: the relation is merge-joined
with itself on the piece and the adjacent position, the longer phrases are
grouped and counted, and only occurrences of frequent ones enter the next
round.  Every part of a frequent phrase is frequent, so none is missed.

The relation of single words is the text itself.  Longer ones are stored with
the sorted occurrences of many whole pieces in one row, so the join never needs
another row and occurrences need no shuffle; only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwise.llm.common import read_table, slices, written
from gapwise.llm.shingles import mix, powers

MAX_WORDS = 4
MIN_COUNT = 30
# A phrase is dropped if a longer one covers this share of its occurrences, in per cent.
COVERED_PERCENT = 80
TOP = 2_000
NO_LANG = "und"

# Bits of the filter of frequent phrases that all tasks get, however many there are.
FILTER_BITS = 1 << 27

# Text that a task handles at a time; a piece is never cut.
RUN_BYTES = 500_000
# Stored occurrences that a task handles at a time, one row at least.
_PLACES = 50_000

_SCORE_SCALE = 2_000_000
# Parts of a language that are ranked by themselves before all their best phrases meet.
_RANK_PARTS = 128

# Puts A-Z in lower case, a line end for all that ends a piece, and a blank for a tab.
_PLAIN = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15


class Occurrences(NamedTuple):
    """Phrases in the order of the text.  ``row`` tells rows apart, and ``place`` skips a number between pieces."""

    row: np.ndarray
    place: np.ndarray
    phrase: pa.Array

    def where(self, chosen: np.ndarray) -> Occurrences:
        return Occurrences(self.row[chosen], self.place[chosen], self.phrase.filter(pa.array(chosen)))

    def extended(self) -> Occurrences:
        """Phrases with one more word: each is joined with the one at the next position of its piece."""
        joined = (self.place[1:] == self.place[:-1] + 1) & (self.row[1:] == self.row[:-1])
        first = self.where(np.append(joined, False)[: len(self.row)])
        second = self.where(np.append(False, joined)[: len(self.row)])
        return first._replace(phrase=pc.binary_join_element_wise(first.phrase, _last_words(second.phrase), " "))


# Turns the batches of a relation into languages by row, and occurrences.
Reader = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.Array, Occurrences]]]


# -- strings as flat bytes -----------------------------------------------------------------
def _bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings, and where each string starts (one more entry than strings)."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = strings.buffers()
    bounds = np.frombuffer(ends, np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    bounds = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(bounds.tobytes()), pa.py_buffer(data.tobytes()))


def _last_words(phrases: pa.Array) -> pa.Array:
    data, bounds = _bytes_of(phrases)
    blanks = np.append(-1, np.flatnonzero(data == 32))
    starts = np.maximum(blanks[np.searchsorted(blanks, bounds[1:]) - 1] + 1, bounds[:-1])
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[bounds[1:]] -= 1
    return _strings(data[np.cumsum(edges[:-1], dtype=np.int8) > 0], bounds[1:] - starts)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(_BASE, size), powers(pow(_BASE, -1, 2**64), size)


def filter_places(phrases: pa.Array, bits: int) -> np.ndarray:
    """The bit, in a filter of so many, that belongs to each phrase."""
    data, bounds = _bytes_of(phrases)
    up, down = _powers(1 << len(data).bit_length())
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * up[: len(data)]))
    return (mix((sums[bounds[1:]] - sums[bounds[:-1]]) * down[bounds[:-1]]) % np.uint64(bits)).astype(np.int64)


# -- relations ----------------------------------------------------------------------------
def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, bytes]]]:
    """Runs of whole pieces with their languages, about ``RUN_BYTES`` at a time."""
    held, size = [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            rest = text.as_py().encode().translate(_PLAIN)
            while rest:
                cut = len(rest)
                if cut > RUN_BYTES:
                    cut = rest.rfind(b"\n", 0, RUN_BYTES) + 1 or rest.find(b"\n") + 1 or cut
                held.append((lang.as_py(), rest[:cut]))
                size, rest = size + cut, rest[cut:]
                if size >= RUN_BYTES:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Occurrences]]:
    """All words of texts (columns ``lang`` and ``text``)."""
    for runs in _runs(batches):
        data = np.frombuffer(b"\n" + b"\n".join(r for _, r in runs) + b"\n", np.uint8)
        inside = (data != 32) & (data != 10)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        piece = np.searchsorted(np.flatnonzero(data == 10), starts)
        place = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=0) > 0)
        row = np.searchsorted(np.cumsum([1] + [len(r) + 1 for _, r in runs]), starts, side="right") - 1
        yield pa.array([lang for lang, _ in runs], pa.string()), Occurrences(row, place, _strings(data[inside], ends - starts))


def read_stored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Occurrences]]:
    """The occurrences of a relation that :func:`store` has written."""
    for part in (p for batch in batches for p in slices(batch, "places", _PLACES)):
        sizes = pc.list_value_length(part["places"]).to_numpy(zero_copy_only=False)
        places = part["places"].flatten().to_numpy().astype(np.int64)
        yield part["lang"], Occurrences(np.repeat(np.arange(part.num_rows), sizes), places, part["phrases"].flatten())


def longer(read: Reader) -> Reader:
    """The relation's phrases with one more word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Occurrences]]:
        for langs, found in read(batches):
            yield langs, found.extended()

    return run


def frequent(read: Reader, known: Broadcast) -> Reader:
    """The relation semi-joined with the frequent phrases, through their filter.

    A rare phrase whose bit is set by a frequent one stays with all its
    occurrences.  It costs some work, but is counted like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Occurrences]]:
        bits = np.frombuffer(known.value, np.uint64)
        for langs, found in read(batches):
            at = filter_places(found.phrase, 64 * len(bits))
            yield langs, found.where((bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1)

    return run


def phrase_counts(rows: DataFrame, read: Reader) -> DataFrame:
    """How often each phrase of a relation occurs in each language: ``lang, phrase, f``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, found in read(batches):
            table = pa.table({"lang": langs.take(pa.array(found.row)), "phrase": found.phrase})
            counts = table.group_by(["lang", "phrase"], use_threads=False).aggregate([([], "count_all")])
            yield from counts.select(["lang", "phrase", "count_all"]).rename_columns(["lang", "phrase", "f"]).to_batches()

    return rows.mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def store(rows: DataFrame, read: Reader) -> DataFrame:
    """Write a relation to the shared folder, in the order of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, found in read(batches):
            bounds = pa.array(np.searchsorted(found.row, np.arange(len(langs) + 1)), pa.int32())
            places = pa.ListArray.from_arrays(bounds, pa.array(found.place, pa.int32()))
            phrases = pa.ListArray.from_arrays(bounds, found.phrase)
            yield pa.RecordBatch.from_arrays([langs, places, phrases], names=["lang", "places", "phrases"])

    return written(rows.mapInArrow(run, "lang string, places array<int>, phrases array<string>"), "phrase-places")


def phrase_filter(phrases: DataFrame) -> Broadcast:
    """A set bit for each phrase, in a filter of ``FILTER_BITS`` bits."""
    size = FILTER_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(filter_places(batch["phrase"], size))], names=["at"])

    word = F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("word")
    words = phrases.select("phrase").mapInArrow(run, "at long").groupBy(F.shiftright("at", 6).alias("number")).agg(word).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[words["number"].to_numpy()] = words["word"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bits.tobytes())


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """All frequent phrases (``lang, phrase, f, words``), and the number of words ``n`` of each language."""
    rows = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    read: Reader = read_words
    words = written(phrase_counts(rows, read), "word-counts")
    found = [words.where(F.col("f") >= min_count).withColumn("words", F.lit(1))]
    for length in range(2, max_words + 1):
        known = frequent(read, phrase_filter(found[-1]))
        # Single words are read from the texts again, which is cheaper than storing them.
        rows, read = (rows, known) if length == 2 else (store(rows, known), read_stored)
        read = longer(read)
        counts = written(phrase_counts(rows, read).where(F.col("f") >= min_count), "frequent-phrases")
        found.append(counts.withColumn("words", F.lit(length)))
    return reduce(DataFrame.union, found), words.groupBy("lang").agg(F.sum("f").alias("n"))


def _first_words(phrase: Column, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), 1, count), " ")


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with the cut that scores lowest: ``lang, phrase, a, l, r, score``."""
    cuts = phrases.where("words > 1").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("head", _first_words(F.col("phrase"), F.col("k")))
    cuts = cuts.withColumn("tail", F.expr("substring(phrase, char_length(head) + 2)"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    # Decimals, as the product may pass 64 bits.
    score = F.expr(f"cast({_SCORE_SCALE} as decimal(10,0)) * cast(f as decimal(20,0)) div (cast(l as decimal(20,0)) + r)")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", F.col("f").alias("a")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _coverage(phrases: DataFrame) -> DataFrame:
    """The largest count of a longer phrase around each phrase of two words or more: ``lang, phrase, longer``."""
    parts = F.expr(
        """flatten(transform(sequence(2, words - 1), size ->
            transform(sequence(1, words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))"""
    )
    inner = phrases.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "f")
    return inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def collocations(
    docs: DataFrame,
    *,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` collocations of each language.

    ``docs`` has ``lang`` and ``text``; other columns are ignored, every row
    counts, a null text is empty, and a null language is called ``und``.  Phrases of 2 to
    ``max_words`` words compete if they occur ``min_count`` times or more and no
    longer phrase covers ``COVERED_PERCENT`` of their occurrences.  Returns:

    * ``lang``, ``rank`` (from 1), ``phrase``
    * ``a``: occurrences of the phrase; ``l`` and ``r``: those of its two parts
      when cut where the score is lowest
    * ``n``: number of words in the language
    * ``score``: 2,000,000 a / (l + r), rounded down

    Higher scores come first, then more frequent phrases, then by bytes.  A
    language without such phrases has no rows.
    """
    phrases, sizes = frequent_phrases(docs, max_words, min_count)
    covered = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * COVERED_PERCENT
    rated = _scored(phrases).join(_coverage(phrases), ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANK_PARTS))
    best = rated.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def ranked_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language of a corpus."""
    return collocations(read_table(spark, data_dir, "documents"))
