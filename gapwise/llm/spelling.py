"""Group the spelling variants of a corpus: rare words one edit away from a frequent one.

Words one edit apart are found with asymmetric chunks.  The shorter word of a
pair (either, if both are as long) is cut into two disjoint chunks, its halves.
One edit changes one half at most, so the other half is also part of the longer
word: at the same place if it is the first half, and shifted by the difference
in length, one at most, if it is the second.  The longer word therefore
contributes its grams at these places, and chunks and grams are joined.  The
whole words of each match are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.llm.common import lower_ascii, written

MIN_CHARS = 6
MIN_COUNT = 5
# A word is taken for a variant of one that occurs at least so many times as often.
MIN_RATIO = 5

_LETTERS = "[A-Za-zÀ-ÿ]+"


def word_occurrences(docs: DataFrame, *columns: str, text: str = "text") -> DataFrame:
    """Every run of letters in the texts (``word``, with A-Z in lower case), beside other columns.

    Letters are A-Z, a-z and U+00C0 to U+00FF.  A null text has no words.
    """
    runs = F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(_LETTERS), F.lit(0))
    return docs.select(*columns, F.explode(runs).alias("word"))


def _halves(word: Column, length: Column) -> Column:
    """The two chunks of a word."""
    half = F.floor(length / 2).cast("int")
    return F.array(
        F.struct(length.alias("length"), F.lit(0).alias("half"), F.substring(word, F.lit(1), half).alias("chunk")),
        F.struct(length.alias("length"), F.lit(1).alias("half"), F.substring(word, half + 1, length - half).alias("chunk")),
    )


def _grams(word: Column, length: Column) -> Column:
    """The parts of a word that a half of a word as long, or one shorter, can match."""
    found = []
    for shift in (0, 1):
        other = length - shift
        half = F.floor(other / 2).cast("int")
        for number, start, size in ((0, F.lit(1), half), (1, half + shift + 1, other - half)):
            found.append(F.struct(other.alias("length"), F.lit(number).alias("half"), F.substring(word, start, size).alias("chunk")))
    return F.array(*found)


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character.

    ``counts`` has one row per ``word``, with its number ``n``.  Returns both
    directions of each pair: ``word, near, near_n``.
    """
    length = F.char_length("word")
    chunks = counts.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.inline(_halves(F.col("word"), length)))
    grams = counts.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.inline(_grams(F.col("word"), length)))
    # Words of one length meet twice, and an insertion in the middle keeps both halves; each pair counts once.
    once = (F.char_length("b") > F.col("length")) | (F.col("a") < F.col("b"))
    first = F.floor(F.col("length") / 2).cast("int")
    new = (F.col("half") == 0) | (F.substring("a", F.lit(1), first) != F.substring("b", F.lit(1), first))
    pairs = chunks.join(grams, ["length", "half", "chunk"]).where(once & new & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that forms lead to, for each word with a form: ``word, root``.

    Every round doubles the number of forms followed.  Counts grow by
    ``MIN_RATIO`` with each form, so there are no circles and few rounds.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step = written(step, "spelling-roots")
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """The usual spelling of each word of a corpus.

    ``words`` has a row per occurrence, with the column ``word``; nulls and
    other columns are ignored.  Words of ``MIN_CHARS`` characters that occur
    ``MIN_COUNT`` times, or more, are returned:

    * ``word`` and ``n``, its number of occurrences
    * ``form``: the most frequent of its near words (the first in character
      order, if several are), if ``MIN_RATIO`` times as frequent or more
    * ``root``: the last word that forms lead to, or the word itself
    * ``n_near``: how many words are near
    * ``form_n``: number of occurrences of ``form``
    """
    counts = words.where(F.char_length("word") >= MIN_CHARS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)
    counts = written(counts, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.minus_n") >= MIN_RATIO * F.col("n")
    formed = counts.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n"),
    )
    formed = written(formed, "spelling-forms")
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
