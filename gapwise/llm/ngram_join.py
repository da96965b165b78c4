"""Join documents whose sets of word n-grams are alike.

MinHash values of each document are cut into bands, whose count and length
follow from the wanted recall.  Documents that share a band are candidates.
Candidates are compared on their full n-gram sets, in blocks of bounded size.
No pair is ever a row: a block returns, per document, how many links it found
and the smallest document reached by them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.llm.common import add_text_columns, read_table, written
from gapwise.llm.components import connected_components
from gapwise.llm.shingles import NORMAL_BYTES, mix, shingle_hashes

NGRAM_WORDS = 5
MIN_SIMILARITY = 0.8
TARGET_RECALL = 0.999

# MinHash values per document that the choice of bands may use.
MAX_HASHES = 320

# Documents per block of a large group of candidates; two blocks meet in a task.
BLOCK_DOCS = 400

_SHARED_COLUMNS = 4096


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """The longest bands, and how many, that find a pair of this similarity with this probability."""
    best = (1, 1)
    for rows in range(1, 33):
        hit = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - hit)) if hit < 1 else 1
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def band_hashes(texts: list[str], words: int, bands: int, rows: int) -> list[list[int]]:
    """One hash per band for each text; none for a text without words."""
    hashes, starts = shingle_hashes(texts, words)
    filled = np.flatnonzero(np.diff(starts))
    result: list[list[int]] = [[] for _ in texts]
    if not len(filled):
        return result
    rng = np.random.default_rng(7)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((bands, len(filled)), np.uint64)
    for band in range(bands):
        keys[band] = band
        for _ in range(rows):
            factor, shift = rng.integers(0, 2**32, 2, dtype=np.uint32)
            least = np.minimum.reduceat(short * (factor | np.uint32(1)) ^ shift, starts[filled])
            keys[band] = mix(keys[band] + least)
    for i, values in zip(filled.tolist(), keys.T.astype(np.int64).tolist(), strict=True):
        result[i] = values
    return result


def link_documents(
    docs: DataFrame,
    *,
    words: int = NGRAM_WORDS,
    similarity: float = MIN_SIMILARITY,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Links of each document to documents with alike n-gram sets.

    ``docs`` has ``doc_id`` (long) and ``text``.  Two documents are linked when
    the Jaccard similarity of their sets of ``words``-word n-grams is at least
    ``similarity``; a pair at exactly this value is found with the probability
    ``recall``, a closer one with a higher one.  Returns per document:

    * ``doc_id``
    * ``class_id``: the smallest id that links lead to, its own without links
    * ``n_links``: number of documents linked to it, copies included

    Texts with fewer words have one n-gram of all words; texts without words
    (null and empty ones too) have no links.  Rows that repeat an id count as
    one document, and rows without an id are known by a hash of their text.
    """
    bands, rows = choose_bands(similarity, recall)
    docs = docs.select(_known_id().alias("doc_id"), "text")
    added = T.StructType([T.StructField("content", T.StringType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def make(texts: list[str]) -> list[list]:
        contents = [b" ".join(t.encode().translate(NORMAL_BYTES).split()) for t in texts]
        names = [hashlib.md5(c).hexdigest() if c else None for c in contents]
        return [names, band_hashes(texts, words, bands, rows)]

    signed = add_text_columns(docs, "text", added, lambda: make).drop("text")
    signed = written(signed.groupBy("doc_id").agg(F.max(F.struct("content", "bands")).alias("s")).select("doc_id", "s.*"), "ngram-bands")

    # Texts with the same words are one candidate, which stands for all its copies.
    texts = signed.where("content IS NOT NULL").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")
    )
    texts = written(texts, "ngram-texts")
    members = texts.select("doc_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(members.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")), "ngram-candidates")
    found = written(_compare(docs, texts, candidates, words, similarity), "ngram-links")
    classes = connected_components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")), "ngram-classes")

    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    per_text = (
        texts.select("content", "copies", "doc_id")
        .join(links, "doc_id", "left")
        .join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("content", F.coalesce("root", "doc_id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    return (
        signed.select("doc_id", "content")
        .join(per_text, "content", "left")
        .select("doc_id", F.coalesce("root", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))
    )


def _compare(docs: DataFrame, texts: DataFrame, candidates: DataFrame, words: int, similarity: float) -> DataFrame:
    """Compare all texts of each candidate group: ``doc_id, links, root`` for those with links.

    A group of more than ``BLOCK_DOCS`` texts is dealt into blocks, and each
    pair of blocks is compared by itself.
    """
    stars = candidates.select(F.col("id").alias("doc_id"), F.col("root").alias("grp"))
    hubs = candidates.select(F.col("root").alias("doc_id"), F.col("root").alias("grp")).distinct()
    grouped = stars.union(hubs)
    blocks = grouped.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    placed = (
        grouped.join(blocks, "grp")
        .join(texts.select("doc_id", "copies"), "doc_id")
        .select("doc_id", "copies", "grp", "blocks", own.alias("own"))
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = (
        docs.join(placed, "doc_id")
        .select("doc_id", "text", "copies", "grp", "own", other)
        .select("grp", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "doc_id", "copies", "text")
    )
    rows = rows.repartition("grp", "low", "high").sortWithinPartitions("grp", "low", "high")
    schema = "doc_id long, links long, root long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (r for b in batches for r in zip(*[c.to_numpy(zero_copy_only=False).tolist() for c in b.columns], strict=True))
        out: list[tuple] = []
        for (_, low, high), group in groupby(stream, key=lambda r: r[:3]):
            out += _links_in_block(list(group), low != high, words, similarity)
            if len(out) > 10_000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    return rows.mapInArrow(run, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "links", "root"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)


def _links_in_block(rows: list[tuple], across: bool, words: int, similarity: float) -> list[tuple[int, int, int]]:
    """Links among the rows, or only between two blocks if ``across``."""
    rows = list({r[4]: r for r in rows}.values())
    ids = np.array([r[4] for r in rows])
    copies = np.array([r[5] for r in rows])
    sets = []
    for r in rows:
        sets.append(np.unique(shingle_hashes([r[6] or ""], words)[0]))
    common = common_counts(sets)
    sizes = np.array([len(s) for s in sets])
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    if across:
        own = np.array([r[3] for r in rows])
        linked &= own[:, None] != own[None, :]
    roots = ids.copy()
    while True:
        nearest = np.minimum(roots, np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (nearest == roots).all():
            break
        roots = nearest
    links = linked @ copies
    return [(i, n, r) for i, n, r in zip(ids.tolist(), links.tolist(), roots.tolist(), strict=True) if n]


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    shared = counts[codes] > 1
    owner, column = owner[shared], column[codes[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _SHARED_COLUMNS):
        a, b = np.searchsorted(column, [first, first + _SHARED_COLUMNS])
        has = np.zeros((len(sets), _SHARED_COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    return common


def _known_id() -> Column:
    """The id of a document, or a hash of its text.  The hash of a null would be a small number, which may be an id."""
    return F.coalesce("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))))


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without those that are linked to one with a smaller id, with their own columns.

    Of rows that repeat an id one stays.  Rows with neither an id nor words
    cannot be told apart or compared, so all of them stay.
    """
    wordless = F.col("doc_id").isNull() & ~F.coalesce("text", F.lit("")).rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")
    known = docs.where(~wordless)
    classes = link_documents(known).where("doc_id = class_id").select(F.col("doc_id").alias("kept_id"))
    rows = known.select(_known_id().alias("kept_id"), F.struct("*").alias("row"))
    return rows.join(classes, "kept_id").dropDuplicates(["kept_id"]).select("row.*").union(docs.where(wordless))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document of a corpus."""
    return link_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
