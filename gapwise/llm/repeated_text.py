"""Remove passages that occur earlier in the corpus, to the byte.

The corpus is split by prefix-free parsing.  A rolling hash picks trigger
strings, and the text around a trigger is a phrase, so equal passages fall
into equal phrases wherever they stand.  Sorting puts equal phrases side by
side in corpus order: all but the first are repeats.  Phrases that share only
their trigger may still agree in part; they are parsed again with longer
triggers.  The last triggers are as long as the repeats looked for, which
settles every byte.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwise.llm.common import read_table, slices, written
from gapwise.llm.shingles import mix, powers

# Shortest repeat that is removed, and the lengths of the triggers, in bytes.
REPEAT_BYTES = 100
TRIGGER_BYTES = (32, 84, 100)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20_240_601).integers(1, 2**63, 256, dtype=np.uint64)
_SLICE_BYTES = 1_000_000
_PHRASE_SCHEMA = "doc_id long, trigger long, content long, start int, n int"


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` neighbours, the leftmost among equals."""
    best, at, reach = values, np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = slice(0, len(best) - step), slice(step, len(best))
        smaller = best[right] < best[left]
        at = np.where(smaller, at[right], at[left])
        best = np.where(smaller, best[right], best[left])
        reach += step
    return at


def parse(text: bytes, trigger: int, areas: list[tuple[int, int]] | None = None, repeat: int = REPEAT_BYTES) -> list[np.ndarray]:
    """Phrases of a text: trigger hash, content hash, first start and number of starts.

    A start is a position where ``repeat`` bytes fit.  Each start belongs to the
    trigger string with the smallest hash in its ``repeat`` bytes, and a phrase
    is a run of starts with the same trigger.  With ``areas`` (start, n) only
    these starts are parsed.
    """
    count = len(text) - repeat + 1
    if count <= 0:
        return [np.zeros(0, np.int64)] * 4
    if areas is not None and sum(n for _, n in areas) * 2 < count:
        # Parse the areas by themselves instead of the whole text.
        parts = [parse(text[a : a + n + repeat - 1], trigger, None, repeat) for a, n in _merged(areas)]
        shifts = [a for a, _ in _merged(areas)]
        return [np.concatenate([p[k] + (s if k == 2 else 0) for p, s in zip(parts, shifts, strict=True)]) for k in range(4)]
    data = np.frombuffer(text, np.uint8)
    sums = np.append(np.uint64(0), np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data))))
    inverse = powers(_INVERSE, len(data))
    triggers = mix((sums[trigger:] - sums[:-trigger]) * inverse[: len(data) - trigger + 1])
    at = leftmost_minima(triggers, repeat - trigger + 1)
    cuts = at[1:] != at[:-1]
    if areas is not None:
        inside = np.zeros(count + 1, np.int64)
        for a, n in areas:
            inside[a] += 1
            inside[a + n] -= 1
        inside = np.cumsum(inside[:-1]) > 0
        cuts |= inside[1:] != inside[:-1]
    first = np.append(0, np.flatnonzero(cuts) + 1)
    n = np.diff(np.append(first, count))
    if areas is not None:
        first, n = first[inside[first]], n[inside[first]]
    content = mix((sums[first + n + repeat - 1] - sums[first]) * inverse[first])
    return [triggers[at[first]].astype(np.int64), content.astype(np.int64), first, n]


def _merged(areas: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted areas with touching ones joined."""
    joined: list[tuple[int, int]] = []
    for start, n in sorted(areas):
        if joined and joined[-1][0] + joined[-1][1] >= start:
            joined[-1] = (joined[-1][0], max(joined[-1][1], start + n - joined[-1][0]))
        else:
            joined.append((start, n))
    return joined


def _phrases(docs: DataFrame, trigger: int) -> DataFrame:
    """Phrases of every document (``doc_id``, ``text``), or of its ``areas`` if there is such a column."""
    names = ["doc_id", "trigger", "content", "start", "n"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                found: list[list[np.ndarray]] = []
                for row in range(part.num_rows):
                    text = part["text"][row].as_py()
                    areas = [(a["start"], a["n"]) for a in part["areas"][row].as_py()] if "areas" in part.schema.names else None
                    phrases = parse((text or "").encode(), trigger, areas)
                    found.append([np.full(len(phrases[0]), part["doc_id"][row].as_py()), *phrases])
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, types, strict=True)], names=names)

    return docs.mapInArrow(run, _PHRASE_SCHEMA)


def _judged(phrases: DataFrame) -> DataFrame:
    """Phrases that repeat an earlier one, and ``open`` ones that others with their trigger may repeat in part."""
    equal = Window.partitionBy("trigger", "content").orderBy("doc_id", "start")
    alike = Window.partitionBy("trigger")
    return (
        phrases.withColumn("place", F.row_number().over(equal))
        .withColumn("mixed", F.min("content").over(alike) != F.max("content").over(alike))
        .where("place > 1 OR mixed")
        .select("doc_id", "start", "n", (F.col("place") == 1).alias("open"))
    )


def _by_document(phrases: DataFrame) -> DataFrame:
    """The phrases of each document as one list, which is no longer than the document."""
    return phrases.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("areas"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut out each byte that a string of ``REPEAT_BYTES`` bytes covers which also starts earlier.

    ``docs`` has ``doc_id`` (long) and ``text``; earlier means a smaller id, or
    an earlier start in the same document.  Strings are judged on the given
    texts, not on what is left of them.  Returns ``doc_id``, ``n_bytes``,
    ``removed`` (merged runs of start and end, in bytes) and ``kept`` (the
    remaining bytes, which may begin or end inside a character).

    A null text counts as empty.  Ids must identify documents; of rows that
    repeat an id one with the largest text stays, and rows without an id are
    known by a hash of their text.
    """
    spark = docs.sparkSession
    # A table bucketed by id lets every later join read the texts without a shuffle.
    table = f"repeated_text_{uuid.uuid4().hex}"
    whole = docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "text")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole.write.bucketBy(buckets, "doc_id").saveAsTable(table)
    texts = spark.table(table).groupBy("doc_id").agg(F.max("text").alias("text"))

    judged = written(_judged(_phrases(texts, TRIGGER_BYTES[0])), "repeats-0")
    repeats = judged.where("NOT open")
    for level, trigger in enumerate(TRIGGER_BYTES[1:], 1):
        unsettled = texts.join(_by_document(judged.where("open")), "doc_id")
        judged = written(_judged(_phrases(unsettled, trigger)), f"repeats-{level}")
        repeats = repeats.union(judged.where("NOT open"))
    return _cut(texts.join(_by_document(repeats), "doc_id", "left"))


def removed_runs(areas: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merged byte ranges that the strings starting in the areas cover."""
    return [(a, a + n) for a, n in _merged([(a, n + REPEAT_BYTES - 1) for a, n in areas])]


def _cut(docs: DataFrame) -> DataFrame:
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    removed_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, runs, kept = [], [], []
                for text, areas in zip(part["text"].to_pylist(), part["areas"].to_pylist(), strict=True):
                    raw = (text or "").encode()
                    cuts = removed_runs([(a["start"], a["n"]) for a in areas or []])
                    edges = [0, *[x for cut in cuts for x in cut], len(raw)]
                    sizes.append(len(raw))
                    runs.append([{"start": a, "end": b} for a, b in cuts])
                    kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                arrays = [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(runs, removed_type), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_bytes", "removed", "kept"])

    return docs.select("doc_id", "text", "areas").mapInArrow(run, schema)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
