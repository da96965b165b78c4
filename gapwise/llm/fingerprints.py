"""Document fingerprints: bottom-k sketches of word shingles, in Spark functions only.

A fingerprint holds the smallest ``SKETCH_SIZE`` distinct hashes of a text's
shingles.  Fingerprints of parts merge into the fingerprint of the whole, and
two of them estimate how alike two texts are, how far one lies inside the
other, and how many distinct shingles there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# The standard error of a resemblance is at most 0.5 / sqrt(SKETCH_SIZE).
SKETCH_SIZE = 128

_BETWEEN_WORDS = r"[^0-9a-z\x{80}-\x{10FFFF}]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """Sorted hashes (array<long>) of a text; empty for a null text or one without words.

    Words are runs of letters, digits and non-ASCII characters in lower case.
    A text of fewer than ``SHINGLE_WORDS`` words has one shingle of them all.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")
    none = F.array().cast("array<bigint>")

    def shingles(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)
        many = F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))
        return F.when(F.size(w) >= SHINGLE_WORDS, many).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(none)

    hashes = _let(F.transform(words, lambda w: F.xxhash64(w)), shingles)
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH_SIZE)


def distinct_shingles(sketch: Column) -> Column:
    """Estimated number of distinct shingles; exact below ``SKETCH_SIZE``."""
    share = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < SKETCH_SIZE, F.size(sketch).cast("double")).otherwise((SKETCH_SIZE - 1) / share)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two texts without shingles are alike."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_SIZE)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), smallest))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / F.size(smallest))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that are also in ``b``, 0 to 1; 1 if ``a`` has none."""
    alike = resemblance(a, b)
    both = alike / (alike + 1) * (distinct_shingles(a) + distinct_shingles(b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a)))


def merge_fingerprints(parts: DataFrame, keys: list[str], sketch: str = "fingerprint") -> DataFrame:
    """One fingerprint per key from those of its parts.

    Tasks pass on no more than ``SKETCH_SIZE`` hashes of each key.  Keys whose
    parts are all empty or null get an empty fingerprint.
    """
    hashes = parts.select(*keys, F.explode(sketch).alias("_hash"))
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy("_hash"))
    least = hashes.withColumn("_rank", rank).where(F.col("_rank") <= SKETCH_SIZE).select(*keys, "_hash")
    merged = least.groupBy(*keys).agg(F.sort_array(F.collect_set("_hash")).alias(sketch))
    same = [F.col(f"k.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    joined = parts.select(*keys).distinct().alias("k").join(merged.alias("m"), same, "left")
    return joined.select(*[F.col(f"k.{k}") for k in keys], F.coalesce(f"m.{sketch}", F.array().cast("array<bigint>")).alias(sketch))


def as_text(sketch: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
