"""Near duplicates by SimHash: documents whose fingerprints differ in a few bits.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
a text's word shingles.  Fingerprints are joined with themselves by walking a
binary trie against itself: two nodes are followed together, the bits in which
their paths differ are added up, and the pair is dropped once they exceed the
budget.

The bits are read in ``len(PARTS)`` turns, each beginning with another part.
Two fingerprints within the budget always have a turn in which the first part
is equal, the first two differ in one bit at most, the first three in two, and
so on.  So each turn needs to walk only below nodes with an equal first part,
and these nodes are spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from gapwise.llm.common import add_text_columns, read_table, written
from gapwise.llm.components import connected_components

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_DIFFERENT_BITS = 4

# Lengths of the parts; there must be one more than bits may differ.
PARTS = (13, 13, 13, 13, 12)

# A node with more fingerprints is split, so that several tasks share it.
NODE_FINGERPRINTS = 20_000

# Fingerprints, and pairs of nodes, that a task handles at a time.
_CHUNK = 200_000
_MAX_PAIRS = 1_000_000
# Two nodes with no more pairs of fingerprints than this are compared directly.
_LEAF_PAIRS = 32
# Fingerprints held by more than one in so many documents are looked up apart from the others.
_COMMON = 1_000


def simhash(text: str) -> int:
    """The fingerprint of a text; 0 if it has no words.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text of fewer than ``SHINGLE_WORDS`` words has one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(len(words) - SHINGLE_WORDS + 1, 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, last, _CHUNK):
        stop = min(first + _CHUNK, last)
        places = zip(starts[first:stop].tolist(), ends[min(SHINGLE_WORDS, len(words)) - 1 + first :][: stop - first].tolist(), strict=True)
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in places), ">u8", stop - first)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def add_simhash(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each text (long, the 64 bits as they are; 0 for null)."""

    def make(texts: list[str]) -> list[list]:
        return [pa.array(np.array([simhash(t) for t in texts], np.uint64).view(np.int64))]

    return add_text_columns(docs, text, T.StructType([T.StructField(name, T.LongType())]), lambda: make)


# -- walking the trie ----------------------------------------------------------------
def allowed_bits(turn: int) -> np.ndarray:
    """How many of the first 1, 2, ... 64 bits may differ in a turn."""
    lengths = PARTS[turn:] + PARTS[:turn]
    return np.repeat(np.arange(len(PARTS)), lengths)


class _Trie:
    """Distinct fingerprints in rising order; a node is a range of them with equal first bits."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.roots = np.arange(len(values))

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of fingerprints ``a`` with those of ``b``."""
        while True:
            low, high = np.minimum(self.roots[a], self.roots[b]), np.maximum(self.roots[a], self.roots[b])
            apart = low != high
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.roots, high[apart], low[apart])
            while True:
                further = self.roots[self.roots]
                if (further == self.roots).all():
                    break
                self.roots = further

    def walk(self, pairs: np.ndarray, depth: int, allowed: np.ndarray) -> None:
        """Link all fingerprints that differ in no more bits than allowed below pairs of nodes.

        ``pairs`` has the rows start and end of one node, start and end of the
        other, and the number of differing bits so far.
        """
        waiting = [(pairs, depth)]
        while waiting:
            pairs, depth = waiting.pop()
            if pairs.shape[1] > _MAX_PAIRS:
                waiting += [(part, depth) for part in np.array_split(pairs, 2, axis=1)]
                continue
            pairs = self._unsettled(pairs)
            small = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= _LEAF_PAIRS
            self._compare(pairs[:, small], int(allowed[-1]))
            pairs = pairs[:, ~small]
            if pairs.shape[1]:
                waiting.append((self._children(pairs, depth, int(allowed[depth])), depth + 1))

    def _unsettled(self, pairs: np.ndarray) -> np.ndarray:
        """Pairs of nodes whose fingerprints are not all in one group yet."""
        changes = np.append(0, np.cumsum(self.roots[1:] != self.roots[:-1]))
        one = changes[pairs[1] - 1] == changes[pairs[0]]
        other = changes[pairs[3] - 1] == changes[pairs[2]]
        return pairs[:, ~(one & other & (self.roots[pairs[0]] == self.roots[pairs[2]]))]

    def _compare(self, pairs: np.ndarray, budget: int) -> None:
        width = pairs[3] - pairs[2]
        sizes = (pairs[1] - pairs[0]) * width
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        width = np.repeat(width, sizes)
        a = np.repeat(pairs[0], sizes) + place // np.maximum(width, 1)
        b = np.repeat(pairs[2], sizes) + place % np.maximum(width, 1)
        near = (a != b) & (np.bitwise_count(self.values[a] ^ self.values[b]) <= budget)
        self.link(a[near], b[near])

    def _children(self, pairs: np.ndarray, depth: int, allowed: int) -> np.ndarray:
        """The pairs of child nodes, one bit further down, that stay within what is allowed."""
        bit = np.uint64(1 << (63 - depth))
        above = ~np.uint64((1 << (64 - depth)) - 1) if depth else np.uint64(0)
        a, a_end, b, b_end, different = pairs
        a_half = np.searchsorted(self.values, (self.values[a] & above) | bit)
        b_half = np.searchsorted(self.values, (self.values[b] & above) | bit)
        same = a == b
        found = np.concatenate(
            [
                [a, a_half, b, b_half, different],
                [a_half, a_end, b_half, b_end, different],
                [a, a_half, b_half, b_end, different + 1],
                np.array([a_half, a_end, b, b_half, different + 1])[:, ~same],
            ],
            axis=1,
        )
        return found[:, (found[1] > found[0]) & (found[3] > found[2]) & (found[4] <= allowed)]


def near_groups(values: np.ndarray, turn: int, split: int = 0, across: bool = False) -> np.ndarray:
    """For each fingerprint of one turn, the place of the first that links lead to.

    ``values`` are distinct and rise.  With ``split``, all begin with the same
    first part and ``split`` more bits, or, if ``across``, with two such
    beginnings that differ in one bit; then only links between the two count.
    Small budgets come first: they gather close fingerprints into groups, whose
    inner pairs the larger budgets can skip.
    """
    trie = _Trie(values)
    depth = PARTS[turn] + split
    beginnings = values >> np.uint64(64 - depth)
    starts = np.append(0, np.flatnonzero(beginnings[1:] != beginnings[:-1]) + 1)
    ends = np.append(starts[1:], len(values))
    if across:
        if len(starts) < 2:
            return trie.roots
        pairs = np.array([[starts[0]], [ends[0]], [starts[1]], [ends[1]], [1]])
    else:
        pairs = np.array([starts, ends, starts, ends, np.zeros_like(starts)])
    for budget in range(1, MAX_DIFFERENT_BITS + 1):
        trie.walk(pairs, depth, np.minimum(allowed_bits(turn), budget))
    return trie.roots


# -- joining on the cluster -------------------------------------------------------------
def _turned(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


def _nodes(fingerprints: DataFrame, node_fingerprints: int) -> DataFrame:
    """Each fingerprint once per turn and pair of nodes that it takes part in.

    ``home`` is the first part.  There are at most 2**13 homes per turn, so the
    list of those to be split is small whatever the corpus.
    """
    turns = [F.struct(F.lit(t).alias("turn"), _turned(F.col("fingerprint"), sum(PARTS[:t])).alias("value"),
                      F.lit(64 - PARTS[t]).alias("below")) for t in range(len(PARTS))]
    rows = fingerprints.select(F.inline(F.array(*turns))).withColumn("home", F.expr("shiftrightunsigned(value, below)"))
    full = rows.groupBy("turn", "home").count().where(F.col("count") > node_fingerprints)
    bits = F.least(F.ceil(F.log2(F.col("count") / node_fingerprints)) + 1, F.lit(min(PARTS))).cast("int")
    rows = rows.join(F.broadcast(full.select("turn", "home", bits.alias("split"))), ["turn", "home"], "left").fillna(0, ["split"])
    own = F.expr("shiftrightunsigned(shiftleft(value, 64 - below), 64 - split)")
    rows = rows.withColumn("own", F.when(F.col("split") > 0, own).otherwise(0))
    # A pair of nodes may differ in one of the bits after the first part.
    others = F.expr("concat(array(own), transform(sequence(0, split), i -> if(i < split, own ^ shiftleft(1L, i), own)))")
    rows = rows.withColumn("other", F.explode(F.array_distinct(others)))
    return rows.select("turn", "home", "split", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "value")


def _links(nodes: DataFrame) -> DataFrame:
    """Links between fingerprints, as many as needed to hold their groups together."""
    keys = ["turn", "home", "low", "high"]
    nodes = nodes.repartition(*keys).sortWithinPartitions(*keys, "value")

    def joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        turn, home, split, low, high, value = (table[c].to_numpy() for c in table.column_names)
        value = value.view(np.uint64)
        # Nodes that are not split are walked together, a turn at a time.
        new = turn[1:] != turn[:-1]
        new |= ((split[1:] > 0) | (split[:-1] > 0)) & _changes(home, low, high)
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(value)]
        a, b = [], []
        for start, stop in zip(cuts, cuts[1:], strict=False):
            t = int(turn[start])
            part = value[start:stop]
            roots = near_groups(part, t, int(split[start]), bool(low[start] != high[start]))
            linked = np.flatnonzero(roots != np.arange(len(part)))
            a.append(_turned_back(part[linked], t))
            b.append(_turned_back(part[roots[linked]], t))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            # Only whole nodes are walked; the last one may go on in the next batch.
            ends = np.flatnonzero(_changes(*[batch[c].to_numpy() for c in keys])) + 1
            if len(ends) and sum(b.num_rows for b in held) >= _CHUNK:
                cut = int(ends[-1])
                yield joined([*held[:-1], batch.slice(0, cut)])
                held = [batch.slice(cut)]
        if held:
            yield joined(held)

    return nodes.mapInArrow(run, "a long, b long")


def _changes(*columns: np.ndarray) -> np.ndarray:
    return np.any([c[1:] != c[:-1] for c in columns], axis=0)


def _turned_back(values: np.ndarray, turn: int) -> np.ndarray:
    bits = sum(PARTS[:turn])
    return (values >> np.uint64(bits)) | (values << np.uint64(64 - bits)) if bits else values


def near_duplicates(docs: DataFrame, *, node_fingerprints: int = NODE_FINGERPRINTS) -> DataFrame:
    """Fingerprint and component of each document.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id that can be reached by links between
    fingerprints that differ in ``MAX_DIFFERENT_BITS`` bits or fewer.

    Texts without words (null and empty ones too) have the fingerprint 0 and
    are linked like any other.  Rows that repeat an id are documents of their
    own, and rows without an id are linked but never name a component; it is
    null if none of its rows has an id.
    """
    prints = written(add_simhash(docs.select("doc_id", "text")).drop("text"), "simhashes")
    texts = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")), "simhash-texts")
    links = _links(_nodes(texts, node_fingerprints))
    groups = connected_components(links, "simhash-groups")
    rooted = texts.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = written(rooted.join(least, "root").select("fingerprint", "component_id", "copies"), "simhash-components")

    # Fewer than _COMMON fingerprints can be that common, so every task may hold them all.
    rows = texts.agg(F.sum("copies")).first()[0] or 0
    common = F.broadcast(components.where(F.col("copies") * _COMMON > rows).select("fingerprint", "component_id", F.lit(True).alias("common")))
    looked_up = prints.join(common, "fingerprint", "left")
    others = looked_up.where("common IS NULL").select("doc_id", "fingerprint").join(components, "fingerprint")
    columns = ["doc_id", "fingerprint", "component_id"]
    return looked_up.where("common").select(*columns).union(others.select(*columns))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and component of every document of a corpus."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
