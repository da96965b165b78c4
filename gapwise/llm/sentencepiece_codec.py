"""SentencePiece encoding and decoding by vectorised merge rounds.

Texts are cut into words in front of their spaces; no piece of the vocabulary
may reach across such a cut.  The distinct words of a slice of rows then lie in
one flat array of symbols.  Each round finds the best-ranked pair of every
word, merges its leftmost occurrence in all words at once and compacts the
arrays, until no word has a known pair left.  One merge per word and round
keeps the order in which the SentencePiece library merges.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.llm.common import add_text_columns, read_table, slices

MODEL_FILE = "piece_bpe_32k.model"

# A round costs time in proportion to a word's length, so words with more
# characters than this are merged with a priority queue instead.
ROUND_CHARS = 200

# Words whose ids a task remembers before it starts afresh.
MAX_KNOWN_WORDS = 300_000

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}+[^{_SPACE}]*")
_NO_PAIR = np.int64(2**62)
_SHIFT = np.int64(32)

codecs.register_error("one_mark_per_byte", lambda e: ("�" * (e.end - e.start), e.end))


@dataclass(eq=False)
class PieceTable:
    """A vocabulary as arrays.

    Symbols are piece ids, or ``size`` plus the code point for characters that
    are no piece.  ``pair_keys`` is sorted; ``pair_ranks`` and ``pair_ids`` say
    how good each pair is and what it becomes.
    """

    size: int
    char_symbols: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    byte_ids: np.ndarray
    end_id: int
    surfaces: list[bytes]
    marks: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceTable:
        """Read a BPE model with byte fallback, identity normalisation and a dummy prefix."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        if any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in ids):
            raise ValueError("the vocabulary has pieces that reach across a space")
        if model.encode(" ①a\n ") != model.encode(" ①a\n ") or model.decode(model.encode("  x ")) != "  x ":
            raise ValueError("the model normalises texts")
        symbols = np.arange(0x110000, dtype=np.int64) + size
        for piece, i in ids.items():
            if len(piece) == 1:
                symbols[ord(piece)] = i
        symbol = lambda part: ids.get(part, int(symbols[ord(part)]) if len(part) == 1 else None)
        scores = np.array([model.get_score(i) for i in range(size)])
        ranks = np.unique(-scores, return_inverse=True)[1]
        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[(left << 32) | right] = (ranks[i], i)
        keys = np.array(sorted(pairs), dtype=np.int64)
        found = np.array([pairs[k] for k in keys.tolist()], dtype=np.int64).reshape(-1, 2)
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)
        surfaces = [p.replace(_SPACE, " ").encode() for p in pieces]
        for i in range(size):
            if model.is_control(i):
                surfaces[i] = b""
            elif model.is_unknown(i):
                surfaces[i] = " ⁇ ".encode()
            elif model.is_byte(i):
                surfaces[i] = bytes([int(pieces[i][3:5], 16)])
        marks = np.array([p.startswith(_SPACE) and not s for p, s in zip(pieces, special, strict=True)])
        return cls(
            size, symbols, keys, found[:, 0], found[:, 1], byte_ids, model.eos_id(), surfaces, marks
        )

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; the rank is ``_NO_PAIR`` for unknown ones."""
        keys = (left << _SHIFT) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = self.pair_keys[at] == keys
        return np.where(known, self.pair_ranks[at], _NO_PAIR), self.pair_ids[at]


def encode_words(table: PieceTable, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of each word: one flat array and the offsets of the words in it."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
    symbols = table.char_symbols[chars]
    owner = np.repeat(np.arange(len(words)), sizes)
    long = np.flatnonzero(sizes > ROUND_CHARS)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    if len(long):
        starts = np.cumsum(sizes) - sizes
        for w in long.tolist():
            merged = _merge_by_queue(table, symbols[starts[w] : starts[w] + sizes[w]])
            done.append((np.full(len(merged), w), merged))
        short = (sizes <= ROUND_CHARS)[owner]
        symbols, owner = symbols[short], owner[short]
    done += _merge_in_rounds(table, symbols, owner)
    owner = np.concatenate([d[0] for d in done])
    symbols = np.concatenate([d[1] for d in done])
    order = np.argsort(owner, kind="stable")
    owner, symbols = _spell_out(table, owner[order], symbols[order])
    return symbols, np.searchsorted(owner, np.arange(len(words) + 1))


def _merge_in_rounds(table: PieceTable, symbols: np.ndarray, owner: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    done = []
    if not len(symbols):
        return done
    same = np.append(owner[1:] == owner[:-1], False)
    ranks = np.full(len(symbols), _NO_PAIR)
    into = np.zeros(len(symbols), np.int64)
    inside = np.flatnonzero(same)
    ranks[inside], into[inside] = table.look_up(symbols[inside], symbols[inside + 1])
    while len(symbols):
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        # The smallest key is the best rank and, among equals, the leftmost position.
        keys = np.where(ranks < _NO_PAIR, (ranks << _SHIFT) | np.arange(len(ranks)), _NO_PAIR)
        best = np.minimum.reduceat(keys, starts)
        open_words = best < _NO_PAIR
        at = best[open_words] & np.int64(0xFFFFFFFF)
        symbols[at] = into[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        if not open_words.all():
            finished = np.repeat(~open_words, np.diff(np.append(starts, len(symbols))))
            done.append((owner[finished], symbols[finished]))
            keep &= ~finished
        at = (np.cumsum(keep) - 1)[at]
        symbols, owner, ranks, into = symbols[keep], owner[keep], ranks[keep], into[keep]
        # Only the pairs on both sides of a merged symbol are new.
        ranks[at] = _NO_PAIR
        changed = np.concatenate([at, at[at > 0] - 1])
        changed = changed[changed + 1 < len(owner)]
        changed = changed[owner[changed] == owner[changed + 1]]
        ranks[changed], into[changed] = table.look_up(symbols[changed], symbols[changed + 1])
    return done


def _merge_by_queue(table: PieceTable, symbols: np.ndarray) -> np.ndarray:
    """The same merges for one long word, in time that grows with n log n."""
    symbols = symbols.copy()
    last = len(symbols)
    after, before = list(range(1, last + 1)), list(range(-1, last - 1))
    ranks, into = table.look_up(symbols[:-1], symbols[1:])
    current = symbols.tolist()
    queue = [(r, i, current[i], current[i + 1], z) for i, (r, z) in enumerate(zip(ranks.tolist(), into.tolist(), strict=True)) if r < _NO_PAIR]
    heapq.heapify(queue)
    known = dict(zip(table.pair_keys.tolist(), zip(table.pair_ranks.tolist(), table.pair_ids.tolist(), strict=True), strict=True))
    while queue:
        _, i, left, right, merged = heapq.heappop(queue)
        j = after[i]
        if current[i] != left or j >= last or current[j] != right:
            continue
        current[i], current[j] = merged, -1
        after[i] = after[j]
        if after[i] < last:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < last and (pair := known.get((current[a] << 32) | current[b])):
                heapq.heappush(queue, (pair[0], a, current[a], current[b], pair[1]))
    return np.array([s for s in current if s >= 0], dtype=np.int64)


def _spell_out(table: PieceTable, owner: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that are no piece by the pieces of their UTF-8 bytes."""
    odd = np.flatnonzero(symbols >= table.size)
    if not len(odd):
        return owner, symbols
    raw = [chr(s - table.size).encode() for s in symbols[odd].tolist()]
    counts = np.ones(len(symbols), np.int64)
    counts[odd] = [len(r) for r in raw]
    owner, symbols = np.repeat(owner, counts), np.repeat(symbols, counts)
    symbols[symbols >= table.size] = table.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    return owner, symbols


class TextEncoder:
    """Encodes texts and remembers the words that it has met, up to ``MAX_KNOWN_WORDS``."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text, closed by the end id."""
        # Single spaces between words are split by Arrow; other spacing needs the full rule.
        plain = [bool(t) and not (t[0] == " " or t[-1] == " " or "  " in t or _SPACE in t) for t in texts]
        by_space = pc.split_pattern(pa.array([t for t, p in zip(texts, plain, strict=True) if p], pa.string()), " ")
        by_rule = [
            [w[1:] for w in _WORD.findall(_SPACE + t.replace(" ", _SPACE))] if t else []
            for t, p in zip(texts, plain, strict=True)
            if not p
        ]
        done = {True: iter(self._encode_lists(by_space)), False: iter(self._encode_lists(pa.array(by_rule, pa.list_(pa.string()))))}
        return [next(done[p]) for p in plain]

    def _encode_lists(self, lists: pa.ListArray) -> list[np.ndarray]:
        """Ids for lists of words that lack the space in front of each."""
        distinct = lists.flatten().dictionary_encode()
        codes = distinct.indices.to_numpy()
        spelled = self._spell(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled)) // 4
        flat = np.frombuffer(b"".join(spelled), np.int32)
        starts, counts = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        ends = np.append(0, np.cumsum(counts))
        ids = flat[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])]
        bounds = ends[lists.offsets.to_numpy()]
        end = np.array([self.table.end_id], np.int32)
        return [np.concatenate([ids[i:j], end]) for i, j in zip(bounds, bounds[1:], strict=False)]

    def _spell(self, words: list[str]) -> list[bytes]:
        """The ids of each word as bytes."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known.clear()
        known = self.known
        new = [word for word in words if word not in known]
        if new:
            flat, offsets = encode_words(self.table, [_SPACE + word for word in new])
            raw, cuts = flat.astype(np.int32).tobytes(), (4 * offsets).tolist()
            known.update((word, raw[i:j]) for word, i, j in zip(new, cuts, cuts[1:], strict=False))
        return [known[word] for word in words]


@lru_cache(maxsize=1)
def _encoder_of(table: PieceTable) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that they share its words."""
    return TextEncoder(table)


def decode_ids(table: PieceTable, ids: list[int]) -> str:
    """The text of piece ids; the space that encoding puts in front goes again."""
    surfaces = table.surfaces
    text = b"".join([surfaces[i] for i in ids]).decode("utf-8", errors="one_mark_per_byte")
    first = next((i for i in ids if surfaces[i]), None)
    return text[1:] if first is not None and table.marks[first] else text


def add_piece_ids(frame: DataFrame, model_path: str, *, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the SentencePiece ids of a text column, closed by the end id.

    ``model_path`` is read where the job is started and sent to the executors.
    Null and empty texts give the end id alone.  An existing column named like
    ``ids`` is replaced.  Rows are independent of each other.
    """
    table = frame.sparkSession.sparkContext.broadcast(PieceTable.load(model_path))
    added = T.StructType([T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def prepare():
        encoder = _encoder_of(table.value)
        return lambda texts: [encoder.encode(texts)]

    return add_text_columns(frame, text, added, prepare)


def add_decoded_text(frame: DataFrame, model_path: str, *, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the text that a column of SentencePiece ids stands for; null ids give a null text.

    Control ids have no text and the unknown id gives its sign.  Bytes that
    form no character give one replacement character each.  An existing column
    named like ``text`` is replaced.
    """
    table = frame.sparkSession.sparkContext.broadcast(PieceTable.load(model_path))
    kept = frame.drop(text)
    schema = T.StructType([*kept.schema.fields, T.StructField(text, T.StringType())])

    def run(batches):
        for batch in batches:
            for part in slices(batch, ids):
                # One row's ids at a time become Python numbers, which take much more memory than the column.
                column = [decode_ids(table.value, x.values.to_numpy().tolist()) if x.is_valid else None for x in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(column, pa.string())], names=schema.names)

    return kept.mapInArrow(run, schema)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_table(spark, data_dir, "documents")
    encoded = add_piece_ids(docs.select("doc_id", "text"), model).drop("text")
    decoded = add_decoded_text(encoded, model)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
