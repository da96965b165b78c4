"""Word n-grams of texts as 64-bit hashes, for whole slices of rows at a time."""

from __future__ import annotations

import numpy as np

# Lower-cases A-Z and turns every byte that is no letter, digit or part of a
# non-ASCII character into a space.
NORMAL_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

_RANDOM = np.random.default_rng(20_240_501)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    values = np.full(count, base, np.uint64)
    values[:1] = 1
    return np.cumprod(values)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, and where each text's words start (one more entry than texts)."""
    raw = [t.encode().translate(NORMAL_BYTES) for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    # The hash is a polynomial in the bytes; prefix sums give it for every word at once.
    sums = np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)))
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * powers(_INVERSE, len(data))[starts])
    text_starts = np.cumsum([1] + [len(r) + 1 for r in raw])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_hashes(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``words`` words, repeats included, and where each text's runs start.

    A text with fewer words has one run of all its words; one without words has none.
    """
    hashes, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    full = np.maximum(counts - words + 1, np.minimum(counts, 1))
    starts = np.append(0, np.cumsum(full))
    first = np.repeat(bounds[:-1] - starts[:-1], full) + np.arange(starts[-1])
    last = np.repeat(bounds[1:], full)
    values = np.zeros(len(first), np.uint64)
    padded = np.append(hashes, np.zeros(words, np.uint64))
    for k in range(words):
        values = values * np.uint64(_BASE) + np.where(first + k < last, padded[first + k], np.uint64(k + 1))
    return mix(values), starts
