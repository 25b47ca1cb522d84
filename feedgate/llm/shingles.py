"""Word-shingle sets of whole texts, hashed to 64 bits, a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_STEP = 0x9E3779B97F4A7C15
#: Its inverse modulo 2**64.
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))
_STEP = np.uint64(_STEP)
_rng = np.random.default_rng(7)
#: A random value per byte; A-Z share those of a-z.
_VALUES = _rng.integers(0, 2**64, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The start and hash of every word; words are runs of bytes that are not ASCII white space."""
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is the sum of its bytes' values times powers of a step, counted from its start.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[raw] * _powers(_STEP, len(raw)))])
    return starts, mixed((sums[ends] - sums[starts]) * _powers(_BACK, len(raw) + 1)[starts])


def batches(texts: list[str | None], most: int = 500_000) -> Iterator[list[str | None]]:
    """Texts in runs of about ``most`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words, sorted.

    A text of fewer words is one shingle, a text without words has none.
    """
    sets = []
    for batch in batches(texts):
        encoded = [(t or "").encode() for t in batch]
        starts, hashes = word_hashes(b" ".join(encoded))
        begins = np.cumsum([0, *(len(e) + 1 for e in encoded)])
        cuts = np.searchsorted(starts, begins).tolist()
        rolled = hashes
        for k in range(1, words):
            rolled = mixed(rolled[:-1] + _STEP) + hashes[k:] if len(rolled) else rolled
        for at, end in zip(cuts, cuts[1:]):
            if end - at >= words:
                sets.append(np.unique(rolled[at : end - words + 1]))
            else:
                whole = hashes[at : min(at + 1, end)]
                for k in range(at + 1, end):
                    whole = mixed(whole + _STEP) + hashes[k]
                sets.append(whole)
    return sets
