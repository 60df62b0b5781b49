"""Words, word shingles and MinHash signatures of whole texts.

Words are what stands between ASCII white space; only A-Z are lower-cased. ``bytes`` methods do
exactly this on UTF-8.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

WIDTH = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)
#: Shingles hashed at once, which bounds the memory of a very long text.
_BLOCK = 1 << 13


def _stirred(out: np.ndarray) -> np.ndarray:
    out ^= out >> _SHIFT
    out *= _MIX
    return out ^ (out >> _SHIFT)


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit hashes of two rows of hashes, pair by pair."""
    return _stirred(left * _STEP + right)


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """64-bit hashes of the text's word shingles in order, repeats included.

    A text of fewer words than ``width`` is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = out * _STEP + hashes[i : i + n]
    return _stirred(out)


def multipliers(count: int, seed: int = 1) -> np.ndarray:
    """Odd 32-bit factors, one per hash function of a signature."""
    return np.random.default_rng(seed).integers(0, 1 << 32, count, dtype=np.uint32) | np.uint32(1)


def hashed(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One row of 32-bit hashes of ``values`` for each factor."""
    low = (values & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    high = (values >> np.uint64(32)).astype(np.uint32)
    return (low[None, :] * factors[:, None]) ^ high[None, :]


def minhash(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least hash of a non-empty set under each factor."""
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), _BLOCK):
        np.minimum(least, hashed(values[start : start + _BLOCK], factors).min(axis=1), out=least)
    return least
