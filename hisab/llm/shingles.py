"""Hashes of words and of word shingles, computed over a whole text at once with numpy.

A word is a run of letters, digits, underscores and non-ASCII characters in
lower case.  Word hashes come from one running polynomial sum over the text's
bytes: the sum over a word, divided by the power at its start, depends on the
word alone.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*b"abcdefghijklmnopqrstuvwxyz0123456789_", *range(128, 256)]] = True
BASE = 0x9E3779B97F4A7C15
UNDO = pow(BASE, -1, 1 << 64)
_PLACES = np.random.default_rng(17).integers(1 << 63, size=SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(1 << 16, 1 << n.bit_length())
        have = _powers[base] = np.concatenate(([np.uint64(1)], np.full(size - 1, base, dtype=np.uint64))).cumprod(dtype=np.uint64)
    return have[:n]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    raw = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = _WORD_BYTE[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(raw * powers(BASE, len(raw)), out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * powers(UNDO, len(raw) + 1)[starts])


def shingle_hashes(text: str) -> np.ndarray:
    """One hash per run of five words; a shorter text is one shingle, a text without words has none."""
    words = word_hashes(text)
    if len(words) <= SHINGLE_WORDS:
        return scramble((words * _PLACES[:len(words)]).sum(keepdims=True, dtype=np.uint64)) if len(words) else words
    n = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(n, dtype=np.uint64)
    for i, place in enumerate(_PLACES):
        total += words[i:i + n] * place
    return scramble(total)
