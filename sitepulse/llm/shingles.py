"""Hashes of words and word shingles, computed over whole Arrow batches with numpy.

Words are runs of characters other than space and the control characters from
tab to carriage return, with A-Z in lower case. Their 64-bit hashes depend on
nothing but their bytes, so they agree between tasks and runs.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(20240101)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[[0x20, *range(0x09, 0x0E)]] = 0
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_IS_WORD = _BYTE != 0
_PLACE = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {_STEP: _powers(_STEP, 1 << 20), _BACK: _powers(_BACK, 1 << 20)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_POWERS[base]) < n:
        _POWERS[base] = _powers(base, n)
    return _POWERS[base][:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts lying one after the other in ``data``, and where each text's words begin.

    ``offsets`` has one more entry than there are texts, as has the second result.
    """
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    sums = np.add.reduceat(_BYTE[data] * _power(_STEP, len(data)), starts)
    return mix(sums * _power(_BACK, len(data))[starts]), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``size`` words, text borders ignored."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n] * _PLACE[0]
    for i in range(1, size):
        total += words[i : i + n] * _PLACE[i]
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes.

    A text with fewer words than a shingle has one, its whole word sequence; a
    text without words has none.
    """
    words, bounds = word_hashes(data, offsets)
    windows = window_hashes(words)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            found = np.sort(windows[a : b - SHINGLE_WORDS + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:
            sets.append(window_hashes(words[a:b], b - a))
        else:
            sets.append(words[:0])
    return sets
