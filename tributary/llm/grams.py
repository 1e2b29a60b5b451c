"""Hashed words and word n-grams of UTF-8 texts, computed with numpy on the raw bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Every word gets a 64-bit polynomial hash; an n-gram's hash combines those of its words.
Two different n-grams share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Longest stretch of text hashed at once; longer texts are cut at white space.
STRETCH = 1 << 17

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(7)
_EXACT = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]
_PLACES = _random.integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = _powers(_BASE, STRETCH), _powers(pow(_BASE, -1, 2**64), STRETCH)


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string column, without copying; null gives none."""
    if not len(column):
        return
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield raw[at[i] : at[i + 1]] if valid[i] else raw[:0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that ranges of them hold equal shares."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _stretches(text: np.ndarray) -> Iterator[np.ndarray]:
    start = 0
    while len(text) - start > STRETCH:
        gaps = np.flatnonzero(SPACE[text[start : start + STRETCH]])
        if len(gaps) and gaps[-1]:
            end = start + int(gaps[-1])
        else:  # one word fills the stretch: take it whole
            end = start + STRETCH
            while end < len(text) and not SPACE[text[end]]:
                end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def word_hashes(text: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """One hash per word, in text order; ``fold_case`` reads A-Z as a-z."""
    values, found = (_FOLDED if fold_case else _EXACT), []
    for part in _stretches(text) if len(text) > STRETCH else (text,):
        if not len(part):
            continue
        gap = SPACE[part]
        edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
        start, end = edges[::2], edges[1::2]
        up, down = (_UP, _DOWN) if len(part) <= STRETCH else (_powers(_BASE, len(part)), _powers(pow(_BASE, -1, 2**64), len(part)))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        found.append(mixed((sums[end] - sums[start]) * down[start]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for every window of ``n`` words, in text order (none if there are fewer words)."""
    m = len(words) - n + 1
    if m <= 0:
        return words[:0]
    h = words[:m] * _PLACES[0]
    for i in range(1, n):
        h = h + words[i : i + m] * _PLACES[i]
    return mixed(h)


def shingle_set(text: np.ndarray, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's lower-cased ``n``-word shingles.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    words = word_hashes(text, fold_case=True)
    if 0 < len(words) < n:
        return mixed(window_hashes(words, len(words)) + np.uint64(len(words)))
    return np.unique(window_hashes(words, n))
