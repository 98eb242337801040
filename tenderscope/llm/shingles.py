"""Hashed word shingles of many texts at once, in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tenderscope.llm.arrow_text import utf8_bytes

SHINGLE_WORDS = 5

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_bounds(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of every word of the texts `data[start:end]`, the byte after its last, and how many words each
    text has. Texts follow one another in `data`; words end at ASCII white space."""
    if not len(starts) or starts[0] == ends[-1]:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    inside = ~_IS_SPACE[data[starts[0]:ends[-1]]]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = ends[:-1] - starts[0]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]  # texts follow one another without a space between
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    begin, end = np.flatnonzero(first) + starts[0], np.flatnonzero(last) + 1 + starts[0]
    return begin, end, np.searchsorted(begin, ends) - np.searchsorted(begin, starts)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every word `data[begin:end]`, whatever its ASCII case; words are in order and apart.

    A word's hash is a polynomial in its bytes, taken from running sums over the whole array.
    """
    hashes = np.empty(len(begin), np.uint64)
    step = 1 << 16  # running sums over one stretch of words at a time stay in the processor's cache
    for a in range(0, len(begin), step):
        b = min(a + step, len(begin))
        low, high = begin[a], end[b - 1]
        powers = np.full(high - low, _FACTOR)
        powers[0] = 1
        powers = np.cumprod(powers)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[data[low:high]] * powers)])
        value = sums[end[a:b] - low] - sums[begin[a:b] - low]
        # Divided by the power at its start, a word's value does not depend on where it stands.
        hashes[a:b] = value * _inverse_powers(high - low)[begin[a:b] - low]
    return mixed(hashes)


def joined_hashes(words: np.ndarray, n_words: int) -> np.ndarray:
    """Hash of every run of `n_words` words, in order."""
    runs = np.zeros(max(len(words) - n_words + 1, 0), np.uint64)
    for i in range(n_words):
        runs = runs * _FACTOR + words[i:i + len(runs)]
    return mixed(runs)


_inverse = np.ones(1, np.uint64)


def _inverse_powers(n: int) -> np.ndarray:
    global _inverse
    if len(_inverse) < n:
        factors = np.full(max(n, 1 << 20), np.uint64(pow(int(_FACTOR), -1, 1 << 64)))
        factors[0] = 1
        _inverse = np.cumprod(factors)
    return _inverse


def shingle_sets(texts: pa.Array, n_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingles of each text: runs of `n_words` words, or all words if there are fewer.
    Words end at ASCII white space and ignore ASCII case; null and blank texts have no shingles."""
    data, starts, stops = utf8_bytes(texts)
    begin, end, counts = word_bounds(data, starts, stops)
    words = word_hashes(data, begin, end)
    ends = np.cumsum(counts)
    runs = joined_hashes(words, n_words)
    found = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count >= n_words:
            found.append(np.unique(runs[end - count:end - n_words + 1]))
        elif count:
            whole = np.array([count], np.uint64)
            for i in range(end - count, end):
                whole = whole * _FACTOR + words[i:i + 1]
            found.append(mixed(whole))
        else:
            found.append(np.zeros(0, np.uint64))
    return found
