"""Hashes of many spans of bytes at once, in little memory however long a text is."""

import numpy as np

BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C17  # odd, so that it has an inverse modulo 2^64


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, codes: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Polynomial hash of each data[first:after], with a 64-bit code for each byte value.

    Both bounds must ascend.  The text is summed block by block; a span that
    reaches over blocks adds up its parts.
    """
    out = np.zeros(len(first), np.uint64)
    for low in range(0, len(data), BLOCK):
        block = data[low:low + BLOCK]
        a, b = np.searchsorted(after, low, "right"), np.searchsorted(first, low + len(block))
        if a >= b:
            continue
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(codes[block] * _POWERS[:len(block)], out=sums[1:])
        start = np.maximum(first[a:b] - low, 0)
        part = (sums[np.minimum(after[a:b] - low, len(block))] - sums[start]) * _INVERSE[start]
        begun = np.searchsorted(first[a:b], low)
        if begun:
            part[:begun] *= np.array([pow(_BASE, low - f, 1 << 64) for f in first[a:a + begun].tolist()], np.uint64)
        out[a:b] += part
    return out


_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTERS = np.arange(256) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0)
_CODES = np.random.default_rng(61).integers(1, 1 << 63, 256, dtype=np.uint64)[_LETTERS]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of texts in one buffer, letters A-Z in lower case, and where they start and end."""
    start, end = np.empty((2, len(data)), bool)
    start[:1] = end[-1:] = True
    gap = _SPACE[data]
    start[1:], end[:-1] = gap[:-1], gap[1:]
    edges = offsets[1:-1]
    start[edges[edges < len(data)]] = end[edges[edges > 0] - 1] = True
    first, after = np.flatnonzero(start & ~gap), np.flatnonzero(end & ~gap) + 1
    del start, end, gap
    return mix(span_hashes(data, _CODES, first, after) + (after - first).astype(np.uint64)), first, after


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values in order; sorting is far quicker here than np.unique, which hashes."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x
