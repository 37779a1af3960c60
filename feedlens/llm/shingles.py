"""Hashed sets of word shingles of whole texts.

Words are runs of anything but ASCII white space, with A to Z in lower case. A word's hash is a
polynomial over its bytes, read off running sums, so a text is hashed without making its words.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
SEGMENT_BYTES = 1 << 18

_random = np.random.default_rng(5)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTES = _random.integers(1, 1 << 63, 256, np.uint64)[_LOWER]
_BYTES[_SPACE] = 0
_STEP = 0x9E3779B97F4A7C15 | 5
_POWERS = np.cumprod(np.full(SEGMENT_BYTES + 1, _STEP, np.uint64)) * np.uint64(pow(_STEP, -1, 1 << 64))
_INVERSES = np.cumprod(np.full(SEGMENT_BYTES + 1, pow(_STEP, -1, 1 << 64), np.uint64)) * np.uint64(_STEP)
_MIX = _random.integers(1, 1 << 63, WIDTH, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads each bit over all others (public MurmurHash3 finaliser)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text."""
    if len(data) <= SEGMENT_BYTES:
        return _segment_hashes(data)
    parts, start = [], 0
    while start < len(data):
        stop = min(start + SEGMENT_BYTES, len(data))
        if stop < len(data):
            breaks = np.flatnonzero(_SPACE[np.frombuffer(data, np.uint8, stop - start, start)])
            if not len(breaks):  # a word longer than a segment is hashed part by part
                head = start
                while stop < len(data) and not _SPACE[data[stop]]:
                    stop += 1
                pieces = [_segment_hashes(data[i : min(i + SEGMENT_BYTES, stop)]) for i in range(head, stop, SEGMENT_BYTES)]
                parts.append(np.array([hash(tuple(int(p[0]) for p in pieces)) & (1 << 64) - 1], np.uint64))
                start = stop
                continue
            stop = start + int(breaks[-1]) + 1
        parts.append(_segment_hashes(data[start:stop]))
        start = stop
    return np.concatenate(parts)


def _segment_hashes(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * _POWERS[: len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _INVERSES[starts])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all WIDTH-word shingles; of all words as one if there are fewer.

    Empty for a text that is null or has no word.
    """
    words = word_hashes((text or "").encode())
    if not len(words):
        return words
    width = min(WIDTH, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total += words[k : k + count] * _MIX[k]
    return np.unique(mixed(total))
