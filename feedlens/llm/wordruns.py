"""Runs of words of many texts as places in one NumPy buffer, and their 64-bit hashes.

Words stand in the buffer with one space between them, so a run of neighbouring words is a slice
of it and needs no string of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_BYTES = 1 << 21  # texts taken together; a longer text is on its own
RUNS_AT_ONCE = 1 << 18

_CODES = np.arange(256)
WHITE_SPACE = np.isin(_CODES, [32, *range(9, 14)])
_ALPHANUMERIC = np.isin(_CODES, [*range(48, 58), *range(65, 91), *range(97, 123)])
NOT_ALPHANUMERIC = (_CODES < 128) & ~_ALPHANUMERIC  # of ASCII; other characters are part of words


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts: where each starts and ends in ``data``, and its text's number."""

    data: np.ndarray  # ends with at least 8 bytes more than the words take
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    per_text: np.ndarray

    def runs(self, least: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Start, length and text of all runs of ``least`` to ``most`` words, some at a time."""
        for width in range(least, most + 1):
            count = len(self.starts) - width + 1
            for a in range(0, count, RUNS_AT_ONCE):
                b = min(a + RUNS_AT_ONCE, count)
                text = self.text[a:b]
                whole = text == self.text[a + width - 1 : b + width - 1]
                starts = self.starts[a:b][whole]
                yield starts, self.ends[a + width - 1 : b + width - 1][whole] - starts, text[whole]


def chunks(texts: pa.Array) -> Iterator[tuple[int, Iterator[bytes]]]:
    """Slices of a text column of about CHUNK_BYTES: the first row's number and the texts, null as empty."""
    held, size, first = [], 0, 0
    for at, text in enumerate(texts.cast(pa.binary())):
        data = text.as_py() or b""
        if held and size + len(data) > CHUNK_BYTES:
            yield first, held
            held, size, first = [], 0, at
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def words(texts: list[bytes], separators: np.ndarray) -> Words:
    """The words of UTF-8 ``texts``, with A to Z in lower case. White space always separates."""
    raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = ~separators[raw]
    before = np.concatenate([[False], inside[:-1]])
    shown = _CODES.astype(np.uint8)
    shown[65:91] += 32
    shown[separators] = 32
    data = shown[raw[inside | before]]
    ends = np.flatnonzero(data == 32)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    per_text = np.diff(np.searchsorted(np.flatnonzero(inside & ~before), bounds))
    return Words(np.concatenate([data, np.zeros(8, np.uint8)]), np.concatenate([[0], ends[:-1] + 1])[: len(ends)], ends,
                 np.repeat(np.arange(len(texts)), per_text), per_text)


# Constants of the public XXH64 algorithm.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _numbers(data: np.ndarray, kind: str) -> np.ndarray:
    """The little-endian number that starts at each byte."""
    width = np.dtype(kind).itemsize
    return np.ndarray((len(data) - width + 1,), kind, data, strides=(1,))


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0) -> np.ndarray:
    """XXH64 of each slice of ``data``, which has at least 8 bytes beyond them."""
    eight, four = _numbers(data, "<u8"), _numbers(data, "<u4")
    h = lengths.astype(np.uint64) + (np.uint64(seed) + _P5)
    at = starts.copy()
    for lane in range(3):
        rows = np.flatnonzero(lengths >= 8 * (lane + 1))
        k = _turned(eight[at[rows]] * _P2, 31) * _P1
        h[rows] = _turned(h[rows] ^ k, 27) * _P1 + _P4
        at[rows] += 8
    rows = np.flatnonzero(lengths & 4)
    h[rows] = _turned(h[rows] ^ (four[at[rows]].astype(np.uint64) * _P1), 23) * _P2 + _P3
    at[rows] += 4
    for n in range(1, 4):
        rows = np.flatnonzero((lengths & 3) >= n)
        h[rows] = _turned(h[rows] ^ (data[at[rows]].astype(np.uint64) * _P5), 11) * _P1
        at[rows] += 1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    h ^= h >> np.uint64(32)
    view = memoryview(data)
    for i in np.flatnonzero(lengths >= 32).tolist():  # hashed in stripes by the library
        h[i] = xxhash.xxh64_intdigest(view[starts[i] : starts[i] + lengths[i]], seed)
    return h


def _crc_of_bytes() -> np.ndarray:
    rest = _CODES.astype(np.uint32)
    for _ in range(8):
        rest = np.where(rest & 1, (rest >> 1) ^ np.uint32(0xEDB88320), rest >> 1)
    return rest


_CRC = _crc_of_bytes()


def crc32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The usual CRC-32 of each slice of ``data``, one byte of all slices at a time."""
    order = np.argsort(-lengths, kind="stable")
    at, left = starts[order], np.searchsorted(-lengths[order], -np.arange(64), "left")
    rest = np.full(len(at), 0xFFFFFFFF, np.uint32)
    for done in range(64):
        n = left[done]  # slices of more than ``done`` bytes
        rest[:n] = _CRC[(rest[:n] ^ data[at[:n] + done]) & 255] ^ (rest[:n] >> 8)
    out = np.empty(len(at), np.int64)
    out[order] = ~rest
    for i in np.flatnonzero(lengths > 64).tolist():
        out[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]])
    return out


def same_bytes(data: np.ndarray, a: np.ndarray, other: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether slices of equal ``lengths`` at ``a`` in ``data`` and at ``b`` in ``other`` are equal."""
    left, right = _numbers(data, "<u8"), _numbers(other, "<u8")
    equal = np.ones(len(a), bool)
    rows, done = np.flatnonzero(lengths > 0), 0
    while len(rows) and done < 64:
        spare = np.maximum(done + 8 - lengths[rows], 0).astype(np.uint64) * np.uint64(8)
        equal[rows] = ((left[a[rows] + done] ^ right[b[rows] + done]) << spare) == 0
        done += 8
        rows = rows[equal[rows] & (lengths[rows] > done)]
    for i in rows.tolist():
        n = int(lengths[i])
        equal[i] = data[a[i] : a[i] + n].tobytes() == other[b[i] : b[i] + n].tobytes()
    return equal
