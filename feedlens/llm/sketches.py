"""Sketches of sets by which similar pairs are found and dissimilar ones ruled out.

A SetSketch register is the smallest of the set's exponentially distributed hashes, rounded to
a power of BASE and cut off at the ends of a byte. Registers of a union are the larger ones of
its parts, and two sets agree in a register about as often as they are similar, so registers in
bands serve as keys for a search. The registers of two sets that are larger, smaller and equal
give the likelihood of their Jaccard similarity.

A parity sketch has a bit for each of a number of hash values, set if an odd number of elements
has it. Bits in which two sketches differ each need an element that is in one set only. Once
about as many elements differ as there are bits, the sketch says little, so larger sets have
longer sketches. A long one folds into the shorter one of the same set.
"""

from __future__ import annotations

import numpy as np

BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
BASE = 1.1
PARITY_BITS, MOST_PARITY_BITS = 2048, 1 << 16

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _random.integers(1, 1 << 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """REGISTERS bytes; all 0 for an empty set."""
    least = np.full(REGISTERS, (1 << 64) - 1, np.uint64)
    for start in range(0, len(hashes), 4096):
        np.minimum(least, (_FACTORS[:, None] * hashes[None, start : start + 4096]).min(1), out=least)
    exponential = -np.log1p(-np.minimum((least + 1.0) / 2.0**64, 1 - 1e-16))
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8)


def band_keys(values: np.ndarray) -> np.ndarray:
    """A 64-bit key for the registers of each band."""
    banded = values.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    keys = (banded * _BAND_FACTORS).sum(1, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def parity(hashes: np.ndarray) -> np.ndarray:
    """Bytes with a bit for two elements or fewer, a power of two within the two bounds."""
    bits = PARITY_BITS
    while bits < MOST_PARITY_BITS and 2 * bits < len(hashes):
        bits *= 2
    counts = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8))


def folded(sketch: np.ndarray, n_bytes: int) -> np.ndarray:
    """The parity sketch of ``n_bytes`` of the same set."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, n_bytes), 0)


def expected_parity(differing: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of the bits that differ between sets with ``differing`` elements in one only."""
    x = 2 * differing / bits
    return -bits / 2 * np.expm1(-x), np.sqrt(np.maximum(bits / 4 * (1 - np.exp(-2 * x) * (1 + 2 * x)), 0))


def may_reach(similarity: float, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether the likeliest Jaccard similarity of each pair is at least ``similarity``.

    ``a`` and ``b`` hold a row of registers per pair, ``n_a`` and ``n_b`` the sizes of the sets. The
    log-likelihood has a single peak, so it suffices that it still rises at ``similarity``.
    """
    larger, smaller = (a > b).sum(1), (a < b).sum(1)
    equal = REGISTERS - larger - smaller
    u = n_a / (n_a + n_b)
    v, fraction, log_base = 1 - u, (BASE - 1) / BASE, np.log(BASE)
    x, y = np.maximum(u - v * similarity, 1e-9), np.maximum(v - u * similarity, 1e-9)
    # Chance that a's register is the larger one, b's, or neither, and their slopes.
    p, q = (-np.log1p(-z * fraction) / log_base for z in (x, y))
    dp, dq = -v * fraction / (1 - x * fraction) / log_base, -u * fraction / (1 - y * fraction) / log_base
    return larger * dp / p + smaller * dq / q - equal * (dp + dq) / np.maximum(1 - p - q, 1e-9) >= 0
