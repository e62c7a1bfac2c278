"""Word shingles of a text as sorted 64-bit hashes, computed on whole arrays."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTES = np.random.default_rng(20240501).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0 to n-1 of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        n = max(n, 1 << 16)
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64's finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct ``words``-word shingles of a text.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    with fewer words is one shingle; null and blank texts have none.
    """
    joined = b" ".join(text.encode("utf-8", "surrogatepass").lower().split()) if text else b""
    if not joined:
        return np.empty(0, np.uint64)
    data = np.frombuffer(joined, np.uint8)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * power[: len(data)], out=sums[1:])
    spaces = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.append(spaces, len(data))
    n = max(1, len(starts) - words + 1)
    starts, ends = starts[:n], ends[min(words, len(ends)) - 1 :][:n]
    hashes = np.sort(mix((sums[ends] - sums[starts]) * inverse[starts]))
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
