"""64-bit hashes of the words of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U64 = np.uint64
#: Base of the polynomial over a word's bytes. It is 3 modulo 8, so that
#: differences of its powers keep almost all bits.
_BASE = 0x9E3779B97F4A7C1B
_BYTES = np.random.default_rng(20240601).integers(0, 1 << 64, 256, U64)
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finaliser of MurmurHash3)."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


#: Words are hashed in blocks of about this many bytes.
_BLOCK = 1 << 20


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse."""
    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.concatenate([[U64(1)], np.full(size - 1, base, U64)]), dtype=U64)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def rolled(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each place on; the last
    ``width - 1`` places have too few of them, and hold no meaning."""
    total, done = np.zeros_like(values), 0
    block, length = values.copy(), 1  # sums over ``length`` values, a power of two
    while length <= width:
        if width & length:
            total[:max(0, len(values) - done)] += block[done:] * U64(pow(_BASE, done, 1 << 64))
            done += length
        block[:-length] += block[length:] * U64(pow(_BASE, length, 1 << 64))
        length *= 2
    return mix(total)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTES[data]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in UTF-8 bytes (divided by ASCII white space)."""
    edge = np.diff(np.concatenate([[True], _BLANK[data], [True]]).view(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    found = [np.zeros(0, U64)]
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, side="right")))
        first, last = int(starts[at]), int(ends[stop - 1])
        up, down = _powers(max(_BLOCK, 1 << (last - first).bit_length()))
        sums = np.concatenate([[U64(0)], np.cumsum(_BYTES[data[first:last]] * up[:last - first], dtype=U64)])
        begin, end = starts[at:stop] - first, ends[at:stop] - first
        found.append(mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(U64)))
        at = stop
    return np.concatenate(found)
