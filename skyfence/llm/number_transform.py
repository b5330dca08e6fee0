"""A number-theoretic transform on rows of integers, and with it exact sums of squared differences.

All arithmetic is modulo the prime 15 * 2**27 + 1. The double of its square fits
64 bits, so results are exact, and rows can have up to 2**27 places.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PRIME = 15 * 2**27 + 1
_ROOT = 31
_P = np.uint64(PRIME)


@lru_cache(maxsize=64)
def _twiddles(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(_ROOT, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Transform each row, whose length is a power of two; places come out in bit-reversed order."""
    count, size = rows.shape
    values = rows.astype(np.uint64)
    width = size
    while width > 1:
        halves = values.reshape(count, size // width, 2, width // 2)
        low, high = halves[:, :, 0], halves[:, :, 1]
        values = np.stack([(low + high) % _P, (low + _P - high) * _twiddles(width, False) % _P], axis=2).reshape(count, size)
        width //= 2
    return values


def restore(rows: np.ndarray) -> np.ndarray:
    """Undo ``transform``."""
    count, size = rows.shape
    values, width = rows, 2
    while width <= size:
        halves = values.reshape(count, size // width, 2, width // 2)
        low, high = halves[:, :, 0], halves[:, :, 1] * _twiddles(width, True) % _P
        values = np.stack([(low + high) % _P, (low + _P - high) % _P], axis=2).reshape(count, size)
        width *= 2
    return values * np.uint64(pow(size, -1, PRIME)) % _P


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo the prime, of each block and its window at every offset at which it fits.

    Values are below the prime. Windows are a power of two long.
    """
    length, size = blocks.shape[1], windows.shape[1]
    reversed_blocks = np.zeros(windows.shape, np.uint64)
    reversed_blocks[:, 0] = blocks[:, 0]
    reversed_blocks[:, size - length + 1 :] = blocks[:, :0:-1]
    products = restore(transform(reversed_blocks) * transform(windows) % _P)[:, : size - length + 1]
    sums = np.zeros((len(windows), size + 1), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=sums[:, 1:])
    in_window = (sums[:, length:] - sums[:, : size - length + 1]) % _P
    in_block = (blocks * blocks % _P).sum(axis=1, dtype=np.uint64) % _P
    return (in_block[:, None] + in_window + 2 * (_P - products)) % _P
