"""Words and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

Tasks that need more than Spark's own string functions get texts in Arrow
batches. Here such a batch is cut into slices of a few megabytes, so memory
stays bounded whatever the number of rows; a text is never cut. A null text
counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Texts:
    """Texts laid end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``, row ``first_row + i`` of its batch."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int


@dataclass(frozen=True)
class Words:
    """Words of all texts in order: text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``, word ``j`` bytes ``starts[j]`` to ``stops[j]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``slice_bytes`` each."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, starts, values = column.buffers()
    offsets = np.frombuffer(starts, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], row)
        row = stop


def byte_codes(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A table from byte to the value it hashes as: 0 for separators, A-Z as a-z if ``fold_case``."""
    codes = np.arange(1, 257, dtype=np.uint16)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(length, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def prefix_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and scales by which ``(sums[end] - sums[start]) * scales[start]`` hashes any stretch of ``codes``."""
    powers, inverse = _powers(max(SLICE_BYTES * 2, 1 << int(len(codes) + 1).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return sums, inverse


def words(texts: Texts, codes: np.ndarray) -> Words:
    """Maximal runs of bytes whose code is not 0, none across two texts, each as a 64-bit hash."""
    code = codes[texts.data]
    inside = code != 0
    bounds = texts.offsets[texts.offsets < len(code)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds] = inside[bounds]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    lasts = bounds[bounds > 0] - 1
    ends[lasts] = inside[lasts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums, scales = prefix_hashes(code)
    hashes = mix((sums[stops] - sums[starts]) * scales[starts])
    return Words(hashes, np.searchsorted(starts, texts.offsets), starts, stops)


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` words of one text; of the whole text if it has fewer; none for no words."""
    length = min(length, len(hashes))
    if not length:
        return hashes
    out = hashes[: len(hashes) - length + 1].copy()
    for i in range(1, length):
        out = out * np.uint64(_BASE) + hashes[i : len(hashes) - length + 1 + i]
    return mix(out + np.uint64(length))
