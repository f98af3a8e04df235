"""Texts of Arrow batches in blocks of bounded size, and rolling hashes over their words.

Executor-side helpers shared by several operators. Words are maximal runs of
bytes other than the six ASCII white-space characters, which is what
``bytes.split()`` splits at.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.RandomState(7).randint(0, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int, max_rows: int = 1 << 20
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8, a null as no bytes.

    A slice holds at most ``max_bytes`` of text unless a single text is longer.
    """
    for batch in batches:
        stored = batch.column(column).cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(stored), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + max_bytes, "right"))
            stop = min(max(stop, start + 1), start + max_rows)
            # Only the slice is copied into Python objects.
            yield batch.slice(start, stop - start), [t or b"" for t in stored.slice(start, stop - start).to_pylist()]
            start = stop


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    values = np.full(size, base, np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    return _powers(base, 1 << max(16, int(count - 1).bit_length()))[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``values[start:end]``, equal for equal spans wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    spans = (sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts]
    return mix(spans + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, and the first word's index of each text (plus the total)."""
    joined = b"\n".join(texts)
    data = np.frombuffer(joined, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    firsts = np.searchsorted(starts, text_starts)
    if not len(starts):
        return np.zeros(0, np.uint64), firsts
    return span_hashes(_BYTE_VALUES[data], starts, ends), firsts
