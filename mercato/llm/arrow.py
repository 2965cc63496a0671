"""Helpers for functions that run inside tasks on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one row.

    A batch is bounded by its row count, so long texts could make it very
    large; the working memory of vectorised code then follows the slice.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < len(ends):
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + most, side="right")))
            yield batch.slice(first, last - first)
            first = last


def ragged_take(flat: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[offsets[r]:offsets[r + 1]]`` for every ``r`` of ``rows``."""
    lengths = (offsets[1:] - offsets[:-1])[rows]
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    shift = np.repeat(offsets[rows] - (ends - lengths), lengths)
    return flat[shift + np.arange(ends[-1])]


def binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values holding the little-endian bytes of ``flat`` cut at ``offsets``."""
    bounds = np.asarray(offsets, dtype=np.int64) * flat.dtype.itemsize
    kind = np.int32 if bounds[-1] < 2**31 else np.int64
    type_ = pa.binary() if kind is np.int32 else pa.large_binary()
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(type_, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(kind)), data])
