"""Buffer views between Arrow columns and NumPy arrays for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at once. Intermediate arrays use a few dozen times as much memory.
SLICE_BYTES = 4 << 20


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its zero-based offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_spans(
    offsets: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each span between ``offsets`` into chunks; an empty span yields one empty chunk.

    Returns each chunk's span index, its index within that span, and the offsets of all chunks.
    """
    chunk_counts = np.maximum(1, -(-np.diff(offsets) // chunk_size))
    span_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_idx = (
        np.arange(len(span_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[span_idx]
    )
    return (
        span_idx,
        chunk_idx,
        np.append(offsets[span_idx] + chunk_idx * chunk_size, offsets[-1]),
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in non-empty batches with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice]
            # Otherwise Arrow retains the last slice's memory, even while the worker is idle.
            pa.default_memory_pool().release_unused()
