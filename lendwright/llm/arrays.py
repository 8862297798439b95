"""NumPy helpers for ragged arrays (batches of variable-length rows).

A batch is a flat array plus *offsets*: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row with ``ufunc``, returning 0 for empty rows."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    result[non_empty_rows] = ufunc.reduceat(
        values, offsets[non_empty_rows], dtype=dtype
    )
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def from_binary(
    column: pa.Array, dtype: np.dtype | str | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy flat values and their offsets for a string or binary array with no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and offsets. Inverse of ``from_binary``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(codes: np.ndarray) -> str:
    """Convert Unicode code points to a string. Inverse of ``code_points``."""
    return codes.astype("<u4", copy=False).tobytes().decode("utf-32-le")
