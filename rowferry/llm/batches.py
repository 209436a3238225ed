"""Helpers for running NumPy code over the texts of a Spark task in size-bounded slices.

Values for multiple texts are stored in one flat array, with one segment per text. The ``offsets``
array has one more entry than there are texts: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowferry.shipping import ship_library

_SLICE_BYTES = 1 << 20
# Overhead added to the length of every text, which caps a slice at 1,024 texts.
_BYTES_PER_ROW = 1024


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_text_batches(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
) -> Column:
    """Apply ``batch_fn`` to slices of :func:`sanitize_text` output in an Arrow UDF, returning one value per text."""
    ship_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (batch_fn(texts[row_slice]) for row_slice in iter_slices(texts))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(sanitize_text(text))


def iter_slices(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each. Texts are never split, so a slice may overrun by one text."""
    byte_offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW
    )[:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // target_bytes, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of integers with ``ufunc``, such as ``np.add``. Empty segments give 0."""
    non_empty = np.diff(offsets) > 0
    reduced = np.zeros(len(non_empty), np.int64)
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return reduced


def unpack_binary(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the contents of a string or binary array as a flat array of ``dtype``, along with its offsets."""
    _, offset_buffer, data_buffer = (
        large_array := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of numbers into one binary value. Inverse of :func:`unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def listed(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
