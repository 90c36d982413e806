"""Helpers for vectorized processing of text batches and ragged arrays."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def map_text_batches(
    func: Callable[..., Sequence],
    schema: str,
    *columns: Column,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` as an Arrow UDF and return a struct column with the given ``schema``.

    ``func`` takes one Arrow array per input column and returns one array per struct field. The
    first column must hold the texts. Each call receives about ``slice_bytes`` of text regardless
    of Spark's batch size, and a text is never split across calls.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_slices(batch: pa.Array) -> Iterator[pa.Array]:
        sizes = pc.binary_length(batch.field(0)).to_numpy()
        starts = np.flatnonzero(
            is_run_start(sizes_to_offsets(sizes)[:-1] // slice_bytes)
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            outputs = func(*batch[start:stop].flatten())
            arrays = [
                _to_arrow_array(values, field.type)
                for values, field in zip(outputs, fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            _release_freed_memory()
            yield from process_slices(batch)
        _release_freed_memory()

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in each filter on its result.
    udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    return udf(F.struct(*(column.alias(f"_{i}") for i, column in enumerate(columns))))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(
    owners: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list of structs per row. ``owners`` holds each struct's row index, ascending."""
    values = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return build_list_array(np.searchsorted(owners, np.arange(n_rows + 1)), values)


def get_parent_indices(list_array: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    sizes = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(list_array)), sizes)


def concat_lists(list_array: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each segment delimited by ``offsets``."""
    return build_list_array(list_array.offsets.to_numpy()[offsets], list_array.values)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = sizes_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` within each segment delimited by ``offsets``."""
    return np.diff(sizes_to_offsets(values)[offsets])


def _release_freed_memory() -> None:
    """Release unused pages held by Arrow's allocator and the system allocator that NumPy uses.

    Neither allocator can reuse memory freed by the other, and Spark reuses Python workers across
    jobs. Without this, a worker would grow to the sum of both peaks over all operators it has run.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
