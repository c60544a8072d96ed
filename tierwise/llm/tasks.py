"""Helpers for running NumPy and Arrow code inside Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierwise.runtime import add_package_to_worker_path

CHUNK_SIZE = 2**20


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def pieces(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Return slices of strings or lists totalling at most ``chunk_size`` bytes or elements each.

    An oversized value gets its own slice.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return chunk_slices(lengths.fill_null(0).to_numpy(), chunk_size)


def chunk_slices(lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of consecutive lengths that sum to at most ``chunk_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with this package importable on the workers, releasing unused memory afterwards."""

    def apply_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``func`` to chunks of rows whose ``text`` totals at most ``chunk_size`` bytes."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in pieces(batch["text"], chunk_size)
        )

    return map_batches(df, process_chunks, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema``. Only ``input_col`` is sent to Python; the rest stays in the JVM."""
    add_package_to_worker_path(df.sparkSession)
    output_schema = StructType.fromDDL(schema)

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in pieces(values):
                yield pa.StructArray.from_arrays(
                    func(values[chunk]), output_schema.names
                )
        release_memory()

    result_col = F.arrow_udf(process_chunks, output_schema)(input_col)
    return df.withColumns({name: result_col[name] for name in output_schema.names})


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on high-cardinality integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def unique_with_indices(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct values, the index of one occurrence of each, and the inverse indices."""
    encoded = pc.dictionary_encode(pa.array(values))
    inverse = encoded.indices.to_numpy()
    indices = np.empty(len(encoded.dictionary), np.int64)
    indices[inverse] = np.arange(len(inverse))
    return encoded.dictionary.to_numpy(), indices, inverse


def find_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(values.shape, -1)
    positions = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[positions] == values, positions, -1)
