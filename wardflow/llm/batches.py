"""Helpers for running NumPy code over columns in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Soft limit on bytes or list elements per chunk. A chunk can exceed it by up to one value.
MAX_CHUNK_SIZE = 1 << 21


def map_chunks(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to a binary or array column in an Arrow UDF, a few megabytes at a time.

    Chunking bounds memory use: Spark limits batches by row count, and intermediate arrays are many
    times larger than the input text.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_nested(batch.type)
                else pc.binary_length
            )
            for start, stop in split_by_size(
                length_func(batch).fill_null(0).to_numpy(), MAX_CHUNK_SIZE
            ):
                yield func(batch[start:stop])

    return arrow_udf(apply, return_type)(column)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split `sizes` into consecutive `(start, stop)` index ranges.

    The sizes in each range, excluding its last element, sum to less than `target_size`.
    """
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the length of each list, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), np.asarray(lengths)


def unflatten_lists(elements: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat `elements` and `lengths`. The inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(lengths), pa.int32()), pa.array(elements)
    )
