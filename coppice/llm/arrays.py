"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def cut(
    counts: np.ndarray, max_length: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split segments into chunks of at most ``max_length`` elements.

    Return each chunk's segment index, start offset within that segment, and length.
    """
    max_length = np.broadcast_to(max_length, len(counts))
    num_chunks = -(-counts // max_length)
    segments = segment_ids(num_chunks)
    starts = concat_ranges(0, num_chunks) * max_length[segments]
    return segments, starts, np.minimum(counts[segments] - starts, max_length[segments])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, or 0 for an empty segment."""
    return np.diff(counts_to_offsets(values)[offsets])


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes total at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(values))


def argsort_within_groups(group_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return indices that sort by group, then key. Two vectorised sorts are several times faster than ``lexsort``."""
    key_order = np.argsort(keys)
    return key_order[
        np.sort(group_ids[key_order] << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    ]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds one segment's raw bytes."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column. The inverse of ``to_binary_array``."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


class DuplicateGroups(NamedTuple):
    """Items grouped by key.

    Attributes:
        group: The group index of each item.
        example: The index of a representative item for each group.
        owner: The minimum id in each group.
        late: Whether each item is a duplicate of an item with a smaller id.
    """

    group: np.ndarray
    example: np.ndarray
    owner: np.ndarray
    late: np.ndarray


def find_duplicates(keys: pa.Array, ids: np.ndarray) -> DuplicateGroups:
    """Group items by key and flag those whose id exceeds their group's minimum as duplicates."""
    encoded = pc.dictionary_encode(keys)
    group_ids = encoded.indices.to_numpy()
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    min_ids = ids[representatives]
    np.minimum.at(min_ids, group_ids, ids)
    return DuplicateGroups(
        group_ids, representatives, min_ids, ids > min_ids[group_ids]
    )
