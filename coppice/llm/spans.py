"""Helpers for sorted, disjoint spans over a batch of texts. Spans never cross text boundaries."""

import numpy as np
import pyarrow as pa

from coppice.llm.arrays import (
    to_binary_array,
    run_start_mask,
    to_list_array,
    counts_to_offsets,
)
from coppice.llm.text import Texts

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_windows(
    starts: np.ndarray, width: int, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows per group and return span starts and ends. ``starts`` must be sorted."""
    is_span_start = run_start_mask(group_ids)
    is_span_start[1:] |= np.diff(starts) > width
    return starts[is_span_start], starts[np.roll(is_span_start, -1)] + width


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return one list of spans per text, with positions relative to that text's start in ``offsets``."""
    list_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    return to_list_array(
        pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        ),
        list_offsets,
    )


def remove_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the bytes of each text with the given spans removed."""
    removed_before = counts_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return to_binary_array(
        texts.data[_outside_spans_mask(starts, ends, len(texts.data))],
        texts.offsets - removed_before,
    )


def _outside_spans_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of size ``length`` that is true outside the sorted, disjoint spans."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [length]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
