"""Exact cross-document substring deduplication, using suffix arrays built one bucket at a time.

A *window* is the first ``min_bytes`` bytes of a suffix. Equal windows must end up in the same suffix array, but
shuffling every suffix with its window would multiply the corpus size by ``min_bytes``. Consecutive suffixes
are therefore shuffled together:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter, fixed-length substrings. Equal windows
   have equal anchors, as do most adjacent windows, so a text splits into *runs* of suffixes sharing an anchor.
2. A run whose anchor occurs only once in the corpus cannot match and is not shuffled (``count_min``).
3. The text of each remaining run is sent to its anchor's shard, once per block. To prevent skew, runs with a
   hot anchor are split into single windows, each partitioned by a hash of its own bytes.
4. Each shard sorts its suffixes (``suffix_array``), which makes equal windows adjacent. All but those with the
   smallest document id are reported to their source blocks, which remove them.

Hashes are used only for routing. Matches are found by comparing bytes, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from coppice.llm.arrays import (
    DuplicateGroups,
    to_binary_array,
    cut,
    find_duplicates,
    run_start_mask,
    counts_to_offsets,
    concat_ranges,
    from_binary_array,
    segment_sums,
    unique_counts,
)
from coppice.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    MESSAGE_ARROW_SCHEMA,
    Block,
    Blocks,
    group_batches_by_size,
    build_messages,
)
from coppice.llm.count_min import MAX_COUNT, CountMinSketch, count_keys, create_sketch
from coppice.llm.frames import Columns, to_record_batch
from coppice.llm.spans import SPANS_TYPE, merge_windows, to_span_lists, remove_spans
from coppice.llm.suffix_array import SuffixSorter
from coppice.llm.text import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    Texts,
    WordSpans,
    sliding_uint64_view,
    hash_words,
    mix64,
)

# Metadata shuffled with a run's text: smallest document id, block-local index of its first window, and window count.
EXCERPT_DTYPE = np.dtype([("id", np.int64), ("first", np.int32), ("windows", np.uint8)])

ANCHOR_BYTES = 24
# Periodic text keeps the same anchor indefinitely. Capping the run length splits it into duplicate runs.
RUN_WINDOWS = 64
SCAN_BYTES = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    crowded_runs: int = 16_384,
) -> DataFrame:
    """Remove every sequence of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches never cross document boundaries and are found in the original input, not the text left after
    removal. Returns one row per input row, with these columns replacing the text column and any existing
    columns of the same names:

    - ``n_bytes`` and ``n_removed``: the total and removed byte counts;
    - ``removed_spans``: the maximal removed byte ranges, zero-based and end-exclusive;
    - ``kept_bytes``: the remaining bytes. This is binary because a span can end inside a character.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with
    a null id are excluded from matching. ``block_bytes`` and ``crowded_runs`` (the run count at which an anchor
    becomes a hot key) limit memory per task and never affect the result.
    """
    if min_bytes < 8:
        raise ValueError("Matches have at least 8 bytes.")
    blocks = Blocks.cut(docs, id_column, text_column, block_bytes)
    sketch = create_sketch(blocks)
    num_shards = blocks.shard_count(blocks_per_shard=1)
    steps = _Steps(
        min_bytes,
        sketch,
        num_shards,
        min(crowded_runs, MAX_COUNT),
        load_bytes=4 * block_bytes,
    )

    estimates = count_keys(blocks, sketch, lambda block: steps.runs(block).anchor)
    excerpts = blocks.visit(
        steps.excerpts, f"{MESSAGE_SCHEMA}, texts binary", estimates
    )
    matches = excerpts.groupBy("shard").applyInArrow(steps.judge(), MESSAGE_SCHEMA)
    added_schema = (
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    )
    return blocks.extend(steps.remove, added_schema, estimates, matches)


class _Runs(NamedTuple):
    """Runs of ``windows`` consecutive suffixes, each beginning at byte offset ``start`` in a block."""

    start: np.ndarray
    windows: np.ndarray
    id: np.ndarray
    anchor: np.ndarray
    crowded: np.ndarray

    def take(self, indices: np.ndarray) -> "_Runs":
        return _Runs(*(values[indices] for values in self))

    def distinct(self, groups: DuplicateGroups) -> "_Runs":
        return self.take(groups.example)._replace(id=groups.owner)


@dataclass(frozen=True)
class _Steps:
    """Per-block and per-shard deduplication steps that run on the executors."""

    width: int
    sketch: CountMinSketch
    shards: int
    crowded_runs: int
    load_bytes: int

    def runs(self, block: Block) -> _Runs:
        texts = block.texts
        change_positions, anchors = _find_anchors(texts.data, self.width)
        stops = np.maximum(texts.offsets[1:] - self.width + 1, texts.offsets[:-1])
        boundaries, _ = unique_counts(
            np.concatenate([change_positions, texts.offsets, stops])
        )
        rows = texts.rows_at(boundaries[:-1])
        is_window = (boundaries[:-1] < stops[rows]) & block.has_id[rows]
        parents, split_offsets, window_counts = cut(
            np.diff(boundaries) * is_window, RUN_WINDOWS
        )
        starts = boundaries[parents] + split_offsets
        run_anchors = mix64(
            anchors[np.searchsorted(change_positions, starts, "right") - 1]
        )
        return _Runs(
            starts,
            window_counts,
            block.ids[rows[parents]],
            run_anchors,
            np.zeros(len(starts), bool),
        )

    def excerpts(self, block: Block, estimates: np.ndarray) -> Columns:
        split_runs, groups = self._reductions(block, estimates)[-1]
        outgoing = split_runs.distinct(groups)
        records = np.empty(len(outgoing.start), EXCERPT_DTYPE)
        records["id"], records["first"], records["windows"] = (
            outgoing.id,
            counts_to_offsets(outgoing.windows)[:-1],
            outgoing.windows,
        )

        hot_starts = outgoing.start[outgoing.crowded]
        outgoing.anchor[outgoing.crowded] = hash_words(
            block.texts, WordSpans(hot_starts, hot_starts + self.width, offsets=None)
        )
        shard_ids = outgoing.anchor.view(np.int64) % self.shards
        shard_order = np.argsort(shard_ids, kind="stable")
        texts = Texts.of(self._text(block, outgoing.take(shard_order)))
        compress = zstandard.ZstdCompressor(1).compress
        boundaries = texts.offsets[
            np.append(run_start_mask(shard_ids[shard_order]), True)
        ]
        compressed = [
            compress(texts.data[start:end]) for start, end in pairwise(boundaries)
        ]
        return {
            **build_messages(records, block=block.number, shard=shard_ids),
            "texts": compressed,
        }

    def judge(self):
        def find_duplicate_windows(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            shard, buffered = key[0].as_py(), None
            for chunk in group_batches_by_size(
                map(self._unpack, batches), self.load_bytes
            ):
                if buffered is not None:
                    # Every block may send the same excerpt, so report and drop exact duplicates to free memory.
                    is_duplicate = find_duplicates(
                        buffered["text"], buffered["id"].to_numpy()
                    ).late
                    yield self._report(
                        shard,
                        buffered,
                        np.repeat(is_duplicate, self._windows(buffered)),
                    )
                    chunk = [buffered.filter(~is_duplicate), *chunk]
                buffered = pa.concat_batches(chunk)
            yield self._report(shard, buffered, self._late_windows(buffered))

        return find_duplicate_windows

    def remove(
        self, block: Block, estimates: np.ndarray, matches: np.ndarray
    ) -> Columns:
        reductions = self._reductions(block, estimates)
        split_runs, groups = reductions[-1]
        first_windows, ends = matches.view(np.int32).reshape(-1, 2).T
        is_duplicate = np.zeros(split_runs.windows[groups.example].sum(), bool)
        is_duplicate[concat_ranges(first_windows, ends - first_windows)] = True
        for runs, groups in reversed(reductions):
            first_windows = counts_to_offsets(runs.windows[groups.example])[
                groups.group
            ]
            is_duplicate = is_duplicate[
                concat_ranges(first_windows, runs.windows)
            ] | np.repeat(groups.late, runs.windows)

        texts, (runs, _) = block.texts, reductions[0]
        duplicate_starts = concat_ranges(runs.start, runs.windows)[is_duplicate]
        starts, ends = merge_windows(
            duplicate_starts, self.width, texts.rows_at(duplicate_starts)
        )
        return {
            "n_bytes": np.diff(texts.offsets),
            "n_removed": segment_sums(
                ends - starts, np.searchsorted(starts, texts.offsets)
            ),
            "removed_spans": to_span_lists(starts, ends, texts.offsets),
            "kept_bytes": remove_spans(texts, starts, ends),
        }

    def _text(self, block: Block, runs: _Runs) -> pa.Array:
        return block.texts.excerpts(runs.start, runs.windows + self.width - 1)

    def _reductions(
        self, block: Block, estimates: np.ndarray
    ) -> list[tuple[_Runs, DuplicateGroups]]:
        """Return the runs and their duplicate groups for both stages of block-local deduplication.

        The first stage groups candidate runs by text. The second regroups the distinct runs after splitting
        those with a hot anchor into single windows.
        """
        runs = self.runs(block)
        occurrences = self.sketch.estimates(runs.anchor, estimates)
        runs = runs._replace(crowded=occurrences >= self.crowded_runs).take(
            np.flatnonzero(occurrences > 1)
        )
        groups = find_duplicates(self._text(block, runs), runs.id)

        distinct = runs.distinct(groups)
        parents, split_offsets, window_counts = cut(
            distinct.windows, np.where(distinct.crowded, 1, RUN_WINDOWS)
        )
        split_runs = distinct.take(parents)._replace(
            start=distinct.start[parents] + split_offsets, windows=window_counts
        )
        return [
            (runs, groups),
            (split_runs, find_duplicates(self._text(block, split_runs), split_runs.id)),
        ]

    def _unpack(self, messages: pa.RecordBatch) -> pa.RecordBatch:
        """Decompress and deserialize a batch of messages into one row per excerpt."""
        records, offsets = from_binary_array(messages["parcel"], EXCERPT_DTYPE)
        data = b"".join(
            map(zstandard.ZstdDecompressor().decompress, messages["texts"].to_pylist())
        )
        lengths = records["windows"].astype(np.int64) + self.width - 1
        return pa.record_batch(
            {
                "block": np.repeat(messages["block"].to_numpy(), np.diff(offsets)),
                "id": records["id"].copy(),
                "first": records["first"].copy(),
                "text": to_binary_array(
                    np.frombuffer(data, np.uint8), counts_to_offsets(lengths)
                ),
            }
        )

    def _windows(self, excerpts: pa.RecordBatch) -> np.ndarray:
        return np.diff(Texts.of(excerpts["text"]).offsets) - self.width + 1

    def _late_windows(self, excerpts: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the windows that also occur with a smaller id. Identical excerpts are sorted only once."""
        id_ranks = np.unique(excerpts["id"].to_numpy(), return_inverse=True)[1].astype(
            np.int32
        )
        groups = find_duplicates(excerpts["text"], id_ranks)
        window_counts = self._windows(excerpts)
        min_ranks = self._least_ids(
            Texts.of(excerpts["text"].take(groups.example)), groups.owner
        )
        first_windows = counts_to_offsets(window_counts[groups.example])[groups.group]
        return (
            np.repeat(id_ranks, window_counts)
            > min_ranks[concat_ranges(first_windows, window_counts)]
        )

    def _least_ids(self, texts: Texts, ids: np.ndarray) -> np.ndarray:
        """Return the smallest id among all occurrences of each window, using a suffix array of the texts."""
        lengths = np.diff(texts.offsets)
        sorter = SuffixSorter(texts.data)
        id_by_position = np.repeat(ids, lengths)
        suffixes = concat_ranges(texts.offsets[:-1], lengths - self.width + 1)
        # Suffixes are bucketed by their first 8 bytes, so equal windows always share a bucket.
        for order in filter(len, sorter.buckets(suffixes)):
            group_starts = np.flatnonzero(
                np.append(True, ~sorter.agree(order[:-1], order[1:], self.width))
            )
            id_by_position[order] = np.repeat(
                np.minimum.reduceat(id_by_position[order], group_starts),
                np.diff(group_starts, append=len(order)),
            )
        return id_by_position[suffixes]

    def _report(
        self, shard: int, excerpts: pa.RecordBatch, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        """Build messages listing each source block's duplicate windows as ranges of block-local indices."""
        offsets = counts_to_offsets(self._windows(excerpts))
        duplicate_indices = np.flatnonzero(is_duplicate)
        starts, ends = merge_windows(
            duplicate_indices, 1, np.searchsorted(offsets, duplicate_indices, "right")
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = excerpts["first"].to_numpy()[rows] - offsets[rows]
        packed_ranges = (
            np.column_stack([starts + shift, ends + shift])
            .astype(np.int32)
            .view(np.int64)
            .ravel()
        )
        return to_record_batch(
            build_messages(
                packed_ranges, block=excerpts["block"].to_numpy()[rows], shard=shard
            ),
            MESSAGE_ARROW_SCHEMA,
        )


def _find_anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the window anchor changes, and the new anchor at each position."""
    anchor_length = min(ANCHOR_BYTES, width // 2)
    num_substrings = width - anchor_length + 1
    uint64_view = sliding_uint64_view(data, padding=width)
    change_positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data), SCAN_BYTES):
        values = uint64_view[start : start + SCAN_BYTES + width].copy()
        min_hashes = np.zeros(len(values) - anchor_length, np.uint64)
        for offset in range(0, anchor_length, 8):
            min_hashes += (
                values[offset : offset + len(min_hashes)]
                & LOW_BYTE_MASKS[min(anchor_length - offset, 8)]
            )
            min_hashes *= GOLDEN_GAMMA
        span = 1
        while span < num_substrings:
            step = min(span, num_substrings - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        changed = np.flatnonzero(run_start_mask(min_hashes))
        change_positions.append(start + changed)
        anchors.append(min_hashes[changed])
    return np.concatenate(change_positions), np.concatenate(anchors)
