"""Cross-document deduplication of word sequences, with a count-min sketch prefilter.

1. Each block of documents builds a sketch of its windows, and the sketches are merged (``count_min``).
2. Windows with an estimated count of one are unique, since the sketch never underestimates. Each block emits
   one candidate per remaining distinct window, with the smallest id of its documents that contain it.
3. Candidates are grouped by their 128-bit fingerprint, and all but those with the smallest id are duplicates.
4. Each block removes the words of its duplicate windows, whether the match is in the same block or another.

Even a window that occurs in a third of all documents therefore shuffles only one record per block. The
probability of any fingerprint collision among 10^13 distinct windows is below 10^-12.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coppice.llm.arrays import (
    DuplicateGroups,
    to_binary_array,
    find_duplicates,
    from_binary_array,
    segment_sums,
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
from coppice.llm.count_min import CountMinSketch, count_keys, create_sketch
from coppice.llm.frames import Columns, to_record_batch
from coppice.llm.spans import SPANS_TYPE, merge_windows, to_span_lists, remove_spans
from coppice.llm.text import WordSpans, hash_windows, hash_words, split_words

WINDOW_DTYPE = np.dtype(
    [("fingerprint", "V16"), ("id", np.int64), ("number", np.int32)]
)

BLOCKS_PER_SHARD = 2


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 13,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Matching uses the original input,
    not the text left after removal. Returns one row per input row, with these columns replacing the text
    column and any existing columns of the same names:

    - ``n_words`` and ``n_removed``: the total and removed word counts;
    - ``removed_spans``: the maximal removed ranges of word indices, zero-based and end-exclusive;
    - ``kept_text``: the text without the removed words and their trailing whitespace, otherwise unchanged.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with
    a null id are excluded from matching. Memory per task is about 40 times ``block_bytes`` or the longest
    text, whichever is larger.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    blocks = Blocks.cut(docs, id_column, text_column, block_bytes)
    steps = _Steps(
        window,
        create_sketch(blocks),
        blocks.shard_count(BLOCKS_PER_SHARD),
        8 * block_bytes,
    )

    estimates = count_keys(blocks, steps.sketch, steps.window_hashes)
    candidates = blocks.visit(steps.claim, MESSAGE_SCHEMA, estimates)
    duplicates = candidates.groupBy("shard").applyInArrow(steps.judge(), MESSAGE_SCHEMA)
    added_schema = (
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text binary"
    )
    result = blocks.extend(steps.remove, added_schema, estimates, duplicates)
    return result.withColumn("kept_text", result["kept_text"].cast("string"))


@dataclass(frozen=True)
class _Steps:
    """Per-block and per-shard deduplication steps that run on the executors."""

    window: int
    sketch: CountMinSketch
    shards: int
    load_bytes: int

    def window_hashes(self, block: Block) -> np.ndarray:
        words, window_starts, _ = self._windows(block)
        return self._hashes(block, words, seed=0)[window_starts]

    def claim(self, block: Block, estimates: np.ndarray) -> Columns:
        *_, fingerprints, groups = self._candidates(block, estimates)
        distinct = fingerprints[groups.example]
        candidates = np.empty(len(distinct), WINDOW_DTYPE)
        candidates["fingerprint"] = distinct.view("V16").ravel()
        candidates["id"], candidates["number"] = groups.owner, np.arange(
            len(candidates)
        )
        return build_messages(
            candidates,
            block=block.number,
            shard=distinct[:, 1].view(np.int64) % self.shards,
        )

    def judge(self):
        def find_duplicate_windows(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            candidates = np.empty(0, WINDOW_DTYPE)
            source_blocks = np.empty(0, np.int64)
            for chunk in map(
                pa.Table.from_batches, group_batches_by_size(batches, self.load_bytes)
            ):
                incoming, offsets = from_binary_array(chunk["parcel"], WINDOW_DTYPE)
                candidates = np.concatenate([candidates, incoming])
                source_blocks = np.concatenate(
                    [
                        source_blocks,
                        np.repeat(chunk["block"].to_numpy(), np.diff(offsets)),
                    ]
                )
                is_duplicate = find_duplicates(
                    to_binary_array(
                        candidates["fingerprint"], np.arange(len(candidates) + 1)
                    ),
                    candidates["id"],
                ).late
                messages = build_messages(
                    candidates["number"][is_duplicate],
                    block=source_blocks[is_duplicate],
                    shard=key[0].as_py(),
                )
                yield to_record_batch(messages, MESSAGE_ARROW_SCHEMA)
                candidates = candidates[~is_duplicate]
                source_blocks = source_blocks[~is_duplicate]

        return find_duplicate_windows

    def remove(
        self, block: Block, estimates: np.ndarray, duplicates: np.ndarray
    ) -> Columns:
        words, window_starts, rows, _, groups = self._candidates(block, estimates)
        is_cross_block_duplicate = np.zeros(len(groups.owner), bool)
        is_cross_block_duplicate[duplicates.view(np.int32)] = True
        is_duplicate = groups.late | is_cross_block_duplicate[groups.group]

        starts, ends = merge_windows(
            window_starts[is_duplicate], self.window, rows[is_duplicate]
        )
        byte_starts = words.start[starts]
        text_ends = block.texts.offsets[block.texts.rows_at(byte_starts) + 1]
        byte_ends = np.minimum(
            np.append(words.start, len(block.texts.data))[ends], text_ends
        )
        return {
            "n_words": words.counts,
            "n_removed": segment_sums(
                ends - starts, np.searchsorted(starts, words.offsets)
            ),
            "removed_spans": to_span_lists(starts, ends, words.offsets),
            "kept_text": remove_spans(block.texts, byte_starts, byte_ends),
        }

    def _windows(self, block: Block) -> tuple[WordSpans, np.ndarray, np.ndarray]:
        words = split_words(block.texts)
        window_starts, rows = words.windows(self.window)
        has_id = block.has_id[rows]
        return words, window_starts[has_id], rows[has_id]

    def _hashes(self, block: Block, words: WordSpans, seed: int) -> np.ndarray:
        return hash_windows(hash_words(block.texts, words, seed), self.window)

    def _candidates(
        self, block: Block, estimates: np.ndarray
    ) -> tuple[WordSpans, np.ndarray, np.ndarray, np.ndarray, DuplicateGroups]:
        """Find the windows with an estimated count above one.

        Returns the block's words, then the windows' start indices, rows, fingerprints and duplicate groups.
        """
        words, window_starts, rows = self._windows(block)
        hashes = self._hashes(block, words, seed=0)[window_starts]
        is_candidate = self.sketch.estimates(hashes, estimates) > 1
        window_starts = window_starts[is_candidate]
        rows = rows[is_candidate]
        fingerprints = np.column_stack(
            [hashes[is_candidate], self._hashes(block, words, seed=1)[window_starts]]
        )
        keys = to_binary_array(
            fingerprints.ravel(), 2 * np.arange(len(window_starts) + 1)
        )
        return (
            words,
            window_starts,
            rows,
            fingerprints,
            find_duplicates(keys, block.ids[rows]),
        )
