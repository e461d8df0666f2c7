"""Split texts into passages and extract a feature vector for each passage, with values from 0 to 1."""

import string

import numpy as np

from coppice.llm.arrays import (
    run_start_mask,
    counts_to_offsets,
    argsort_within_groups,
    segment_ids,
    concat_ranges,
)
from coppice.llm.text import (
    WHITESPACE,
    Texts,
    hash_words,
    repeated_word_mask,
    split_words,
)

PASSAGE_WORDS = 48

# Byte classes for the frequency features. Each punctuation mark has its own class; the last class is a catch-all.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    WHITESPACE,
    bytes(range(0x80, 0x100)),
    *(char.encode() for char in string.punctuation),
    bytes(range(0x80)),
)
BYTE_TO_CLASS = np.array(
    [
        next(i for i, members in enumerate(BYTE_CLASSES) if byte in members)
        for byte in range(256)
    ]
)
WORD_LENGTH_LIMITS = (1, 2, 3, 5, 8, 12, 20, 40)
WORD_BUCKETS = 32

NUM_FEATURES = len(BYTE_CLASSES) + len(WORD_LENGTH_LIMITS) + 1 + WORD_BUCKETS + 4


def extract_passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with ``NUM_FEATURES`` values per passage, and the offsets of each text's passages.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. A text with no words is one passage.
    Features are the square roots of: the relative frequencies of byte classes, word lengths and word hash buckets;
    the fractions of words that are distinct, equal to the previous word or part of a repeated trigram; and the
    passage's word count divided by ``PASSAGE_WORDS``.
    """
    words = split_words(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = counts_to_offsets(passage_counts)
    row_ids = segment_ids(words.counts)
    passage_ids = (
        offsets[row_ids]
        + concat_ranges(0, words.counts)
        * passage_counts[row_ids]
        // words.counts[row_ids]
    )
    n_passages = offsets[-1]

    def frequencies(
        group_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            group_ids * n_bins + bin_ids, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    first_byte = np.zeros(n_passages, np.int64)
    first_byte[passage_ids[run_start_mask(passage_ids)]] = words.start[
        run_start_mask(passage_ids)
    ]
    first_byte[offsets[:-1]] = texts.offsets[:-1]

    hashes = hash_words(texts, words)
    is_distinct = run_start_mask(
        hashes[argsort_within_groups(passage_ids, hashes)]
    ) | run_start_mask(passage_ids)
    equals_previous = ~run_start_mask(hashes) & ~run_start_mask(row_ids)
    columns = [
        frequencies(
            segment_ids(np.diff(first_byte, append=len(texts.data))),
            BYTE_TO_CLASS[texts.data],
            len(BYTE_CLASSES),
        ),
        frequencies(
            passage_ids,
            np.searchsorted(WORD_LENGTH_LIMITS, words.end - words.start),
            len(WORD_LENGTH_LIMITS) + 1,
        ),
        frequencies(passage_ids, hashes.view(np.int64) % WORD_BUCKETS, WORD_BUCKETS),
        *(
            frequencies(passage_ids, mask, 2)[:, 1]
            for mask in (
                is_distinct,
                equals_previous,
                repeated_word_mask(words, hashes, 3),
            )
        ),
        np.bincount(passage_ids, minlength=n_passages) / PASSAGE_WORDS,
    ]
    return np.sqrt(np.column_stack(columns), dtype=np.float32), offsets
