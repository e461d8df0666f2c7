import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coppice.llm import count_min, queries
from coppice.llm.blocks import Blocks
from coppice.llm.count_min import count_keys, create_sketch
from coppice.llm.substring_dedup import remove_repeated_windows
from coppice.llm.text import hash_words, split_words
from tests.llm.support import (
    make_df,
    make_edge_case_corpus,
    sort_rows,
    random_text,
    duplicate_window_mask,
    mask_to_spans,
    words_of,
)


def expected_rows(rows, window):
    sequences = [(key, tuple(words_of(text))) for key, text in rows]
    for (key, words), mask in zip(sequences, duplicate_window_mask(sequences, window)):
        yield key, len(words), sum(mask), mask_to_spans(mask), [
            word for word, is_duplicate in zip(words, mask) if not is_duplicate
        ]


def actual_rows(result):
    for row in result.collect():
        yield row.doc_id, row.n_words, row.n_removed, list(
            map(tuple, row.removed_spans)
        ), words_of(row.kept_text)


@pytest.mark.parametrize("window", [1, 13])
def test_edge_cases_match_brute_force(spark, window):
    result = remove_repeated_windows(make_df(spark, make_edge_case_corpus()), window)
    assert sort_rows(actual_rows(result)) == sort_rows(
        expected_rows(make_edge_case_corpus(), window)
    )


def test_small_blocks_and_batches_do_not_change_results(spark, small_batches):
    result = remove_repeated_windows(
        make_df(spark, make_edge_case_corpus()), 5, block_bytes=2_000
    )
    assert sort_rows(actual_rows(result)) == sort_rows(
        expected_rows(make_edge_case_corpus(), 5)
    )


def test_window_in_every_block_is_deduplicated_across_batches(spark, small_batches):
    rows = [(key, "the same four words") for key in range(90, 0, -1)]
    result = remove_repeated_windows(make_df(spark, rows), 4, block_bytes=20)
    assert sort_rows(actual_rows(result)) == sort_rows(expected_rows(rows, 4))


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, " a b\nc \n"), (2, "x\n\na  b c\ty\nz"), (3, "w\na b c\n")]
    result = remove_repeated_windows(make_df(spark, rows), 3).select(
        "doc_id", "kept_text"
    )
    assert dict(result.collect()) == {1: " a b\nc \n", 2: "x\n\ny\nz", 3: "w\n"}


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    extra_columns = {
        "block": F.lit("mine"),
        "N_WORDS": F.lit("stale"),
        "carried": F.create_map(F.lit("k"), F.array(F.lit(1.5))),
        "a.b": F.timestamp_seconds(F.lit(86_400)),
    }
    docs = make_df(spark, [(1, "a b"), (2, "a b")], "key int, body string").withColumns(
        extra_columns
    )
    result = remove_repeated_windows(docs, 2, id_column="key", text_column="body")
    assert result.columns == [
        "key",
        "block",
        "carried",
        "a.b",
        "n_words",
        "n_removed",
        "removed_spans",
        "kept_text",
    ]
    assert sort_rows(row[:4] for row in result.collect()) == sort_rows(
        docs.drop("body", "N_WORDS").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(make_df(spark, [])).collect() == []


def estimate_word_counts(spark, rows):
    blocks = Blocks.cut(make_df(spark, rows), "doc_id", "text", block_bytes=10_000)
    sketch = create_sketch(blocks)

    def get_word_hashes(block):
        return hash_words(block.texts, split_words(block.texts))

    def estimate_counts(block, response):
        return {
            "key": get_word_hashes(block).view(np.int64),
            "estimate": sketch.estimates(get_word_hashes(block), response),
        }

    return blocks.visit(
        estimate_counts,
        "key long, estimate long",
        count_keys(blocks, sketch, get_word_hashes),
    )


@pytest.mark.parametrize("senders_per_task", [count_min.SENDERS_PER_TASK, 3])
def test_sketch_never_underestimates_and_rarely_overestimates(
    spark, monkeypatch, senders_per_task
):
    monkeypatch.setattr(count_min, "SENDERS_PER_TASK", senders_per_task)
    rows = [(key, random_text(key, 400)) for key in range(60)]
    occurrences = estimate_word_counts(spark, rows).collect()
    counts = Counter(key for key, _ in occurrences)
    assert (
        len(counts)
        == len({word for _, text in rows for word in text.split()})
        == len(set(occurrences))
    )
    assert all(estimate >= counts[key] for key, estimate in occurrences)
    assert (
        np.mean([estimate > 1 for key, estimate in occurrences if counts[key] == 1])
        < 0.05
    )


def test_intermediate_aggregation_saturates_instead_of_overflowing(spark, monkeypatch):
    monkeypatch.setattr(count_min, "SENDERS_PER_TASK", 4)
    rows = [(key, "a " * 2**15 + "b") for key in range(8)]
    estimates = (
        estimate_word_counts(spark, rows).select("estimate").distinct().collect()
    )
    assert sorted(row.estimate for row in estimates) == [8, count_min.MAX_COUNT]


def test_intermediate_aggregation_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(count_min, "SENDERS_PER_TASK", 8)
    result = remove_repeated_windows(
        make_df(spark, make_edge_case_corpus()), 5, block_bytes=2_000
    )
    assert sort_rows(actual_rows(result)) == sort_rows(
        expected_rows(make_edge_case_corpus(), 5)
    )


def test_query_hashes_retained_words(spark, small_tables, given_documents):
    expected = [
        (
            key,
            n_words,
            n_removed,
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for key, n_words, n_removed, _, retained_words in expected_rows(
            given_documents, 13
        )
    ]
    assert sort_rows(
        queries.substring_dedup(spark, small_tables).collect()
    ) == sort_rows(expected)
