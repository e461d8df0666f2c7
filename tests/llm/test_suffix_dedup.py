import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coppice.llm import queries
from coppice.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from coppice.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    make_df,
    make_edge_case_corpus,
    sort_rows,
    random_text,
    duplicate_window_mask,
    mask_to_spans,
)

REPETITIVE_RUNS = st.lists(
    st.tuples(st.sampled_from([b"a", b"ab", b"\0", b"\xff\0c"]), st.integers(1, 90)),
    max_size=8,
)


def expected_rows(rows, width):
    sequences = [(key, (text or "").encode()) for key, text in rows]
    for (key, data), mask in zip(sequences, duplicate_window_mask(sequences, width)):
        yield key, len(data), sum(mask), mask_to_spans(mask), bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )


def actual_rows(result):
    for row in result.collect():
        yield row.doc_id, row.n_bytes, row.n_removed, list(
            map(tuple, row.removed_spans)
        ), bytes(row.kept_bytes)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150, database=None)
@given(REPETITIVE_RUNS, st.sampled_from([5, 64, 10_000]))
def test_buckets_form_full_suffix_array_with_long_common_prefixes(runs, bucket_size):
    text = b"".join(pattern * repeats for pattern, repeats in runs) * 2
    buckets = SuffixSorter(np.frombuffer(text, np.uint8), bucket_size).buckets(
        np.arange(len(text))
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_buckets_stay_below_twice_target_size():
    data = np.frombuffer(random_text(0, 20_000).encode(), np.uint8)
    assert (
        max(map(len, SuffixSorter(data, 2_000).buckets(np.arange(len(data))))) < 4_000
    )


@pytest.mark.parametrize("width", [8, 33, 50])
def test_edge_cases_match_brute_force(spark, width):
    result = remove_repeated_bytes(make_df(spark, make_edge_case_corpus()), width)
    assert sort_rows(actual_rows(result)) == sort_rows(
        expected_rows(make_edge_case_corpus(), width)
    )


def test_skewed_anchors_and_small_blocks_do_not_change_results(spark):
    result = remove_repeated_bytes(
        make_df(spark, make_edge_case_corpus()), block_bytes=3_000, crowded_runs=4
    )
    assert sort_rows(actual_rows(result)) == sort_rows(
        expected_rows(make_edge_case_corpus(), 50)
    )


def test_substring_in_every_block_is_deduplicated_across_batches(spark, small_batches):
    rows = [(key, f"{key} {random_text(0, 12)} {key % 3}") for key in range(40, 0, -1)]
    result = remove_repeated_bytes(make_df(spark, rows), block_bytes=100)
    assert sort_rows(actual_rows(result)) == sort_rows(expected_rows(rows, 50))


def test_matches_require_min_length_and_do_not_span_documents(spark):
    text = "".join(map(chr, range(33, 123)))
    rows = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text[:60]),
        (4, text[:49] + "~"),
        (5, "~" + text[10:60] + "~"),
    ]
    result = remove_repeated_bytes(make_df(spark, rows, partitions=1))
    assert dict(result.select("doc_id", "n_removed").collect()) == {
        1: 0,
        2: 0,
        3: 0,
        4: 0,
        5: 50,
    }


def test_handles_conflicting_columns_and_empty_input(spark):
    extra_columns = {"id": F.lit("mine"), "n_bytes": F.lit("stale")}
    result = remove_repeated_bytes(
        make_df(spark, [(1, "é")]).withColumns(extra_columns)
    )
    assert result.select("doc_id", "id", "n_bytes").collect() == [(1, "mine", 2)]
    assert remove_repeated_bytes(make_df(spark, [])).collect() == []


def test_query_hashes_retained_bytes(spark, small_tables, given_documents):
    expected = [
        (
            key,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for key, n_bytes, n_removed, spans, retained_bytes in expected_rows(
            given_documents, 50
        )
    ]
    assert sort_rows(
        queries.suffix_array_dedup(spark, small_tables).collect()
    ) == sort_rows(expected)
