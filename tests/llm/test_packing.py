import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coppice.llm import packing, queries
from coppice.llm.packing_plan import best_fit, plan_sequences
from tests.llm.support import (
    make_df,
    make_mixed_script_texts,
    make_edge_case_corpus,
    sort_rows,
)


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for key, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield key, piece_index, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_pattern_uses(patterns):
    return sum(pattern.times for pattern in patterns)


@settings(deadline=None, max_examples=200, database=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plans_assign_each_piece_exactly_once(counts):
    for planner in (plan_sequences, best_fit):
        assigned_counts = Counter()
        for pieces, repeats in planner(counts, 60):
            assert repeats > 0 and 0 < sum(pieces.elements()) <= 60
            assigned_counts.update(
                {length: count * repeats for length, count in pieces.items()}
            )
        assert assigned_counts == counts


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {5: 100, 4: 200, 3: 100, 2: 200}
    assert (
        count_pattern_uses(plan_sequences(counts, 10)),
        count_pattern_uses(best_fit(counts, 10)),
    ) == (200, 204)


def test_packs_large_corpus_with_negligible_padding():
    rng = random.Random(0)
    counts = Counter(
        int(rng.lognormvariate(6.5, 1)) % 4_096 + 1 for _ in range(200_000)
    )
    assert (
        count_pattern_uses(plan_sequences(counts, 4_096))
        <= 1.0005 * sum(counts.elements()) / 4_096
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
@pytest.mark.parametrize(
    "rows", [make_edge_case_corpus(), list(enumerate(make_mixed_script_texts()))]
)
def test_pieces_match_reference_tokenizer(spark, vocabularies, name, by_word, rows):
    path = f"{vocabularies}/{name}"
    pieces = packing.tokenize_and_split(
        make_df(spark, rows).withColumn("piece", F.lit("stale")),
        path,
        100,
        1,
        by_word=by_word,
    )
    assert sort_rows(pieces.collect()) == sort_rows(expected_pieces(rows, path, 100))


def test_handles_skewed_lengths_duplicates_and_invalid_rows(spark):
    rows = [(key // 2, 7 if key % 3 else 1 + key % 20) for key in range(600)] + [
        (None, 20),
        (None, 20),
    ]
    invalid_rows = [(1, None), (2, 0), (3, 21)]
    extra_columns = {
        "offset": F.lit("stale"),
        "rank": F.create_map(F.lit("k"), F.lit(1)),
    }
    packed = packing.pack_pieces(
        make_df(spark, rows + invalid_rows, "key long, length int").withColumns(
            extra_columns
        ),
        20,
    ).collect()
    assert sort_rows(row[:2] for row in packed if row.sequence_id is None) == sort_rows(
        invalid_rows
    )
    assigned = [row for row in packed if row.sequence_id is not None]
    assert sort_rows(row[:2] for row in assigned) == sort_rows(rows)
    assert count_sequences(assigned, 20) == count_pattern_uses(
        plan_sequences(Counter(length for _, length in rows), 20)
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    def pack(num_partitions):
        pieces = spark.range(0, 20_000, 1, num_partitions).selectExpr(
            "id", "IF(id % 10 = 0, 1 + id % 63, 21) AS length"
        )
        return packing.pack_pieces(pieces, 64).collect()

    rows = pack(1)
    assert len(rows) == 20_000 and sort_rows(rows) == sort_rows(pack(7))
    assert count_sequences(rows, 64) == count_pattern_uses(
        plan_sequences(Counter(row.length for row in rows), 64)
    )


def test_assemble_sequences_concatenates_pieces_in_order(spark):
    rows = [(3, b"ccc"), (1, b"a"), (4, b"dddd")]
    packed = packing.pack_pieces(
        make_df(spark, rows, "length long, token_bytes binary"), 4
    )
    assert sort_rows(packing.assemble_sequences(packed).collect()) == [
        (0, b"dddd", [0]),
        (1, b"ccca", [0, 3]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack_pieces(
            queries.build_training_pieces(make_df(spark, [])), 4_096
        ).collect()
        == []
    )


def test_query_sequence_count_is_near_optimal(
    spark, small_tables, given_documents, vocabularies
):
    packed = queries.best_fit_packing(spark, small_tables).collect()
    pieces = expected_pieces(
        given_documents, f"{vocabularies}/word_bpe_49k.json", 4_096
    )
    assert sort_rows(row[:5] for row in packed) == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert (
        count_sequences(packed, 4_096)
        <= math.ceil(sum(row.length for row in packed) / 4_096) + 1
    )
