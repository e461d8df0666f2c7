import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coppice.llm import queries
from coppice.llm.components import connected_components
from coppice.llm.jaccard_join import drop_near_duplicates, near_duplicates
from coppice.sources.workspace import get_shared_root
from tests.llm.support import (
    apply_random_edits,
    make_df,
    jaccard_components,
    reference_components,
    make_edge_case_corpus,
    sort_rows,
    random_text,
)


def make_near_duplicate_corpus():
    """Build near-duplicates above and below the thresholds, a chain of overlapping texts, and small-vocabulary texts."""
    base = random_text("base", 150)
    chain_words = random_text("drift", 400).split()
    rng = random.Random(0)
    texts = [apply_random_edits(base, seed, 1 + seed % 5) for seed in range(120)]
    texts += [
        " ".join(chain_words[start : start + 100 + start % 9])
        for start in range(0, 280, 4)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(120)]
    return list(zip(rng.sample(range(1_000, 9_000), len(texts)), texts))


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_edge_cases_and_near_duplicates_match_brute_force(spark, width, threshold):
    rows = make_edge_case_corpus() + make_near_duplicate_corpus()
    result = near_duplicates(make_df(spark, rows), width, threshold)
    assert sort_rows(result.collect()) == sort_rows(
        jaccard_components(rows, width, threshold)
    )


def test_chunking_cells_preserves_components(spark, small_batches):
    result = near_duplicates(
        make_df(spark, make_near_duplicate_corpus()),
        3,
        0.9,
        chunk_sets=6,
        block_bytes=5_000,
    )
    assert sort_rows(result.collect()) == sort_rows(
        jaccard_components(make_near_duplicate_corpus(), 3, 0.9)
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    result = near_duplicates(make_df(spark, rows), 1, 0.9)
    assert sort_rows(result.collect()) == [(1, 10, 1), (2, 9, 1), (3, 9, 3), (4, 8, 4)]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(0, 300)
    rows = [
        (2, text),
        (2, text),
        (3, apply_random_edits(text, 0, 2)),
        (4, None),
        (5, None),
        (None, text),
        (None, text),
    ]
    docs = make_df(spark, rows).withColumns(
        {name: F.lit(name) for name in ("id", "row", "rank", "component_id")}
    )
    deduplicated = drop_near_duplicates(docs, block_bytes=2_000)
    assert deduplicated.columns == docs.columns
    assert sort_rows(row[:3] for row in deduplicated.collect()) == sort_rows(
        (*row, "id") for row in [rows[0], *rows[3:]]
    )


def test_empty_input_returns_no_rows_and_cleans_up_intermediates(spark):
    shared_root = Path(get_shared_root(spark).removeprefix("file:"))
    existing_paths = set(shared_root.glob("coppice/*"))
    assert near_duplicates(make_df(spark, [])).collect() == []
    assert len(set(shared_root.glob("coppice/*")) - existing_paths) == 1


@pytest.mark.parametrize("broadcast_nodes", [0, 1_000])
def test_connected_components_on_path_and_star_graphs(spark, broadcast_nodes):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (7, 7),
        (500, 501),
        (501, 500),
    ]
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        make_df(spark, [*edges, (None, 3)], "a long, b long"), broadcast_nodes
    )
    assert sort_rows(result.collect()) == sort_rows(
        item for item in component_ids.items() if item[0] != item[1]
    )


def test_query_matches_brute_force(spark, small_tables, given_documents):
    result = queries.jaccard_join(spark, small_tables)
    assert sort_rows(result.collect()) == sort_rows(
        jaccard_components(given_documents, 3, 0.9)
    )
