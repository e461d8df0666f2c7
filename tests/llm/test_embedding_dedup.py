import numpy as np
import pytest
from pyspark.sql import functions as F

from coppice.llm import embedding_dedup, queries
from coppice.llm.embedding_dedup import near_duplicate_vectors
from coppice.llm.lattice import ROOTS, LatticeHash, nearest_points
from coppice.sources.tables import read_table
from tests.llm.support import make_df, reference_components, sort_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows, candidate_mask=True):
    ids, vectors, labels = (np.array(values) for values in zip(*rows))
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & candidate_mask
    )
    component_ids = reference_components(ids, ids[np.argwhere(adjacency)])
    return [
        (int(key), int(n) - 1, int(component_ids[key]), bool(component_ids[key] == key))
        for key, n in zip(ids, adjacency.sum(axis=1))
    ]


def test_decoder_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2_000, 8))
    nearest = nearest_points(points)
    assert (
        len(ROOTS) == 240
        and np.all(nearest.sum(axis=1) % 2 == 0)
        and np.all((nearest - nearest[:, :1]) % 1 == 0)
    )
    assert np.all((points - nearest) @ ROOTS.T <= 1 + 1e-12)


def test_high_recall_at_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(1_200, 64)))
    rotated = np.concatenate(
        [
            rotate_to_cosine(rng, originals[:600], 0.930001),
            rotate_to_cosine(rng, originals[600:], 0.929999),
        ]
    )
    rows = [
        (key, vector.tolist(), 0)
        for key, vector in enumerate(np.concatenate([originals, 5 * rotated]))
    ]
    link_counts = [
        row.n_links
        for row in near_duplicate_vectors(make_df(spark, rows, VECTOR_SCHEMA))
        .orderBy("vec_id")
        .collect()
    ]
    assert link_counts[:1_200] == link_counts[1_200:] and max(link_counts) == 1
    assert np.mean(link_counts[:600]) >= 0.98 and not any(link_counts[600:1_200])


@pytest.mark.parametrize("chunk_points", [1_024, 16])
def test_counts_each_candidate_pair_once(spark, chunk_points):
    rng = np.random.default_rng(2)
    centres = np.repeat(l2_normalize(rng.normal(size=(3, 32))), 80, axis=0)
    vectors = rotate_to_cosine(
        rng, centres, np.repeat([[0.999], [0.97], [0.955]], 80, axis=0)
    )
    vectors = np.concatenate([vectors, vectors[::7]])
    rows = [
        (int(key), vector.tolist(), int(key % 9 == 0))
        for key, vector in zip(rng.permutation(999), vectors)
    ]

    cells = LatticeHash().cells(l2_normalize(vectors), np.sqrt(2 - 2 * 0.93))
    probe_hits = (cells[:, None] == cells[None, :, :, :1]).any(axis=(2, 3))
    actual = near_duplicate_vectors(
        make_df(spark, rows, VECTOR_SCHEMA), chunk_points=chunk_points
    ).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_dedup(rows, probe_hits | probe_hits.T)
    )
    assert sum(row.n_links for row in actual) >= 0.98 * sum(
        row[1] for row in brute_force_dedup(rows)
    )


def test_dense_cluster_is_counted_exactly_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    cosines = np.repeat([[0.995], [0.975]], [1_500, 3], axis=0)
    cluster = rotate_to_cosine(
        rng,
        np.repeat(l2_normalize(rng.normal(size=(1, 32))), len(cosines), axis=0),
        cosines,
    )
    vectors = np.concatenate([cluster, cluster[::50], rng.normal(size=(100, 32))])
    rows = [
        (int(key), vector.tolist(), 0)
        for key, vector in zip(rng.permutation(9_999), vectors)
    ]
    original_map_groups = embedding_dedup.map_groups
    tile_row_counts = []

    def spy_map_groups(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_map_groups(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", spy_map_groups)
    actual = near_duplicate_vectors(
        make_df(spark, rows, VECTOR_SCHEMA), chunk_points=32
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows))
    assert sum(tile_row_counts) <= len(rows) * LatticeHash.tables * (
        1 + LatticeHash.probes
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(key, vector, 0) for key, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 1),
        (23, [1.0, 2.0, 0.0], 0),
    ]
    duplicates = [
        (5, [1.0, 2.0], 0),
        (5, [1.0, 2.0], 0),
        (6, [1e300, 2e300], 0),
        (-7, [1e-300, 2e-300], 0),
    ]
    vectors = make_df(
        spark, [*rows, *duplicates, (None, [1.0, 2.0], 0)], VECTOR_SCHEMA
    ).withColumn("n_links", F.lit("stale"))
    expected = [(key, 0, key, True) for key, *_ in rows] + [
        (key, 3, -7, key == -7) for key, *_ in duplicates
    ]
    assert sort_rows(near_duplicate_vectors(vectors).collect()) == sort_rows(
        [*expected, (None, 0, None, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(
            make_df(spark, [], VECTOR_SCHEMA), label_column=None
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, small_tables):
    rows = (
        read_table(spark, small_tables, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert sort_rows(
        queries.embedding_near_dedup(spark, small_tables).collect()
    ) == sort_rows(brute_force_dedup(rows))
