import numpy as np
import pytest

from coppice.models import deep_trees, splits
from coppice.models.settings import Settings


@pytest.mark.parametrize("kind", ["gini", "entropy"])
def test_near_best_splits_match_exhaustive_search(kind):
    rng = np.random.default_rng(1)
    bin_to_node = np.arange(300).repeat(rng.integers(1, 9, 300))
    counts = rng.poisson(0.3, (4, len(bin_to_node))).astype(float)
    counts[rng.integers(0, 4, len(bin_to_node)), np.arange(len(bin_to_node))] += 1
    totals = np.stack(
        [np.bincount(bin_to_node, class_counts) for class_counts in counts]
    )
    split_indices, candidate_left_counts = splits._find_near_best_splits(
        kind, totals, bin_to_node, counts
    )
    actual = dict(zip(split_indices.tolist(), candidate_left_counts.T.tolist()))

    expected = {}
    for node in range(300):
        bin_indices = np.flatnonzero(bin_to_node == node)[:-1]
        left_counts = counts[:, bin_indices].cumsum(axis=1)
        child_counts = (left_counts, totals[:, [node]] - left_counts)
        cost = sum(
            child.sum(axis=0) * splits._impurity(child, child.sum(axis=0), kind)
            for child in child_counts
        )
        is_best = cost <= cost.min(initial=np.inf) + 1e-10
        expected |= dict(
            zip(bin_indices[is_best].tolist(), left_counts.T[is_best].tolist())
        )
    assert actual == expected


def test_full_impurity_is_computed_only_for_near_best_splits(monkeypatch):
    rng = np.random.default_rng(2)
    original_impurity = splits._impurity
    evaluation_counts = []

    def impurity_spy(counts, row_counts, kind):
        evaluation_counts.append(len(row_counts))
        return original_impurity(counts, row_counts, kind)

    monkeypatch.setattr(splits, "_impurity", impurity_spy)
    binning = deep_trees._build_binning(
        0, "all", [np.arange(299) + 0.5] * 2, {}, 3, 300
    )
    tree_config = deep_trees._build_tree_config(
        deep_trees.TreeSpec(0, 0, "all", Settings("entropy", 1, 300), 1), binning, 3
    )
    bins = rng.integers(0, 300, (2, 5000))
    block = np.vstack([bins, bins[1] > 120, np.ones(5000)]).astype(binning.dtype)
    nodes = splits.grow_branch(tree_config, 1, block)
    assert (nodes["slot"][0], nodes["threshold"][0].as_py()) == (1, 120.5)
    assert sum(evaluation_counts) < 20


@pytest.mark.parametrize("dtype", [np.uint8, np.uint16, np.uint64])
def test_matrix_compression_round_trip(dtype):
    matrix = np.random.default_rng(3).integers(0, np.iinfo(dtype).max, (3, 50), dtype)
    assert (
        splits.decompress_matrix(splits.compress_matrix(matrix)).tolist()
        == matrix.tolist()
    )
