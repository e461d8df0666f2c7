"""Test queries on small synthetic datasets against hand-computed results."""

import math

import pytest

from coppice.queries import evaluation, exploration, saved_models
from tests import made_up
from tests.support import rows


@pytest.fixture
def tables(tmp_path):
    return lambda **table_rows: made_up.write_tables(
        tmp_path, {name: made_up.table(name, table_rows[name]) for name in table_rows}
    )


def _make_cells(cover_types: list[int]) -> list[dict]:
    """Build cells in tract 7 with the given cover types, IDs 1, 2, ... and elevations 10, 20, ..."""
    return [
        made_up.make_record(
            cell_id=cell_id, tract_id=7, elevation=10 * cell_id, cover_type=cover_type
        )
        for cell_id, cover_type in enumerate(cover_types, 1)
    ]


def _make_scored_row(
    run_id: int,
    cell_id: int,
    cover_type: float | None,
    prediction: float,
    confidence: float | None = None,
) -> dict:
    probability = confidence and [confidence] + [0.0] * 7
    return {
        "run_id": run_id,
        "cell_id": cell_id,
        "cover_type": cover_type,
        "prediction": prediction,
        "probability": probability,
    }


def _approx_rows(*expected: tuple) -> list:
    return [pytest.approx(row) for row in expected]


def test_run_leaderboard(spark, tables):
    outcomes = {
        1: [(1, 1), (1, 1), (1, 2), (2, 1)],
        2: [(2, 2), (9, 1), (None, 1)],
        3: [(1, 2)],
    }
    scored = [
        _make_scored_row(run_id, cell_id, *pair)
        for run_id, pairs in outcomes.items()
        for cell_id, pair in enumerate(pairs)
    ]
    result_df = evaluation.run_leaderboard(
        spark, tables(scored_cells=scored, cover_cells=_make_cells([1, 1, 1, 2]))
    )
    assert rows(result_df) == _approx_rows(
        (1, 0.5, 1 / 3, 10 / 16, 0.75, 1),
        (2, 0.5, 0.5, 1 / 8, 0, 1),
        (3, 0, 0, 0.75, 1, 3),
    )


def test_compare_runs_paired(spark, tables):
    predictions = {1: [1, 1, 1, 2, 2, 2, 1], 2: [1, 2, 2, 1, 2, 3]}
    scored = [
        _make_scored_row(run_id, cell_id, 1, value)
        for run_id, values in predictions.items()
        for cell_id, value in enumerate(values)
    ]
    result_df = evaluation.compare_runs_paired(
        spark, tables(scored_cells=[*scored, scored[0], _make_scored_row(3, 99, 1, 1)])
    )
    assert rows(result_df) == _approx_rows((1, 2, 6, 1, 2, 1, 2, 2 / 6))


def test_probability_calibration(spark, tables):
    scored = [
        _make_scored_row(1, 1, 1, 1, 1.0),
        _make_scored_row(1, 2, 1, 2, 0.9),
        _make_scored_row(1, 3, 1, 1, 0.55),
        _make_scored_row(1, 4, 1, 1),
    ]
    result_df = evaluation.probability_calibration(
        spark, tables(scored_cells=[*scored, scored[0]])
    )
    assert rows(result_df) == _approx_rows(
        (1, 5, 1, 0.55, 1.0), (1, 9, 3, 2.9 / 3, 2 / 3)
    )


def test_worst_errors_per_tract(spark, tables):
    misclassified = [
        _make_scored_row(1, cell_id, 1, 2, confidence)
        for cell_id, confidence in enumerate([0.5, 0.9, 0.5, 0.7, 0.5, 0.6], 1)
    ]
    scored = [
        *misclassified,
        misclassified[1],
        _make_scored_row(1, 7, 1, 1, 1.0),
        _make_scored_row(1, 99, 1, 2, 1.0),
    ]
    result_df = evaluation.worst_errors_per_tract(
        spark, tables(scored_cells=scored, cover_cells=_make_cells([1] * 7) * 2)
    )
    assert rows(result_df.select("rank", "cell_id")) == [
        (1, 2),
        (2, 4),
        (3, 6),
        (4, 1),
        (5, 3),
    ]


def test_best_split_per_feature(spark, tables):
    result_df = exploration.best_split_per_feature(
        spark, tables(cover_cells=_make_cells([1, 2, 2, 1]))
    )
    entropy_gain = 1 - 0.75 * (math.log2(3) - 2 / 3)
    assert rows(result_df) == _approx_rows(
        ("elevation", "entropy", 10, entropy_gain, 1, 3),
        ("elevation", "gini", 10, 1 / 2 - 0.75 * 4 / 9, 1, 3),
    )


def test_class_by_measure_bins(spark, tables):
    result_df = exploration.class_by_measure_bins(
        spark, tables(cover_cells=_make_cells([1, 2, 2, 1, 9]))
    )
    non_empty_bins_df = result_df.filter(
        "measure IN ('elevation', 'slope') AND class_1 + class_2 > 0"
    )
    assert result_df.count() == 400
    assert rows(
        non_empty_bins_df.select(
            "measure", "bin", "total", "upper_edge", "class_1", "class_2"
        )
    ) == [
        ("elevation", 1, 4, 10, 1, 0),
        ("elevation", 11, 4, 20, 0, 1),
        ("elevation", 21, 4, 30, 0, 1),
        ("elevation", 31, 4, 40, 1, 0),
        ("slope", 1, 4, 10, 2, 2),
    ]


def test_tree_depth_curve(spark, tables):
    def make_node(node_no, counts, left_no=-1, threshold=None):
        split = (
            {"left_no": left_no, "right_no": left_no + 1, "slot": 0}
            if threshold
            else {}
        )
        leaf = {
            "model_id": 1,
            "tree_no": 0,
            "node_no": node_no,
            "left_no": -1,
            "right_no": -1,
            "slot": -1,
            "gain": 0.0,
        }
        return (
            leaf
            | split
            | {
                "threshold": threshold,
                "left_codes": [],
                "class_counts": counts + [0] * 4,
            }
        )

    nodes = [
        make_node(0, [4, 4, 2], 1, 15),
        make_node(1, [4, 1, 0]),
        make_node(2, [0, 3, 2], 3, 30),
    ]
    nodes += [make_node(3, [0, 3, 0]), make_node(4, [0, 0, 2])]
    result_df = saved_models.tree_depth_curve(
        spark, tables(tree_nodes=nodes, cover_cells=_make_cells([1, 2, 3, 3]))
    )
    assert rows(result_df) == _approx_rows(
        (1, 0, 1, 0.4, 0.25), (1, 1, 2, 0.7, 0.5), (1, 2, 3, 0.9, 0.75)
    )
