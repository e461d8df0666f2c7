"""Check that the training queries' row counts reconcile exactly and their models beat the majority-class baseline."""

import math
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from coppice.landcover import CLASSES, LABEL, sound_rows
from coppice.queries import inputs, sql, training
from tests import made_up
from tests.support import rows, run_sql


@pytest.fixture(scope="module")
def sound(learnable_tables):
    return run_sql(learnable_tables, f"FROM {sql.VALID_CELLS}").to_pylist()


@pytest.fixture(scope="module")
def class_rows(sound):
    return Counter(row[LABEL] for row in sound)


@pytest.fixture(scope="module")
def good_accuracy(class_rows):
    return max(class_rows.values()) / class_rows.total() + 0.4


def _is_approx_fraction(count: int, total: int, fraction: float) -> bool:
    return abs(count - fraction * total) <= 2 * math.sqrt(total)


def _weighted_gini(records: list[dict]) -> float:
    return len(records) - sum(
        n * n for n in Counter(row[LABEL] for row in records).values()
    ) / len(records)


def test_random_baseline(spark, learnable_tables):
    actual = training.random_baseline(spark, learnable_tables).collect()
    label_counts = Counter(
        run_sql(learnable_tables, "FROM cover_cells")[LABEL].drop_null().to_pylist()
    )
    assert {
        row[LABEL]: row.train_rows + row.test_rows for row in actual
    } == label_counts
    train_rows = sum(row.train_rows for row in actual)
    test_rows = sum(row.test_rows for row in actual)
    assert _is_approx_fraction(test_rows, label_counts.total(), 0.1)
    expected = sum(
        row.train_rows / train_rows * row.test_rows / test_rows for row in actual
    )
    assert [row.baseline_accuracy for row in actual] == pytest.approx(
        [expected] * len(actual)
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_fitted_tree_node_stats_match_routed_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows_by_node = {1: run_sql(data_dir, f"FROM {sql.VALID_CELLS}").to_pylist()}
    for node_no, feature, threshold, n, prediction, correct_rows in rows(
        training.fit_tree(spark, data_dir)
    ):
        node_rows = rows_by_node.pop(node_no)
        label_counts = Counter(sorted(row[LABEL] for row in node_rows))
        assert node_no < 64 and (n, prediction, correct_rows) == (
            len(node_rows),
            *label_counts.most_common(1)[0],
        )
        if feature:
            left_rows = rows_by_node[2 * node_no] = [
                row for row in node_rows if row[feature] <= threshold
            ]
            right_rows = rows_by_node[2 * node_no + 1] = [
                row for row in node_rows if row[feature] > threshold
            ]
            assert _weighted_gini(left_rows) + _weighted_gini(
                right_rows
            ) < _weighted_gini(node_rows)
    assert not rows_by_node


def test_outline_and_predicates_match_fitted_tree(spark, odd_tables):
    leaves = rows(
        training.fit_tree(spark, odd_tables)
        .filter("feature IS NULL")
        .select("prediction", "n")
    )

    outline = "\n".join(
        line.text for line in training.tree_outline(spark, odd_tables).collect()
    )
    assert (
        sorted(
            (int(label), int(n))
            for label, n in re.findall(r"predict (\d) \((\d+) rows", outline)
        )
        == leaves
    )

    rules = training.rule_predicates(spark, odd_tables).collect()
    match_counts = sound_rows(inputs.cells(spark, odd_tables)).selectExpr(
        [f"count_if({rule.predicate})" for rule in rules]
    )
    assert (
        sorted(zip((rule.prediction for rule in rules), match_counts.first())) == leaves
    )


def test_simple_tree_report(spark, learnable_tables, class_rows, good_accuracy):
    report = {
        row[LABEL]: row
        for row in training.simple_tree_report(spark, learnable_tables).collect()
    }
    support = {
        label: sum(row[f"pred_{value}"] for value in CLASSES)
        for label, row in report.items()
    }
    predicted_counts = {
        label: sum(row[f"pred_{label}"] for row in report.values()) for label in report
    }
    true_positives = {label: row[f"pred_{label}"] for label, row in report.items()}
    f1 = sum(
        support[c] * 2 * true_positives[c] / (support[c] + predicted_counts[c])
        for c in report
    ) / sum(support.values())
    for label, row in report.items():
        assert row.class_rows == row.held_out_rows + support[label] == class_rows[label]
        assert (row.accuracy, row.weighted_f1) == pytest.approx(
            (sum(true_positives.values()) / sum(support.values()), f1)
        )
        assert row.accuracy > good_accuracy


TREE_CANDIDATES = set(product(["gini", "entropy"], [1, 20], [40, 300], [0.0, 0.05]))


@pytest.mark.parametrize(
    ("query", "candidates"),
    [
        (training.tune_tree, TREE_CANDIDATES),
        (training.tune_categorical_tree, TREE_CANDIDATES),
        (training.tune_forest, set(product([0.0, 0.05], [1, 10]))),
    ],
)
def test_grid_search(spark, learnable_tables, sound, good_accuracy, query, candidates):
    result = query(spark, learnable_tables).orderBy("rank")
    best, *others = ranked = result.collect()
    assert {row[: result.columns.index("sound_rows")] for row in ranked} == candidates
    assert [row.rank for row in ranked] == list(range(1, len(candidates) + 1))
    assert ranked == sorted(ranked, key=lambda row: -row.validation_accuracy)
    assert (
        best.fit_rows + best.validation_rows + best.test_rows
        == best.sound_rows
        == len(sound)
    )
    assert _is_approx_fraction(
        best.validation_rows, len(sound), 0.09
    ) and _is_approx_fraction(best.test_rows, len(sound), 0.1)
    assert best.test_accuracy > good_accuracy and all(
        row.test_accuracy is None for row in others
    )


def test_model_params_match_best_candidate_in_tuning_report(
    spark, learnable_tables, good_accuracy
):
    best, *others = (
        training.tuning_report(spark, learnable_tables).orderBy("rank").collect()
    )
    params = dict(rows(training.model_params(spark, learnable_tables)))
    assert (
        len(others) == 17
        and min(best.train_accuracy, best.test_accuracy) > good_accuracy
    )
    assert (int(params["maxDepth"]), float(params["minInfoGain"])) == (
        best.max_depth,
        best.min_info_gain,
    )


def test_fit_forest(spark, learnable_tables, sound, good_accuracy):
    actual = rows(training.fit_forest(spark, learnable_tables))
    assert [row[:2] for row in actual] == sorted(
        {(row["cell_id"], row[LABEL]) for row in sound}
    )
    for _, _, _, prediction, *probabilities in actual:
        assert sum(probabilities) == pytest.approx(1) and probabilities[
            prediction - 1
        ] == pytest.approx(max(probabilities))
    is_correct = [
        label == prediction
        for _, label, split, prediction, *_ in actual
        if split == "test"
    ]
    assert (
        _is_approx_fraction(len(is_correct), len(actual), 0.1)
        and sum(is_correct) / len(is_correct) > good_accuracy
    )


def test_holdout_labels_do_not_leak_into_forest(spark, odd_tables, tmp_path):
    before = training.fit_forest(spark, odd_tables)
    cells = made_up.odd_tables()["cover_cells"]
    is_test = pc.is_in(
        cells["cell_id"], before.filter("split = 'test'").toArrow()["cell_id"]
    )
    labels = pc.if_else(is_test, pa.scalar(6, "int32"), cells[LABEL])
    relabelled = cells.drop_columns(LABEL).append_column(LABEL, labels)
    after = training.fit_forest(
        spark,
        made_up.write_tables(tmp_path, {"cover_cells": relabelled.sort_by("aspect")}),
    )
    assert rows(after.drop(LABEL)) == rows(before.drop(LABEL))
    assert rows(after.select("prob_6").distinct()) == [(0.0,)]


def test_train_and_map_new_cells(spark, odd_tables):
    latest_readings_sql = f"""
        SELECT cell_id, reading_id, {sql.HAS_MEASURES} AS scored, 1 + elevation // 25 AS cover_without_noise
        FROM {sql.LATEST_READINGS} ORDER BY cell_id"""
    expected = [
        tuple(row.values())
        for row in run_sql(odd_tables, latest_readings_sql).to_pylist()
    ]
    actual = rows(training.train_and_map_new_cells(spark, odd_tables))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for _, _, is_scored, prediction, confidence in actual:
        assert (
            (prediction in CLASSES and 0 < confidence <= 1)
            if is_scored
            else prediction is confidence is None
        )
    is_correct = [
        actual_row[3] == expected_row[3]
        for actual_row, expected_row in zip(actual, expected)
        if actual_row[2]
    ]
    assert sum(is_correct) / len(is_correct) > 0.6


def test_forest_importance_ranking(spark, learnable_tables, sound):
    ranked = (
        training.forest_importance_ranking(spark, learnable_tables)
        .orderBy("rank")
        .collect()
    )
    assert len(ranked) == 12 and (ranked[0].feature, ranked[0].sound_rows) == (
        "elevation",
        len(sound),
    )
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert all(row.tree_min < row.importance < row.tree_max for row in ranked)


def test_cross_validate_tree(spark, learnable_tables, sound, good_accuracy):
    folds = (
        training.cross_validate_tree(spark, learnable_tables).orderBy("fold").collect()
    )
    assert [fold.fold for fold in folds] == list(range(10))
    assert sum(fold.test_rows for fold in folds) == len(sound)
    for fold in folds:
        assert fold.sound_rows == len(sound) and _is_approx_fraction(
            fold.test_rows, len(sound), 0.1
        )
        assert fold.test_accuracy == fold.correct_rows / fold.test_rows
    cv_accuracy = sum(fold.correct_rows for fold in folds) / len(sound)
    assert good_accuracy < cv_accuracy < min(fold.train_accuracy for fold in folds)


def test_forest_learning_curve(spark, learnable_tables, sound, good_accuracy):
    small, medium, full = (
        training.forest_learning_curve(spark, learnable_tables)
        .orderBy("train_percent")
        .collect()
    )
    assert full.train_rows + full.test_rows == full.sound_rows == len(sound)
    assert 0 < small.train_rows < medium.train_rows and _is_approx_fraction(
        medium.train_rows, full.train_rows, 0.1
    )
    assert small.test_rows == medium.test_rows == full.test_rows
    assert (
        full.train_accuracy
        > full.test_accuracy
        > max(small.test_accuracy, good_accuracy)
    )


def test_forest_on_embeddings_skips_invalid_rows_and_accepts_any_label(
    spark, odd_tables
):
    actual = (
        training.forest_on_embeddings(spark, odd_tables).orderBy("vec_id").collect()
    )
    assert [row.vec_id for row in actual] == list(range(90))
    assert all(1 / 3 <= row.confidence <= 1 for row in actual)
    for split in ("train", "test"):
        is_correct = [
            row.label == row.prediction for row in actual if row.split == split
        ]
        assert sum(is_correct) / len(is_correct) > 0.8


@pytest.mark.parametrize(
    ("query", "expected_rows"),
    [
        (training.random_baseline, 0),
        (training.fit_tree, 0),
        (training.fit_forest, 0),
        (training.forest_on_embeddings, 0),
        (training.simple_tree_report, 0),
        (training.train_and_map_new_cells, 0),
        (training.forest_learning_curve, 3),
        (training.tune_forest, 4),
        (training.cross_validate_tree, 10),
    ],
)
def test_empty_input_succeeds_without_training_a_model(
    spark, empty_tables, query, expected_rows
):
    actual = query(spark, empty_tables).collect()
    assert len(actual) == expected_rows and all(
        row.test_accuracy is None for row in actual
    )
