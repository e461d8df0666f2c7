import math
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from coppice.landcover import DECODED_FEATURES, LABEL, decode_one_hot_groups, sound_rows
from coppice.models import join_routing, scoring, structure, trees
from coppice.models.features import FeatureSet
from coppice.queries import inputs, saved_models
from coppice.sources.tables import create_small_table
from tests.support import assert_same_table, physical_plan, rows


@pytest.fixture(scope="module")
def two_tests(spark):
    nodes = [
        (0, 0, 0, 5, 3, 0, 2.5, None, 0.2, [4, 5]),
        (0, 0, 5, -1, -1, -1, None, None, 0.0, [3, 0]),
        (0, 0, 3, 9, 1, 1, None, [0.5, 7.0], 0.1, [1, 5]),
        (0, 0, 9, -1, -1, -1, None, None, 0.0, [0, 4]),
        (0, 0, 1, -1, -1, -1, None, None, 0.0, [1, 1]),
    ]
    nodes_df = create_small_table(spark, nodes, trees.NODE_SCHEMA)
    return trees.TreeModels(
        nodes_df, FeatureSet(["x", "y"]), ["elm", "oak"], label_type="string"
    )


def test_scoring_handles_thresholds_categories_ties_and_missing_values(
    spark, two_tests
):
    df = spark.sql(
        "FROM VALUES (1, 2.5D, 7D), (2, 3D, 0.5D), (3, 3D, 8D), (4, 0D, NULL), (5, 0D, double('NaN'))"
    )
    assert rows(
        scoring.predict_proba(two_tests, df.toDF("id", "x", "y")).drop(
            "x", "y", "model_id"
        )
    ) == [
        (1, "elm", [1.0, 0.0]),
        (2, "oak", [0.0, 1.0]),
        (3, "elm", [0.5, 0.5]),
        (4, None, None),
        (5, None, None),
    ]


def test_tree_renders_as_outline_and_predicates(two_tests):
    assert [line.text for line in structure.tree_outline(two_tests).collect()] == [
        "if x <= 2.5: predict elm (3 rows)",
        "else:",
        "  if y in (0.5, 7.0): predict oak (4 rows)",
        "  else: predict elm (2 rows)",
    ]
    assert rows(
        structure.rule_predicates(two_tests).select("leaf_no", "predicate")
    ) == [
        (1, "`x` > 2.5 AND `y` NOT IN (0.5, 7.0)"),
        (5, "`x` <= 2.5"),
        (9, "`x` > 2.5 AND `y` IN (0.5, 7.0)"),
    ]


def test_outline_has_one_line_per_branch_of_every_tree(spark, odd_tables):
    models = inputs.read_saved_models(spark, odd_tables)
    lines = [line.text.split() for line in structure.tree_outline(models).collect()]
    num_splits = models.nodes.filter(~trees.is_leaf()).count()
    assert Counter(words[0] for words in lines) == {
        "if": num_splits,
        "else:": num_splits,
        "predict": 2,
    }
    assert (
        sum("predict" in words for words in lines) == models.nodes.count() - num_splits
    )


def test_scoring_rejects_column_name_collision(spark, two_tests):
    with pytest.raises(ValueError, match="prediction"):
        scoring.predict(
            two_tests, spark.sql("SELECT 1 AS x, 1 AS y, 'oak' AS prediction")
        )


def test_orphaned_nodes_raise_error(two_tests):
    with pytest.raises(ValueError, match="2 nodes aren't connected"):
        trees.with_paths(two_tests.nodes.filter("node_no != 3"))


def test_small_model_scores_without_shuffle(spark, small_tables):
    scored = scoring.predict(
        inputs.read_saved_models(spark, small_tables),
        inputs.read_readings(spark, small_tables),
    )
    assert "Exchange" not in physical_plan(scored)


@pytest.mark.parametrize(
    "apply", [scoring.predict_proba, scoring.predict_staged, scoring.reach_leaves]
)
def test_join_fallback_matches_broadcast_scoring(spark, odd_tables, monkeypatch, apply):
    models = inputs.read_saved_models(spark, odd_tables)
    nodes = models.nodes.filter("model_id != 2")
    readings = inputs.read_readings(spark, odd_tables)
    expected = apply(replace(models, nodes=nodes), readings).toArrow()

    monkeypatch.setattr(trees, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(join_routing, "LEVELS_PER_CHECKPOINT", 4)
    actual = apply(replace(models, nodes=nodes), readings)
    assert "Python" not in physical_plan(actual)
    assert_same_table(actual, expected)


@pytest.mark.parametrize("broadcast_bytes", [trees.MAX_BROADCAST_BYTES, 0])
def test_near_tie_predicts_lower_class_and_preserves_probabilities(
    spark, two_tests, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(trees, "MAX_BROADCAST_BYTES", broadcast_bytes)
    leaf = create_small_table(
        spark,
        [(0, 0, 0, -1, -1, -1, None, None, 0.0, [10**9, 10**9 + 1])],
        trees.NODE_SCHEMA,
    )
    actual = scoring.predict_proba(
        replace(two_tests, nodes=leaf), spark.sql("SELECT 1 AS x, 1 AS y")
    ).first()
    assert (actual.prediction, actual.probability) == (
        "elm",
        [10**9 / (2e9 + 1), (10**9 + 1) / (2e9 + 1)],
    )


def test_join_routing_skips_shuffle_for_finished_and_incomplete_rows(
    spark, monkeypatch
):
    split_nodes = [
        (0, 0, level, 10 + level, level + 1, 0, float(level), None, 0.1, [1])
        for level in range(4)
    ]
    leaf_nodes = [
        (0, 0, node_no, -1, -1, -1, None, None, 0.0, [1])
        for node_no in (4, 10, 11, 12, 13)
    ]
    model = trees.TreeModels(
        create_small_table(spark, split_nodes + leaf_nodes, trees.NODE_SCHEMA),
        FeatureSet(["x"]),
        [1],
    )
    original_join = join_routing.salted_join
    shuffled_row_counts = []

    def join_spy(active_df, *args):
        shuffled_row_counts.append(active_df.count())
        return original_join(active_df, *args)

    monkeypatch.setattr(join_routing, "salted_join", join_spy)
    monkeypatch.setattr(join_routing, "MAX_BROADCAST_LEVEL_BYTES", 0)
    df = create_small_table(spark, [(0,)] * 50 + [(None,)] * 20 + [(9,)], "x int")
    assert rows(join_routing.leaves(model, df).groupBy("leaf_no").count()) == [
        (None, 20),
        (4, 1),
        (10, 50),
    ]
    assert shuffled_row_counts == [51, 51, 1, 1]


def test_node_paths_are_materialized_once_per_model(two_tests):
    reports = (
        structure.model_summary,
        structure.tree_rules,
        structure.tree_outline,
        structure.heap_numbered_nodes,
    )
    assert len({frozenset(report(two_tests).inputFiles()) for report in reports}) == 1


def test_each_cell_matches_only_its_leaf_predicate(spark, odd_tables):
    cells = decode_one_hot_groups(inputs.cells(spark, odd_tables)).dropna(
        subset=DECODED_FEATURES.names
    )
    match_exprs = [
        f"CASE WHEN {rule.predicate} THEN array({rule.model_id}L, {rule.tree_no}, {rule.leaf_no}) END"
        for rule in structure.rule_predicates(
            inputs.read_saved_models(spark, odd_tables)
        ).collect()
    ]
    rule_matches = cells.selectExpr(
        "cell_id", f"explode(array_compact(array({', '.join(match_exprs)})))"
    )
    routed = scoring.reach_leaves(inputs.read_saved_models(spark, odd_tables), cells)
    assert rows(rule_matches) == rows(
        routed.select("cell_id", F.array("model_id", "tree_no", "leaf_no"))
    )


def _reference_predict(nodes: dict, feature_values: tuple) -> int:
    class_scores = [0.0] * 7
    for node in (node for (_, node_no), node in nodes.items() if node_no == 0):
        while node["left_no"] >= 0:
            value = feature_values[node["slot"]]
            go_left = (
                value in node["left_codes"]
                if node["threshold"] is None
                else value <= node["threshold"]
            )
            node = nodes[node["tree_no"], node["left_no" if go_left else "right_no"]]
        class_scores = [
            score + count / sum(node["class_counts"])
            for score, count in zip(class_scores, node["class_counts"])
        ]
    return next(
        label
        for label, score in enumerate(class_scores, 1)
        if score >= max(class_scores) - 1e-9
    )


def test_permutation_importance_approximates_mean_over_all_permutations(
    spark, odd_tables
):
    model = inputs.read_saved_models(spark, odd_tables).newest()
    nodes = {
        (node.tree_no, node.node_no): node.asDict() for node in model.nodes.collect()
    }
    valid_rows = rows(
        decode_one_hot_groups(sound_rows(inputs.cells(spark, odd_tables))).select(
            *DECODED_FEATURES.names, LABEL
        )
    )
    actual = {
        row.feature: row
        for row in saved_models.permutation_importance(spark, odd_tables).collect()
    }

    base_accuracy = sum(
        _reference_predict(nodes, row) == row[-1] for row in valid_rows
    ) / len(valid_rows)
    for feature_index, name in enumerate(DECODED_FEATURES.names):
        num_correct = sum(
            row_count
            * value_count
            * (
                _reference_predict(
                    nodes, (*row[:feature_index], value, *row[feature_index + 1 :])
                )
                == row[-1]
            )
            for value, value_count in Counter(
                row[feature_index] for row in valid_rows
            ).items()
            for row, row_count in Counter(valid_rows).items()
        )
        assert actual[name].base_accuracy == pytest.approx(base_accuracy)
        assert actual[name].shuffled_accuracy == pytest.approx(
            num_correct / len(valid_rows) ** 2, abs=1.5 / math.sqrt(len(valid_rows))
        )
        if all(node["slot"] != feature_index for node in nodes.values()):
            assert actual[name].accuracy_drop == 0


def test_elevation_has_highest_permutation_importance(
    spark, small_tables, empty_tables
):
    top_row = (
        saved_models.permutation_importance(spark, small_tables)
        .orderBy(F.desc("accuracy_drop"))
        .first()
    )
    assert top_row.feature == "elevation" and top_row.accuracy_drop > 0.2
    assert saved_models.permutation_importance(spark, empty_tables).isEmpty()
