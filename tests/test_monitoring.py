"""Test feature drift and feature contributions against hand-computed results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from coppice import cli
from coppice.models import scoring, trees
from coppice.models.features import FeatureSet
from coppice.operators.drift import compute_feature_drift
from coppice.queries import exploration, inputs, saved_models
from coppice.sources.tables import create_small_table, table_path
from coppice.sources.versions import latest_version
from tests.support import assert_same_table, physical_plan, rows, run_sql


@pytest.fixture(scope="module")
def forest_and_stump(spark):
    nodes = [
        (0, 0, 0, 1, 2, 0, 2.5, None, 0.2, [4, 4]),
        (0, 0, 1, -1, -1, -1, None, None, 0.0, [3, 1]),
        (0, 0, 2, 3, 4, 1, None, [7.0], 0.1, [1, 3]),
        (0, 0, 3, -1, -1, -1, None, None, 0.0, [0, 2]),
        (0, 0, 4, -1, -1, -1, None, None, 0.0, [1, 1]),
        (0, 1, 0, -1, -1, -1, None, None, 0.0, [2, 2]),
        (1, 0, 0, -1, -1, -1, None, None, 0.0, [1, 3]),
    ]
    nodes_df = create_small_table(spark, nodes, trees.NODE_SCHEMA)
    return trees.TreeModels(
        nodes_df, FeatureSet(["x", "y"]), ["elm", "oak"], label_type="string"
    )


@pytest.mark.parametrize("broadcast_bytes", [trees.MAX_BROADCAST_BYTES, 0])
def test_contributions_attribute_probability_change_to_split_feature(
    spark, forest_and_stump, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(trees, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df = spark.sql(
        "FROM VALUES (1, 2, 7), (2, 3, 7), (3, 3, 8), (4, 3, NULL) AS plants(id, x, y)"
    )
    result_df = scoring.feature_contributions(
        replace(forest_and_stump), df.withColumn("feature", F.lit("mine")), ["id"]
    )
    expected_forest_rows = [
        (1, 0, "x", "elm", 0.625, 0.5, 0.125),
        (1, 0, "y", "elm", 0.625, 0.5, 0.0),
        (2, 0, "x", "oak", 0.75, 0.5, 0.125),
        (2, 0, "y", "oak", 0.75, 0.5, 0.125),
        (3, 0, "x", "elm", 0.5, 0.5, -0.125),
        (3, 0, "y", "elm", 0.5, 0.5, 0.125),
    ]
    expected_stump_rows = [
        (key, 1, feature, "oak", 0.75, 0.75, 0.0)
        for key in (1, 2, 3)
        for feature in "xy"
    ]
    assert rows(result_df) == sorted(expected_forest_rows + expected_stump_rows)
    assert ("Exchange" in physical_plan(result_df)) == (broadcast_bytes == 0)


def test_feature_drift_with_shifted_identical_narrow_and_missing_values(spark):
    baseline_df = spark.sql(
        "FROM VALUES (1, 0), (2, 0), (4, 1), (5, 2), (NULL, NULL) AS old(value, slot)"
    )
    current_df = spark.sql(
        """FROM VALUES ('same', 1D, 0), ('same', 2D, 0), ('same', 4D, 1), ('same', 5D, 2),
                       ('high', 5D, 0), ('high', 9D, -1), ('low', 0D, 2), ('narrow', 3D, 0), ('narrow', NULL, 1),
                       (NULL, double('NaN'), NULL) AS new(known, value, slot)"""
    )
    assert rows(
        compute_feature_drift(baseline_df, current_df, ["value"], ["slot"], ["known"])
    ) == [
        (None, "slot", 0, 1, 0, None),
        (None, "value", 0, 1, 0, None),
        ("high", "slot", 2, 0, 1, 0.5),
        ("high", "value", 2, 0, 1, 0.75),
        ("low", "slot", 1, 0, 0, 0.75),
        ("low", "value", 1, 0, 1, 1.0),
        ("narrow", "slot", 2, 0, 0, 0.25),
        ("narrow", "value", 1, 1, 0, 0.5),
        ("same", "slot", 4, 0, 0, 0.0),
        ("same", "value", 4, 0, 0, 0.0),
    ]
    assert rows(compute_feature_drift(baseline_df, baseline_df, ["value"], [])) == [
        ("value", 4, 1, 0, 0.0)
    ]


def test_drift_and_explain_commands_publish_complete_tables(
    spark, odd_tables, tmp_path, output
):
    cells_path = table_path(odd_tables, "cover_cells")
    readings_path = table_path(odd_tables, "new_readings")
    inputs.read_saved_models(spark, odd_tables).save(
        model_dir := str(tmp_path / "model")
    )
    for command, table_name, statement in (
        (["drift", cells_path, readings_path], "drift", exploration.READING_DRIFT_SQL),
        (
            ["explain", readings_path, model_dir],
            "contributions",
            saved_models.FOREST_CONTRIBUTIONS_SQL,
        ),
    ):
        assert (
            cli.run_job(spark, cli.build_parser().parse_args([*command, output])) == 0
        )
        published_df = spark.read.parquet(
            f"{latest_version(spark, output)}/{table_name}"
        )
        assert_same_table(published_df, run_sql(odd_tables, statement))
