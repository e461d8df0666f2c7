import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from coppice.landcover import LABEL, sound_rows
from coppice.models import scoring
from coppice.models.settings import Settings
from coppice.plans import promotion
from coppice.queries import inputs
from coppice.sources.tables import read_table
from coppice.sources.versions import latest_version
from tests.support import rows, run_sql

SMALL_FOREST = Settings("entropy", max_depth=5, max_bins=48, num_trees=3)


@pytest.fixture(scope="module")
def won(spark, learnable_tables, odd_tables, tmp_path_factory):
    """Run a challenger forest trained without cover type 2 against a champion with random splits."""
    cells = inputs.cells(spark, learnable_tables).where(F.col(LABEL) != 2)
    nodes = read_table(spark, odd_tables, "tree_nodes")
    output = str(tmp_path_factory.mktemp("retraining"))
    result = promotion.challenge_saved_model(cells, nodes, output, SMALL_FOREST)
    return SimpleNamespace(
        cells=cells,
        nodes=nodes,
        output=output,
        folder=latest_version(spark, output),
        result=result,
    )


def test_better_challenger_is_promoted_and_reloads_with_same_predictions(spark, won):
    result_pdf = won.result.toPandas()
    test_pdf = result_pdf.query("split == 'test'")
    saved_accuracy, new_accuracy = (
        (test_pdf[f"{prefix}_prediction"] == test_pdf[LABEL]).mean()
        for prefix in ("saved", "new")
    )
    assert (
        result_pdf.cell_id.is_unique
        and abs(len(test_pdf) - len(result_pdf) / 10) <= 2 * len(result_pdf) ** 0.5
    )
    assert new_accuracy > saved_accuracy
    assert rows(won.result.select(won.result.columns[-3:]).distinct()) == [
        (saved_accuracy, new_accuracy, 2**40 + 1)
    ]

    models = inputs.read_saved_models(spark, won.folder)
    cells = sound_rows(won.cells)
    for model_id, column in (
        (2**40, "saved_prediction"),
        (2**40 + 1, "new_prediction"),
    ):
        predictions = (
            scoring.predict(models.only(model_id), cells)
            .select("cell_id", "prediction")
            .distinct()
        )
        assert rows(predictions) == rows(won.result.select("cell_id", column))


def test_model_table_preserves_schema_and_existing_models(spark, won):
    model_table = read_table(spark, won.folder, promotion.MODEL_TABLE)
    assert (
        model_table.dtypes == won.nodes.dtypes
        and model_table.dropna().count() == model_table.count()
    )
    assert rows(model_table.where(F.col("model_id") <= 2**40)) == rows(won.nodes)
    malformed_nodes_sql = """FROM tree_nodes WHERE len(class_counts) <> 7 OR list_sum(class_counts) = 0 OR gain < 0
        OR (left_no < 0 AND (slot, right_no, gain) <> (-1, -1, 0)) OR (slot < 10 AND left_codes <> [])
        OR (model_id > 2 ** 40 AND class_counts[2] > 0)"""
    assert run_sql(won.folder, malformed_nodes_sql).num_rows == 0


def test_decision_and_feature_importances_are_saved(spark, won):
    decision = json.loads(Path(won.folder, promotion.DECISION_FILE).read_text())
    row = won.result.first()
    assert (decision["saved_accuracy"], decision["new_accuracy"]) == (
        row.saved_accuracy,
        row.new_accuracy,
    )
    assert decision["promoted"] and (
        decision["settings"]["numTrees"],
        decision["settings"]["maxDepth"],
    ) == (3, 5)
    ranks = spark.read.parquet(f"{won.folder}/challenger/importances").select("rank")
    assert rows(ranks) == [(rank,) for rank in range(1, 13)]


def test_holdout_labels_do_not_leak_and_tie_does_not_promote(spark, won, output):
    is_test = F.col("cell_id").isin(
        [row.cell_id for row in won.result.where("split = 'test'").collect()]
    )
    relabelled = won.cells.withColumn(
        LABEL, F.when(is_test, F.col(LABEL) % 7 + 1).otherwise(F.col(LABEL))
    )
    model_table = read_table(spark, won.folder, promotion.MODEL_TABLE)
    rerun_result = promotion.challenge_saved_model(
        relabelled, model_table, output, SMALL_FOREST
    )
    unchanged_columns = ["cell_id", "split", "new_prediction", "current_model_id"]
    assert rows(rerun_result.select(unchanged_columns)) == rows(
        won.result.select(unchanged_columns)
    )
    assert rows(promotion.read_model_table(spark, output)) == rows(model_table)


def test_no_promotion_without_cells_or_champion(spark, won, output):
    assert (
        promotion.challenge_saved_model(won.cells.limit(0), won.nodes, output).dtypes
        == won.result.dtypes
    )
    assert rows(promotion.read_model_table(spark, output)) == rows(won.nodes)

    no_champion_result = promotion.challenge_saved_model(
        won.cells, won.nodes.limit(0), output, Settings(max_bins=48)
    )
    assert (
        no_champion_result.where(
            "new_prediction IS NOT NULL AND current_model_id IS NULL"
        ).count()
        == won.result.count()
    )
    assert promotion.read_model_table(spark, output).isEmpty()
