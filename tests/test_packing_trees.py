import pytest

from coppice.landcover import sound_rows
from coppice.models import scoring, trees
from coppice.models.features import FeatureSet
from coppice.queries import inputs
from tests.support import rows


@pytest.mark.parametrize(
    "apply",
    [
        scoring.predict_proba,
        lambda models, cells_df: scoring.feature_contributions(
            models, cells_df, ["cell_id"]
        ),
    ],
    ids=["probabilities", "contributions"],
)
def test_fetching_trees_in_batches_does_not_change_results(
    spark, odd_tables, monkeypatch, apply
):
    cells_df = sound_rows(inputs.cells(spark, odd_tables))
    models = inputs.read_saved_models(spark, odd_tables)
    expected = rows(apply(models, cells_df))
    monkeypatch.setattr(trees, "BYTES_PER_FETCH", 25 * models.nodes.count())
    assert (
        rows(apply(inputs.read_saved_models(spark, odd_tables), cells_df)) == expected
    )


def test_large_tree_broadcast_fits_in_30_bytes_per_node(spark, monkeypatch):
    nodes_df = spark.range(4095).selectExpr(
        "0L AS model_id",
        "0 AS tree_no",
        "int(id) AS node_no",
        "int(if(id < 2047, 2 * id + 1, -1)) AS left_no",
        "int(if(id < 2047, 2 * id + 2, -1)) AS right_no",
        "if(id < 2047, 0, -1) AS slot",
        "if(id < 2047, double(id % 300), NULL) AS threshold",
        "CAST(NULL AS array<double>) AS left_codes",
        "0D AS gain",
        "array(id % 5, id % 3, 1, 0, 0, 0, 0) AS class_counts",
    )
    monkeypatch.setattr(trees, "MAX_BROADCAST_BYTES", 30 * 4095)
    assert (
        trees.TreeModels(nodes_df, FeatureSet(["height"]), range(7)).broadcast
        is not None
    )


def test_large_model_node_rows_are_not_collected_to_driver(
    spark, odd_tables, monkeypatch
):
    models = inputs.read_saved_models(spark, odd_tables)
    monkeypatch.setattr(trees, "BYTES_PER_FETCH", 25 * models.nodes.count())
    monkeypatch.setattr(
        type(models.nodes), "toArrow", lambda _: pytest.fail("Node rows were fetched.")
    )
    assert len(models.broadcast.value.steps) == models.nodes.count()
