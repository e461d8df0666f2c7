"""Batch scoring of readings to produce a map of predicted land cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.draws import DEFAULT_SEED
from coppice.landcover import DECODED_FEATURES, LABEL, READING_ORDER, latest_readings
from coppice.models.scoring import predict_proba
from coppice.models.settings import DEFAULT_FOREST, Settings
from coppice.models.training import fit_models
from coppice.models.trees import TreeModels
from coppice.operators.classes import class_counts
from coppice.plans.experiments import publish_model
from coppice.plans.holdout import build_valid_cells
from coppice.plans.report import Report, publishing
from coppice.sources.workspace import write_table


def classify_cells(model: TreeModels, readings: DataFrame) -> DataFrame:
    """Score each cell's latest reading, returning its ``prediction`` and ``confidence`` (highest class probability).

    Both are null if that reading is missing a measure; there is no fallback to older readings. Readings are
    decoded before the shuffle to reduce its size, and scored after it so that superseded ones are never scored.
    """
    passthrough_columns = ["cell_id", *READING_ORDER, "tract_id"]
    latest_df = latest_readings(
        model.features.prepare(readings).select(
            *passthrough_columns, *model.features.names
        )
    )
    return predict_proba(model, latest_df).select(
        *passthrough_columns,
        "prediction",
        F.array_max("probability").alias("confidence"),
    )


def map_cover(model: TreeModels, readings: DataFrame, output: str) -> DataFrame:
    """Run ``classify_cells`` with an existing model and publish the predictions."""
    with publishing(readings.sparkSession, output, "Cover map") as report:
        return _run_map_stage(model, readings, report)


def train_and_map(
    cells: DataFrame,
    readings: DataFrame,
    output: str,
    settings: Settings = DEFAULT_FOREST,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on all valid cells, then publish the model and the predicted cover of every cell with a reading.

    The model is reloaded from storage before scoring, so the predictions match what downstream users will get.
    """
    with publishing(cells.sparkSession, output, "Cover map") as report:
        with report.stage("Train"):
            forest = fit_models(
                build_valid_cells(cells), LABEL, DECODED_FEATURES, [settings], seed=seed
            )
            publish_model(forest, report, f"{report.folder}/model")
        return _run_map_stage(
            TreeModels.load(cells.sparkSession, f"{report.folder}/model"),
            readings,
            report,
        )


def _run_map_stage(model: TreeModels, readings: DataFrame, report: Report) -> DataFrame:
    if model.nodes.isEmpty() and not readings.isEmpty():
        raise ValueError(
            "There are readings to classify but no model; a model needs sound cells to learn from."
        )
    with report.stage("Map"):
        predictions_df = write_table(
            classify_cells(model, readings), f"{report.folder}/predictions"
        )
        report.table(
            "Cells per predicted cover",
            class_counts(predictions_df, "prediction").orderBy("prediction"),
        )
    return predictions_df
