"""Champion/challenger retraining: a new forest is promoted only if it outperforms the latest saved model.

Each run publishes the full model table as a new output version and never modifies its input table, so an
interrupted run leaves no partial model and a retry adds no duplicate. Rerunning on the previous output with the
same cells trains an identical forest, which ties with the champion and is not promoted.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.draws import DEFAULT_SEED
from coppice.landcover import CLASSES, DECODED_FEATURES, LABEL
from coppice.models.scoring import predict
from coppice.models.settings import DEFAULT_FOREST, Settings
from coppice.models.training import fit_models
from coppice.models.trees import TreeModels
from coppice.operators.sampling import deduplicate_hashed_rows
from coppice.plans.experiments import publish_model
from coppice.plans.holdout import Holdout
from coppice.plans.report import publishing
from coppice.sources import filesystem
from coppice.sources.tables import read_table, table_path
from coppice.sources.versions import latest_version
from coppice.sources.workspace import write_table

MODEL_TABLE = "tree_nodes"
DECISION_FILE = "decision.json"

_DECISION_TYPES = {
    "saved_accuracy": "double",
    "new_accuracy": "double",
    "current_model_id": "bigint",
}


def challenge_saved_model(
    cells: DataFrame,
    saved_nodes: DataFrame,
    output: str,
    settings: Settings = DEFAULT_FOREST,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a challenger on 90% of the valid cells, and promote it if its test accuracy beats the champion's.

    Returns the deduplicated valid cells with ``split``, ``saved_prediction`` and ``new_prediction``, plus the constant
    columns ``saved_accuracy``, ``new_accuracy`` and ``current_model_id``. If the test or training set is empty, or
    there is no saved model, values that can't be computed are null and nothing is promoted.

    Regardless of the outcome, publishes the model table (see ``read_model_table``), ``DECISION_FILE`` with both
    accuracies and the hyperparameters used, the ``predictions``, and the ``challenger`` with its ranked ``importances``.
    """
    spark = cells.sparkSession
    champion_id = saved_nodes.agg(F.max("model_id")).first()[0]
    champion = TreeModels.from_table(saved_nodes, DECODED_FEATURES, CLASSES).only(
        champion_id
    )

    with publishing(spark, output, "Retraining") as report:
        with report.stage("Train"):
            holdout = Holdout.draw(cells, seed=seed)
            challenger = fit_models(
                holdout.train, LABEL, DECODED_FEATURES, [settings], seed=seed
            )
            publish_model(challenger, report, f"{report.folder}/challenger")

        with report.stage("Test"):
            scored_df = write_table(
                _predict_with_both_models(holdout, champion, challenger),
                f"{report.folder}/predictions",
            )
            accuracy_aggs = (
                F.avg((F.col(name) == F.col(LABEL)).cast("int"))
                for name in ("saved_prediction", "new_prediction")
            )
            champion_accuracy, challenger_accuracy = (
                scored_df.filter(holdout.is_test).agg(*accuracy_aggs).first()
            )

        with report.stage("Promote"):
            should_promote = (
                None not in (champion_accuracy, challenger_accuracy)
                and challenger_accuracy > champion_accuracy
            )
            nodes, current_id = saved_nodes, champion_id
            if should_promote:
                current_id += 1
                nodes = nodes.unionByName(
                    challenger.to_table(CLASSES).withColumn(
                        "model_id", F.lit(current_id)
                    )
                )
            nodes.write.parquet(table_path(report.folder, MODEL_TABLE))

            summary = dict(
                zip(
                    _DECISION_TYPES,
                    (champion_accuracy, challenger_accuracy, current_id),
                )
            )
            decision = {
                "saved_model_id": champion_id,
                "promoted": should_promote,
                **summary,
            }
            report.rows("Decision", ["figure", "value"], decision.items())
            decision_json = json.dumps(
                decision | {"settings": challenger.params.get(0)}, indent=2
            )
            filesystem.write_text(
                spark, f"{report.folder}/{DECISION_FILE}", decision_json
            )
    return scored_df.withColumns(
        {
            name: F.lit(value).cast(_DECISION_TYPES[name])
            for name, value in summary.items()
        }
    )


def read_model_table(spark: SparkSession, output: str) -> DataFrame:
    """Read the model table published by the latest completed run."""
    return read_table(spark, latest_version(spark, output), MODEL_TABLE)


def _predict_with_both_models(
    holdout: Holdout, champion: TreeModels, challenger: TreeModels
) -> DataFrame:
    """Score each cell with both models in the same task, which avoids joining their predictions."""
    cells = deduplicate_hashed_rows(holdout.stored)
    for name, model in {
        "saved_prediction": champion,
        "new_prediction": challenger,
    }.items():
        scored_df = (
            cells.withColumn("prediction", F.lit(None))
            if model.nodes.isEmpty()
            else predict(model, cells)
        )
        cells = scored_df.select(
            *cells.columns, F.col("prediction").cast("int").alias(name)
        )
    split = F.when(holdout.is_test, "test").otherwise("train").alias("split")
    return cells.select("cell_id", LABEL, split, "saved_prediction", "new_prediction")
