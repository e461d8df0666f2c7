"""Main batch pipeline: load CSV files, train a default decision tree, tune a random forest and report on both."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coppice.functions.draws import DEFAULT_SEED
from coppice.landcover import CLASSES, LABEL, RECORD_COLUMNS
from coppice.operators.metrics import accuracy
from coppice.plans.experiments import (
    FOREST_SEARCH,
    SearchPlan,
    run_search_stage,
    run_simple_tree_stage,
)
from coppice.plans.holdout import Holdout
from coppice.plans.loading import run_load_stage
from coppice.plans.report import PREVIEW_ROWS, publishing
from coppice.sources.csv_files import read_lines
from coppice.sources.workspace import unfused_wide_rows, write_table


def run_study(
    spark: SparkSession,
    source: str,
    output: str,
    seed: int = DEFAULT_SEED,
    forest_plan: SearchPlan = FOREST_SEARCH,
) -> DataFrame:
    """Run the study on a CSV file or directory and publish the models, predictions and report.

    Returns one row per class with ``class_rows``, ``train_rows``, ``test_rows`` and the number of correct
    predictions by the tree on the training set and by the forest on the test set. The best forest's
    hyperparameters and the overall accuracy of both models are repeated on every row.
    """
    lines = read_lines(spark, source)
    with publishing(
        spark, output, f"Land-cover study of {source}"
    ) as report, unfused_wide_rows(spark):
        with report.stage("Load"):
            records_df = run_load_stage(lines, report).clean.select(*RECORD_COLUMNS)
            report.listing("Schema", records_df.schema.treeString())
            report.table("Records", records_df, PREVIEW_ROWS)
        with report.stage("Split"):
            holdout = Holdout.draw(records_df, key=None, seed=seed)
            report.rows("Rows", ["part", "rows"], holdout.sizes.items())
        training_stages = {
            "Default tree": lambda section: run_simple_tree_stage(
                holdout, section, seed
            ),
            "Forest": lambda section: run_search_stage(
                holdout, forest_plan, section, seed
            ),
        }
        tree_metrics, (search, _, predictions_df) = report.side_by_side(
            spark, training_stages
        )
        with report.stage("Summary"):
            forest_metrics = accuracy(predictions_df, LABEL, by=[LABEL])
            summary_df = _summarize(
                tree_metrics,
                forest_metrics,
                search.best.min_info_gain,
                search.best.num_trees,
            )
            summary_df = write_table(summary_df, f"{report.folder}/summary")
            report.table("Results per class", summary_df.orderBy(LABEL))
    return summary_df


def _summarize(
    tree_metrics: DataFrame,
    forest_metrics: DataFrame,
    min_info_gain: float,
    num_trees: int,
) -> DataFrame:
    tree_correct = F.coalesce(
        *(F.when(F.col(LABEL) == value, F.col(f"pred_{value}")) for value in CLASSES)
    )
    global_window = Window.partitionBy()
    forest_accuracy = F.try_divide(
        F.sum("correct_rows").over(global_window),
        F.sum("test_rows").over(global_window),
    )
    return tree_metrics.join(
        forest_metrics.select(LABEL, "correct_rows"), LABEL, "left"
    ).select(
        F.col(LABEL).cast("int"),
        "class_rows",
        (F.col("class_rows") - F.col("test_rows")).alias("train_rows"),
        "test_rows",
        tree_correct.alias("tree_correct"),
        F.zeroifnull("correct_rows").alias("forest_correct"),
        F.lit(float(min_info_gain)).alias("min_info_gain"),
        F.lit(num_trees).alias("num_trees"),
        F.col("accuracy").alias("tree_accuracy"),
        forest_accuracy.alias("forest_accuracy"),
    )
