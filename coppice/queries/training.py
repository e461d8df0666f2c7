"""Queries that train, tune and evaluate classifiers on the labelled cells.

Models are trained on valid rows only, and duplicates of a cell are always assigned to the same split.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.landcover import CLASSES, DECODED_FEATURES, LABEL, RAW_FEATURES
from coppice.models import scoring, structure, training, tuning, validation
from coppice.models.features import FeatureSet
from coppice.models.settings import (
    DEFAULT_FOREST,
    DEFAULT_TREE,
    Settings,
    settings_grid,
)
from coppice.models.trees import TreeModels
from coppice.operators import classes
from coppice.operators.columns import numbered_names
from coppice.operators.sampling import deduplicate_hashed_rows, split_rows
from coppice.plans import experiments
from coppice.plans.comparison import compare_classifiers
from coppice.plans.holdout import CELL_KEY, Holdout, build_valid_cells
from coppice.plans.mapping import train_and_map
from coppice.plans.promotion import MODEL_TABLE, challenge_saved_model
from coppice.queries import inputs
from coppice.sources.tables import read_table
from coppice.sources.workspace import new_path

EMBEDDING_SIZE = 64

# Pruning grid for a categorical tree. All 18 candidates are pruned from a single fitted tree.
PRUNING_SEARCH = experiments.SearchPlan(
    "pruned_tree",
    experiments.INDEXED_FEATURES,
    settings_grid(
        Settings("entropy", max_bins=40),
        max_depth=range(2, 13, 2),
        min_info_gain=(0.0, 0.01, 0.05),
    ),
)

_TREE_SETTINGS = ("impurity", "max_depth", "max_bins", "min_info_gain")
_SEARCH_METRIC_COLUMNS = (
    "sound_rows",
    "fit_rows",
    "validation_rows",
    "test_rows",
    "validation_accuracy",
    "rank",
)


def _create_holdout(spark: SparkSession, sf_dir: str) -> Holdout:
    return Holdout.draw(inputs.cells(spark, sf_dir))


def _fit_default_tree(spark: SparkSession, sf_dir: str) -> TreeModels:
    return training.fit_tree(
        build_valid_cells(inputs.cells(spark, sf_dir)), LABEL, RAW_FEATURES
    )


def _run_search(
    spark: SparkSession, sf_dir: str, plan: experiments.SearchPlan
) -> DataFrame:
    return experiments.run_search(
        inputs.cells(spark, sf_dir), plan, new_path(spark, plan.name)
    )


def random_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the baseline test accuracy of random guessing from the training class distribution."""
    labelled = inputs.cells(spark, sf_dir).filter(F.col(LABEL).isNotNull())
    return classes.random_baseline(
        split_rows(labelled, CELL_KEY), LABEL, F.col("split") == "test"
    )


def fit_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the default tree on all valid rows and return its node table."""
    return structure.heap_numbered_nodes(_fit_default_tree(spark, sf_dir)).drop(
        "model_id", "tree_no", "left_codes"
    )


def tree_outline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render the ``fit_tree`` model as indented if/else text, one line per row. ``turns`` is the sort key."""
    return structure.tree_outline(_fit_default_tree(spark, sf_dir)).drop(
        "model_id", "tree_no"
    )


def rule_predicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one SQL predicate per leaf of the ``fit_tree`` model, usable as a filter on the cells."""
    return structure.rule_predicates(_fit_default_tree(spark, sf_dir)).drop(
        "model_id", "tree_no"
    )


def simple_tree_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the default tree's training metrics and confusion counts."""
    report = experiments.run_simple_tree(
        inputs.cells(spark, sf_dir), new_path(spark, "simple-tree")
    )
    return report.withColumnRenamed("test_rows", "held_out_rows")


def tune_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search 16 tree configurations on the raw one-hot features, then refit and test the best."""
    candidates = _run_search(spark, sf_dir, experiments.TREE_SEARCH)
    return candidates.select(
        *_TREE_SETTINGS, *_SEARCH_METRIC_COLUMNS, "train_accuracy", "test_accuracy"
    )


def tune_categorical_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search 16 tree configurations with categorical wilderness and soil, then refit and test the best."""
    candidates = _run_search(spark, sf_dir, experiments.CATEGORICAL_TREE_SEARCH)
    return candidates.select(*_TREE_SETTINGS, *_SEARCH_METRIC_COLUMNS, "test_accuracy")


def tune_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search four forest configurations on the decoded features, then refit and test the best."""
    candidates = _run_search(spark, sf_dir, experiments.FOREST_SEARCH)
    return candidates.select(
        "min_info_gain", "num_trees", *_SEARCH_METRIC_COLUMNS, "test_accuracy"
    )


def tuning_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank 18 depth and gain configurations for pruning a categorical tree, and report the best model's metrics."""
    holdout = _create_holdout(spark, sf_dir)
    return tuning.tuning_report(
        PRUNING_SEARCH.run(holdout), LABEL, train=holdout.train, test=holdout.test
    )


def model_params(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hyperparameters and tree count of the refitted best model from the ``tuning_report`` search."""
    best_model = PRUNING_SEARCH.run(_create_holdout(spark, sf_dir)).model
    return structure.model_params(best_model).drop("model_id")


def compare_all_classifiers(
    spark: SparkSession, sf_dir: str, *, resume_in: str | None = None
) -> DataFrame:
    """Compare the random baseline, the default tree and the best models of three searches on the same test set.

    Completed stages are saved in ``resume_in`` and reused by later calls. A new directory is used by default.
    """
    return compare_classifiers(
        inputs.cells(spark, sf_dir), resume_in or new_path(spark, "comparison")
    )


def fit_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the default forest on 90% of the cells, and predict class probabilities for every cell."""
    holdout = _create_holdout(spark, sf_dir)
    forest = training.fit_forest(holdout.train, LABEL, DECODED_FEATURES)
    scored = scoring.predict_proba(forest, deduplicate_hashed_rows(holdout.stored))
    split = F.when(holdout.is_test, "test").otherwise("train").alias("split")
    return scored.select(
        "cell_id",
        LABEL,
        split,
        "prediction",
        *scoring.probability_columns(forest, CLASSES),
    )


def train_and_map_new_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a forest on all valid cells, and write predictions for every cell with a new reading."""
    cells = inputs.cells(spark, sf_dir)
    readings = inputs.read_readings(spark, sf_dir)
    predictions = train_and_map(cells, readings, new_path(spark, "cover-map"))
    is_scored = F.col("prediction").isNotNull().alias("scored")
    return predictions.select(
        "cell_id", "reading_id", is_scored, "prediction", "confidence"
    )


def retrain_and_promote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate a challenger forest against the latest saved model and publish the model table.

    The challenger is included only if it outperforms the saved model.
    """
    saved_nodes = read_table(spark, sf_dir, MODEL_TABLE)
    return challenge_saved_model(
        inputs.cells(spark, sf_dir), saved_nodes, new_path(spark, "retraining")
    )


def forest_importance_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank feature importances for a forest trained on all valid rows, with their min and max across trees."""
    cells = build_valid_cells(inputs.cells(spark, sf_dir))
    importances = structure.feature_importances(
        training.fit_forest(cells, LABEL, DECODED_FEATURES)
    )
    row_count = F.lit(cells.count()).cast("bigint").alias("sound_rows")
    return importances.select(
        "feature", row_count, "importance", "tree_min", "tree_max", "rank"
    )


def cross_validate_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run 10-fold cross-validation on the default tree to show how its accuracy varies by fold."""
    cells = build_valid_cells(inputs.cells(spark, sf_dir))
    fold_metrics = validation.cross_validate(
        cells, LABEL, RAW_FEATURES, DEFAULT_TREE, CELL_KEY
    )
    renamed = fold_metrics.withColumnsRenamed(
        {"total_rows": "sound_rows", "test_correct": "correct_rows"}
    )
    return renamed.select(
        "fold",
        "sound_rows",
        "test_rows",
        "correct_rows",
        "test_accuracy",
        "train_accuracy",
    )


def forest_learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the default forest's learning curve at 1%, 10% and 100% of the training rows."""
    holdout = _create_holdout(spark, sf_dir)
    curve = validation.learning_curve(
        holdout.rows, LABEL, DECODED_FEATURES, DEFAULT_FOREST, CELL_KEY, holdout.is_test
    )
    return curve.withColumnRenamed("total_rows", "sound_rows").drop("test_correct")


def forest_on_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and apply the default forest on 64-dimensional embeddings with finite values and 0-based labels."""
    features = FeatureSet(numbered_names("dimension_", EMBEDDING_SIZE))
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_embeddings = inputs.read_embeddings(spark, sf_dir).filter(
        (F.col("label") >= 0) & (F.size("embedding") == EMBEDDING_SIZE) & is_finite
    )
    feature_exprs = (
        f"get(embedding, {index}) AS {name}"
        for index, name in enumerate(features.names)
    )
    vectors = split_rows(
        valid_embeddings.selectExpr("vec_id", "label", *feature_exprs), ["vec_id"]
    )
    forest = training.fit_forest(
        vectors.filter(F.col("split") == "train"), "label", features
    )
    confidence = F.array_max("probability").alias("confidence")
    return scoring.predict_proba(forest, vectors).select(
        "vec_id", "label", "split", "prediction", confidence
    )
