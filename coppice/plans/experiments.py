"""Experiment stages: a default decision tree and three hyperparameter searches. Each can also run standalone."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.draws import DEFAULT_SEED
from coppice.landcover import (
    CLASSES,
    DECODED_FEATURES,
    ONE_HOT_GROUPS,
    LABEL,
    RAW_FEATURES,
    SOIL_COLUMNS,
    WILDERNESS_COLUMNS,
)
from coppice.models.features import FeatureSet
from coppice.models.scoring import predict, predict_proba
from coppice.models.settings import DEFAULT_TREE, FOREST_GRID, TREE_GRID, Settings
from coppice.models.structure import feature_importances, tree_outline
from coppice.models.training import fit_tree
from coppice.models.trees import TreeModels
from coppice.models.tuning import Search, tune, tuning_report
from coppice.operators.categories import MAX_CATEGORIES
from coppice.operators.columns import assemble_features
from coppice.operators.metrics import confusion_matrix, weighted_f1
from coppice.operators.sampling import ROW_HASH
from coppice.plans.holdout import Holdout
from coppice.plans.report import PREVIEW_ROWS, Report, publishing
from coppice.sources.workspace import write_table


@dataclass(frozen=True)
class SearchPlan:
    """Configuration for a grid search. ``name`` labels its results and is used as its output folder name.

    If ``checks_overfitting`` is set, the best model is also evaluated on the training set, which takes a full pass.
    """

    name: str
    features: FeatureSet
    grid: tuple[Settings, ...]
    checks_overfitting: bool = False

    def with_settings(self, **overrides) -> "SearchPlan":
        """Return a copy of this plan with the given hyperparameters overridden in every candidate."""
        return replace(
            self, grid=tuple(replace(candidate, **overrides) for candidate in self.grid)
        )

    def run(self, holdout: Holdout, seed: int = DEFAULT_SEED) -> Search:
        """Select hyperparameters on the validation set and refit on all training rows. The test set is not used."""
        return tune(
            holdout.train, LABEL, self.features, self.grid, holdout.is_validation, seed
        )


class SearchResult(NamedTuple):
    """A completed search, its ``tuning_report``, and the test set scored by the best model."""

    search: Search
    candidates: DataFrame
    scored_test_rows: DataFrame


INDEXED_FEATURES = replace(DECODED_FEATURES, max_categories=MAX_CATEGORIES)

TREE_SEARCH = SearchPlan("tuned_tree", RAW_FEATURES, TREE_GRID, checks_overfitting=True)
CATEGORICAL_TREE_SEARCH = SearchPlan("categorical_tree", INDEXED_FEATURES, TREE_GRID)
FOREST_SEARCH = SearchPlan("forest", INDEXED_FEATURES, FOREST_GRID)
SEARCHES = (TREE_SEARCH, CATEGORICAL_TREE_SEARCH, FOREST_SEARCH)


def publish_model(model: TreeModels, report: Report, folder: str) -> None:
    """Save a model and its ranked feature ``importances``, and report the importances and hyperparameters."""
    model.save(folder)
    for params in model.params.values():
        report.rows("Settings", ["param", "value"], sorted(params.items()))
    importances_df = write_table(feature_importances(model), f"{folder}/importances")
    report.table(
        "Feature importances",
        importances_df.select("rank", "feature", "importance").orderBy("rank"),
    )


def run_simple_tree_stage(holdout: Holdout, report: Report, seed: int) -> DataFrame:
    """Fit the default tree on the raw features and evaluate it on the training set.

    Returns one row per class with its total ``class_rows``, its ``test_rows``, its row of the confusion
    matrix, and the tree's overall ``accuracy`` and ``weighted_f1``.
    """
    folder = f"{report.folder}/simple_tree"
    vectors_df = assemble_features(holdout.train, RAW_FEATURES.names)
    report.table("Feature vectors", vectors_df.select("features"), PREVIEW_ROWS)
    tree = fit_tree(holdout.train, LABEL, RAW_FEATURES, seed)
    publish_model(tree, report, f"{folder}/model")
    max_nodes = 2 ** (DEFAULT_TREE.max_depth + 1)
    report.listing(
        "Rules", "\n".join(line.text for line in tree_outline(tree).take(max_nodes))
    )

    scored_df = predict_proba(tree, holdout.train).drop(
        "model_id", ROW_HASH, *RAW_FEATURES.names, *ONE_HOT_GROUPS
    )
    scored_df = write_table(scored_df, f"{folder}/scored_training_rows")
    report.table(
        f"Probabilities of the classes {list(tree.classes)}", scored_df, PREVIEW_ROWS
    )
    metrics = weighted_f1(scored_df, LABEL).drop("judged_rows").first().asDict()
    report.rows("Quality on the training rows", ["metric", "value"], metrics.items())

    class_counts_df = holdout.rows.groupBy(LABEL).agg(
        F.count("*").alias("class_rows"), F.count_if(holdout.is_test).alias("test_rows")
    )
    matrix_df = class_counts_df.join(
        confusion_matrix(scored_df, LABEL, CLASSES).drop("pred_other"), LABEL, "left"
    ).fillna(0)
    matrix_df = write_table(matrix_df, f"{folder}/confusion_matrix")
    report.table("Confusion matrix of the training rows", matrix_df.orderBy(LABEL))
    return matrix_df.withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def run_search_stage(
    holdout: Holdout, plan: SearchPlan, report: Report, seed: int
) -> SearchResult:
    """Run a grid search, save the best model, and score the test set once using only its features."""
    folder = f"{report.folder}/{plan.name}"
    search = plan.run(holdout, seed)
    scored_df = predict(search.model, holdout.test).drop(
        "model_id", ROW_HASH, *WILDERNESS_COLUMNS, *SOIL_COLUMNS
    )
    scored_df = write_table(scored_df, f"{folder}/test_predictions")
    train_kwargs = {"train": holdout.train} if plan.checks_overfitting else {}
    candidates_df = write_table(
        tuning_report(search, LABEL, **train_kwargs, test=scored_df),
        f"{folder}/candidates",
    )
    report.table("Candidates", candidates_df.orderBy("rank"))
    publish_model(search.model, report, f"{folder}/model")
    report.table("Predictions for the test rows", scored_df.drop(LABEL), PREVIEW_ROWS)
    return SearchResult(search, candidates_df, scored_df)


def run_simple_tree(
    cells: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run ``run_simple_tree_stage`` as a standalone job on labelled cells."""
    with publishing(
        cells.sparkSession, output, "Default decision tree"
    ) as report, report.stage("Tree"):
        return run_simple_tree_stage(Holdout.draw(cells, seed=seed), report, seed)


def run_search(
    cells: DataFrame, plan: SearchPlan, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run ``run_search_stage`` as a standalone job on labelled cells, and return the candidates with split sizes."""
    with publishing(
        cells.sparkSession, output, f"Search for settings: {plan.name}"
    ) as report:
        with report.stage("Split"):
            holdout = Holdout.draw(cells, seed=seed)
            report.rows("Rows", ["part", "rows"], holdout.sizes.items())
        with report.stage("Search"):
            candidates_df = run_search_stage(holdout, plan, report, seed).candidates
    return holdout.with_sizes(candidates_df)
