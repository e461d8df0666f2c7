from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from coppice.models import scoring, structure, training
from coppice.models.features import FeatureSet
from coppice.models.settings import DEFAULT_FOREST, Settings
from coppice.models.trees import TreeModels
from tests.support import assert_same_table, rows

FEATURES = FeatureSet(["height", "girth", "site"], max_categories=10)


@pytest.fixture(scope="module")
def plants(spark):
    """Return a noisy dataset with a custom schema, where `site` is an unordered categorical feature."""
    features_df = spark.range(1500).selectExpr(
        "id",
        "pmod(hash(id, 1), 100) AS height",
        "pmod(hash(id, 2), 50) / 4 AS girth",
        "id % 5 * 10 - 10 AS site",
    )
    label_expr = "CASE WHEN id % 13 = 0 THEN id % 3 WHEN site IN (-10, 20) THEN 0 WHEN height > 60 THEN 1 ELSE 2 END"
    return features_df.withColumn("kind", F.expr(label_expr).cast("double"))


def test_fitted_tree_matches_mllib_pipeline(plants):
    stages = [
        VectorAssembler(inputCols=FEATURES.names, outputCol="raw"),
        VectorIndexer(inputCol="raw", outputCol="features", maxCategories=10),
        DecisionTreeClassifier(labelCol="kind", maxDepth=6),
    ]
    mllib_model = Pipeline(stages=stages).fit(plants)
    tree = training.fit_tree(plants, "kind", FEATURES, max_depth=6)

    expected = mllib_model.transform(plants).select(
        "id", "prediction", vector_to_array("probability").alias("probability")
    )
    assert_same_table(
        scoring.predict_proba(tree, plants.drop("kind")).select(expected.columns),
        expected.toArrow(),
    )
    importances = dict(
        rows(structure.feature_importances(tree).select("feature", "importance"))
    )
    assert importances == pytest.approx(
        dict(zip(FEATURES.names, mllib_model.stages[-1].featureImportances))
    )


def test_forest_depends_on_seed_but_not_row_order_or_partitioning(plants):
    def fit_nodes(df, seed):
        return rows(
            training.fit_forest(
                df, "kind", FEATURES, seed, max_depth=3, num_trees=4
            ).nodes
        )

    forest_nodes = fit_nodes(plants, seed=1)
    assert forest_nodes == fit_nodes(
        plants.orderBy(F.desc("girth")).repartition(3), seed=1
    )
    assert forest_nodes != fit_nodes(plants, seed=2)
    root_counts = {
        tree_no: tuple(counts)
        for _, tree_no, node_no, *_, counts in forest_nodes
        if node_no == 0
    }
    assert list(root_counts) == [0, 1, 2, 3] and len(set(root_counts.values())) == 4


def test_sequential_and_concurrent_fits_give_the_same_models(plants):
    def fit_nodes(settings, **options):
        return rows(
            training.fit_models(plants, "kind", FEATURES, settings, **options)
            .only(0)
            .nodes
        )

    forest_settings = Settings(max_depth=3, num_trees=5)
    assert fit_nodes([forest_settings], fits_at_once=1) == fit_nodes(
        [forest_settings, Settings()], fits_at_once=8
    )


def test_duplicate_rows_are_all_counted_and_do_not_skew_partitions(spark, plants):
    df = plants.union(spark.range(10_001).selectExpr("0L", "1L", "1D", "0L", "2D"))
    assert (
        sum(
            training.fit_tree(df, "kind", FEATURES, max_depth=0)
            .nodes.first()
            .class_counts
        )
        == df.count()
    )
    partition_sizes = (
        training._repartition_deterministically(df, 4, seed=1)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes.collect()) < 0.3 * df.count()


def test_single_class_produces_single_leaf(plants):
    tree = training.fit_tree(plants.filter("kind = 1"), "kind", FEATURES)
    assert rows(
        scoring.predict_proba(tree, plants)
        .select("prediction", "probability")
        .distinct()
    ) == [(1.0, [1.0])]


def test_invalid_training_input_is_rejected(plants):
    for column in ("kind", "height"):
        with pytest.raises(ValueError, match="lack kind or a feature"):
            training.fit_tree(
                plants.withColumn(column, F.nullif(column, F.lit(1))), "kind", FEATURES
            )
    with pytest.raises(ValueError, match="impurity"):
        training.fit_tree(plants, "kind", FEATURES, impurity="variance")
    with pytest.raises(ValueError, match="class label"):
        training.fit_models(plants, "id", FEATURES, [Settings()], max_classes=1_000)
    with pytest.raises(ValueError, match="site has 5 categories"):
        training.fit_tree(plants, "kind", FEATURES, max_bins=4)


def test_high_cardinality_labels_are_supported(plants):
    assert (
        len(
            training.fit_tree(plants, "id", FeatureSet(["height"]), max_depth=1).classes
        )
        == 1_500
    )


def test_reported_params_match_training_settings(plants):
    settings = [
        replace(DEFAULT_FOREST, max_depth=1, num_trees=num_trees, max_memory_mb=9_000)
        for num_trees in (3, 1)
    ]
    forest_params, tree_params = training.fit_models(
        plants, "kind", FEATURES, settings, seed=7
    ).params.values()
    assert (
        forest_params["numTrees"],
        forest_params["fitTrees"],
        forest_params["fitSeeds"],
    ) == (3, [2, 1], [7, 7 + (2 << 32)])
    assert (
        forest_params["maxMemoryInMB"],
        forest_params["numPartitions"],
        forest_params["featureSubsetStrategy"],
    ) == (9_000, 2, "sqrt")
    assert (
        tree_params["numTrees"],
        tree_params["bootstrap"],
        tree_params["featureSubsetStrategy"],
    ) == (1, False, "all")


def test_tree_with_empty_bootstrap_sample_is_ignored_in_scoring(spark):
    two_rows = spark.sql("FROM VALUES (1, 1), (2, 2) AS plants(height, kind)")
    forest = training.fit_forest(
        two_rows, "kind", FeatureSet(["height"]), num_trees=20, trees_per_fit=20
    )
    assert dict(forest.nodes.dtypes)["class_counts"] == "array<bigint>"
    probability_sums = [
        sum(row.probability)
        for row in scoring.predict_proba(forest, two_rows).collect()
    ]
    assert probability_sums == pytest.approx([1, 1])
