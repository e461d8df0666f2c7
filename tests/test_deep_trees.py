from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from coppice.models import deep_trees, training, trees
from coppice.models.features import FeatureSet
from coppice.models.settings import DEFAULT_FOREST, Settings, settings_grid
from tests.support import rows

FEATURES = FeatureSet(["height", "girth", "site", "soil", "shaded"], max_categories=15)


@pytest.fixture(scope="module")
def plants(spark):
    """Training data noisy enough for deep trees, with continuous, binary and low/high-cardinality categorical features."""
    features_df = spark.range(3000, numPartitions=3).selectExpr(
        "id",
        "pmod(hash(id, 1), 500) - 100 AS height",
        "pmod(hash(id, 2), 50) / 4 AS girth",
        "id % 5 * 10 - 10 AS site",
        "pmod(hash(id, 3), 14) AS soil",
        "int(pmod(hash(id, 4), 6) = 0) AS shaded",
    )
    label_expr = """CASE WHEN pmod(hash(id, 5), 4) = 0 THEN id % 3 WHEN site IN (-10, 20) AND shaded = 0 THEN 0
                   WHEN height > 200 OR soil % 4 = 1 THEN 1 ELSE 2 END"""
    return features_df.withColumn("kind", F.expr(label_expr))


def _count_spark_jobs(spark, job_group, action) -> int:
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_spark_job_count_does_not_scale_with_tree_depth(spark, plants):
    def count_jobs(depth):
        settings = replace(
            DEFAULT_FOREST, max_depth=depth, num_trees=2, max_memory_mb=1
        )
        return _count_spark_jobs(
            spark,
            f"depth-{depth}",
            lambda: training.fit_models(plants, "kind", FEATURES, [settings]),
        )

    assert count_jobs(20) <= count_jobs(9) + 2


@pytest.mark.parametrize(
    ("classes", "features"),
    [(3, FEATURES), (2, FEATURES), (3, FeatureSet(FEATURES.columns))],
)
def test_deep_tree_matches_mllib(plants, monkeypatch, classes, features):
    df = plants.filter(F.col("kind") < classes)
    grid = [
        *settings_grid(Settings(max_depth=11), impurity=["gini", "entropy"]),
        Settings("gini", 11, 300, 0.01),
    ]
    monkeypatch.setattr(deep_trees, "MAX_BRANCH_COUNTS", 2_000)
    models = training.fit_models(df, "kind", features, grid)
    monkeypatch.setattr(training, "MAX_SHALLOW_DEPTH", 30)
    mllib_models = training.fit_models(df, "kind", features, grid)

    assert rows(models.nodes.drop("gain")) == rows(mllib_models.nodes.drop("gain"))
    assert [row[-2] for row in rows(models.nodes)] == pytest.approx(
        [row[-2] for row in rows(mllib_models.nodes)]
    )
    assert models.params == mllib_models.params


def test_deep_forest_depends_on_seed_but_not_partitioning_or_branch_size(
    plants, monkeypatch
):
    def fit_forest_nodes(df, seed):
        return rows(training.fit_forest(df, "kind", FEATURES, seed, num_trees=3).nodes)

    nodes = fit_forest_nodes(plants, seed=1)
    assert nodes != fit_forest_nodes(plants, seed=2)
    root_class_counts = {
        tuple(counts) for _, _, node_no, *_, counts in nodes if node_no == 0
    }
    assert len(root_class_counts) == 3 and all(
        2_800 < sum(counts) < 3_200 for counts in root_class_counts
    )
    monkeypatch.setattr(deep_trees, "MAX_BRANCH_COUNTS", 1_500)
    assert nodes == fit_forest_nodes(
        plants.orderBy(F.desc("girth")).repartition(5), seed=1
    )


def test_bin_edges_match_mllib_on_large_table(spark, monkeypatch):
    df = spark.range(24_000).selectExpr(
        "pmod(hash(id, 1), 5000) - 900 AS height",
        "pmod(hash(id, 2), 70) AS girth",
        "1 + id % 2 AS age",
        "id % 3 kind",
    )
    features = FeatureSet(["height", "girth", "age"])
    model = training.fit_tree(df, "kind", features, max_depth=9, max_bins=40)
    monkeypatch.setattr(training, "MAX_SHALLOW_DEPTH", 30)
    mllib_model = training.fit_tree(df, "kind", features, max_depth=9, max_bins=40)
    assert rows(model.nodes.drop("gain")) == rows(mllib_model.nodes.drop("gain"))
