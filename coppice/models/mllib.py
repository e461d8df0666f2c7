"""Prepare training data for MLlib tree classifiers and convert the fitted trees to a node table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.values import array_literal
from coppice.models.settings import Settings
from coppice.operators.categories import CategoryIndex

# Above this depth, cache each row's node ID between passes instead of serializing the trees with every task.
MAX_DEPTH_WITHOUT_NODE_CACHE = 8

# The fields read from MLlib's saved nodes. An explicit schema avoids one schema inference job per fit.
SAVED_NODE_SCHEMA = (
    "id int, impurityStats array<double>, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"
)


def with_class_index(
    rows: DataFrame, label: str, classes: Sequence, output: str
) -> DataFrame:
    """Add a column with the label encoded as its index in ``classes``, as MLlib requires."""
    class_array = array_literal(
        classes, f"array<{rows.schema[label].dataType.simpleString()}>"
    )
    class_index = (F.array_position(class_array, F.col(label)) - 1).cast("double")
    return rows.select(
        "*", class_index.alias(output, metadata=_nominal_metadata(max(2, len(classes))))
    )


def with_vector(
    rows: DataFrame, features: Sequence[str], category_index: CategoryIndex, output: str
) -> DataFrame:
    """Add a feature vector column, with categorical features index-encoded and marked as nominal."""
    encoded_names = {
        name: f"{output}_slot_{features.index(name)}" for name in category_index.values
    }
    encoded_cols = (
        category_index.encode(name).alias(
            encoded_names[name], metadata=_nominal_metadata(len(categories))
        )
        for name, categories in category_index.values.items()
    )
    assembler = VectorAssembler(
        inputCols=[encoded_names.get(name, name) for name in features], outputCol=output
    )
    return assembler.transform(rows.select("*", *encoded_cols)).drop(
        *encoded_names.values()
    )


def _nominal_metadata(num_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


class FitResult(NamedTuple):
    """The result of one MLlib fit: nodes in MLlib's saved format plus ``tree_no``, and the model's parameters."""

    nodes: DataFrame
    params: dict[str, object]


def derive_fit_seed(seed: int, tree_range: range) -> int:
    """Derive the seed for a range of trees. MLlib adds the partition index to it, so seeds must be widely spaced."""
    return seed ^ (tree_range.start << 32)


def sample_for_bin_edges(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return the sample MLlib uses to compute bin edges for this seed. Only the JVM RDD sampler reproduces it."""
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def _build_estimator(
    settings: Settings, tree_range: range, seed: int
) -> DecisionTreeClassifier | RandomForestClassifier:
    common_params = {
        "impurity": settings.impurity,
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "minInfoGain": settings.min_info_gain,
        "maxMemoryInMB": settings.max_memory_mb,
        "cacheNodeIds": settings.max_depth > MAX_DEPTH_WITHOUT_NODE_CACHE,
        "seed": derive_fit_seed(seed, tree_range),
    }
    if not settings.is_forest:
        return DecisionTreeClassifier(**common_params)
    is_random = settings.num_trees > 1
    subset_strategy = "sqrt" if is_random else "all"
    return RandomForestClassifier(
        numTrees=len(tree_range),
        bootstrap=is_random,
        featureSubsetStrategy=subset_strategy,
        **common_params,
    )


def fit_trees(
    train_df: DataFrame, settings: Settings, tree_range: range, seed: int, path: str
) -> FitResult:
    """Fit a range of a model's trees. The model is saved because MLlib exposes node data to Python no other way."""
    spark = train_df.sparkSession
    model = _build_estimator(settings, tree_range, seed).fit(train_df)
    model.write().session(spark).save(path)
    params = {param.name: value for param, value in model.extractParamMap().items()}
    select_exprs = (
        [f"treeID + {tree_range.start} AS tree_no", "nodeData.*"]
        if settings.is_forest
        else ["0 AS tree_no", "*"]
    )
    schema = (
        f"treeID int, nodeData struct<{SAVED_NODE_SCHEMA}>"
        if settings.is_forest
        else SAVED_NODE_SCHEMA
    )
    return FitResult(
        spark.read.schema(schema).parquet(f"{path}/data").selectExpr(*select_exprs),
        params,
    )


def estimator_params(
    settings: Settings, tree_range: range, seed: int
) -> dict[str, object]:
    """Return the MLlib estimator parameters for these trees, so all models report parameters consistently."""
    return {
        param.name: value
        for param, value in _build_estimator(settings, tree_range, seed)
        .extractParamMap()
        .items()
    }


def model_params(
    fit_params: Sequence[dict[str, object]], partitions: int
) -> dict[str, object]:
    """Combine per-fit parameters for a model, adding each fit's tree count and seed and the input partition count."""
    tree_counts = [params.get("numTrees", 1) for params in fit_params]
    seeds = [params["seed"] for params in fit_params]
    return fit_params[0] | {
        "numTrees": sum(tree_counts),
        "fitTrees": tree_counts,
        "fitSeeds": seeds,
        "numPartitions": partitions,
    }


def to_node_table(
    saved_nodes_df: DataFrame,
    classes: Sequence,
    features: Sequence[str],
    category_index: CategoryIndex,
) -> DataFrame:
    """Convert saved nodes with a ``model_id`` to ``NODE_SCHEMA``, decoding category indices to their values.

    A bootstrap sample of a tiny table may be empty. The resulting tree gets a count of 1 per class, so it favors none.
    """
    class_counts = F.slice("impurityStats", 1, len(classes)).cast("array<bigint>")
    slot = F.col("split.featureIndex")
    split_values = F.col("split.leftCategoriesOrThreshold")
    is_categorical = F.col("split.numCategories") > 0
    category_values = array_literal(
        [category_index.values.get(name, []) for name in features],
        "array<array<double>>",
    )
    left_codes = F.sort_array(
        F.transform(
            split_values, lambda index: category_values[slot][index.cast("int")]
        )
    )
    return saved_nodes_df.select(
        F.col("model_id").cast("bigint"),
        "tree_no",
        F.col("id").alias("node_no"),
        F.col("leftChild").alias("left_no"),
        F.col("rightChild").alias("right_no"),
        slot.alias("slot"),
        F.when(~is_categorical, F.get(split_values, 0)).alias("threshold"),
        F.when(is_categorical, left_codes).alias("left_codes"),
        F.greatest("gain", F.lit(0.0)).alias("gain"),
        F.when(F.array_max(class_counts) > 0, class_counts)
        .otherwise(F.array_repeat(F.lit(1), len(classes)))
        .alias("class_counts"),
    )
