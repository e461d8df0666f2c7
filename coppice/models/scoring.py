"""Score DataFrames with tree models.

Models within the broadcast limit are scored map-side, without a shuffle (``routing``). Larger models
are scored by joining to the distributed node table (``join_routing``). Both produce the same results.
Rows with a null or NaN feature are retained with a null prediction.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.values import quoted
from coppice.models import join_routing, routing
from coppice.models.trees import TreeModels

RESERVED_COLUMNS = {
    "model_id",
    "tree_no",
    "leaf_no",
    "num_trees",
    "class_index",
    "prediction",
    "probability",
}
EXPLANATION_COLUMNS = {"base_probability", "credits", "slot", "feature", "contribution"}

# Contributions below this magnitude are floating-point error from terms that cancel out.
CONTRIBUTION_TOLERANCE = 1e-9


def predict(models: TreeModels, df: DataFrame) -> DataFrame:
    """Return one row per input row and model, with ``model_id`` and ``prediction``. No label column is required.

    The prediction is the most probable class. Ties resolve to the lowest class.
    """
    return _vote(models, df, staged=False, with_probability=False).drop("num_trees")


def predict_proba(models: TreeModels, df: DataFrame) -> DataFrame:
    """Like ``predict``, plus ``probability``: the leaf class probabilities averaged over the trees, in class order."""
    return _vote(models, df, staged=False, with_probability=True).drop("num_trees")


def predict_staged(models: TreeModels, df: DataFrame) -> DataFrame:
    """Like ``predict``, but with one prediction per ensemble size, using the model's first ``num_trees`` trees."""
    return _vote(models, df, staged=True, with_probability=False)


def probability_columns(models: TreeModels, classes: Sequence) -> list[Column]:
    """Expand ``probability`` into one ``prob_<class>`` column per given class. Classes unseen in training get 0."""
    probability = F.col("probability")
    probability_by_class = {
        label: probability[index] for index, label in enumerate(models.classes)
    }
    return [
        probability_by_class.get(label, F.when(probability.isNotNull(), 0.0)).alias(
            f"prob_{label}"
        )
        for label in classes
    ]


def reach_leaves(models: TreeModels, df: DataFrame) -> DataFrame:
    """Return one row per input row and tree, with ``model_id``, ``tree_no`` and the assigned ``leaf_no``."""
    prepared_df = _prepare_features(models, df)
    if models.broadcast is None:
        leaves_df = join_routing.leaves(models, prepared_df)
    else:
        leaves_df = _route_in_tasks(
            models,
            prepared_df,
            routing.leaves,
            "model_id bigint, tree_no int, leaf_no int",
        )
    return leaves_df.selectExpr(
        *map(quoted, df.columns), "model_id", "tree_no", "leaf_no"
    )


def feature_contributions(
    models: TreeModels, df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Compute each feature's contribution to the predicted class probability, per complete row and model.

    Each split on a row's decision path attributes the change in that probability to its feature. ``contribution`` is
    the feature's total, averaged over the trees. A row's contributions plus ``base_probability``, the class's mean
    probability at the roots, sum to its ``probability``. The output also includes ``passthrough_cols`` and
    ``model_id, feature, prediction``.
    """
    required_cols = dict.fromkeys([*passthrough_cols, *models.features.names])
    projected_df = models.features.prepare(df).selectExpr(*map(quoted, required_cols))
    prepared_df = _prepare_features(
        models, projected_df, RESERVED_COLUMNS | EXPLANATION_COLUMNS
    )
    if models.broadcast is None:
        contributions_df = join_routing.contributions(models, prepared_df)
    else:
        output_schema = "model_id bigint, class_index int, probability double, base_probability double, credits array<double>"
        contributions_df = _route_in_tasks(
            models, prepared_df, routing.contributions, output_schema
        ).filter("class_index IS NOT NULL")
    contribution = F.col("contribution")
    return contributions_df.select(
        "*", F.posexplode("credits").alias("slot", "contribution")
    ).select(
        *map(quoted, passthrough_cols),
        "model_id",
        models.feature_at(F.col("slot")).alias("feature"),
        models.class_at(F.col("class_index")).alias("prediction"),
        "probability",
        "base_probability",
        F.when(F.abs(contribution) < CONTRIBUTION_TOLERANCE, 0.0)
        .otherwise(contribution)
        .alias("contribution"),
    )


def _vote(
    models: TreeModels, df: DataFrame, staged: bool, with_probability: bool
) -> DataFrame:
    prepared_df = _prepare_features(models, df)
    if models.broadcast is None:
        votes_df = join_routing.compute_votes(models, prepared_df, staged)
    else:
        output_schema = "model_id bigint, num_trees int, class_index int"
        output_schema += ", probability array<double>" if with_probability else ""
        route_fn = partial(
            routing.votes, staged=staged, with_probability=with_probability
        )
        votes_df = _route_in_tasks(models, prepared_df, route_fn, output_schema)
    output_cols = [
        "model_id",
        "num_trees",
        "prediction",
        *(["probability"] if with_probability else []),
    ]
    predictions_df = votes_df.withColumn(
        "prediction", models.class_at(F.col("class_index"))
    )
    return predictions_df.selectExpr(*map(quoted, df.columns), *output_cols)


def _prepare_features(
    models: TreeModels, df: DataFrame, reserved_cols: set[str] = RESERVED_COLUMNS
) -> DataFrame:
    if conflicting_cols := reserved_cols.intersection(df.columns):
        raise ValueError(
            f"Drop or rename these columns before scoring: {sorted(conflicting_cols)}"
        )
    return models.features.prepare(df)


def _route_in_tasks(
    models: TreeModels, df: DataFrame, route_fn: Callable, output_schema: str
) -> DataFrame:
    """Apply ``route_fn`` as an Arrow UDF and explode its result into one row per struct.

    Only features used in splits are sent to Python. The rest share one placeholder column, null if any is missing.
    """
    broadcast_trees = models.broadcast
    feature_exprs = [f"double({quoted(name)})" for name in models.features.names]
    udf_inputs = [
        expr for slot, expr in enumerate(feature_exprs) if slot in models.tested_slots
    ]
    input_indices = [
        udf_inputs.index(expr) if expr in udf_inputs else -1 for expr in feature_exprs
    ]
    if missing_checks := [
        f"isnan(coalesce({expr}, double('NaN')))"
        for expr in feature_exprs
        if expr not in udf_inputs
    ]:
        udf_inputs.append(f"if({' OR '.join(missing_checks)}, NULL, 0D)")
    route_udf = F.arrow_udf(
        lambda *columns: route_fn(
            broadcast_trees.value, tuple(columns[index] for index in input_indices)
        ),
        f"array<struct<{output_schema}>>",
    )
    return df.select("*", F.inline(route_udf(*map(F.expr, udf_inputs))))
