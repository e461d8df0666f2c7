"""Route rows through trees that are too large to broadcast, using one join per tree level."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.values import to_double_array
from coppice.models.routing import BYTES_PER_NODE, PROBABILITY_TOLERANCE
from coppice.models.trees import (
    NODE_KEY,
    TREE_KEY,
    TreeModels,
    is_leaf,
    node_row_count,
    with_paths,
)
from coppice.operators.joins import salted_join
from coppice.sources.workspace import checkpoint, materialize

LEVELS_PER_CHECKPOINT = 8
MAX_BROADCAST_LEVEL_BYTES = 16 * 2**20


def leaves(models: TreeModels, df: DataFrame) -> DataFrame:
    """Return one row per prepared input row and tree, with the fields of ``routing.leaves``."""
    rows = _with_row_id(df)
    return rows.join(_route_to_leaves(models, rows), "_row").withColumnRenamed(
        "node_no", "leaf_no"
    )


def compute_votes(models: TreeModels, df: DataFrame, staged: bool) -> DataFrame:
    """Return one row per prepared input row and ``routing.votes`` entry, with that entry's fields."""
    rows = _with_row_id(df)
    leaf_counts_df = models.nodes.filter(is_leaf()).select(
        *NODE_KEY, "class_counts", node_row_count().alias("rows")
    )
    class_probs = [
        F.col("class_counts")[index] / F.col("rows")
        for index in range(len(models.classes))
    ]
    cumulative_window = Window.partitionBy("_row", "model_id").orderBy("tree_no")
    means_df = salted_join(
        _route_to_leaves(models, rows), leaf_counts_df, NODE_KEY, ["_row"], "left"
    ).select(
        "_row",
        "model_id",
        (F.col("tree_no") + 1).alias("num_trees"),
        F.array(*(F.avg(prob).over(cumulative_window) for prob in class_probs)).alias(
            "mean"
        ),
        F.lead("tree_no").over(cumulative_window).isNull().alias("is_last"),
    )
    votes_df = (
        means_df.filter(F.lit(staged) | F.col("is_last"))
        .withColumn(
            "probability", F.when(F.array_max("mean").isNotNull(), F.col("mean"))
        )
        .withColumn("class_index", _argmax_class("probability"))
    )
    return rows.join(votes_df.drop("mean", "is_last"), "_row")


def contributions(models: TreeModels, df: DataFrame) -> DataFrame:
    """Return one row per prepared input row and model, with the fields of ``routing.contributions``.

    Rows with missing feature values are dropped.
    """
    rows = _with_row_id(df)
    nodes_df = models.nodes.withColumn(
        "shares", F.transform("class_counts", lambda count: count / node_row_count())
    )
    leaf_paths_df = (
        with_paths(nodes_df, ["slot", "shares"])
        .filter(is_leaf())
        .select(*NODE_KEY, "shares", "path")
    )
    model_window = Window.partitionBy("_row", "model_id")
    mean_probs = F.array(
        *(
            F.avg(F.col("shares")[index]).over(model_window)
            for index in range(len(models.classes))
        )
    )
    path_distributions = F.array_append("path.shares", F.col("shares"))
    path_probs = F.col("trail")

    def compute_contribution(slot: int) -> Column:
        deltas = F.transform(
            "path.slot",
            lambda split_slot, i: (path_probs[i + 1] - path_probs[i])
            * (split_slot == slot).cast("int"),
        )
        return F.avg(F.aggregate(deltas, F.lit(0.0), operator.add))

    contributions_df = (
        salted_join(_route_to_leaves(models, rows), leaf_paths_df, NODE_KEY, ["_row"])
        .withColumn("mean", mean_probs)
        .withColumn("class_index", _argmax_class("mean"))
        .withColumn(
            "trail",
            F.transform(
                path_distributions,
                lambda class_probs: class_probs[F.col("class_index")],
            ),
        )
        .groupBy("_row", "model_id", "class_index")
        .agg(
            F.avg(F.element_at(path_probs, -1)).alias("probability"),
            F.avg(path_probs[0]).alias("base_probability"),
            F.array(
                *map(compute_contribution, range(len(models.features.names)))
            ).alias("credits"),
        )
    )
    return rows.join(contributions_df, "_row")


def _argmax_class(probability: str) -> Column:
    """Return the index of the first class within ``PROBABILITY_TOLERANCE`` of the highest probability."""
    is_tied = F.transform(
        probability,
        lambda prob: prob >= F.array_max(probability) - PROBABILITY_TOLERANCE,
    )
    return F.array_position(is_tied, True) - 1


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``_row`` id, checkpointed so that it stays stable across task retries."""
    return checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))


def _inner_nodes_by_depth(models: TreeModels) -> list[tuple[DataFrame, bool]]:
    """Return the internal nodes at each depth and whether they are small enough to broadcast."""
    splits_df = models.paths.filter(~is_leaf())
    size_bytes = F.sum(BYTES_PER_NODE + 8 * F.zeroifnull(F.array_size("left_codes")))
    columns = [*NODE_KEY, "left_no", "right_no", "slot", "threshold", "left_codes"]
    return [
        (
            splits_df.filter(F.col("depth") == depth).select(*columns),
            level_bytes <= MAX_BROADCAST_LEVEL_BYTES,
        )
        for depth, level_bytes in sorted(
            splits_df.groupBy("depth").agg(size_bytes).collect()
        )
    ]


def _route_to_leaves(models: TreeModels, rows: DataFrame) -> DataFrame:
    """Return the leaf ``node_no`` for each ``_row`` and tree, or null if a feature value is missing.

    A row with no matching split at the current level has reached a leaf, and its ``_values`` is set to null. These
    rows are separated out before each shuffle join. The rest are salted to handle skew, since one node may receive
    many of them.
    """
    tree_keys = (
        models.nodes.filter(F.col("node_no") == 0)
        .agg(F.collect_list(F.struct(*TREE_KEY)))
        .scalar()
    )
    is_complete = F.forall("_values", lambda value: value.isNotNull() & ~F.isnan(value))
    features_df = rows.select(
        "_row",
        to_double_array(models.features.names).alias("_values"),
        tree_keys.alias("_trees"),
    )
    initial_df = features_df.select(
        "_row", "_values", F.when(is_complete, 0).alias("node_no"), F.inline("_trees")
    )
    active_df = initial_df.filter("node_no IS NOT NULL")
    finished_dfs = [initial_df.filter("node_no IS NULL")]

    value = F.get("_values", "slot")
    goes_left = F.coalesce(
        value <= F.col("threshold"), F.array_contains("left_codes", value)
    )
    next_node = (
        F.when(goes_left, F.col("left_no"))
        .otherwise(F.coalesce("right_no", "node_no"))
        .alias("node_no")
    )
    values_if_active = F.when(F.col("slot").isNotNull(), F.col("_values")).alias(
        "_values"
    )
    for depth, (level_df, can_broadcast) in enumerate(_inner_nodes_by_depth(models)):
        if depth and (not can_broadcast or depth % LEVELS_PER_CHECKPOINT == 0):
            materialized_df = materialize(active_df, "walk")
            active_df = materialized_df.filter("_values IS NOT NULL")
            finished_dfs.append(materialized_df.filter("_values IS NULL"))
        if can_broadcast:
            joined_df = active_df.join(F.broadcast(level_df), NODE_KEY, "left")
        else:
            joined_df = salted_join(active_df, level_df, NODE_KEY, ["_row"], "left")
        active_df = joined_df.select("_row", values_if_active, *TREE_KEY, next_node)
    return materialize(
        reduce(DataFrame.unionByName, finished_dfs, active_df).drop("_values"), "walk"
    )
