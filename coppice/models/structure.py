"""Summary statistics, decision rules and feature importances, derived from a model's node table alone."""

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.values import array_literal, quoted
from coppice.models.trees import (
    ANCESTRY_COLUMNS,
    TREE_KEY,
    TreeModels,
    is_leaf,
    node_row_count,
)
from coppice.sources.tables import create_small_table
from coppice.sources.workspace import materialize


def model_summary(models: TreeModels) -> DataFrame:
    """Return ``num_trees, nodes, leaves, max_depth, mean_leaf_depth, features_used`` for each model."""
    return models.paths.groupBy("model_id").agg(
        F.count_if(F.col("node_no") == 0).cast("int").alias("num_trees"),
        F.count("*").alias("nodes"),
        F.count_if(is_leaf()).alias("leaves"),
        F.max("depth").alias("max_depth"),
        F.avg(F.when(is_leaf(), F.col("depth"))).alias("mean_leaf_depth"),
        F.size(F.collect_set(F.when(~is_leaf(), F.col("slot")))).alias("features_used"),
    )


def model_params(models: TreeModels) -> DataFrame:
    """Return the models' training parameters as ``model_id, param, value`` rows."""
    rows = [
        (model_id, param, str(value))
        for model_id, params in models.params.items()
        for param, value in sorted(params.items())
    ]
    return create_small_table(
        models.nodes.sparkSession, rows, "model_id bigint, param string, value string"
    )


def feature_importances(models: TreeModels) -> DataFrame:
    """Rank each model's features by their share of the total impurity decrease.

    Each split contributes its gain times its training row count. ``importance`` is the mean share across trees with
    nonzero gain, and ``tree_min`` and ``tree_max`` give the range. Ties are broken by feature name, descending.
    """
    weights = models.nodes.groupBy(*TREE_KEY, "slot").agg(
        F.sum(F.col("gain") * node_row_count()).alias("weight")
    )
    trees = weights.groupBy(*TREE_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "weight"))).alias("weights"),
        F.sum("weight").alias("tree_weight"),
    )
    share = F.try_divide(
        F.zeroifnull(F.try_element_at("weights", "slot")), "tree_weight"
    )
    rank_window = Window.partitionBy("model_id").orderBy(
        F.desc("importance"), F.desc("feature")
    )
    return (
        trees.select(
            "*",
            F.posexplode(array_literal(models.features.names)).alias("slot", "feature"),
        )
        .groupBy("model_id", "feature")
        .agg(
            F.avg(share).alias("importance"),
            F.min(share).alias("tree_min"),
            F.max(share).alias("tree_max"),
        )
        .fillna(0.0, ["importance", "tree_min", "tree_max"])
        .withColumn("rank", F.row_number().over(rank_window))
    )


def tree_rules(models: TreeModels) -> DataFrame:
    """Return the conditions on each leaf's decision path, merged into one row per feature slot.

    A continuous value must be greater than ``above`` and at most ``up_to``. A category must be in the
    sorted list ``one_of`` or, if its possible values aren't known, not in ``none_of``. Conditions
    that don't apply are null, and a tree with no splits produces one row with a null ``slot``.
    """
    code_ranges = [
        list(range(-1, len(group))) for group in models.features.groups.values()
    ]
    domain = F.get(
        array_literal(code_ranges, "array<array<double>>"),
        F.col("slot") - len(models.features.columns),
    )
    went_left = F.col("went_left")
    codes = F.col("left_codes")
    threshold = F.col("threshold")
    leaf_columns = [*TREE_KEY, F.col("node_no").alias("leaf_no"), "depth", "prediction"]
    merged = (
        models.paths.filter(is_leaf())
        .select(*leaf_columns, F.inline_outer("path"))
        .groupBy(*TREE_KEY, "leaf_no", "slot", "depth", "prediction")
        .agg(
            F.max(F.when(~went_left, threshold)).alias("above"),
            F.min(F.when(went_left, threshold)).alias("up_to"),
            F.collect_list(F.when(went_left, codes)).alias("required"),
            F.array_distinct(
                F.flatten(F.collect_list(F.when(~went_left, codes)))
            ).alias("excluded"),
        )
    )
    allowed = F.aggregate(
        "required", F.coalesce(domain, F.get("required", 0)), F.array_intersect
    )
    has_only_exclusions = F.col("one_of").isNull() & (F.size("excluded") > 0)
    return (
        merged.withColumn("one_of", F.sort_array(F.array_except(allowed, "excluded")))
        .withColumn("none_of", F.when(has_only_exclusions, F.sort_array("excluded")))
        .drop("required", "excluded")
    )


def rule_predicates(models: TreeModels) -> DataFrame:
    """Return one Spark SQL ``predicate`` per leaf. A row with no missing features matches exactly one per tree."""
    name = F.get(
        array_literal([quoted(feature) for feature in models.features.names]), "slot"
    )
    condition = F.concat_ws(
        " AND ",
        F.concat(name, F.lit(" > "), F.col("above").cast("string")),
        F.concat(name, F.lit(" <= "), F.col("up_to").cast("string")),
        F.when(F.size("one_of") == 0, "false").otherwise(
            F.concat(name, F.lit(" IN "), _to_sql_list(F.col("one_of")))
        ),
        F.concat(name, F.lit(" NOT IN "), _to_sql_list(F.col("none_of"))),
    )
    conditions = F.sort_array(F.collect_list(F.nullif(condition, F.lit(""))))
    predicate = F.coalesce(
        F.nullif(F.array_join(conditions, " AND "), F.lit("")), F.lit("true")
    )
    return (
        tree_rules(models)
        .groupBy(*TREE_KEY, "leaf_no", "prediction")
        .agg(predicate.alias("predicate"))
    )


def tree_outline(models: TreeModels) -> DataFrame:
    """Render the trees as indented if/else text, one line per row: ``model_id, tree_no, turns, text``.

    ``turns`` encodes the path from the root to the node as a string of L and R. Sort by it to get display order.
    """
    step = F.try_element_at("path", F.lit(-1))
    condition = F.coalesce(
        F.concat(F.lit(" <= "), step["threshold"].cast("string")),
        F.concat(F.lit(" in "), _to_sql_list(step["left_codes"])),
    )
    branch = F.when(
        step["went_left"],
        F.concat(F.lit("if "), models.feature_at(step["slot"]), condition, F.lit(":")),
    )
    leaf_text = F.when(
        is_leaf(),
        F.format_string("predict %s (%d rows)", "prediction", node_row_count()),
    )
    text = F.concat_ws(" ", branch.when(~step["went_left"], "else:"), leaf_text)
    turns = F.array_join(
        F.transform(
            "path.went_left", lambda went_left: F.when(went_left, "L").otherwise("R")
        ),
        "",
    )
    return (
        models.paths.filter(text != "")
        .select(
            *TREE_KEY,
            turns.alias("turns"),
            F.concat(F.repeat(F.lit("  "), F.col("depth") - 1), text).alias("text"),
        )
        .orderBy(*TREE_KEY, "turns")
    )


def heap_numbered_nodes(models: TreeModels) -> DataFrame:
    """Return the nodes with feature names, renumbered so that the root is 1 and node k has children 2k and 2k + 1.

    ``n`` is the node's training row count, and ``correct_rows`` is the count for its predicted class.
    """
    heap_no = F.aggregate(
        "path.went_left",
        F.lit(1),
        lambda acc, went_left: 2 * acc + (~went_left).cast("int"),
    )
    return models.paths.select(
        *TREE_KEY,
        heap_no.alias("node_no"),
        models.feature_at(F.col("slot")).alias("feature"),
        "threshold",
        "left_codes",
        node_row_count().alias("n"),
        "prediction",
        F.array_max("class_counts").alias("correct_rows"),
    )


class PruneSpec(NamedTuple):
    """A source model and the stricter stopping criteria to prune it to."""

    source_id: int
    max_depth: int
    min_info_gain: float


def prune_models(models: TreeModels, specs: Mapping[int, PruneSpec]) -> TreeModels:
    """Return one pruned model per entry of ``specs``, which maps each new model id to its source and limits.

    Nodes that include ``ANCESTRY_COLUMNS`` are pruned without a shuffle. Otherwise, their paths are computed first.
    """
    limits = F.array(
        *(
            F.struct(
                F.lit(new_id).alias("new_id"),
                *(F.lit(v).alias(name) for name, v in spec._asdict().items()),
            )
            for new_id, spec in specs.items()
        )
    )
    min_gain = F.col("min_info_gain")
    if set(ANCESTRY_COLUMNS) <= set(models.nodes.columns):
        source_df = models.nodes
        path_meets_min_gain = F.col("least_gain") >= min_gain
    else:
        source_df = models.paths
        path_meets_min_gain = F.forall("path.gain", lambda gain: gain >= min_gain)
    is_reachable = (F.col("depth") <= F.col("max_depth")) & path_meets_min_gain
    is_internal = (F.col("depth") < F.col("max_depth")) & (F.col("gain") >= min_gain)
    leaf_defaults = {
        "left_no": -1,
        "right_no": -1,
        "slot": -1,
        "threshold": None,
        "left_codes": None,
        "gain": 0.0,
    }
    nodes = (
        source_df.select("*", F.inline(limits))
        .filter((F.col("model_id") == F.col("source_id")) & is_reachable)
        .withColumns(
            {
                name: F.when(is_internal, F.col(name)).otherwise(value)
                for name, value in leaf_defaults.items()
            }
        )
        .withColumn("model_id", F.col("new_id").cast("bigint"))
        .select(*models.nodes.drop(*ANCESTRY_COLUMNS).columns)
    )
    return replace(models, nodes=materialize(nodes, "cut-models"), params={})


def _to_sql_list(values: Column) -> Column:
    return F.concat(
        F.lit("("), F.array_join(values.cast("array<string>"), ", "), F.lit(")")
    )
