"""Feature drift between groups of new rows and a model's training data.

Each input is scanned once and aggregated to counts per feature and value; results are exact. Both distance metrics
only need evaluating at the values present in a group, so the baseline's values are never replicated per group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.values import to_double_array, array_literal, quoted
from coppice.operators.ordering import add_running_totals


def compute_feature_drift(
    baseline: DataFrame,
    current: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare the numeric and categorical feature distributions of each group in ``current`` with all of ``baseline``.

    Returns the ``by`` columns (null forms its own group) and, for each ``feature``:

    - ``present`` and ``missing``: the group's counts of rows with a value and rows with null or NaN;
    - ``unseen``: the count of rows with a numeric value outside the baseline's range or a category it lacks;
    - ``distance``, from 0 to 1: Kolmogorov-Smirnov if numeric, total variation if categorical; null without values.

    Features with no values in the baseline are omitted.
    """
    features = [*numeric_cols, *categorical_cols]
    keys = [f"key_{index}" for index in range(len(by))]
    current_counts = add_running_totals(
        _value_counts(current, features, by, keys),
        [*keys, "slot"],
        ["value"],
        ["present"],
    )

    baseline_counts = _value_counts(baseline, features).select(
        "slot", "value", F.col("present").alias("known")
    )
    current_values = current_counts.select("slot", "value", F.lit(0).alias("known"))
    padded_counts = (
        baseline_counts.unionByName(current_values)
        .groupBy("slot", "value")
        .agg(F.sum("known").alias("known"))
    )
    # A struct key makes the join null-safe, which preserves the counts of missing values.
    join_key = F.struct("slot", "value").alias("point")
    baseline_totals = (
        add_running_totals(padded_counts, ["slot"], ["value"], ["known"])
        .select("*", join_key)
        .drop("slot", "value")
    )

    is_categorical = F.col("slot") >= len(numeric_cols)
    is_out_of_range = F.expr("running_known = 0 OR running_known - known = total_known")
    is_unseen = F.when(is_categorical, F.col("known") == 0).otherwise(is_out_of_range)
    frequency_diff = F.expr("try_divide(present, total_present) - known / total_known")
    cdf_diff_at_value = F.expr(
        "try_divide(running_present, total_present) - running_known / total_known"
    )
    cdf_diff_below_value = F.expr(
        "(running_known - known) / total_known - try_divide(running_present - present, total_present)"
    )
    total_variation = F.sum(F.when(frequency_diff < 0, 0.0).otherwise(frequency_diff))
    kolmogorov_smirnov = F.max(F.greatest(cdf_diff_at_value, cdf_diff_below_value))
    drift_metrics = (
        current_counts.select("*", join_key)
        .join(baseline_totals.filter("total_known > 0"), "point")
        .groupBy(*keys, "slot")
        .agg(
            F.sum("present").alias("present"),
            F.sum("missing").alias("missing"),
            F.sum(F.when(is_unseen, F.col("present")).otherwise(0)).alias("unseen"),
            F.when(is_categorical, total_variation)
            .otherwise(kolmogorov_smirnov)
            .alias("distance"),
        )
    )
    named_metrics = drift_metrics.withColumn(
        "slot", F.get(array_literal(features), "slot")
    )
    return named_metrics.toDF(
        *by, "feature", "present", "missing", "unseen", "distance"
    )


def _value_counts(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count rows per group, ``slot`` and ``value``, as ``missing`` for null or NaN and ``present`` otherwise."""
    group_cols = (F.col(quoted(name)).alias(key) for name, key in zip(by, keys))
    counts = (
        df.select(
            *group_cols, F.posexplode(to_double_array(features)).alias("slot", "value")
        )
        .groupBy(*keys, "slot", F.nanvl("value", F.lit(None)).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    count_exprs = (
        "if(value IS NULL, 0, n) AS present",
        "if(value IS NULL, n, 0) AS missing",
    )
    return counts.selectExpr(*keys, "slot", "value", *count_exprs)
