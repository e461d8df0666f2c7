"""Univariate feature screening against the class label.

Quantile binning and split search are both exact, and start from ``value_histogram``, which takes one scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.impurity import IMPURITIES
from coppice.functions.values import array_literal, total
from coppice.operators.ordering import add_running_totals
from coppice.sources.workspace import checkpoint

NEGLIGIBLE_GAIN = 1e-9
GAIN_TIE_TOLERANCE = 1e-12


def value_histogram(
    df: DataFrame, features: Sequence[str], label: str, classes: Sequence
) -> DataFrame:
    """Count the rows of each listed class per ``feature`` and non-null ``value``, as ``class_1``, ``class_2``..."""
    counts = (
        F.count_if(F.col(label) == value).alias(f"class_{n}")
        for n, value in enumerate(classes, 1)
    )
    return (
        df.filter(F.col(label).isin(*classes))
        .select(label, F.posexplode(F.array(*features)).alias("slot", "value"))
        .dropna(subset=["value"])
        .groupBy("slot", "value")
        .agg(*counts)
        .withColumn("slot", F.get(array_literal(features), "slot"))
        .withColumnRenamed("slot", "feature")
    )


def _class_columns(histogram: DataFrame) -> list[str]:
    return [name for name in histogram.columns if name.startswith("class_")]


def expand_codes(
    histogram: DataFrame, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace the histogram of each one-hot group's category code with the histograms of its indicators.

    For rows with exactly one active indicator per group, this is equivalent to counting the indicators
    directly, but processes one value per row and group instead of one per indicator.
    """
    feature, value = F.col("feature"), F.col("value")
    indicator_arrays = [
        F.when(feature == name, array_literal(columns))
        for name, columns in groups.items()
    ]
    exploded_columns = F.posexplode(
        F.coalesce(*indicator_arrays, F.array(feature))
    ).alias("code", "column")
    column_value = F.when(
        feature.isin(*groups), (value == F.col("code")).cast("int")
    ).otherwise(value)
    return (
        histogram.select("*", exploded_columns)
        .groupBy(F.col("column").alias("feature"), column_value.alias("value"))
        .agg(*(F.sum(name).alias(name) for name in _class_columns(histogram)))
    )


def bin_by_quantiles(histogram: DataFrame, bins: int) -> DataFrame:
    """Bin each feature by its exact quantiles and count the rows of each class per bin.

    Returns ``feature, bin, total, upper_edge, class_1...`` with exactly ``bins`` rows per feature. A value
    that spans several bins is counted in the first; the others have the same upper edge and zero counts.
    """
    class_columns = _class_columns(histogram)
    counts_df = histogram.withColumn("n", total(map(F.col, class_columns)))
    non_empty_bins_df = (
        add_running_totals(counts_df, ["feature"], ["value"], ["n"])
        .groupBy(
            "feature",
            F.expr(f"int((running_n - n) * {int(bins)} div total_n) + 1").alias(
                "first_bin"
            ),
        )
        .agg(
            F.max("total_n").alias("total"),
            F.max("value").alias("upper_edge"),
            *(F.sum(name).alias(name) for name in class_columns),
        )
    )
    last_bin = (
        F.lead("first_bin", default=bins + 1).over(
            Window.partitionBy("feature").orderBy("first_bin")
        )
        - 1
    )
    is_first_bin = F.col("bin") == F.col("first_bin")
    counts = (
        F.when(is_first_bin, F.col(name)).otherwise(0).alias(name)
        for name in class_columns
    )
    return (
        non_empty_bins_df.withColumn("last_bin", last_bin)
        .withColumn("bin", F.explode(F.sequence("first_bin", "last_bin")))
        .select("feature", "bin", "total", "upper_edge", *counts)
    )


def find_best_splits(histogram: DataFrame) -> DataFrame:
    """Find the best ``value <= threshold`` split per feature and impurity measure, over all observed values.

    Ties are broken by the lowest threshold, and constant features are omitted. Returns ``feature,
    impurity, threshold, gain, left_rows, right_rows``.
    """
    class_columns = _class_columns(histogram)
    counts_df = histogram.withColumn("n", total(map(F.col, class_columns)))
    parent_counts = F.array(*(f"total_{name}" for name in class_columns))
    left_counts = F.array(*(f"running_{name}" for name in class_columns))
    right_counts = F.zip_with(
        parent_counts, left_counts, lambda parent, left: parent - left
    )
    total_rows = F.col("total_n")
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")

    gains = []
    for name, impurity in IMPURITIES.items():
        child_impurity = (
            left_rows * impurity(left_counts, left_rows)
            + right_rows * impurity(right_counts, right_rows)
        ) / total_rows
        gains.append((impurity(parent_counts, total_rows) - child_impurity).alias(name))

    split_columns = ["threshold", "left_rows", "right_rows"]
    candidates_df = checkpoint(
        add_running_totals(counts_df, ["feature"], ["value"], ["n", *class_columns])
        .withColumnsRenamed({"value": "threshold", "running_n": "left_rows"})
        .withColumn("right_rows", total_rows - left_rows)
        .filter(right_rows > 0)
        .select("feature", *split_columns, *gains)
        .unpivot(["feature", *split_columns], list(IMPURITIES), "impurity", "gain")
        .withColumn(
            "gain",
            F.when(F.col("gain") < NEGLIGIBLE_GAIN, 0.0).otherwise(F.col("gain")),
        )
    )
    best_gains_df = candidates_df.groupBy("feature", "impurity").agg(
        F.max("gain").alias("best_gain")
    )
    output_columns = ["threshold", "gain", "left_rows", "right_rows"]
    return (
        candidates_df.join(best_gains_df, ["feature", "impurity"])
        .filter(F.col("gain") >= F.col("best_gain") - GAIN_TIE_TOLERANCE)
        .groupBy("feature", "impurity")
        .agg(*(F.min_by(name, "threshold").alias(name) for name in output_columns))
    )
