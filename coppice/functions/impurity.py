"""Impurity measures computed from an array of class counts and their sum, ``rows``, which must be positive."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def gini(counts: Column, rows: Column) -> Column:
    """Return the Gini impurity: one minus the sum of the squared class proportions."""
    return 1 - F.aggregate(
        counts, F.lit(0.0), lambda acc, count: acc + (count / rows) ** 2
    )


def entropy(counts: Column, rows: Column) -> Column:
    """Return the entropy of the class distribution, in bits."""
    nonzero_counts = F.filter(counts, lambda count: count > 0)
    return (
        F.aggregate(
            nonzero_counts,
            F.lit(0.0),
            lambda acc, count: acc + count * F.log2(rows / count),
        )
        / rows
    )


IMPURITIES = {"gini": gini, "entropy": entropy}
