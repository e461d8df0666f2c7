"""Expressions over a one-hot group: an ordered list of indicator columns.

An indicator is *hot* if it equals 1. Null and every other value are not hot.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from coppice.functions.values import quoted


def first_hot_index(columns: Sequence[str]) -> Column:
    """Return the zero-based index of the first hot indicator, or -1 if there is none."""
    branches = " ".join(
        f"WHEN {quoted(name)} = 1 THEN {index}" for index, name in enumerate(columns)
    )
    return F.expr(f"CASE {branches} ELSE -1 END")


def hot_indices(columns: Sequence[str]) -> Column:
    """Return the zero-based indices of all hot indicators as an ascending array."""
    index_exprs = ", ".join(
        f"if({quoted(name)} <=> 1, {index}, -1)" for index, name in enumerate(columns)
    )
    return F.expr(f"array_remove(array({index_exprs}), -1)")


def is_one_hot(columns: Sequence[str]) -> Column:
    """Return whether exactly one indicator is 1 and all others are 0. The result is never null.

    The lambda deliberately keeps this check out of whole-stage code generation. Fusing it with the scan and
    the decoding of a wide group generates one large method that the JVM JIT-compiles late or not at all.
    """
    return F.expr(
        "filter(array({}), x -> NOT x <=> 0) = array(1)".format(
            ", ".join(map(quoted, columns))
        )
    )
