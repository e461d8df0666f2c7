"""Helpers for scalar column expressions."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, TimestampType


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Sequence, data_type: str = "array<string>") -> Column:
    """Build an array literal by passing all values in one JVM call; ``lit`` would make several per element."""
    return F.from_json(F.lit(json.dumps(list(values))), data_type)


def is_missing(field: StructField) -> Column:
    """Return whether the value is null or, for floating-point columns, NaN."""
    column = F.col(quoted(field.name))
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all columns are non-null. This predicate can be pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the columns into one ``array<double>``, in the given order."""
    return F.expr(
        "array({})".format(", ".join(f"double({quoted(name)})" for name in columns))
    )


def utc_date(field: StructField) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone. Naive timestamps are treated as UTC."""
    column = F.col(quoted(field.name))
    if isinstance(field.dataType, TimestampType):
        return F.date_from_unix_date(
            F.floor(F.unix_seconds(column) / 86_400).cast("int")
        )
    return column.cast("date")
