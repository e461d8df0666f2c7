"""Row-level transformations: renaming, casting, selecting and assembling columns. None requires a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.values import all_not_null, to_double_array, quoted


def numbered_names(prefix: str, count: int, start: int = 0) -> tuple[str, ...]:
    """Generate numbered column names: ``numbered_names("soil_", 2)`` returns ``("soil_0", "soil_1")``."""
    return tuple(f"{prefix}{index}" for index in range(start, start + count))


def rename_columns_by_position(df: DataFrame, spec: Sequence[str | tuple]) -> DataFrame:
    """Rename all columns by position. Each ``spec`` entry is a name or a tuple of ``numbered_names`` arguments."""
    names = [
        name
        for entry in spec
        for name in ((entry,) if isinstance(entry, str) else numbered_names(*entry))
    ]
    if len(names) != len(df.columns):
        raise ValueError(
            f"Expected {len(names)} columns but the table has {len(df.columns)}."
        )
    return df.toDF(*names)


def cast_label(df: DataFrame, label: str) -> DataFrame:
    """Cast the label column to double, preserving its position."""
    return df.withColumn(label, F.col(label).cast("double"))


def select_features(df: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Select all columns not in ``exclude``, preserving their order.

    Unknown names raise an error, because a misspelt label would otherwise leak into the features.
    """
    if unknown_cols := [name for name in exclude if name not in df.columns]:
        raise ValueError(f"No such columns: {unknown_cols}")
    return df.select(*(quoted(name) for name in df.columns if name not in exclude))


def filter_active(df: DataFrame, indicator: str) -> DataFrame:
    """Keep the rows where the indicator column equals 1."""
    return df.filter(F.col(indicator) == 1)


def recode(
    df: DataFrame,
    column: str,
    mapping: Mapping,
    default=None,
    output: str | None = None,
) -> DataFrame:
    """Map codes to names, in place or in ``output``. Unmapped codes become ``default``; nulls are preserved."""
    code = F.col(column)
    recoded = F.when(code.isNull(), None)
    for source_code, replacement in mapping.items():
        recoded = recoded.when(code == source_code, replacement)
    return df.withColumn(output or column, recoded.otherwise(default))


def assemble_features(
    df: DataFrame,
    columns: Sequence[str],
    output: str = "features",
    skip_incomplete: bool = False,
) -> DataFrame:
    """Assemble numeric columns, in order, into an array of doubles compatible with MLlib's ``array_to_vector``.

    Rows with a null feature raise an error, or are dropped if ``skip_incomplete`` is set. Values are never imputed.
    """
    if skip_incomplete:
        return df.filter(all_not_null(columns)).withColumn(
            output, to_double_array(columns)
        )
    null_error = F.raise_error(
        f"Can't assemble {output} from a row with a null feature."
    )
    return df.withColumn(
        output,
        F.when(all_not_null(columns), to_double_array(columns)).otherwise(null_error),
    )


def add_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], output: str = "rules"
) -> DataFrame:
    """Add an array of the names of the rules each row violates. A rule is violated when its condition is true."""
    violations = F.array(
        *(
            F.when(is_violated, name).otherwise("")
            for name, is_violated in rules.items()
        )
    )
    return df.withColumn(output, F.array_remove(violations, ""))
