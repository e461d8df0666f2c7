"""Conversions between wide, long and index-encoded formats. None of them requires a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.one_hot import first_hot_index, hot_indices
from coppice.functions.values import quoted


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], key: str, value: str
) -> DataFrame:
    """Unpivot ``columns`` into key-value rows, keeping nulls. All other columns are used as identifiers."""
    id_columns = [quoted(name) for name in df.columns if name not in columns]
    return df.unpivot(id_columns, [quoted(name) for name in columns], key, value)


def collapse_one_hot(
    df: DataFrame, columns: Sequence[str], output: str, names: Sequence | None = None
) -> DataFrame:
    """Replace a one-hot group with the name of its active column, or with the matching entry of ``names``.

    Rows with no active column are dropped, and rows with several produce one row for each. Unlike an
    unpivot followed by a filter, this never generates rows for inactive columns.
    """
    names = columns if names is None else names
    if len(names) != len(columns):
        raise ValueError(f"Got {len(names)} names for {len(columns)} columns.")
    exploded_df = df.withColumn("_code", F.explode(hot_indices(columns))).drop(*columns)
    return exploded_df.withColumn(output, F.get(F.lit(list(names)), "_code")).drop(
        "_code"
    )


def stack_one_hot(
    df: DataFrame,
    groups: Mapping[str, Sequence[str]],
    group_column: str,
    code_column: str,
) -> DataFrame:
    """Explode one-hot groups into one row per active indicator, with its group name and index in the group."""
    group_structs = F.array(
        *(
            F.struct(
                F.lit(name).alias(group_column), hot_indices(columns).alias(code_column)
            )
            for name, columns in groups.items()
        )
    )
    stacked_df = df.select("*", F.inline(group_structs)).drop(*_indicators(groups))
    return stacked_df.withColumn(code_column, F.explode(code_column))


def decode_one_hot(
    df: DataFrame, groups: Mapping[str, Sequence[str]], code_type: str = "double"
) -> DataFrame:
    """Replace each one-hot group with the index of its first active column, or -1 if none. Keeps every row."""
    codes = {
        name: first_hot_index(columns).cast(code_type)
        for name, columns in groups.items()
    }
    return df.withColumns(codes).drop(*_indicators(groups))


def encode_one_hot(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add indicator columns from each group's category code, reversing ``decode_one_hot`` for valid rows."""
    indicators = (
        f"int({quoted(name)} = {code}) AS {quoted(column)}"
        for name, columns in groups.items()
        for code, column in enumerate(columns)
    )
    return df.selectExpr("*", *indicators)


def _indicators(groups: Mapping[str, Sequence[str]]) -> list[str]:
    return [column for columns in groups.values() for column in columns]
