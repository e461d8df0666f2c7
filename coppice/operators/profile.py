"""Column-level profiling. Only aggregates are shuffled, never the input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from coppice.functions.values import array_literal, is_missing, quoted
from coppice.sources.tables import create_small_table

BOX_PLOT_PERCENTS = (5, 25, 50, 75, 95)


def _aggregate_to_rows(
    df: DataFrame, by: Sequence[str], agg_lists: Sequence[Sequence[Column]]
) -> DataFrame:
    """Evaluate lists of aggregates that share a schema in one pass, returning one row per group and list."""
    return (
        df.groupBy(*by)
        .agg(F.array(*(F.struct(*aggs) for aggs in agg_lists)).alias("_rows"))
        .select(*by, F.inline("_rows"))
    )


def describe_table(df: DataFrame) -> DataFrame:
    """Return one row per column: ``position, column_name, data_type, row_count, column_count``."""
    types = [
        field.dataType.simpleString().replace("timestamp_ntz", "timestamp")
        for field in df.schema
    ]
    columns = F.posexplode(array_literal(df.columns)).alias("position", "column_name")
    return (
        df.agg(F.count("*").alias("row_count"))
        .select(columns, "row_count")
        .select(
            "position",
            "column_name",
            F.get(array_literal(types), "position").alias("data_type"),
            "row_count",
            F.lit(len(types)).alias("column_count"),
        )
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Count null or NaN values per column, returning ``column_name, total_rows, missing_rows, any_missing``."""
    missing_counts = F.array(*(F.count_if(is_missing(field)) for field in df.schema))
    counts_df = df.agg(
        F.count("*").alias("total_rows"), missing_counts.alias("missing")
    )
    return counts_df.select(
        "total_rows", F.posexplode("missing").alias("position", "missing_rows")
    ).select(
        F.get(array_literal(df.columns), "position").alias("column_name"),
        "total_rows",
        "missing_rows",
        (F.col("missing_rows") > 0).alias("any_missing"),
    )


def distinct_value_estimates(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Return each column's exact ``non_null`` count and a ``distinct_estimate`` of its non-null values.

    A cheap first pass uses a bitmap to get exact counts for integer columns that span at most 64 values,
    such as indicators. Only the remaining columns are scanned again, using HyperLogLog++ sketches with the
    given standard error. Neither distinct count is affected by row order or duplicates.
    """
    value = F.col("value")
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    bitmap_count = F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(value & 63))")))
    exact_count = F.when(F.try_subtract(F.max(value), F.min(value)) < 64, bitmap_count)
    exact_rows = (
        _count_values(df, integer_columns, "bigint({0})", exact_count)
        .dropna()
        .collect()
    )

    approx_columns = [
        name
        for name in df.columns
        if name not in {row.column_name for row in exact_rows}
    ]
    approx_count = F.approx_count_distinct(value, relative_error)
    approx_df = _count_values(
        df, approx_columns, "nvl2({0}, xxhash64({0}), NULL)", approx_count
    )
    # Default the approximated columns to zero so they still appear when the input is empty.
    base_df = create_small_table(
        df.sparkSession,
        [*exact_rows, *((name, 0, 0) for name in approx_columns)],
        approx_df.schema.simpleString(),
    )
    aggs = (F.max(name).alias(name) for name in ("non_null", "distinct_estimate"))
    return base_df.union(approx_df).groupBy("column_name").agg(*aggs)


def _count_values(
    df: DataFrame, columns: Sequence[str], bigint_template: str, distinct_agg: Column
) -> DataFrame:
    """Unpivot columns into ``value`` using a SQL template, then count non-null and distinct values per column."""
    values = F.expr(
        "array({})".format(
            ", ".join(bigint_template.format(quoted(name)) for name in columns)
        )
    )
    name = F.get(array_literal(columns), "position")
    return (
        df.select(F.posexplode(values.cast("array<bigint>")).alias("position", "value"))
        .groupBy("position")
        .agg(
            F.count("value").alias("non_null"),
            distinct_agg.cast("bigint").alias("distinct_estimate"),
        )
        .select(name.alias("column_name"), "non_null", "distinct_estimate")
    )


def measure_profile(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n, nulls, min_value, max_value, mean`` and the sample ``stddev`` per group and measure."""

    def build_aggregates(name: str) -> list[Column]:
        return [
            F.lit(name).alias("measure"),
            F.count(name).alias("n"),
            (F.count("*") - F.count(name)).alias("nulls"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.avg(name).alias("mean"),
            F.stddev_samp(name).alias("stddev"),
        ]

    return _aggregate_to_rows(df, by, [build_aggregates(name) for name in measures])


def measure_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    percents: Sequence[int] = BOX_PLOT_PERCENTS,
    accuracy: int = 4_000,
) -> DataFrame:
    """Compute the exact count ``n`` and approximate quantiles (``p05``, ``p50``, ...) per group and measure.

    Measures that are entirely null within a group are omitted. Each quantile is an observed value with a
    rank error of at most ``n / accuracy``.
    """
    probabilities = [percent / 100 for percent in percents]

    def build_aggregates(name: str) -> list[Column]:
        quantiles = F.percentile_approx(name, probabilities, accuracy)
        return [
            F.lit(name).alias("measure"),
            F.count(name).alias("n"),
            quantiles.alias("quantiles"),
        ]

    quantile_columns = (
        F.col("quantiles")[i].alias(f"p{percent:02d}")
        for i, percent in enumerate(percents)
    )
    quantiles_df = _aggregate_to_rows(
        df, by, [build_aggregates(name) for name in measures]
    )
    return quantiles_df.filter(F.col("n") > 0).select(
        *by, "measure", "n", *quantile_columns
    )
