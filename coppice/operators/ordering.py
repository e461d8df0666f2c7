"""Order-dependent operators that never require a whole group to fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.values import quoted
from coppice.sources.workspace import checkpoint


def preview(
    df: DataFrame, n: int = 20, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return the first ``n`` rows. With ``order_by``, each task keeps its top ``n``, avoiding a full sort."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit before the
    shuffle, so each task shuffles at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregation, so skewed keys are partially aggregated before the shuffle.
    """
    value_cols = [quoted(name) for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*key, "_latest.*")


def add_running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<c>`` (including the current row) and ``total_<c>`` for non-null columns, per group.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned, each partition
    is summed independently, and only the subtotals are combined. The partitioned rows are checkpointed
    because the range boundaries are sampled and must not change between the two uses.
    """
    range_key = F.struct(*partition_by, F.spark_partition_id().alias("_range"))
    partitioned = checkpoint(
        df.repartitionByRange(*partition_by, *order_by).withColumn("_piece", range_key)
    )

    group_window = Window.partitionBy(*(F.col("_piece")[name] for name in partition_by))
    preceding_window = group_window.orderBy("_piece._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy("_piece").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = subtotals.select(
        "_piece",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"running_{name}"
            )
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in columns),
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(running_window)
        for name in columns
    }
    return (
        partitioned.join(offsets, "_piece").withColumns(running_totals).drop("_piece")
    )


def add_row_numbers(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], output: str
) -> DataFrame:
    """Add one-based row numbers within each group, in the given order. Scales to groups of any size."""
    numbered = add_running_totals(
        df.withColumn("_one", F.lit(1)), partition_by, order_by, ["_one"]
    )
    return numbered.withColumnRenamed("running__one", output).drop("_one", "total__one")
