"""Track the distinct cell count and class distribution of each tract as labelled cells arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coppice.functions.values import utc_date
from coppice.landcover import LABEL
from coppice.operators.classes import share_of_group
from coppice.streaming.change_log import ChangeLogTable
from coppice.streaming.feeds import start_with_state_on_disk


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("tract_id", LABEL).agg(
        F.sum("cells").alias("cells"), F.max("last_day").alias("last_day")
    )


def _counts_table(output: str) -> ChangeLogTable:
    return ChangeLogTable(f"{output}/counts", merge=_merge_counts)


def start_tract_progress(
    cells: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that counts cells per tract, ignoring duplicates no matter how late they arrive.

    The state stores the timestamps of the first and last batches containing each cell, and a cell is new if they
    are equal. Unlike ``dropDuplicates``, this aggregation combines duplicates before the shuffle.
    """
    table = _counts_table(output)
    batch_time = F.unix_micros(F.current_timestamp())
    cell_state = (
        cells.withColumns(
            {
                "last_day": utc_date(cells.schema["surveyed_at"]),
                "batch_time": batch_time,
            }
        )
        .groupBy("cell_id", "tract_id", LABEL, "last_day")
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_cells = batch_df.filter(
            F.col("first_seen") == F.col("last_seen")
        ).withColumn("cells", F.lit(1))
        table.upsert(_merge_counts(new_cells), batch_id)

    writer = cell_state.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start_with_state_on_disk(cells.sparkSession, writer, output, every)


def read_tract_progress(spark: SparkSession, output: str) -> DataFrame:
    """Return the ``cells`` count, ``share`` of the tract and latest survey date (``last_day``) per tract and class."""
    counts = _counts_table(output).read(spark)
    return counts.select(
        "tract_id",
        LABEL,
        "cells",
        share_of_group("cells", ["tract_id"]).alias("share"),
        "last_day",
    )
