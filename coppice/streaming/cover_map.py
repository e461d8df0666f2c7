"""Maintain the latest land cover prediction for each cell as readings and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coppice.landcover import latest_readings
from coppice.models.trees import TreeModels
from coppice.plans.mapping import classify_cells
from coppice.streaming.change_log import ChangeLogTable
from coppice.streaming.feeds import start


def _predictions_table(output: str) -> ChangeLogTable:
    return ChangeLogTable(f"{output}/predictions", merge=latest_readings)


def start_cover_map(
    readings: DataFrame, model: TreeModels, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that scores each batch's latest reading per cell with one model and upserts the results by cell.

    Conflicts are resolved by measurement time rather than arrival order. Late or duplicate readings therefore
    cannot overwrite a newer prediction, and the query itself is stateless.
    """
    table = _predictions_table(output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(classify_cells(model, batch_df), batch_id)

    return start(readings.writeStream.foreachBatch(upsert_batch), output, every)


def read_cover_map(spark: SparkSession, output: str) -> DataFrame:
    """Return ``measured_at, reading_id, tract_id, prediction, confidence`` for each cell's latest reading."""
    return _predictions_table(output).read(spark)
