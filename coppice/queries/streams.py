"""Streaming queries that process all available files in a table and then stop.

Each query stores its output table and checkpoint in the ``resume_in`` directory, so a later call with the same
directory processes only new files. A new directory is used by default.
"""

from pyspark.sql import DataFrame, SparkSession

from coppice.queries import inputs, sql
from coppice.sources.tables import table_path
from coppice.sources.workspace import new_path
from coppice.streaming.cover_map import read_cover_map, start_cover_map
from coppice.streaming.daily_accuracy import read_daily_accuracy, start_daily_accuracy
from coppice.streaming.feeds import read_parquet_stream
from coppice.streaming.tract_progress import read_tract_progress, start_tract_progress


def stream_score_readings(
    spark: SparkSession, sf_dir: str, *, resume_in: str | None = None
) -> DataFrame:
    """Score the readings stream with the latest model, and return each cell's current predicted cover type."""
    output_dir = resume_in or new_path(spark, "cover-map-stream")
    readings = read_parquet_stream(spark, table_path(sf_dir, "new_readings"))
    start_cover_map(
        readings, inputs.read_saved_models(spark, sf_dir).newest(), output_dir
    ).awaitTermination()
    return read_cover_map(spark, output_dir).drop("measured_at")


CURRENT_COVER_SQL = f"""{sql.votes_cte(f"(SELECT cell_id AS id, *, {sql.CODES} FROM {sql.LATEST_READINGS})")}
SELECT cell_id, reading_id, tract_id, prediction, list_max(probability) AS confidence
FROM inputs LEFT JOIN newest_votes USING (id)
"""


def stream_daily_accuracy(
    spark: SparkSession, sf_dir: str, *, resume_in: str | None = None
) -> DataFrame:
    """Compute accuracy and weighted F1 per run and day from the stream of scored rows."""
    output_dir = resume_in or new_path(spark, "daily-accuracy-stream")
    start_daily_accuracy(
        read_parquet_stream(spark, table_path(sf_dir, "scored_cells")), output_dir
    ).awaitTermination()
    return read_daily_accuracy(spark, output_dir)


DAILY_ACCURACY_SQL = f"""
SELECT run_id, day, sum(true_rows)::BIGINT AS judged_rows, sum(correct_rows) / sum(true_rows) AS accuracy,
       sum(f1 * true_rows) / sum(true_rows) AS weighted_f1
FROM {sql.per_class_counts(f"(SELECT *, scored_at::DATE AS day FROM {sql.EVALUABLE_ROWS})", "run_id, day")} GROUP BY ALL
"""


def stream_tract_class_counts(
    spark: SparkSession, sf_dir: str, *, resume_in: str | None = None
) -> DataFrame:
    """Compute distinct cell counts and the class distribution per tract from the stream of labelled cells."""
    output_dir = resume_in or new_path(spark, "tract-progress-stream")
    start_tract_progress(
        read_parquet_stream(spark, table_path(sf_dir, "cover_cells")), output_dir
    ).awaitTermination()
    return read_tract_progress(spark, output_dir)


TRACT_CLASS_COUNTS_SQL = """
SELECT tract_id, cover_type, count(DISTINCT cell_id) AS cells,
       cells / sum(cells) OVER (PARTITION BY tract_id) AS share, max(surveyed_at)::DATE AS last_day
FROM cover_cells GROUP BY tract_id, cover_type
"""
