"""Readers for the queries' input tables."""

from pyspark.sql import DataFrame, SparkSession

from coppice.landcover import CLASSES, DECODED_FEATURES
from coppice.models.trees import TreeModels
from coppice.sources.tables import read_table


def cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read labelled cells: ``cell_id, tract_id, surveyed_at`` and record columns. Rows sharing an ID are duplicates."""
    return read_table(spark, sf_dir, "cover_cells")


def read_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read unlabelled measurements: ``reading_id, cell_id, tract_id, measured_at`` and the 54 raw features."""
    return read_table(spark, sf_dir, "new_readings")


def read_scored_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read external classifier predictions: ``cell_id, run_id, scored_at, cover_type, prediction, probability``."""
    return read_table(spark, sf_dir, "scored_cells")


def read_csv_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw lines of incoming CSV files as ``file_id, line_no, line``. Line 1 is the header."""
    return read_table(spark, sf_dir, "cover_csv_lines")


def read_saved_models(spark: SparkSession, sf_dir: str) -> TreeModels:
    """Load saved tree and forest models trained on the 12 decoded features."""
    return TreeModels.from_table(
        read_table(spark, sf_dir, "tree_nodes"), DECODED_FEATURES, CLASSES
    )


def read_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read labelled embeddings, which are unrelated to the land-cover data: ``vec_id, embedding, label``."""
    return read_table(spark, sf_dir, "embeddings")
