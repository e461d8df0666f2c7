"""Read tables stored in a directory as ``<name>.parquet``, and create small result tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as job settings, that can be read without Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    batch = pa.RecordBatch.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(pa.Table.from_batches([batch]), spark_schema)
