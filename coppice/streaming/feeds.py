"""Helpers for reading streaming file sources and starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from coppice.sources import filesystem
from coppice.sources.csv_files import add_line_positions

FILES_PER_BATCH = 10_000

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default, Spark ignores files over a week older than the newest one, which could skip files copied in late.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet table's existing and new files. By default, the schema is inferred from existing files."""
    reader = _stream_reader(spark, files_per_batch).schema(
        schema or spark.read.parquet(path).schema
    )
    # Recursive lookup disables partition discovery, which fails if the path is not a directory.
    return reader.parquet(path, recursiveFileLookup=filesystem.is_file(spark, path))


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines and their source positions from text files anywhere under ``input_dir``.

    Files must be fully written by the time they appear in the directory.
    """
    return add_line_positions(
        _stream_reader(spark, files_per_batch).text(input_dir, recursiveFileLookup=True)
    )


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, for example ``"1 minute"``.

    Without an interval, the query processes all available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_with_state_on_disk(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    """Like ``start``, but use RocksDB for state too large for the heap, unless a state store is already configured."""
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        return start(writer, output, every)
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        return start(writer, output, every)
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)
