"""Ingest CSV files into a typed table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coppice.plans.loading import is_record, parse_records, read_parsed_lines
from coppice.sources.quarantine import STATUS, ValidationResult, with_status
from coppice.streaming.feeds import start


def start_csv_ingest(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends valid records from ``read_line_stream`` to a table and quarantines malformed lines.

    Both outputs are partitions of one file sink, so each batch commits them atomically and exactly once.
    """
    parsed = with_status(parse_records(lines), is_record())
    writer = (
        parsed.writeStream.format("parquet")
        .partitionBy(STATUS)
        .option("path", f"{output}/lines")
    )
    return start(writer, output, every)


def read_ingested(spark: SparkSession, output: str) -> ValidationResult:
    """Return the valid records and quarantined lines committed so far, each with its ``source_file``."""
    return read_parsed_lines(spark, f"{output}/lines")
