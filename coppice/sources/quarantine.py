"""Write valid and rejected rows to separate partitions in a single pass over the input."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUS = "status"

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class ValidationResult(NamedTuple):
    """The clean and quarantined rows of a validated table. Every input row is in exactly one of the two."""

    clean: DataFrame
    quarantine: DataFrame


def with_status(df: DataFrame, accepted: Column) -> DataFrame:
    """Add the partition column that routes each row to ``status=clean`` or ``status=quarantine``."""
    return df.withColumn(STATUS, F.when(accepted, "clean").otherwise("quarantine"))


def split_by_status(df: DataFrame) -> ValidationResult:
    """Split a table partitioned by status. Each resulting DataFrame scans only its own partition."""
    return ValidationResult(
        *(
            df.filter(F.col(STATUS) == status).drop(STATUS)
            for status in ValidationResult._fields
        )
    )


def write_screened(df: DataFrame, accepted: Column, path: str) -> ValidationResult:
    """Write rows that satisfy ``accepted`` to the clean partition and all others to the quarantine partition.

    Each task keeps one file open per status. By default, Spark buffers all of a task's rows to sort them by status.
    It also falls back to sorting once the concurrent writer limit is reached, so this write sets the limit above
    the number of statuses.
    """
    status_df = with_status(df, accepted)
    conf = df.sparkSession.conf
    original_limit = conf.get(MAX_CONCURRENT_WRITERS_KEY)
    conf.set(MAX_CONCURRENT_WRITERS_KEY, len(ValidationResult._fields) + 1)
    try:
        status_df.write.partitionBy(STATUS).parquet(path)
    finally:
        conf.set(MAX_CONCURRENT_WRITERS_KEY, original_limit)
    return split_by_status(df.sparkSession.read.schema(status_df.schema).parquet(path))
