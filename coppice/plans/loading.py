"""Ingestion of raw CSV files into a typed table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.values import all_not_null
from coppice.landcover import LABEL, RECORD_COLUMNS, RECORD_SCHEMA
from coppice.operators.columns import cast_label
from coppice.operators.csv_lines import audit_files, infer_column_types, parse_lines
from coppice.plans.report import Report, publishing
from coppice.sources.csv_files import number_lines, read_lines
from coppice.sources.quarantine import (
    STATUS,
    ValidationResult,
    split_by_status,
    write_screened,
)
from coppice.sources.versions import latest_version
from coppice.sources.workspace import materialize, unfused_wide_rows, write_table

PARSED_LINE_SCHEMA = (
    "source_file string, block_start bigint, line_in_block bigint, line string, kind string, "
    f"{RECORD_SCHEMA}, {STATUS} string"
)


def parse_records(lines: DataFrame) -> DataFrame:
    """Drop header lines and parse the rest as land-cover records. Accepts batch or streaming input."""
    data_lines = lines.filter(~F.col("is_header")).drop("is_header")
    return cast_label(parse_lines(data_lines, RECORD_COLUMNS), LABEL)


def is_record() -> Column:
    """Return a condition that is true when a parsed line matches the record schema."""
    return F.col("kind") == "record"


def read_parsed_lines(spark: SparkSession, path: str) -> ValidationResult:
    """Read a table of parsed lines as valid records and quarantined lines, each with only its relevant columns."""
    valid_df, rejected_df = split_by_status(
        spark.read.schema(PARSED_LINE_SCHEMA).parquet(path)
    )
    return ValidationResult(
        valid_df.select("source_file", *RECORD_COLUMNS),
        rejected_df.drop(*RECORD_COLUMNS),
    )


def run_load_stage(lines: DataFrame, report: Report) -> ValidationResult:
    """Parse the output of ``read_lines`` once, write it to the job's folder, and report loaded and rejected counts."""
    with unfused_wide_rows(lines.sparkSession):
        write_screened(parse_records(lines), is_record(), f"{report.folder}/lines")
    result = read_parsed_lines(lines.sparkSession, f"{report.folder}/lines")
    rejected_counts = dict(result.quarantine.groupBy("kind").count().collect())
    report.note(
        f"Loaded {result.clean.count()} records and left out {sum(rejected_counts.values())} lines."
    )
    report.rows("Lines left out", ["kind", "lines"], sorted(rejected_counts.items()))
    return result


def load_csv(spark: SparkSession, source: str, output: str) -> ValidationResult:
    """Load a CSV file, or all files under a folder, and quarantine the lines that aren't valid records.

    The first line of each file is treated as a header, and its column names are ignored. A valid record has
    55 fields, each a 32-bit integer, empty or ``NA``. Value ranges aren't validated.
    """
    lines = read_lines(spark, source)
    with publishing(spark, output, f"Load of {source}") as report, report.stage("Load"):
        return run_load_stage(lines, report)


def read_loaded(spark: SparkSession, output: str) -> ValidationResult:
    """Read the result of the latest completed ``load_csv`` run from ``output``."""
    return read_parsed_lines(spark, f"{latest_version(spark, output)}/lines")


def count_records(records: DataFrame, by: str = "source_file") -> DataFrame:
    """Count the loaded ``records`` and the ``complete_records`` (no null fields) per file and class."""
    return records.groupBy(by, LABEL).agg(
        F.count("*").alias("records"),
        F.count_if(all_not_null(RECORD_COLUMNS)).alias("complete_records"),
    )


def audit_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Audit CSV files before a long run, reporting each file's first error and any non-integer columns."""
    with publishing(spark, output, "CSV audit") as report, report.stage("Audit"):
        lines = number_lines(materialize(read_lines(spark, source), "lines"))
        audit_df = write_table(
            audit_files(lines, "source_file", len(RECORD_COLUMNS)),
            f"{report.folder}/files",
        )
        column_types_df = write_table(
            infer_column_types(lines, "source_file"), f"{report.folder}/column_types"
        )
        report.table("Files", audit_df.orderBy("source_file"))
        non_integer_df = column_types_df.filter(F.col("data_type") != "int").orderBy(
            "source_file", "position"
        )
        report.table("Columns that aren't integers", non_integer_df)
    return audit_df
