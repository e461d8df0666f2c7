"""Data quality checks to run on incoming CSV files before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from coppice.landcover import RECORD_COLUMNS
from coppice.operators.csv_lines import audit_files, infer_column_types
from coppice.queries import inputs, sql


def csv_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each file against the 55-integer schema, returning line counts by status and the first invalid line."""
    return audit_files(
        inputs.read_csv_lines(spark, sf_dir), "file_id", len(RECORD_COLUMNS)
    )


CSV_FILE_AUDIT_SQL = f"""
SELECT file_id, (max(len(fields)) FILTER (kind = 'header'))::INT AS header_fields, header_fields = 55 AS width_ok,
       count(*) - 1 AS data_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'wrong_width') AS wrong_width,
       count(*) FILTER (kind = 'bad_value') AS bad_value,
       count(*) FILTER (kind = 'record') AS records,
       min(line_no) FILTER (kind IN ('wrong_width', 'bad_value')) AS first_bad_line
FROM {sql.CSV_LINES} GROUP BY file_id
"""


def infer_csv_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each file's schema from all of its lines to find columns that cannot be loaded as integers."""
    return infer_column_types(inputs.read_csv_lines(spark, sf_dir), "file_id")


INFER_CSV_SCHEMA_SQL = rf"""
WITH field AS (
    SELECT file_id, line_no, len(fields) AS width, unnest(fields) AS f,
           (generate_subscripts(fields, 1) - 1)::INT AS position
    FROM {sql.CSV_LINES}),
typed AS (
    SELECT file_id, width, position, CASE
        WHEN f IN ('', 'NA') THEN 0
        WHEN regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS INT) IS NOT NULL THEN 1
        WHEN regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 3
        ELSE 4 END AS needs
    FROM field WHERE line_no > 1)
SELECT file_id, position, replace(f, '"', '') AS header_name,
       coalesce(['int', 'bigint', 'double'][max(needs)], 'string') AS data_type,
       count(*) FILTER (needs > 0) AS present, count(*) FILTER (needs = 0) AS missing
FROM field LEFT JOIN typed USING (file_id, width, position)
WHERE line_no = 1 GROUP BY file_id, position, f
"""
