"""CSV I/O. Trusted files are read as typed DataFrames, and untrusted files as raw lines."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read well-formed CSV files, treating empty fields and ``NA`` as null.

    Without a schema the types are inferred, which costs a second scan. With one, columns are matched
    by position. Malformed lines raise an error; see ``operators.csv_lines`` for untrusted files.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=header,
        inferSchema=schema is None,
        nullValue="NA",
        mode="FAILFAST",
    )


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV files with headers to a new directory, encoding null as ``NA``."""
    df.write.csv(output_dir, header=True, nullValue="NA")


def _line_in_block(block_id_col: Column) -> Column:
    """Assign 1-based line numbers within each file block, in read order.

    Spark's text source doesn't number lines, and a window function would shuffle all the text. Only
    the block ID is sent to the Python worker.
    """

    @F.arrow_udf("long")
    def line_in_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        line_counts = Counter()
        for batch in batches:
            runs = pc.run_end_encode(batch)
            line_numbers = np.empty(len(batch), np.int64)
            start = 0
            for block_id, end in zip(
                runs.values.to_pylist(), runs.run_ends.to_pylist()
            ):
                line_numbers[start:end] = line_counts[block_id] + np.arange(
                    1, end - start + 1
                )
                line_counts[block_id] += end - start
                start = end
            yield pa.array(line_numbers)

    return line_in_block.asNondeterministic()(block_id_col)


def add_line_positions(text_df: DataFrame) -> DataFrame:
    """Add each line's source file and position to a batch or streaming text scan, without a shuffle.

    Large files are read in parallel blocks, so a position consists of the block's starting byte offset
    and the line number within that block.

    Returns ``source_file, block_start, line_in_block, line, is_header``.
    """
    block_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        _line_in_block(block_id).alias("line_in_block"),
        F.col("value").alias("line"),
    ).withColumn(
        "is_header", (F.col("block_start") == 0) & (F.col("line_in_block") == 1)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a file, or recursively from a directory. See ``add_line_positions`` for the schema."""
    return add_line_positions(spark.read.text(path, recursiveFileLookup=True))


def number_lines(lines: DataFrame) -> DataFrame:
    """Convert the output of ``read_lines`` to ``source_file, line_no, line``, with 1-based line numbers per file."""
    block_keys = ["source_file", "block_start"]
    file_window = Window.partitionBy("source_file").orderBy("block_start")
    counts = lines.groupBy(*block_keys).count()
    offsets = counts.select(
        *block_keys,
        (F.sum("count").over(file_window) - F.col("count")).alias("lines_before")
    )
    line_no = F.col("lines_before") + F.col("line_in_block")
    return lines.join(offsets, block_keys).select(
        "source_file", line_no.alias("line_no"), "line"
    )
