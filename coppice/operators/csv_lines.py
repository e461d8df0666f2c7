"""Parsing and validation of untrusted CSV text, given as one row per line in the ``line`` column.

Lines are split on every comma (quoting is not supported) and fields are trimmed of spaces. Empty fields
and ``NA`` are treated as missing. A file's lines are never collected in one place, so files can be any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.values import quoted

NULL_TOKENS = ("", "NA")

# Column types from narrowest to widest; each can hold every value of the preceding types.
WIDENING_TYPES = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def _record_pattern(num_fields: int, digit_quantifier: str) -> str:
    field_pattern = rf" *+(?:[+-]?+[0-9]{digit_quantifier}|NA)?+ *+"
    return rf"^{field_pattern}(?:,{field_pattern}){{{num_fields - 1}}}\z"


def _field_count() -> Column:
    return F.octet_length("line") - F.octet_length(F.replace("line", F.lit(","))) + 1


def classify_line(num_fields: int) -> Column:
    """Classify a data line as ``record``, ``blank``, ``wrong_width`` or ``bad_value``.

    A record has ``num_fields`` fields, each missing or a 32-bit integer. Up to nine digits cannot overflow, so
    most lines need only one regex match; only longer numbers require a range check.
    """
    line = F.col("line")
    numbers = F.regexp_extract_all(line, F.lit("-?[0-9]+"), 0).cast("array<double>")
    in_range = (F.array_min(numbers) >= -(2**31)) & (F.array_max(numbers) < 2**31)
    return (
        F.when(F.trim(line) == "", "blank")
        .when(line.rlike(_record_pattern(num_fields, "{1,9}+")), "record")
        .when(_field_count() != num_fields, "wrong_width")
        .when(line.rlike(_record_pattern(num_fields, "++")) & in_range, "record")
        .otherwise("bad_value")
    )


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each data line's ``kind`` and parse its fields into integer ``columns``, matched by position.

    Valid records have ``line`` set to null. All other lines keep their raw text and have null fields.
    """
    is_record = F.col("kind") == "record"
    # Casting in a lambda keeps parsing and unpacking in separate codegen methods, each small enough to compile.
    values = F.transform(F.split("line", ","), lambda field: field.try_cast("int"))
    parsed = lines.withColumn("kind", classify_line(len(columns))).withColumns(
        {
            "_fields": F.when(is_record, values),
            "line": F.when(~is_record, F.col("line")),
        }
    )
    field_exprs = (
        f"_fields[{position}] AS {quoted(name)}"
        for position, name in enumerate(columns)
    )
    return parsed.selectExpr("*", *field_exprs).drop("_fields")


def audit_files(lines: DataFrame, file_col: str, num_fields: int) -> DataFrame:
    """Report whether each file's header has ``num_fields`` fields, its line counts by kind, and its first bad line.

    ``lines`` must have ``line_no``, ``line`` and the column named by ``file_col``. Line 1 is the header.
    """
    is_header = F.col("line_no") == 1
    kind = F.col("kind")
    header_fields = F.max(F.when(is_header, _field_count()))
    return (
        lines.withColumn("kind", F.when(~is_header, classify_line(num_fields)))
        .groupBy(file_col)
        .agg(
            header_fields.alias("header_fields"),
            (header_fields == num_fields).alias("width_ok"),
            F.count(kind).alias("data_lines"),
            F.count_if(kind == "blank").alias("blank_lines"),
            F.count_if(kind == "wrong_width").alias("wrong_width"),
            F.count_if(kind == "bad_value").alias("bad_value"),
            F.count_if(kind == "record").alias("records"),
            F.min(
                F.when(kind.isin("wrong_width", "bad_value"), F.col("line_no"))
            ).alias("first_bad_line"),
        )
    )


def _type_rank(value: Column) -> Column:
    """Return the ``WIDENING_TYPES`` index of the narrowest type that fits a value, or null if it is missing."""
    integer_rank = (
        F.when(value.try_cast("int").isNotNull(), 0)
        .when(value.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        F.when(value.isin(*NULL_TOKENS), None)
        .when(value.rlike(_INTEGER_PATTERN), integer_rank)
        .when(value.rlike(_DECIMAL_PATTERN), 2)
        .otherwise(3)
    )


def _normalize_line() -> Column:
    """Replace each run of up to nine digits with 0, which preserves every field's inferred type.

    As a fast path, the common case of only short integers is rebuilt from the field count without a regex replace.
    """
    only_short_integers = F.col("line").rlike(r"^(?:-?+[0-9]{1,9}+,)*+[0-9]{1,9}+\z")
    zeros = F.concat(F.repeat(F.lit("0,"), _field_count() - 1), F.lit("0"))
    return F.when(only_short_integers, zeros).otherwise(
        F.regexp_replace("line", "(?<![0-9])[0-9]{1,9}+(?![0-9])", "0")
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per ``field``, with its ``position`` and the line's field count, ``width``."""
    split_lines = lines.withColumn("fields", F.split("line", ",")).withColumn(
        "width", F.size("fields")
    )
    return split_lines.select(
        "*", F.posexplode("fields").alias("position", "field")
    ).drop("line", "fields")


def infer_column_types(lines: DataFrame, file_col: str) -> DataFrame:
    """Infer the narrowest type for each column of each file, using lines that match the header's field count.

    Lines are first normalized and counted, so only a file's few distinct patterns are split into fields.

    Returns the file column and ``position, header_name, data_type, present, missing``.
    """
    is_header = F.col("line_no") == 1
    column_key = [file_col, "width", "position"]
    column_stats = (
        lines.filter(~is_header)
        .groupBy(file_col, _normalize_line().alias("line"))
        .count()
        .transform(_explode_fields)
        .withColumn("rank", _type_rank(F.trim("field")))
        .groupBy(*column_key)
        .agg(
            F.max("rank").alias("widest"),
            F.sum(F.when(F.col("rank").isNotNull(), F.col("count"))).alias("present"),
            F.sum(F.when(F.col("rank").isNull(), F.col("count"))).alias("missing"),
        )
    )
    headers = _explode_fields(lines.filter(is_header))
    return headers.join(column_stats, column_key, "left").select(
        file_col,
        "position",
        F.replace(F.trim("field"), F.lit('"')).alias("header_name"),
        F.coalesce(F.get(F.lit(list(WIDENING_TYPES)), "widest"), F.lit("string")).alias(
            "data_type"
        ),
        F.zeroifnull("present").alias("present"),
        F.zeroifnull("missing").alias("missing"),
    )
