"""Fuzz tests comparing the regex-based CSV parser with a field-by-field reference implementation."""

import random
import re

import pytest

from coppice.operators import csv_lines
from coppice.sources.tables import create_small_table
from tests.support import rows

FIELD_FRAGMENTS = [
    "7",
    "42",
    "0",
    "2147483647",
    "9223372036854775807",
    "NA",
    " ",
    "-",
    "+",
    ".",
    "e",
    "\t",
    " ",
    "²",
    '"',
]


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(3)

    def make_random_field() -> str:
        return "".join(
            rng.choices(
                FIELD_FRAGMENTS[: rng.choice([3, len(FIELD_FRAGMENTS)])],
                k=rng.randrange(4),
            )
        )

    return [
        ",".join(make_random_field() for _ in range(rng.choice([1, 2, 2, 2, 2, 3])))
        for _ in range(5000)
    ]


def _fields(line: str) -> list[str]:
    return [field.strip(" ") for field in line.split(",")]


def _narrowest_type(field: str) -> str | None:
    if field in ("", "NA"):
        return None
    if re.fullmatch("[+-]?[0-9]+", field):
        candidate_types = (
            name
            for name, bits in [("int", 31), ("bigint", 63)]
            if -(2**bits) <= int(field) < 2**bits
        )
        return next(candidate_types, "double")
    return (
        "double"
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?", field)
        else "string"
    )


def _reference_parse(line: str) -> tuple:
    if not line.strip(" "):
        return "blank", None, None
    if len(_fields(line)) != 2:
        return "wrong_width", None, None
    if not {_narrowest_type(field) for field in _fields(line)} <= {None, "int"}:
        return "bad_value", None, None
    return "record", *(
        int(field) if _narrowest_type(field) else None for field in _fields(line)
    )


def test_parsing_matches_reference(spark, lines):
    parsed_df = csv_lines.parse_lines(
        create_small_table(spark, enumerate(lines), "id int, line string"), ["a", "b"]
    )
    expected = [
        (line_id, *_reference_parse(line)) for line_id, line in enumerate(lines)
    ]
    assert rows(parsed_df.drop("line")) == expected
    assert {kind for _, kind, _, _ in expected} == {
        "blank",
        "wrong_width",
        "bad_value",
        "record",
    }


def test_type_inference_matches_reference(spark, lines):
    two_field_lines = [line for line in lines if len(_fields(line)) == 2]
    input_rows = [
        (file_id, *row)
        for file_id, line in enumerate(two_field_lines)
        for row in [(1, "a,b"), (2, line)]
    ]
    result_df = csv_lines.infer_column_types(
        create_small_table(spark, input_rows, "file int, line_no int, line string"),
        "file",
    )
    assert rows(result_df.select("file", "position", "data_type", "missing")) == [
        (
            file_id,
            position,
            _narrowest_type(field) or "string",
            _narrowest_type(field) is None,
        )
        for file_id, line in enumerate(two_field_lines)
        for position, field in enumerate(_fields(line))
    ]
