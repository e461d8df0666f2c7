"""Small test tables covering edge cases. All rows and corrupted lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coppice.landcover import (
    LABEL,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    RECORD_COLUMNS,
    SOIL_COLUMNS,
    WILDERNESS_COLUMNS,
)

_ID = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_FEATURES = dict.fromkeys(RAW_COLUMNS, _INT)

SCHEMAS = {
    "cover_cells": {
        "cell_id": _ID,
        "tract_id": _ID,
        "surveyed_at": _TIME,
        **_FEATURES,
        LABEL: _INT,
    },
    "new_readings": {
        "reading_id": _ID,
        "cell_id": _ID,
        "tract_id": _ID,
        "measured_at": _TIME,
        **_FEATURES,
    },
    "cover_csv_lines": {"file_id": _ID, "line_no": _ID, "line": pa.string()},
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float32()), "label": _INT},
    "scored_cells": {
        "cell_id": _ID,
        "run_id": _ID,
        "scored_at": _TIME,
        LABEL: _DOUBLE,
        "prediction": _DOUBLE,
        "probability": pa.list_(_DOUBLE),
    },
    "tree_nodes": {
        "model_id": _ID,
        **dict.fromkeys(["tree_no", "node_no", "left_no", "right_no", "slot"], _INT),
        "threshold": _DOUBLE,
        "left_codes": pa.list_(_INT),
        "gain": _DOUBLE,
        "class_counts": pa.list_(_ID),
    },
}

START_TIME = datetime(2024, 5, 1)


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_tables(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to ``<data_dir>/<name>.parquet``, the layout the queries expect."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_record(wilderness: int = 0, soil: int = 0, **overrides) -> dict:
    """Build a valid record and apply ``overrides``."""
    one_hot = {WILDERNESS_COLUMNS[wilderness]: 1, SOIL_COLUMNS[soil]: 1}
    return (
        dict.fromkeys(RAW_COLUMNS, 0)
        | dict.fromkeys(NUMERIC_COLUMNS, 10)
        | one_hot
        | {LABEL: 1}
        | overrides
    )


def make_csv_line(**overrides) -> str:
    """Build a record with ``make_record`` and format it as a CSV line."""
    fields = make_record(**overrides)
    return ",".join(
        "" if fields[name] is None else str(fields[name]) for name in RECORD_COLUMNS
    )


def odd_tables() -> dict[str, pa.Table]:
    """Build all tables in random row order, with nulls, unmatched keys and ties.

    To simulate skew, one repeated row makes up a third of each cell, reading and score table.
    """
    rng = random.Random(7)
    rows_by_table = {
        "cover_cells": _with_duplicates(_make_cells(rng, 200)),
        "new_readings": _with_duplicates(_make_readings(rng)),
        "scored_cells": _with_duplicates(_make_scored_cells(rng)),
        "cover_csv_lines": _make_csv_lines(rng),
        "tree_nodes": _make_tree_nodes(rng),
        "embeddings": _make_embeddings(rng),
    }
    return {
        name: table(name, rng.sample(rows, len(rows)))
        for name, rows in rows_by_table.items()
    }


def make_learnable_cells() -> pa.Table:
    """Build enough cells to measure model accuracy.

    Cover type is derived from elevation, with some label noise, invalid values and duplicates added.
    """
    cells = _make_cells(random.Random(11), 1500)
    return table("cover_cells", cells + cells[::20])


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::7] + [rows[0]] * (len(rows) * 4 // 7)


def _make_records(rng: random.Random, count: int) -> list[dict]:
    edge_cases = [
        {"elevation": None},
        {"slope": None, "aspect": 361},
        {"slope": -1},
        {"slope": 90, "aspect": 360, "hillshade_3pm": 255},
        {"hillshade_9am": 256},
        {"elevation": -(2**31), "horizontal_distance_to_roadways": 2**31 - 1},
        {"horizontal_distance_to_fire_points": -9999},
        dict.fromkeys(WILDERNESS_COLUMNS, 0),
        dict.fromkeys(WILDERNESS_COLUMNS[1:3], 1)
        | dict.fromkeys(SOIL_COLUMNS[2:20:8], 1),
        dict.fromkeys(SOIL_COLUMNS),
        dict.fromkeys(SOIL_COLUMNS, 0) | {SOIL_COLUMNS[3]: 2, SOIL_COLUMNS[4]: -1},
        {SOIL_COLUMNS[20]: None},
        dict.fromkeys(RECORD_COLUMNS),
        {LABEL: None},
        {LABEL: 0},
        {LABEL: 8, "aspect": None},
    ]
    records = []
    for index in range(count):
        features = {name: rng.randrange(100) for name in NUMERIC_COLUMNS} | {
            "slope": rng.choice([0, 3, 7])
        }
        label = (
            rng.choice([1, 2, 7])
            if rng.random() < 0.15
            else 1 + features["elevation"] // 25
        )
        overrides = edge_cases[index // 5 % len(edge_cases)] if index % 5 == 4 else {}
        records.append(
            make_record(
                rng.randrange(3),
                rng.choice([1, 2, 10, 39]),
                **features,
                cover_type=label,
            )
            | overrides
        )
    return records


def _random_timestamp(rng: random.Random) -> datetime | None:
    return rng.choice(
        [
            None,
            START_TIME,
            START_TIME + timedelta(days=1, microseconds=-1),
            START_TIME + timedelta(days=40),
        ]
    )


def _make_cells(rng: random.Random, count: int) -> list[dict]:
    tract_ids = [None, -1, 2, 10, 10, 2**40]
    return [
        {
            "cell_id": index,
            "tract_id": rng.choice(tract_ids),
            "surveyed_at": _random_timestamp(rng),
        }
        | record
        for index, record in enumerate(_make_records(rng, count))
    ]


def _make_readings(rng: random.Random) -> list[dict]:
    return [
        {
            "reading_id": index - 5,
            "cell_id": rng.randrange(170, 230),
            "tract_id": rng.choice([None, 2, 3]),
        }
        | {"measured_at": _random_timestamp(rng)}
        | record
        for index, record in enumerate(_make_records(rng, 160))
    ]


def _make_scored_cells(rng: random.Random) -> list[dict]:
    labels = [1.0, 1.0, 1.0, 2.0, 2.0, 3.0, 0.0, 2.5, None, math.nan]
    rows = [
        {
            "cell_id": 0,
            "run_id": 0,
            LABEL: 1.0,
            "prediction": 2.0,
            "probability": [0.125] * 8,
        }
    ]
    for run_id in (1, 2, 3):
        for cell_id in rng.sample(range(220), 150):
            confidence = rng.choice([None, 0.0, 0.3, 0.7, 0.7, 1.0])
            rows.append(
                {
                    "cell_id": cell_id,
                    "run_id": run_id,
                    "scored_at": _random_timestamp(rng),
                }
                | {LABEL: rng.choice(labels), "prediction": rng.choice([*labels, 9.0])}
                | {
                    "probability": (
                        None if confidence is None else [0.0] * 7 + [confidence]
                    )
                }
            )
    nan_row = {"cell_id": 1, "run_id": 4, LABEL: math.nan, "prediction": math.nan}
    unmatched_row = {"cell_id": 999, "run_id": 5, LABEL: 12.0, "prediction": 1.0}
    return [*rows, nan_row, unmatched_row]


def _make_csv_lines(rng: random.Random) -> list[dict]:
    header = ",".join(f' "{name.title()}"' for name in RECORD_COLUMNS)
    fields = [
        "NA",
        " NA ",
        "na",
        " 7 ",
        "\t7",
        "+7",
        "-0",
        "+",
        "- 7",
        "7 7",
        "7.0",
        "7.",
        ".7",
        ".",
        "1e3",
        "1E+03",
    ]
    fields += [
        "1e",
        "0x1F",
        '"7"',
        "٧",
        "NaN",
        "0000000000007",
        "9" * 30,
        "1.2.3",
        "12345678901.5",
    ]
    fields += [
        str(limit + offset)
        for limit in (-(2**31), 2**31, -(2**63), 2**63)
        for offset in (-1, 0)
    ]
    malformed_lines = [
        "",
        "   ",
        "\t",
        "," * 54,
        make_csv_line() + ",",
        make_csv_line()[:-2],
        make_csv_line().replace(",", ";"),
        "é," * 9000,
    ]
    files = [
        [
            header,
            *(make_csv_line(**record) for record in _make_records(rng, 120)),
            header,
            make_csv_line(),
            make_csv_line(),
        ],
        [
            header,
            *(make_csv_line(elevation=field) for field in fields),
            make_csv_line(cover_type="3 "),
            *malformed_lines,
        ],
        [",".join("c" * len(fields)), ",".join(fields), ",".join(fields)],
        [header],
        [make_csv_line(elevation=1), make_csv_line(elevation=2)],
        ["", make_csv_line(elevation=3), "", "5"],
        [header + ",extra", make_csv_line() + ",1"],
    ]
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files, -1)
        for line_no, line in enumerate(lines, 1)
    ]


def _make_tree(
    rng: random.Random, model_id: int, tree_no: int, depth: int, chain: bool = False
) -> list[dict]:
    """Build a random tree with non-contiguous, unordered node IDs. With ``chain``, every left child is a leaf."""
    node_ids = iter(rng.sample(range(1, 10**6), 999))
    nodes = []

    def add_subtree(node_no: int, remaining_depth: int) -> None:
        counts = [1, *(rng.randrange(3) for _ in range(6))]
        node = {
            "model_id": model_id,
            "tree_no": tree_no,
            "node_no": node_no,
            "class_counts": counts,
        }
        node |= {
            "left_no": -1,
            "right_no": -1,
            "slot": -1,
            "threshold": 0.0,
            "left_codes": [],
            "gain": 0.0,
        }
        nodes.append(node)
        if remaining_depth:
            feature_index = 0 if chain else rng.choice([0, 0, 1, 2, 9, 10, 11, 11])
            category_codes = {10: range(-1, 4), 11: [-1, 1, 2, 10, 25, 39, 77]}.get(
                feature_index, []
            )
            node |= {
                "left_no": next(node_ids),
                "right_no": next(node_ids),
                "slot": feature_index,
                "gain": rng.random(),
            }
            node["threshold"] = (
                float(depth - remaining_depth) if chain else rng.randrange(200) / 2
            )
            node["left_codes"] = [
                code for code in category_codes if rng.random() < 0.35
            ]
            add_subtree(node["left_no"], 0 if chain else rng.randrange(remaining_depth))
            add_subtree(node["right_no"], remaining_depth - 1)

    add_subtree(0, depth)
    return nodes


def _make_tree_nodes(rng: random.Random) -> list[dict]:
    single_trees = (
        _make_tree(rng, 1, 0, depth=0)
        + _make_tree(rng, 2, 0, depth=70, chain=True)
        + _make_tree(rng, 3, 0, depth=6)
    )
    forest = [
        node
        for tree_no, depth in enumerate([5, 0, 7])
        for node in _make_tree(rng, 2**40, tree_no, depth)
    ]
    return single_trees + forest


def _make_embeddings(rng: random.Random) -> list[dict]:
    valid = [
        ([rng.gauss(label % 7, 1) for _ in range(64)], label)
        for label in [0, 3, 2**31 - 3] * 30
    ]
    invalid = [
        ([value] + [0.0] * 63, 0) for value in (None, math.nan, math.inf, -math.inf)
    ]
    invalid += [
        (None, 0),
        ([0.0] * 63, 0),
        ([0.0] * 65, 0),
        ([0.0] * 64, None),
        ([0.0] * 64, -1),
    ]
    return [
        {"vec_id": n, "embedding": vector, "label": label}
        for n, (vector, label) in enumerate(valid + invalid)
    ]
