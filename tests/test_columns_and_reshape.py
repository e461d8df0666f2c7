from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from coppice.functions.one_hot import is_one_hot
from coppice.functions.values import utc_date
from coppice.operators import columns, reshape
from coppice.queries import preparation
from tests.support import physical_plan, rows

ONE_HOT_COLUMNS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def indicators(spark):
    return spark.sql(
        "FROM VALUES (1, 0, 0, 1, 0), (2, 0, 0, 0, 0), (3, 0, 1, 1, 0), (4, NULL, 1, 0, 0), (5, 2, 0, 0, -1)"
        " AS t(id, a, b, c, d)"
    )


def test_decode_one_hot_keeps_all_rows_and_uses_first_active_column(indicators):
    assert rows(reshape.decode_one_hot(indicators, {"code": ONE_HOT_COLUMNS})) == [
        (1, 2),
        (2, -1),
        (3, 1),
        (4, 1),
        (5, -1),
    ]


def test_one_hot_round_trip_preserves_valid_rows(indicators):
    valid_df = indicators.filter(is_one_hot(ONE_HOT_COLUMNS))
    groups = {"code": ONE_HOT_COLUMNS}
    encoded_df = reshape.encode_one_hot(
        reshape.decode_one_hot(valid_df, groups), groups
    )
    assert rows(encoded_df.drop("code")) == rows(valid_df)


def test_collapse_one_hot_returns_one_row_per_active_column(indicators):
    assert rows(reshape.collapse_one_hot(indicators, ONE_HOT_COLUMNS, "name")) == [
        (1, "c"),
        (3, "b"),
        (3, "c"),
        (4, "b"),
    ]


def test_collapse_one_hot_matches_unpivot_and_filter(indicators):
    unpivoted_df = reshape.unpivot_columns(indicators, ONE_HOT_COLUMNS, "name", "value")
    assert unpivoted_df.count() == 20
    active_df = columns.filter_active(unpivoted_df, "value").drop("value")
    assert rows(active_df) == rows(
        reshape.collapse_one_hot(indicators, ONE_HOT_COLUMNS, "name")
    )


def test_stack_one_hot_treats_groups_independently(indicators):
    stacked_df = reshape.stack_one_hot(
        indicators,
        {"front": ONE_HOT_COLUMNS[:2], "back": ONE_HOT_COLUMNS[2:]},
        "group",
        "code",
    )
    assert rows(stacked_df) == [
        (1, "back", 0),
        (3, "back", 0),
        (3, "front", 1),
        (4, "front", 1),
    ]


def test_is_one_hot_is_false_for_null_or_non_binary_values(indicators):
    assert rows(indicators.filter(is_one_hot(ONE_HOT_COLUMNS)).select("id")) == [(1,)]
    assert indicators.filter(~is_one_hot(ONE_HOT_COLUMNS)).count() == 4


def test_rename_by_position_expands_prefixes_and_validates_column_count(indicators):
    renamed_df = columns.rename_columns_by_position(
        indicators, ["key", ("x_", 2), ("y", 2, 1)]
    )
    assert renamed_df.columns == ["key", "x_0", "x_1", "y1", "y2"]
    with pytest.raises(ValueError, match="Expected 3 columns"):
        columns.rename_columns_by_position(indicators, ["key", ("x_", 2)])


def test_cast_label_preserves_column_position(indicators):
    assert columns.cast_label(indicators, "a").dtypes[1] == ("a", "double")


def test_select_features_rejects_unknown_excluded_column(indicators):
    assert columns.select_features(indicators, ["id", "c"]).columns == ["a", "b", "d"]
    with pytest.raises(ValueError, match="idd"):
        columns.select_features(indicators, ["idd"])


def test_recode_maps_unknown_codes_to_default_and_preserves_nulls(indicators):
    recoded_df = columns.recode(indicators, "a", {0: "zero"}, default="other").filter(
        "id > 2"
    )
    assert rows(recoded_df.select("id", "a")) == [(3, "zero"), (4, None), (5, "other")]


def test_assemble_features_skips_or_raises_on_nulls(indicators):
    complete_df = columns.assemble_features(
        indicators, ["d", "a"], skip_incomplete=True
    )
    assert rows(complete_df.filter("id > 3").select("features")) == [([-1.0, 2.0],)]
    with pytest.raises(SparkRuntimeException, match="null feature"):
        columns.assemble_features(indicators, ["d", "a"]).collect()


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.sql(
        "SELECT timestamp'1969-12-31 23:59:59.5Z' AS zoned, timestamp_ntz'1969-12-31 23:59:59' AS plain"
    )
    assert rows(df.select(*map(utc_date, df.schema))) == [(date(1969, 12, 31),) * 2]


@pytest.mark.parametrize(
    "query",
    [
        preparation.collapse_one_hot,
        preparation.decode_one_hot,
        preparation.unpivot_columns,
        preparation.split_rows,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, small_tables, query):
    plan = physical_plan(query(spark, small_tables))
    assert "Exchange" not in plan and "Python" not in plan


def test_filter_active_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = physical_plan(preparation.filter_active(spark, small_tables))
    assert "EqualTo(wilderness_area_0,1)" in plan and "soil_type" not in plan
