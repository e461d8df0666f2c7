from bisect import bisect_left, bisect_right

import pytest

from coppice.operators import profile
from coppice.operators.categories import (
    CategoryIndex,
    category_levels,
    index_categories,
)
from coppice.queries import exploration, sql
from tests.support import rows, run_sql


def test_category_levels_sort_lexicographically(spark):
    df = spark.sql("FROM VALUES (10), (2), (-1), (0), (2), (NULL) AS t(x)")
    assert rows(category_levels(df, ["x"])) == [
        ("x", "-1", 1),
        ("x", "0", 2),
        ("x", "10", 3),
        ("x", "2", 4),
    ]


def test_zero_is_the_first_category(spark):
    df = spark.sql("FROM VALUES (7), (-1), (3), (0) AS t(x)")
    assert rows(index_categories(df, ["x"]).select("value", "category")) == [
        (-1, 1),
        (0, 0),
        (3, 2),
        (7, 3),
    ]
    assert CategoryIndex.learn(df, ["x"]).values == {"x": [0, -1, 3, 7]}


def test_feature_with_more_than_40_distinct_values_is_continuous(spark):
    df = spark.range(500).selectExpr("id % 40 AS few", "id % 41 AS many")
    result_df = (
        index_categories(df, df.columns)
        .groupBy("feature", "distinct_values", "categorical")
        .count()
    )
    assert rows(result_df) == [("few", 40, True, 40), ("many", 41, False, 1)]
    assert list(CategoryIndex.learn(df, df.columns).values) == ["few"]


def test_unseen_value_gets_next_index_even_if_zero(spark):
    encoded_df = CategoryIndex({"x": [3.0, 7.0]}).apply(
        spark.sql("FROM VALUES (7, 2), (0, 2) AS t(x, y)"), ["x", "y"]
    )
    assert rows(encoded_df) == [(0, 2, [2.0, 2.0], 1), (7, 2, [1.0, 2.0], 0)]


def test_profiling_handles_special_column_names_nans_and_arrays(spark):
    df = spark.sql(
        "FROM VALUES (float('NaN'), array(NULL, 1), 'x'), (1, NULL, 'x') AS t(`a.b`, `c``d`, `e f`)"
    )
    assert rows(profile.missing_values(df)) == [
        ("a.b", 2, 1, True),
        ("c`d", 2, 1, True),
        ("e f", 2, 0, False),
    ]
    assert rows(profile.distinct_value_estimates(df)) == [
        ("a.b", 2, 2),
        ("c`d", 1, 1),
        ("e f", 2, 1),
    ]


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "id", "id % 64 - 30 AS narrow", "id % 2 * 64 AS gap", "int(NULL) AS absent"
    )
    estimates = dict(rows(profile.distinct_value_estimates(df).drop("non_null")))
    assert estimates == {
        "id": pytest.approx(200_000, rel=0.05),
        "narrow": 64,
        "gap": 2,
        "absent": 0,
    }
    duplicated_df = df.union(df.filter("id % 3 = 0")).repartition(5)
    assert (
        dict(rows(profile.distinct_value_estimates(duplicated_df).drop("non_null")))
        == estimates
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
def test_cell_distinct_estimates_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cells = run_sql(data_dir, "FROM cover_cells")
    estimates = rows(exploration.distinct_value_estimates(spark, data_dir))
    assert [name for name, *_ in estimates] == sorted(cells.column_names)
    for name, non_null_count, estimate in estimates:
        values = cells[name].drop_null()
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(values.unique()), rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
def test_cell_quantiles_are_within_rank_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = f"""
        SELECT cover_type, measure, list(value ORDER BY value) AS ordered
        FROM cover_cells UNPIVOT (value FOR measure IN ({sql.MEASURES}))
        WHERE cover_type BETWEEN 1 AND 7 GROUP BY ALL ORDER BY 1, 2"""
    groups = run_sql(data_dir, statement).to_pylist()
    actual = rows(exploration.measure_quantiles_by_class(spark, data_dir))
    for (cover_type, measure, n, *quantiles), group in zip(actual, groups, strict=True):
        values = group["ordered"]
        assert (cover_type, measure, n) == (
            group["cover_type"],
            group["measure"],
            len(values),
        )
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(values)
        for percent, quantile in zip(profile.BOX_PLOT_PERCENTS, quantiles):
            assert bisect_left(values, quantile) <= (percent / 100 + 0.001) * n + 1
            assert bisect_right(values, quantile) >= (percent / 100 - 0.001) * n - 1
