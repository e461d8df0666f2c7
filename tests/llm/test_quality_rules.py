import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from coppice.llm import queries
from coppice.llm.quality_rules import judge_quality
from coppice.llm.robust_covariance import chi_square_quantile, with_robust_distances
from coppice.sources.tables import read_table
from tests.llm.support import (
    make_df,
    make_mixed_script_texts,
    make_edge_case_corpus,
    sort_rows,
    random_text,
)


def duckdb_quality_counts(docs):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", docs.toArrow())
            .sql(queries.QUALITY_COUNTS_SQL)
            .fetchall()
        )


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in [(0.5, 2), (0.975, 6), (0.999, 1)]]
    assert actual == pytest.approx([1.3863, 14.4494, 10.8276], abs=1e-4)


def test_detects_outliers_per_group_at_20_percent_contamination(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    rows, expected = [], []
    for group, centre in (("near", np.zeros(2)), ("far", np.array([2.5, -2.5]))):
        offsets = np.concatenate(
            [
                rng.multivariate_normal([0, 0], covariance, 1_600),
                rng.normal([2.5, -2.5], 0.2, (400, 2)),
            ]
        )
        rows += [(group, (centre + offset).tolist()) for offset in offsets]
        expected += [offset @ np.linalg.solve(covariance, offset) for offset in offsets]
    indexed_rows = [(*row, index) for index, row in enumerate(rows)]
    df = make_df(spark, indexed_rows, "group string, vector array<double>, draw long")

    def compute_distances(**options):
        return np.array(
            [
                row.distance
                for row in with_robust_distances(df, [0.01] * 2, **options)
                .sort("draw")
                .collect()
            ]
        )

    actual = compute_distances()
    is_outlier = np.arange(4_000) % 2_000 >= 1_600
    assert actual[is_outlier].min() > 40 > actual[~is_outlier].max()
    assert np.median(actual / expected) == pytest.approx(1, abs=0.15)
    assert compute_distances(broadcast_groups=0) == pytest.approx(actual)


def test_edge_cases_match_sql_and_small_groups_fall_back_to_corpus_stats(spark):
    rows = [
        *make_edge_case_corpus(),
        *enumerate(make_mixed_script_texts(), 1_000),
        (900, "a | b\n\n \na | b\na | b \n \na | b"),
    ]
    rows += [
        (901, random_text(7, 100).replace(" ", "### ")),
        (902, random_text(8, 100)),
    ]
    extra_columns = {
        "lang": F.lit(None),
        "source": F.expr("IF(doc_id = 901, 'own', NULL)"),
        "kept": F.lit("stale"),
    }
    docs = make_df(spark, rows).withColumns(extra_columns)
    actual = judge_quality(docs).drop("n_lines", "n_capitals").collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        duckdb_quality_counts(docs.select("doc_id", "text"))
    )
    assert all(row.kept is False for row in actual if row.base_failed)
    assert sort_rows(
        (row.doc_id, row.base_failed, row.kept)
        for row in actual
        if row.doc_id in (901, 902)
    ) == [
        (901, False, False),
        (902, False, True),
    ]


@pytest.mark.parametrize(
    ("texts", "kept"),
    [([], []), ([None], [False]), ([random_text(0, 80)] * 60, [True] * 60)],
)
def test_handles_empty_and_zero_variance_input(spark, texts, kept):
    assert [
        row.kept
        for row in judge_quality(
            make_df(spark, list(enumerate(texts))), group_by=()
        ).collect()
    ] == kept


def test_query_matches_sql_and_labels(spark, medium_tables):
    result = queries.quality_rules(spark, medium_tables)
    expected = duckdb_quality_counts(read_table(spark, medium_tables, "documents"))
    assert sort_rows(row[:7] for row in result.collect()) == sort_rows(expected)
    labelled = result.filter("NOT base_failed").join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05
