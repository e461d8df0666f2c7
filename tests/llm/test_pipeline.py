import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coppice.llm.frames import store
from coppice.sources.tables import read_table
from tests.llm.support import (
    make_df,
    jaccard_components,
    make_edge_case_corpus,
    sort_rows,
    duplicate_window_mask,
    words_of,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "id",
    "kept",
    "n_removed",
    "kept_text",
    "has_text",
    "component_id",
    "length",
    "offset",
)


@pytest.fixture(scope="module")
def stage_results(spark, medium_tables):
    tables = [read_table(spark, medium_tables, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(store(stage(spark, tables[-1], medium_tables), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    return [table.collect() for table in tables]


def test_classifiers_filter_toxic_and_low_quality_documents(
    spark, medium_tables, stage_results
):
    input_rows, non_toxic, high_quality = (set(rows) for rows in stage_results[:3])
    assert high_quality < non_toxic < input_rows
    labels = read_table(spark, medium_tables, "labels").collect()
    retained_ids = {row.doc_id for row in high_quality}

    def retention_rate(quality, toxic):
        ids = [
            row.doc_id for row in labels if (row.quality, row.toxic) == (quality, toxic)
        ]
        return len(retained_ids.intersection(ids)) / len(ids)

    assert (
        retention_rate(1, 0) >= 0.98
        and retention_rate(0, 0) <= 0.02
        and retention_rate(1, 1) <= 0.35
    )


def test_downstream_stages_process_all_retained_documents(stage_results):
    high_quality, deduplicated, trimmed, packed = stage_results[2:]
    canonical_ids = {
        key
        for key, _, component_id in jaccard_components(
            [row[:2] for row in high_quality], 5, 0.8
        )
        if key == component_id
    }
    assert sort_rows(deduplicated) == sort_rows(
        row for row in high_quality if row.doc_id in canonical_ids
    ) and len(deduplicated) < len(high_quality)

    doc_words = [(row.doc_id, tuple(words_of(row.text))) for row in deduplicated]
    expected = [
        (key, [word for word, is_duplicate in zip(words, mask) if not is_duplicate])
        for (key, words), mask in zip(doc_words, duplicate_window_mask(doc_words, 13))
    ]
    assert sort_rows((row.doc_id, words_of(row.text)) for row in trimmed) == sort_rows(
        expected
    )
    assert all(row.n_chars == len(row.text) for row in trimmed) and set(trimmed) != set(
        deduplicated
    )
    assert sorted(row.doc_id for row in packed if row.piece == 0) == sorted(
        canonical_ids
    )


def test_run_chains_stages(spark, medium_tables, stage_results):
    assert sort_rows(corpus_pipeline.run(spark, medium_tables).collect()) == sort_rows(
        stage_results[-1]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, small_tables, name, stage
):
    docs = make_df(
        spark,
        [(*row, None, None, None) for row in make_edge_case_corpus()],
        DOCUMENT_SCHEMA,
    )
    docs = docs.withColumns({column: F.lit("mine") for column in CONFLICTING_COLUMNS})
    result = stage(spark, docs, small_tables)
    rows = result.collect()
    assert rows and stage(spark, docs.limit(0), small_tables).collect() == []
    if stage is not corpus_pipeline.pack_sequences:
        assert result.dtypes == docs.dtypes and {row[5:] for row in rows} == {
            ("mine",) * len(CONFLICTING_COLUMNS)
        }
    if name == "substring_dedup":
        assert len(rows) == len(make_edge_case_corpus()) and [
            row.text for row in rows if row.doc_id == 11
        ] == [None]
