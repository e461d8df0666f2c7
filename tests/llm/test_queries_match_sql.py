import pytest

from coppice.llm import queries
from tests.llm.support import make_df, make_edge_case_corpus
from tests.support import assert_same_table, run_sql

STATEMENTS = {
    queries.jaccard_join: queries.SHINGLE_COMPONENTS_SQL,
    queries.suffix_array_dedup: queries.BYTE_DEDUP_SQL,
    queries.substring_dedup: queries.WORD_DEDUP_SQL,
    queries.warc_round_trip: queries.ARCHIVED_PAGES_SQL,
}


@pytest.fixture(scope="module")
def odd_texts(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd-texts"))
    docs = make_df(spark, make_edge_case_corpus())
    docs.write.parquet(f"{data_dir}/documents.parquet")
    pages = docs.selectExpr("doc_id AS page_id", "left(text, 9) AS url", "text AS html")
    pages.write.parquet(f"{data_dir}/pages.parquet")
    return data_dir


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["medium_tables", "odd_texts"])
def test_query_matches_reference_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(query(spark, data_dir), run_sql(data_dir, STATEMENTS[query]))
