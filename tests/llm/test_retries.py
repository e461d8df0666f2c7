"""Test that task retries don't change the results of operators that store blocks, exchange messages or write files."""

import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from coppice.llm import queries
from coppice.session import start_session
from tests.llm.support import make_df, make_edge_case_corpus
from tests.support import assert_same_table, run_sql

STATEMENTS = {
    queries.substring_dedup: queries.WORD_DEDUP_SQL,
    queries.warc_round_trip: queries.ARCHIVED_PAGES_SQL,
}


def compare_with_dying_workers(tables: str, deaths: str) -> None:
    """Compare queries to SQL with retries enabled, killing the worker after each first attempt finishes its work."""
    map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run(batches):
            yield from func(batches)
            if (task_context := TaskContext.get()).attemptNumber() == 0:
                Path(deaths, str(task_context.stageId())).touch()
                os._exit(1)

        return map_in_arrow(df, run, schema)

    with start_session("retries", {"spark.master": "local[3,2]"}) as spark:
        spark.sparkContext.setLogLevel("OFF")
        docs = make_df(spark, make_edge_case_corpus())
        docs.write.parquet(f"{tables}/documents.parquet")
        docs.selectExpr("doc_id AS page_id", "'' AS url", "text AS html").write.parquet(
            f"{tables}/pages.parquet"
        )
        with patch.object(DataFrame, "mapInArrow", flaky_map_in_arrow):
            for query, statement in STATEMENTS.items():
                assert_same_table(query(spark, tables), run_sql(tables, statement))


def test_task_retries_do_not_lose_or_duplicate_rows(tmp_path):
    (crash_marker_dir := tmp_path / "deaths").mkdir()
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(
            compare_with_dying_workers, str(tmp_path), str(crash_marker_dir)
        ).result()
    assert len(list(crash_marker_dir.iterdir())) >= 2 * len(STATEMENTS)
