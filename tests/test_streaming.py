"""Check that streaming results match batch results regardless of arrival order, restarts and replayed batches."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coppice.plans.loading import count_records
from coppice.queries import inputs, streams
from coppice.streaming import cover_map, daily_accuracy, feeds, ingest, tract_progress
from coppice.streaming.change_log import ChangeLogTable
from tests import made_up
from tests.support import assert_same_table, rows, run_sql


def _delete_last_commit(output: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _run_stream_with_crash(spark, tmp_path: Path, table_name: str, start_query) -> str:
    """Stream an edge-case table as three files, simulating a crash before the third, and return the output path."""
    table = made_up.odd_tables()[table_name]
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    chunk_size = len(table) // 3
    source.mkdir()
    pq.write_table(table[:chunk_size], source / "0.parquet")
    pq.write_table(table[chunk_size : 2 * chunk_size], source / "1.parquet")
    start_query(
        feeds.read_parquet_stream(spark, str(source), files_per_batch=1), output
    ).awaitTermination()
    _delete_last_commit(output)
    pq.write_table(table[2 * chunk_size :], source / "2.parquet")
    start_query(
        feeds.read_parquet_stream(spark, str(source), files_per_batch=1), output
    ).awaitTermination()
    return output


def test_cover_map(spark, odd_tables, tmp_path):
    model = inputs.read_saved_models(spark, odd_tables).newest()
    output = _run_stream_with_crash(
        spark,
        tmp_path,
        "new_readings",
        lambda readings, output: cover_map.start_cover_map(readings, model, output),
    )
    actual = cover_map.read_cover_map(spark, output).drop("measured_at")
    assert_same_table(actual, run_sql(odd_tables, streams.CURRENT_COVER_SQL))


def test_daily_accuracy(spark, odd_tables, tmp_path):
    output = _run_stream_with_crash(
        spark, tmp_path, "scored_cells", daily_accuracy.start_daily_accuracy
    )
    actual = daily_accuracy.read_daily_accuracy(spark, output)
    assert_same_table(actual, run_sql(odd_tables, streams.DAILY_ACCURACY_SQL))


def test_tract_progress(spark, odd_tables, tmp_path):
    output = _run_stream_with_crash(
        spark, tmp_path, "cover_cells", tract_progress.start_tract_progress
    )
    actual = tract_progress.read_tract_progress(spark, output)
    assert_same_table(actual, run_sql(odd_tables, streams.TRACT_CLASS_COUNTS_SQL))
    assert (
        feeds.ROCKSDB_PROVIDER in Path(output, "checkpoint", "offsets", "0").read_text()
    )
    assert spark.conf.get(feeds.STATE_STORE_PROVIDER_KEY, None) is None


def test_csv_files_are_ingested_exactly_once_even_with_old_mtime(spark, tmp_path):
    # The malformed lines are synthetic test data.
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    source.mkdir()
    (source / "a.csv").write_text(
        "\n".join(
            [
                "header",
                made_up.make_csv_line(),
                "cut,short",
                made_up.make_csv_line(slope=""),
            ]
        )
    )
    ingest.start_csv_ingest(
        feeds.read_line_stream(spark, str(source)), output
    ).awaitTermination()
    _delete_last_commit(output)
    (source / "b.csv").write_text(
        "\n".join([made_up.make_csv_line(), made_up.make_csv_line(cover_type="NA")])
    )
    os.utime(source / "b.csv", (1e9, 1e9))
    ingest.start_csv_ingest(
        feeds.read_line_stream(spark, str(source)), output
    ).awaitTermination()

    file_name = F.right("source_file", F.lit(5))
    records_df, rejected_df = (
        df.withColumn("file", file_name) for df in ingest.read_ingested(spark, output)
    )
    assert rows(count_records(records_df, by="file")) == [
        ("a.csv", 1.0, 2, 1),
        ("b.csv", None, 1, 0),
    ]
    assert rows(rejected_df.select("file", "line")) == [("a.csv", "cut,short")]


def _make_totals_table(tmp_path: Path, max_segments: int) -> ChangeLogTable:
    return ChangeLogTable(
        str(tmp_path),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        max_segments,
    )


def _make_unit_counts(spark, num_keys: int):
    return spark.range(num_keys, numPartitions=1).withColumn(
        "n", F.lit(1).cast("bigint")
    )


def test_batches_are_counted_exactly_once_across_compactions_and_replays(
    spark, tmp_path
):
    table = _make_totals_table(tmp_path, max_segments=2)
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.upsert(_make_unit_counts(spark, batch_id + 1), batch_id)
    assert rows(table.read(spark)) == [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)]
    assert len(table.read(spark).inputFiles()) <= 2
    with pytest.raises(ValueError, match="can't follow"):
        table.upsert(_make_unit_counts(spark, 1), 0)


def test_small_batches_keep_version_count_bounded_without_rewriting_large_segment(
    spark, tmp_path
):
    table = _make_totals_table(tmp_path, max_segments=3)
    table.upsert(_make_unit_counts(spark, 50_000), 0)
    initial_files = set(table.read(spark).inputFiles())
    for batch_id in range(1, 21):
        table.upsert(_make_unit_counts(spark, 2), batch_id)
        assert len(list(tmp_path.glob("v*"))) <= 8
    assert initial_files < set(table.read(spark).inputFiles())
    assert rows(table.read(spark).groupBy("n").count()) == [(1, 49_998), (21, 2)]


def test_cleanup_preserves_versions_written_by_other_runs(spark, tmp_path):
    _make_totals_table(tmp_path, max_segments=1).upsert(_make_unit_counts(spark, 1), 0)
    reopened_table = _make_totals_table(tmp_path, max_segments=1)
    for batch_id in (1, 2, 3):
        reopened_table.upsert(_make_unit_counts(spark, 1), batch_id)
    assert rows(reopened_table.read(spark)) == [(0, 4)]
    assert (tmp_path / "v000001").exists() and not (tmp_path / "v000002").exists()


def test_resumed_query_writes_only_changed_days(spark, tmp_path, output):
    source = tmp_path / "scored_cells.parquet"
    source.mkdir()
    for day in (1, 2):
        scored_row = {
            "run_id": 1,
            "scored_at": made_up.START_TIME.replace(day=day),
            "cover_type": 1.0,
            "prediction": 1.0,
        }
        pq.write_table(
            made_up.table("scored_cells", [scored_row]), source / f"{day}.parquet"
        )
        daily_metrics = streams.stream_daily_accuracy(
            spark, str(tmp_path), resume_in=output
        )
    assert rows(daily_metrics.select(F.day("day"), "judged_rows")) == [(1, 1), (2, 1)]
    assert rows(
        spark.read.parquet(f"{output}/outcomes/v000002/rows").select(F.day("day"))
    ) == [(2,)]
