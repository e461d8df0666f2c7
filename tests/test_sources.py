import gzip
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from coppice.sources import csv_files, filesystem, versions, workspace
from tests.support import physical_plan, rows


def test_csv_round_trip_preserves_types_and_all_null_rows(spark, tmp_path):
    df = spark.sql(
        "FROM VALUES (1, 2.5D, 'a,b'), (NULL, NULL, NULL) AS t(whole, real, text)"
    )
    csv_files.write_csv(df, str(tmp_path / "csv"))
    reloaded_df = csv_files.read_csv(spark, str(tmp_path / "csv"))
    assert (reloaded_df.dtypes, rows(reloaded_df)) == (df.dtypes, rows(df))


def test_csv_with_schema_needs_no_header_and_fails_on_malformed_records(
    spark, tmp_path
):
    (tmp_path / "plain.csv").write_text("1,2\n3,x\n")
    assert rows(csv_files.read_csv(spark, str(tmp_path), False, "a int, b string")) == [
        (1, "2"),
        (3, "x"),
    ]
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        csv_files.read_csv(spark, str(tmp_path), False, "a int, b int").collect()


def test_lines_are_numbered_across_blocks_batches_and_files(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "long.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 50_001))
    )
    (tmp_path / "nested" / "packed.csv.gz").write_bytes(gzip.compress(b"1\n2\n"))
    for name in "abc":
        (tmp_path / f"{name}.csv").write_bytes(b"1\r\n2\r\n3")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "90000")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.openCostInBytes", "1")

    lines = csv_files.read_lines(session, str(tmp_path))
    assert "Exchange" not in physical_plan(lines)
    assert lines.select("block_start").distinct().count() == 4
    assert rows(lines.filter("is_header").select("line")) == [("1",)] * 5
    assert rows(lines.filter("line = '2'").select("line_in_block")) == [(2,)] * 5
    numbered_lines = csv_files.number_lines(lines)
    assert rows(numbered_lines.groupBy(F.col("line_no") == F.col("line")).count()) == [
        (True, 50_011)
    ]


def test_failed_run_does_not_change_latest_version(spark, tmp_path):
    output = str(tmp_path / "output")
    with pytest.raises(FileNotFoundError):
        versions.latest_version(spark, output)
    with versions.new_version(spark, output) as first_version:
        filesystem.write_text(spark, f"{first_version}/note", "première")
    with pytest.raises(InterruptedError), versions.new_version(
        spark, output
    ) as failed_version:
        raise InterruptedError
    assert versions.latest_version(spark, output) == first_version
    with versions.new_version(spark, output) as third_version:
        assert third_version not in (first_version, failed_version)
    assert versions.latest_version(spark, output) == third_version
    assert filesystem.read_text(spark, f"{first_version}/note") == "première"


def test_scratch_tables_are_written_under_shared_root(spark):
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        workspace.get_shared_root(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_never_falls_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert workspace.get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
