from unittest.mock import patch

import pytest

from coppice import cli
from coppice.plans.experiments import TREE_SEARCH
from coppice.queries import inputs, preparation
from coppice.session import build_core_settings
from coppice.sources.tables import table_path
from coppice.sources.versions import latest_version
from coppice.streaming.cover_map import read_cover_map
from tests.support import rows


def _run_cli(spark, *arguments: str) -> int:
    return cli.run_job(spark, cli.build_parser().parse_args(arguments))


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "study",
        "study in",
        "study in out --cores 0",
        "study in out --conf x",
        "tune in out --search x",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2


def test_core_settings_depend_on_master_type():
    assert build_core_settings(None, None) == {}
    assert build_core_settings("local[*]", 3) == {"spark.master": "local[3]"}
    assert build_core_settings("spark://host:7077", 12)["spark.cores.max"] == "12"
    assert build_core_settings("yarn", 8)["spark.executor.instances"] == "8"


@pytest.mark.parametrize(
    ("command", "function", "option"),
    [
        ("study {csv} {output} --seed 7", "cli.run_study", 7),
        ("explore {csv} {output} --sample-size 9", "plans.exploration.explore", 9),
        ("audit {csv} {output}", "plans.loading.audit_csv", None),
        ("sweep {csv} {output} --at 2 6", "plans.scaling.scaling_sweep", [2, 6]),
        ("validate {table} {output}", "plans.upkeep.validate_cells", None),
        ("merge {table} {table} {output}", "plans.upkeep.merge_readings", None),
        ("sample {table} {output} --seed 7", "plans.upkeep.draw_samples", 7),
        ("tree {table} {output} --seed 7", "plans.experiments.run_simple_tree", 7),
        (
            "tune {table} {output} --search tuned_tree",
            "plans.experiments.run_search",
            TREE_SEARCH,
        ),
        (
            "compare {table} {output} --seed 7",
            "plans.comparison.compare_classifiers",
            7,
        ),
        (
            "train-and-map {table} {table} {output} --seed 7",
            "plans.mapping.train_and_map",
            7,
        ),
        (
            "retrain {table} {table} {output} --seed 7",
            "plans.promotion.challenge_saved_model",
            7,
        ),
        (
            "watch-csv {csv} {output} --every often",
            "streaming.ingest.start_csv_ingest",
            "often",
        ),
        (
            "watch-scores {table} {output} --every often",
            "streaming.daily_accuracy.start_daily_accuracy",
            "often",
        ),
        (
            "watch-cells {table} {output} --every often",
            "streaming.tract_progress.start_tract_progress",
            "often",
        ),
    ],
)
def test_each_command_passes_arguments_to_its_job(
    spark, odd_tables, delivery, output, command, function, option
):
    paths = {
        "csv": delivery,
        "table": table_path(odd_tables, "cover_cells"),
        "output": output,
    }
    with patch(f"coppice.{function}", autospec=True) as mock_job:
        assert (
            _run_cli(spark, *(token.format(**paths) for token in command.split())) == 0
        )
    received_args = [*mock_job.call_args.args, *mock_job.call_args.kwargs.values()]
    assert output in received_args and (option is None or option in received_args)


def test_cli_runs_query_by_name(spark, odd_tables, output):
    assert _run_cli(spark, "query", "cast_label", odd_tables, output) == 0
    result_df = spark.read.parquet(f"{latest_version(spark, output)}/result")
    assert rows(result_df) == rows(preparation.cast_label(spark, odd_tables))


def test_resumable_query_resumes_from_output_directory(spark, odd_tables, output):
    for _ in range(2):
        assert (
            _run_cli(spark, "query", "stream_daily_accuracy", odd_tables, output) == 0
        )
    assert latest_version(
        spark, f"{output}/progress-stream_daily_accuracy/outcomes"
    ).endswith("v000001")
    assert rows(spark.read.parquet(f"{output}/v000002/result")) == rows(
        spark.read.parquet(f"{output}/v000001/result")
    )


def test_cli_prints_report_or_missing_input_error(spark, delivery, output, capsys):
    assert _run_cli(spark, "load", delivery, output) == 0
    assert "Loaded 3 records" in capsys.readouterr().out
    assert _run_cli(spark, "study", f"{delivery}/absent", output) == 1
    assert "absent" in capsys.readouterr().err


def test_saved_model_batch_and_streaming_predictions_match(
    spark, odd_tables, tmp_path, output
):
    readings_path = table_path(odd_tables, "new_readings")
    model_path = str(tmp_path / "model")
    stream_path = str(tmp_path / "stream")
    assert _run_cli(spark, "classify", readings_path, model_path, output) == 1
    inputs.read_saved_models(spark, odd_tables).save(model_path)
    assert _run_cli(spark, "classify", readings_path, model_path, output) == 0
    assert (
        _run_cli(spark, "watch-readings", readings_path, model_path, stream_path) == 0
    )
    batch_df = spark.read.parquet(f"{latest_version(spark, output)}/predictions")
    assert rows(batch_df) == rows(read_cover_map(spark, stream_path))
