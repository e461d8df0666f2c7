import pytest

from coppice.landcover import RECORD_COLUMNS
from coppice.plans import scaling
from coppice.queries import inputs
from coppice.session import build_core_settings
from coppice.sources.csv_files import write_csv
from coppice.sources.versions import latest_version
from tests.support import rows


def test_study_results_are_identical_across_core_counts(
    spark, odd_tables, tmp_path, output
):
    write_csv(
        inputs.cells(spark, odd_tables).select(*RECORD_COLUMNS), str(tmp_path / "csv")
    )
    timings = scaling.scaling_sweep(spark, str(tmp_path / "csv"), output, cores=[3, 1])
    assert rows(timings.select("cores")) == [(1,), (3,)]

    run_dirs = [
        latest_version(spark, f"{latest_version(spark, output)}/cores-{cores}")
        for cores in (1, 3)
    ]
    for table in ("summary", "forest/candidates", "forest/model/nodes"):
        one_core_rows, three_core_rows = (
            rows(spark.read.parquet(f"{run_dir}/{table}")) for run_dir in run_dirs
        )
        assert one_core_rows and one_core_rows == three_core_rows


def test_run_settings_limit_cores_and_inherit_session_config(spark):
    settings = scaling.build_run_settings(spark, 3)
    assert {
        "spark.master": "local[3]",
        "spark.driver.memory": "6g",
    }.items() < settings.items()
    assert settings["spark.ui.enabled"] == "false" and not {
        "spark.app.id",
        "spark.driver.port",
    } & set(settings)


def test_sweep_rejects_zero_cores(spark, output):
    with pytest.raises(ValueError, match="at least one core"):
        scaling.scaling_sweep(spark, "unused", output, cores=[0, 1])


def test_speedup_and_efficiency_are_relative_to_lowest_core_count(spark):
    table = scaling.build_scaling_table(spark, {4: 60.0, 8: 40.0, 16: 30.0})
    assert rows(table) == [
        (4, 60.0, 1.0, 1.0),
        (8, 40.0, 1.5, 0.75),
        (16, 30.0, 2.0, 0.5),
    ]


@pytest.mark.parametrize(
    ("cores", "workers"), [(4, 2), (8, 2), (12, 3), (16, 2), (1, 1)]
)
def test_local_cluster_allocates_exactly_the_requested_cores(cores, workers):
    assert build_core_settings("local-cluster[3, 4, 10240]", cores) == {
        "spark.master": f"local-cluster[{workers},{cores // workers},10240]",
        "spark.executor.cores": str(cores // workers),
        "spark.cores.max": str(cores),
    }
