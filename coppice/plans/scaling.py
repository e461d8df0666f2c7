"""Benchmark how the study's runtime scales with the number of cores."""

import os
import subprocess
import sys
import time
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import coppice
from coppice.plans.report import publishing
from coppice.session import SHUFFLE_PARTITIONS, build_core_settings
from coppice.sources.tables import create_small_table
from coppice.sources.workspace import is_local, write_table

# Default core counts to benchmark in local mode and on a cluster.
LOCAL_CORES = (1, 2, 3, 4)
CLUSTER_CORES = (4, 8, 12, 16)

# Config prefixes that are not inherited because they identify the parent application or depend on its core count.
EXCLUDED_CONF_PREFIXES = (
    "spark.app.",
    "spark.driver.host",
    "spark.driver.port",
    "spark.executor.id",
    "spark.submit.",
    "spark.default.parallelism",
    SHUFFLE_PARTITIONS,
)
# A subprocess inheriting these variables would attach to the parent's JVM or reuse its launch arguments.
LAUNCH_ENV_VARS = (
    "PYSPARK_GATEWAY_PORT",
    "PYSPARK_GATEWAY_SECRET",
    "PYSPARK_SUBMIT_ARGS",
)


def scaling_sweep(
    spark: SparkSession, source: str, output: str, cores: Sequence[int] = ()
) -> DataFrame:
    """Run the full study once per core count, then publish and return the result of ``build_scaling_table``.

    Each run is a separate Spark application that inherits the caller's config with its own core limit. Runs execute
    the same workload sequentially and write their results to ``cores-<count>``. Timings include application startup.
    On a cluster, the calling application must leave enough cores free for the largest run.
    """
    cores = sorted(set(cores)) or (
        LOCAL_CORES if is_local(spark.sparkContext.master) else CLUSTER_CORES
    )
    if cores[0] < 1:
        raise ValueError("Every run needs at least one core.")
    with publishing(spark, output, "Scaling with cores") as report:
        timings = {
            count: _time_study(spark, count, source, f"{report.folder}/cores-{count}")
            for count in cores
        }
        scaling_df = write_table(
            build_scaling_table(spark, timings), f"{report.folder}/scaling"
        )
        report.table(
            "Elapsed time, speed-up and efficiency", scaling_df.orderBy("cores")
        )
    return scaling_df


def build_run_settings(spark: SparkSession, cores: int) -> dict[str, str]:
    """Build a run's Spark config from the caller's, with the given core count and the Spark UI disabled."""
    sc = spark.sparkContext
    inherited_conf = {
        key: value
        for key, value in sc.getConf().getAll()
        if not key.startswith(EXCLUDED_CONF_PREFIXES)
    }
    return (
        inherited_conf
        | build_core_settings(sc.master, cores)
        | {"spark.ui.enabled": "false"}
    )


def _time_study(spark: SparkSession, cores: int, source: str, output: str) -> float:
    conf_args = [
        f"--conf={key}={value}"
        for key, value in build_run_settings(spark, cores).items()
    ]
    command = [sys.executable, "-m", "coppice", "study", source, output, *conf_args]
    env = {
        name: value for name, value in os.environ.items() if name not in LAUNCH_ENV_VARS
    }
    env["PYTHONPATH"] = os.pathsep.join(
        [str(Path(coppice.__file__).parents[1]), *sys.path]
    )

    start_time = time.perf_counter()
    result = subprocess.run(
        command, env=env, capture_output=True, text=True, check=False
    )
    if result.returncode:
        raise RuntimeError(
            f"The study failed on {cores} cores:\n{result.stderr[-4_000:]}"
        )
    return time.perf_counter() - start_time


def build_scaling_table(spark: SparkSession, timings: Mapping[int, float]) -> DataFrame:
    """Return ``cores, elapsed_seconds, speed_up, efficiency``, using the run with the fewest cores as the baseline.

    Efficiency is the speedup divided by the ratio of a run's cores to the baseline's.
    """
    min_cores = min(timings)
    speedups = {
        cores: timings[min_cores] / elapsed for cores, elapsed in timings.items()
    }
    rows = [
        (cores, timings[cores], speedup, speedup * min_cores / cores)
        for cores, speedup in speedups.items()
    ]
    return create_small_table(
        spark,
        rows,
        "cores int, elapsed_seconds double, speed_up double, efficiency double",
    )
