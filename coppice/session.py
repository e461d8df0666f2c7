"""SparkSession configuration for Coppice jobs. The library does not require these settings."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from coppice.sources.workspace import is_local

RECOMMENDED_SETTINGS = {
    # Whole-stage codegen over a 55-column record produces one method that the JVM takes many seconds to
    # compile. With this limit, wide operators get separate small methods and narrow ones stay fused.
    "spark.sql.codegen.maxFields": "40",
    # Recording the Python call site of every column expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # NumPy requests huge pages, which barely benefit short-lived arrays and are slow to allocate on some VMs.
    "spark.executorEnv.NUMPY_MADVISE_HUGEPAGE": "0",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_session(app_name: str, settings: Mapping[str, str]) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``settings``.

    In local mode, shuffles use one partition per core unless configured explicitly.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | dict(settings))
        .getOrCreate()
    )
    if (
        is_local(spark.sparkContext.master)
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def build_core_settings(master: str | None, cores: int | None) -> dict[str, str]:
    """Build the settings that select the master and limit the application to ``cores`` cores."""
    if cores is None:
        return {"spark.master": master} if master else {}
    if master is None or is_local(master):
        return {"spark.master": f"local[{cores}]"}
    if master.startswith("spark://"):
        return {"spark.master": master, "spark.cores.max": str(cores)}
    if cluster_match := re.fullmatch(
        r"local-cluster\[(\d+),\d+,(\d+)]", master.replace(" ", "")
    ):
        # In local-cluster mode, the application starts the cluster and each executor gets one worker's memory.
        num_workers = max(
            count for count in range(1, int(cluster_match[1]) + 1) if cores % count == 0
        )
        return {
            "spark.master": f"local-cluster[{num_workers},{cores // num_workers},{cluster_match[2]}]",
            "spark.executor.cores": str(cores // num_workers),
            "spark.cores.max": str(cores),
        }
    return {
        "spark.master": master,
        "spark.dynamicAllocation.enabled": "false",
        "spark.executor.instances": str(cores),
        "spark.executor.cores": "1",
    }
