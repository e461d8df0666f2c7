"""Intermediate results, kept where they outlive any executor: under ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coppice.sources import filesystem

CODEGEN_MAX_FIELDS_KEY = "spark.sql.codegen.maxFields"


def is_local(master: str) -> bool:
    """Return whether the master URL runs Spark in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory.

    If none is configured in local mode, create a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    root = f"{tempfile.gettempdir()}/coppice-{uuid.uuid4().hex}"
    filesystem.make_folder(spark, root, remove_at_exit=True)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root. Data written there persists after the application exits."""
    return f"{get_shared_root(spark)}/coppice/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared root that is deleted when the application exits."""
    scratch_dir = new_path(spark, prefix)
    filesystem.make_folder(spark, scratch_dir, remove_at_exit=True)
    return scratch_dir


def enable_checkpoints(spark: SparkSession) -> None:
    """Default Spark's checkpoint directory to the shared root. This also covers MLlib's internal checkpoints."""
    root = get_shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, preserving its partitioning."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table.

    Unlike a checkpoint, the table supports column pruning and provides size statistics to the planner.
    """
    return write_table(df, f"{create_scratch_folder(df.sparkSession, prefix)}/table")


@contextmanager
def unfused_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage codegen for wide rows, unless the session sets its own field limit.

    Operators fused into one large method run in the JVM interpreter, because the JIT compiles it late or never.
    """
    if spark.conf.get(CODEGEN_MAX_FIELDS_KEY, None) is not None:
        yield
        return
    spark.conf.set(CODEGEN_MAX_FIELDS_KEY, 40)
    try:
        yield
    finally:
        spark.conf.unset(CODEGEN_MAX_FIELDS_KEY)
