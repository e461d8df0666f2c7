"""Versioned outputs that make jobs safe to rerun.

Each run writes to a new numbered subdirectory of its output and marks it as published once all
writes have completed. Readers use the latest published version, so a rerun never duplicates data
and an interrupted run never corrupts a table. Nothing is overwritten or deleted. Each output
supports only one writer at a time.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from coppice.sources import filesystem

PUBLISHED_MARKER = "_PUBLISHED"


def _list_version_numbers(spark: SparkSession, output: str) -> list[int]:
    names = filesystem.list_child_names(spark, output)
    return sorted(int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{6,}", name))


def _version_path(output: str, version: int) -> str:
    return f"{output}/v{version:06d}"


@contextmanager
def new_version(
    spark: SparkSession, output: str, make_folder: Callable = filesystem.make_folder
) -> Iterator[str]:
    """Yield the directory for the output's next version, and publish it if the block succeeds."""
    version_dir = _version_path(
        output, max(_list_version_numbers(spark, output), default=0) + 1
    )
    make_folder(spark, version_dir)
    yield version_dir
    filesystem.write_text(spark, f"{version_dir}/{PUBLISHED_MARKER}", "")


def find_latest_version(spark: SparkSession, output: str) -> str | None:
    """Return the directory of the latest published version, or None if nothing has been published."""
    version_dirs = (
        _version_path(output, version)
        for version in reversed(_list_version_numbers(spark, output))
    )
    return next(
        (
            path
            for path in version_dirs
            if filesystem.exists(spark, f"{path}/{PUBLISHED_MARKER}")
        ),
        None,
    )


def latest_version(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest published version, or raise ``FileNotFoundError`` if there is none."""
    if version_dir := find_latest_version(spark, output):
        return version_dir
    raise FileNotFoundError(f"Nothing has been published in {output}")
