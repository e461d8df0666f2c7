"""File utilities for any Hadoop-compatible file system that Spark can access."""

from collections.abc import Collection

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_folder(
    spark: SparkSession, folder: str, *, remove_at_exit: bool = False
) -> None:
    """Create a directory, failing if it already exists. Optionally delete it when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    if remove_at_exit:
        fs.deleteOnExit(hadoop_path)


class OwnFolders:
    """Tracks the directories it creates so that cleanup deletes only those."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def make(self, spark: SparkSession, folder: str) -> None:
        """Create and track a directory, failing if it already exists."""
        make_folder(spark, folder)
        self._made.add(folder)

    def remove_all_but(
        self, spark: SparkSession, retained_folders: Collection[str]
    ) -> None:
        """Recursively delete all tracked directories except ``retained_folders``."""
        for folder in self._made.difference(retained_folders):
            fs, hadoop_path = _get_filesystem_and_path(spark, folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No such file: {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
