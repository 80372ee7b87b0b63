"""Hadoop file system helpers for operations that Spark's reader and writer do not provide."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from marginbook.scratch import new_scratch_path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the entries that match a glob pattern."""
    return [status.getPath().getName() for status in _glob_status(spark, pattern)]


def last_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching name in sort order, if any, without fetching the others from the JVM."""
    statuses = _glob_status(spark, pattern)
    return statuses[-1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a new file, creating parent directories. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, source: str, destination: str) -> bool:
    fs, destination_path = _resolve_hadoop_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    return fs.rename(_resolve_hadoop_path(spark, source)[1], destination_path)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory in the shared scratch space and delete it on exit."""
    temp_dir = new_scratch_path(spark, "temporary")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)
