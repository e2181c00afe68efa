"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch the whole listing in a single Py4J call.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray(paths).mkString(
        "\0"
    )
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under the folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary sibling path that replaces ``path`` if the block succeeds.

    The previous contents of ``path`` are backed up in the sibling folder ``_replaced``.
    """
    fs, target_path = resolve_hadoop_path(spark, path)
    parent = fs.makeQualified(target_path).getParent().toString()
    name = f"{target_path.getName()}-{uuid.uuid4().hex}"
    _, temp_path = resolve_hadoop_path(spark, join_path(parent, f"_draft-{name}"))
    _, backup_path = resolve_hadoop_path(spark, join_path(parent, "_replaced", name))

    def move(source: JavaObject, destination: JavaObject) -> None:
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not move {source} to {destination}")

    try:
        yield temp_path.toString()
        if fs.exists(target_path):
            move(target_path, backup_path)
        move(temp_path, target_path)
    except BaseException:
        if fs.exists(backup_path) and not fs.exists(target_path):
            move(backup_path, target_path)
        fs.delete(temp_path, True)
        raise


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
