"""Path and small-file utilities built on the same Hadoop FileSystem API that Spark uses."""

import os
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

PathLike = str | os.PathLike


def join(folder: PathLike, *names: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([os.fspath(folder).rstrip("/"), *names])


def resolve_hadoop_path(
    spark: SparkSession, path: PathLike
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: PathLike) -> str:
    """Return the fully qualified path, including its scheme and host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_new_file(spark: SparkSession, path: PathLike, content: bytes) -> None:
    """Create a small file, raising an error if the path already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: PathLike) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def rename(spark: SparkSession, source: PathLike, target: PathLike) -> None:
    """Move a file or directory within one file system. The target must not exist."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not rename {source} to {target}")


def exists(spark: SparkSession, path: PathLike) -> bool:
    """Check whether a file or directory exists at a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: PathLike) -> bool:
    """Check whether a path is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def has_entry(spark: SparkSession, folder: PathLike, name: str) -> bool:
    """Check whether ``folder`` is a directory containing an entry called ``name``."""
    return not is_file(spark, folder) and exists(spark, join(folder, name))


def is_committed(spark: SparkSession, folder: PathLike) -> bool:
    """Check whether a directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return has_entry(spark, folder, "_SUCCESS")


def get_entry_sizes(spark: SparkSession, path: PathLike) -> dict[str, int]:
    """Return byte sizes by name for a file or a directory's direct children, or ``{}`` for a missing path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }


def list_entry_names(spark: SparkSession, path: PathLike) -> list[str]:
    """List the entry names returned by :func:`get_entry_sizes`."""
    return list(get_entry_sizes(spark, path))


def list_files_recursively(spark: SparkSession, path: PathLike) -> list[str]:
    """List all files under a directory, including hidden ones, as relative paths. For a file, list its full path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    to_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
    to_scala_seq = spark._jvm.scala.Predef.genericWrapArray
    # Fetch each level from the JVM as one string. Listing a file returns itself, so stop when the listing repeats.
    level_paths, listing, previous_listing = hadoop_path, "", None
    while listing != previous_listing:
        level_paths = to_paths(fs.listStatus(level_paths))
        previous_listing, listing = listing, to_scala_seq(level_paths).mkString("\0")
    root_prefix = join(qualify_path(spark, path), "")
    return [
        file_path.removeprefix(root_prefix)
        for file_path in listing.split("\0")
        if file_path
    ]
