"""Intermediate tables on the cluster's shared storage, where they survive executor loss.

This module creates each scratch folder with a new random name and only deletes folders that it created.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

from kerbline.session import default_settings
from kerbline.sources import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are unused once a table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[dict[str, SparkSession]] = ContextVar("scratch_folders")

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to the system temp directory."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_application_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = filesystem.join(
        get_checkpoint_folder(spark), f"kerbline-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the enclosing scope (or, if none, the application) exits."""
    folder = create_application_folder(spark)
    _scoped_folders.get({})[folder] = spark
    return folder


def _release_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, scratch_folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block when it exits, rather than at application exit.

    Intended for long-lived sessions. DataFrames built in the block must be written or collected before it exits.
    """
    folders = {}
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder, spark in folders.items():
            _release_folder(spark, folder)


def frees_scratch(job: Callable[_Arguments, _Result]) -> Callable[_Arguments, _Result]:
    """Decorate a function to delete its scratch folders on exit, except those its returned DataFrame reads."""

    @functools.wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
        outer_folders = _scoped_folders.get({})
        with scratch_scope():
            result = job(*args, **kwargs)
            job_folders = _scoped_folders.get()
            input_files = (
                "\n".join(result.inputFiles())
                if job_folders and isinstance(result, DataFrame)
                else ""
            )
            for folder in [
                folder
                for folder in job_folders
                if folder.rpartition("/")[2] in input_files
            ]:
                outer_folders[folder] = job_folders.pop(folder)
            return result

    return wrapper


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path called ``name`` in a new scratch folder."""
    return filesystem.join(create_scratch_folder(spark), name)


def _materialize_in_folder(
    frame: DataFrame, folder: str, spark: SparkSession
) -> DataFrame:
    path = filesystem.join(folder, "rows")
    with default_settings(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet for reuse and truncate its lineage.

    Unlike a checkpoint, the Parquet copy supports column pruning and has accurate size statistics, which
    Spark uses to decide whether to broadcast it.
    """
    return _materialize_in_folder(
        frame, create_scratch_folder(frame.sparkSession), frame.sparkSession
    )


@contextmanager
def staged(
    frame: DataFrame, read_by: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the block exits.

    Pass ``read_by`` to read the copy in another session, such as the application's instead of a stream's.
    """
    spark = read_by or frame.sparkSession
    folder = create_application_folder(spark)
    try:
        yield _materialize_in_folder(frame, folder, spark)
    finally:
        _release_folder(spark, folder)
