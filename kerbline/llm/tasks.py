"""Run Python functions in Spark tasks on Arrow batches of bounded size."""

import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.sources import filesystem
from kerbline.sources.scratch import create_application_folder

BATCH_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "kerbline-for-executors.zip"


def _iter_module_sources(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library once per application, so executors can import it without installing it."""
    if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files("kerbline"), "kerbline"
        ):
            archive.writestr(name, source)
    path = filesystem.join(create_application_folder(spark), _ARCHIVE)
    filesystem.write_new_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.nbytes > BATCH_BYTES and len(batch) > 1:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def map_batches(
    frame: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
) -> DataFrame:
    """Apply a function that maps a batch of a few megabytes to the columns of ``schema``, or to an empty sequence.

    Sets the session's Arrow batch size unless it is already configured. Spark's default suits narrow rows, and
    several copies of each text batch are held in memory during the round trip to Python.
    """
    spark = frame.sparkSession
    ship_library(spark)
    spark.conf.set(
        _BATCH_SETTING, spark.conf.get(_BATCH_SETTING, None) or BATCH_BYTES * 3 // 4
    )
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in filter(None, map(function, _split_batch(batch))):
                yield pa.record_batch(list(columns), schema=arrow_schema)
            # Workers are reused across tasks and would otherwise retain their peak memory through later stages.
            pa.default_memory_pool().release_unused()

    return frame.mapInArrow(process_partition, schema)


def values(column: pa.Array) -> list:
    """Convert an Arrow column to Python values. Lists become NumPy arrays if the column has no nulls."""
    if column.null_count or pa.types.is_struct(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _apply_by_row(
    function: Callable[..., Iterable[tuple]], batch: pa.RecordBatch
) -> list[tuple]:
    return list(
        zip(
            *(
                output_row
                for row in zip(*map(values, batch.columns))
                for output_row in function(*row)
            )
        )
    )


def map_rows(
    frame: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply a function that takes the values of one row and yields zero or more rows matching ``schema``."""
    return map_batches(frame, functools.partial(_apply_by_row, function), schema)
