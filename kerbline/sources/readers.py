"""CSV, JSON and Parquet readers that resolve columns by name and never infer types from text implicitly."""

import json
import os
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from kerbline.functions.cells import CELL_TYPES, narrowest_type, try_cast_cell
from kerbline.functions.json_text import is_array_of_objects, is_object
from kerbline.sources import filesystem
from kerbline.sources.csv_lines import (
    MalformedCsvError,
    check_lines,
    require_sound_quoting,
)
from kerbline.sources.filesystem import PathLike

TableOrPath = DataFrame | PathLike

# Empty marker files that flag a landed copy as validated, keyed by its multi_line mode.
CHECKED_MARKERS = {False: "_CHECKED_SINGLE_LINE", True: "_CHECKED_MULTI_LINE"}


def as_table(
    source: TableOrPath, reader: Callable[[str], DataFrame], name: str
) -> DataFrame:
    """Return a DataFrame unchanged or load a path with ``reader``. Raise ``TypeError`` for any other type."""
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, PathLike):
        return reader(os.fspath(source))
    raise TypeError(
        f"{name} must be a DataFrame or a path, not {type(source).__name__}"
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows. Unlike ``createDataFrame``, this starts no Python workers."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def read_csv_text(
    spark: SparkSession, path: PathLike, multi_line: bool = False
) -> DataFrame:
    """Read CSV with a header as string columns. Empty fields are null; whitespace and leading zeros are preserved.

    By default each line is one record and files are splittable. ``multi_line`` allows line breaks in quoted
    fields, but limits parallelism to one task per file. In both modes, malformed quoting or a wrong field count
    raises an error. A landed copy is already validated, and its marker file determines the mode.
    """
    if landed_modes := [
        mode
        for mode, marker in CHECKED_MARKERS.items()
        if filesystem.has_entry(spark, path, marker)
    ]:
        multi_line = landed_modes[0]
    elif multi_line:
        require_sound_quoting(spark, path)
    elif malformed_count := check_lines(spark, path).damaged:
        raise MalformedCsvError(
            f"{path} has {malformed_count} damaged lines. Land it to set them aside, "
            "or set multi_line if its cells hold line breaks"
        )
    return spark.read.csv(
        os.fspath(path),
        header=True,
        escape='"',
        multiLine=multi_line,
        enforceSchema=False,
        mode="FAILFAST",
    )


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: try_cast_cell(name, data_type) for name, data_type in types.items()}
    )


def read_csv_typed(
    spark: SparkSession,
    path: PathLike,
    types: Mapping[str, str],
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with a header and cast the columns named in ``types``. Values that fail to cast become null."""
    return _cast_columns(read_csv_text(spark, path, multi_line), types)


def read_csv_inferred(
    spark: SparkSession, path: PathLike, multi_line: bool = False
) -> DataFrame:
    """Read CSV with a header, inferring each column as the narrowest of bigint, double and string that fits.

    Intended for exploration, since it takes an extra pass and drops leading zeros from codes. Unlike
    Spark's schema inference, it leaves dates and times as strings and parses padded numbers.
    """
    raw_df = read_csv_text(spark, path, multi_line)
    type_indices = raw_df.agg(
        *[F.max(narrowest_type(name)) for name in raw_df.columns]
    ).first()
    types = {
        name: CELL_TYPES[index]
        for name, index in zip(raw_df.columns, type_indices)
        if index is not None
    }
    return _cast_columns(raw_df, types)


def read_csv_export(
    spark: SparkSession, path: PathLike, schema: str | StructType
) -> DataFrame:
    """Read ``write_csv`` output losslessly, distinguishing empty strings from nulls."""
    # By default Spark reads "" as null. With a nullValue that never occurs, only missing values become null.
    return spark.read.csv(
        os.fspath(path),
        schema=schema,
        header=True,
        escape='"',
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_json_array(
    spark: SparkSession, path: PathLike, schema: str | StructType
) -> DataFrame:
    """Read files that each contain one JSON array of objects and fit in memory. Other content raises an error."""
    body = F.col("value")
    error_message = F.format_string(
        "%s is not one JSON array of objects", "_metadata.file_path"
    )
    validated_body = F.when(is_array_of_objects(body), body).otherwise(
        F.raise_error(error_message)
    )
    return (
        spark.read.text(os.fspath(path), wholetext=True)
        .withColumn("value", F.regexp_replace(body, r"^\x{FEFF}", ""))
        .select(F.explode(F.from_json(validated_body, "array<string>")).alias("text"))
        .select(F.from_json("text", schema).alias("record"))
        .select("record.*")
    )


def read_json_lines(
    spark: SparkSession, path: PathLike, schema: str | StructType
) -> DataFrame:
    """Read files with one JSON object per line. Missing or mistyped fields become null."""
    return spark.read.json(os.fspath(path), schema=schema)


def read_json_records(
    spark: SparkSession, path: PathLike, schema: str | StructType
) -> DataFrame:
    """Read as JSON Lines if every line is one object, otherwise as JSON arrays. Files are never partially read."""
    lines = spark.read.text(os.fspath(path)).filter("trim(value) != ''")
    reader = (
        read_json_lines
        if lines.filter(~is_object(F.col("value"))).isEmpty()
        else read_json_array
    )
    return reader(spark, path, schema)


def read_table(
    spark: SparkSession, path: PathLike, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table, including its partition columns, in the column order of ``schema``.

    The explicit schema also allows reading an empty table that has no data files.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.read.schema(schema).parquet(os.fspath(path)).to(schema.toNullable())


def read_if_present(spark: SparkSession, path: PathLike, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist yet."""
    if filesystem.exists(spark, path):
        return read_table(spark, path, schema)
    return create_small_table(spark, [], schema)


def read_as_stored(
    spark: SparkSession, path: PathLike, schema_if_empty: str
) -> DataFrame:
    """Read a Parquet table with its stored schema, so missing columns are not silently filled with nulls."""
    try:
        return spark.read.parquet(os.fspath(path))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_table(spark, path, schema_if_empty)
