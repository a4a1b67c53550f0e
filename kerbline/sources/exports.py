"""Parse crash exports stored as table rows, each holding a whole CSV file with its own column layout."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.cells import CELL_TYPES, cell_text, narrowest_type, split_cells
from kerbline.functions.numbers import parse_integer
from kerbline.functions.text import empty_as_null
from kerbline.schemas import COLLISION_FIELDS, METRICS, export_header
from kerbline.sources.filesystem import PathLike

_BYTE_ORDER_MARK = r"^\x{FEFF}"

# This many tasks per core is enough to balance a scan. With fewer, lines are repartitioned in chunks.
_MIN_TASKS_PER_CORE = 3
_LINES_PER_CHUNK = 256


def read_files_as_downloads(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read export files as completed download attempts. Each file is one row and must fit in memory."""
    return spark.read.text(os.fspath(path), wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS fetch_id",
        "_metadata.file_name",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS fetched_at",
        "true AS completed",
        "value AS content",
    )


def get_completed_downloads(downloads_df: DataFrame) -> DataFrame:
    """Return the completed downloads, with their content split into ``lines`` on LF or CRLF."""
    lines = F.split(F.replace("content", F.lit("\r\n"), F.lit("\n")), "\n")
    return downloads_df.filter("completed AND content IS NOT NULL").withColumn(
        "lines", lines
    )


def data_lines() -> Column:
    """Return the non-empty ``lines`` after the header."""
    return F.array_remove(F.slice("lines", 2, F.size("lines")), "")


def with_header(downloads_df: DataFrame) -> DataFrame:
    """Return the completed downloads with a ``header`` array of column names, null if empty or malformed."""
    return (
        get_completed_downloads(downloads_df)
        .withColumn(
            "header",
            empty_as_null(F.regexp_replace(F.get("lines", 0), _BYTE_ORDER_MARK, "")),
        )
        .withColumn("header", F.transform(split_cells("header"), cell_text))
    )


def _explode_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file's ``lines`` into rows with ``line_index`` and ``line``.

    Parsing costs far more than reading, so if the scan has too few tasks to offset file size skew,
    chunks of lines are repartitioned across all cores. Large inputs are not shuffled.
    """
    # Plain posexplode would make Spark split every file two more times to filter out empty arrays.
    lines_df = files_df.select(
        "*", F.posexplode_outer("lines").alias("line_index", "line")
    ).drop("lines")
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    if (
        files_df.select("fetch_id").rdd.getNumPartitions()
        >= _MIN_TASKS_PER_CORE * num_cores
    ):
        return lines_df
    return lines_df.repartition(
        num_cores, "fetch_id", F.expr(f"line_index DIV {_LINES_PER_CHUNK}")
    )


def parse_export_records(downloads_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each data line into a row of string fields, locating them by the header of the line's file.

    Each row also has ``fetch_id``, ``line_no``, ``line``, ``has_all_fields`` (the header contains
    every field) and ``is_well_formed`` (valid quoting and the same cell count as the header).
    """
    positions = F.array(
        *[
            F.expr(f"int(array_position(header, '{export_header(name)}')) - 1")
            for name in fields
        ]
    )
    files_df = with_header(downloads_df).select(
        "fetch_id",
        "lines",
        positions.alias("positions"),
        F.array_size("header").alias("width"),
    )
    field_values = F.transform(
        "positions", lambda position: cell_text(F.get("cells", position))
    )
    return (
        _explode_lines(files_df)
        .filter("line_index > 0 AND line != ''")
        .withColumn("cells", split_cells("line"))
        .withColumn("texts", field_values)
        .selectExpr(
            "fetch_id",
            "line_index + 1 AS line_no",
            "line",
            "width IS NOT NULL AND array_min(positions) >= 0 AS has_all_fields",
            "coalesce(array_size(cells) = width, false) AS is_well_formed",
            *[
                f"nullif(texts[{index}], '') AS {name}"
                for index, name in enumerate(fields)
            ],
        )
    )


def read_exports(downloads_df: DataFrame) -> DataFrame:
    """Parse all completed exports into one typed DataFrame. Unparseable values become null."""
    fields = ("collision_id", *COLLISION_FIELDS)
    cast_exprs = {name: parse_integer(name) for name in METRICS}
    cast_exprs["collision_id"] = parse_integer("collision_id", "bigint")
    return (
        parse_export_records(downloads_df, fields)
        .select("fetch_id", *fields)
        .withColumns(cast_exprs)
    )


def infer_column_types(
    downloads_df: DataFrame, deciding_lines: int = 10_000
) -> DataFrame:
    """Infer each export column's type and count the cells that would be null if read as that type.

    The type is the narrowest one that fits the file's first ``deciding_lines`` data lines, which is
    what a loader that samples the head of a file would choose. Nulls are counted over all lines.
    """
    files_df = with_header(downloads_df).select(
        "fetch_id", "header", data_lines().alias("lines")
    )
    columns_df = (
        files_df.withColumn("line_count", F.size("lines"))
        .select(
            "fetch_id",
            "line_count",
            F.posexplode_outer("header").alias("column_index", "column_name"),
        )
        .filter("column_index IS NOT NULL")
    )
    cell_type = F.col("cell_type")
    profiles_df = (
        _explode_lines(files_df)
        .select(
            "fetch_id",
            "line_index",
            F.posexplode(split_cells("line")).alias("column_index", "cell"),
        )
        .withColumn("cell", cell_text(F.col("cell")))
        .withColumn("cell_type", narrowest_type("cell"))
        .groupBy("fetch_id", "column_index")
        .agg(
            F.max(F.when(F.col("line_index") < deciding_lines, cell_type)).alias(
                "widest"
            ),
            F.array(
                *[F.count_if(cell_type <= index) for index in range(len(CELL_TYPES))]
            ).alias("fitting"),
        )
    )
    inferred_type_index = F.coalesce("widest", F.lit(CELL_TYPES.index("string")))
    return columns_df.join(profiles_df, ["fetch_id", "column_index"], "left").select(
        "fetch_id",
        (F.col("column_index") + 1).alias("column_no"),
        "column_name",
        F.get(F.lit(list(CELL_TYPES)), inferred_type_index).alias("inferred_type"),
        (
            F.col("line_count") - F.zeroifnull(F.get("fitting", inferred_type_index))
        ).alias("null_cells"),
    )
