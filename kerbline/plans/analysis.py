"""Analysis of a published gold table, independent of the refresh that built it."""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.config import RefreshConfig
from kerbline.functions.columns import row_count, sum_columns
from kerbline.operators.reports import STANDARD_REPORTS
from kerbline.plans.refresh import silver_paths
from kerbline.schemas import (
    INJURED,
    SILVER_COLLISIONS,
    SILVER_HOLIDAYS,
    SILVER_WEATHER,
    gold_schema,
)
from kerbline.sources import filesystem
from kerbline.sources.filesystem import PathLike
from kerbline.sources.readers import read_csv_export, read_table

GOLD_VIEW = "gold_data"


def register_gold_view(spark: SparkSession, path: PathLike) -> DataFrame:
    """Register a stored gold table as the temporary view ``gold_data`` and return it."""
    spark.read.parquet(os.fspath(path)).createOrReplaceTempView(GOLD_VIEW)
    return spark.table(GOLD_VIEW)


def build_standard_reports(gold: DataFrame) -> dict[str, DataFrame]:
    """Build the six standard reports, keyed by name."""
    return {report.__name__: report(gold) for report in STANDARD_REPORTS}


def summarize_layers_by_year(spark: SparkSession, config: RefreshConfig) -> DataFrame:
    """Count rows, days and injuries by year in each silver table and gold copy, for comparing runs."""
    paths = silver_paths(config.silver)
    schemas = {
        "collisions": SILVER_COLLISIONS,
        "holidays": SILVER_HOLIDAYS,
        "weather": SILVER_WEATHER,
    }
    tables = {
        name: read_table(spark, path, schemas[name]) for name, path in paths.items()
    }
    for name in filesystem.list_entry_names(spark, config.gold):
        reader = read_csv_export if name.endswith(".csv") else read_table
        tables[name] = reader(
            spark,
            filesystem.join(config.gold, name),
            gold_schema(config.layout.metrics),
        )
    projections = [
        table.select(
            F.lit(name), "date", INJURED if INJURED in table.columns else F.lit(None)
        )
        for name, table in tables.items()
    ]
    return (
        reduce(DataFrame.union, projections)
        .toDF("dataset", "date", "injured")
        .groupBy("dataset", F.year("date").alias("year"))
        .agg(
            row_count("row_count"),
            F.count_distinct("date").alias("days"),
            *sum_columns("injured")
        )
    )


def count_report_rows(gold: DataFrame) -> DataFrame:
    """Count the rows in the gold view and in each standard report."""
    tables = {GOLD_VIEW: gold, **build_standard_reports(gold)}
    counts = [
        table.agg(F.lit(name).alias("report"), row_count("row_count"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, counts)
