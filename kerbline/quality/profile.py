"""Column profiling for raw tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.text import trim_whitespace
from kerbline.sources.readers import create_small_table

_VALUE_COUNTS_SCHEMA = "column_name string, value string, count bigint"


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null, blank and distinct counts, maximum length and mode for each string column.

    All columns share one scan and one large shuffle to compute value counts. Every statistic is
    derived from those counts.
    """
    value, frequency = F.col("value"), F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    is_not_null = value.isNotNull()
    # Zero-count placeholders ensure that each column has an output row even if the input is empty.
    placeholders = create_small_table(
        df.sparkSession, [(name, None, 0) for name in columns], _VALUE_COUNTS_SCHEMA
    )
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            count_rows_where(~is_not_null).alias("null_count"),
            count_rows_where(trim_whitespace("value") == "").alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            F.min_by(value, F.when(is_not_null, F.struct(-frequency, value))).alias(
                "top_value"
            ),
            F.max(F.when(is_not_null, frequency).otherwise(0)).alias("top_count"),
        )
    )
