"""Distributed running totals that avoid moving an entire group into one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import ColumnOrName
from kerbline.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum for each of ``totals``, grouped by ``keys``. ``order_by`` must define a unique order.

    A plain window processes each group in a single task. Here the rows are range-partitioned evenly.
    Each partition is summed independently and then offset by the totals of the preceding partitions, so
    a group's window sees only one row per partition. The partitioned rows are materialized so that a
    task retry cannot change the partition boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.struct(
        *[F.zeroifnull(F.sum(name).over(offset_window)).alias(name) for name in totals]
    )
    offsets = (
        partitioned.groupBy(*keys, "slice")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(*keys, "slice", offset.alias("offset"))
    )
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col("offset")[name] + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        partitioned.join(offsets, [*keys, "slice"])
        .withColumns(running_totals)
        .select(*df.columns, *totals)
    )
