"""Skew-resistant joins: size-checked broadcast joins, with salted joins as the fallback."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from kerbline.sources.scratch import materialize

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 100_000

_MAX_HOT_KEYS = 10_000


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether a materialized table is within the row and byte limits for broadcasting."""
    if stored.count() > BROADCAST_ROWS:
        return False
    if all(
        isinstance(field.dataType, NumericType | BooleanType) for field in stored.schema
    ):
        return True
    return (
        stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the broadcast limits."""
    return F.broadcast(stored) if fits_broadcast(stored) else stored


def salt_skewed_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int,
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides, to be joined on with ``keys``. The join result is unchanged.

    For a key with more than ``rows_per_salt`` left rows, those rows are distributed across several salts
    and the right rows are replicated to each. Spark's own skew handling is based on bytes, so it misses
    keys with little data but a high join fan-out. Only the 10,000 hottest keys are salted, so any key
    beyond that limit holds at most a ten-thousandth of the rows. Pass ``key_counts`` (``keys`` and
    ``count``) to avoid counting the left side.
    """
    keys = list(keys)
    counts = left.groupBy(*keys).count() if key_counts is None else key_counts
    hot_keys = materialize(
        counts.filter(F.col("count") > rows_per_salt)
        .select(*keys, F.ceil(F.col("count") / rows_per_salt).alias("salts"))
        .orderBy(F.desc("salts"))
        .limit(_MAX_HOT_KEYS)
    )
    if hot_keys.isEmpty():
        return left.withColumn("salt", F.lit(0)), right.withColumn("salt", F.lit(0))

    hot_keys = broadcast_if_small(hot_keys)
    num_salts = F.coalesce("salts", F.lit(1))
    salted_left = left.join(hot_keys, keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*left.columns), num_salts)
    )
    salted_right = right.join(hot_keys, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_left.drop("salts"), salted_right.drop("salts")


def broadcast_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast ``table`` and join it to ``rows``. The caller must check its size first."""
    return rows.join(F.broadcast(table), list(keys), how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a left or inner join, salting the hot keys of ``rows`` to spread them across tasks."""
    rows, table = salt_skewed_join(rows, table, keys, ROWS_PER_SALT, key_counts)
    return rows.join(table, [*keys, "salt"], how).drop("salt")


def lookup(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a materialized table to ``rows``, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(stored):
        return broadcast_join(rows, stored, keys, how)
    return salted_join(rows, stored, keys, how, key_counts)
