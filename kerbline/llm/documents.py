"""Shared document column definitions and ``doc_id`` filters for the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import quoted
from kerbline.operators.salting import broadcast_if_small
from kerbline.sources.scratch import frees_scratch, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty. ``bytes.split`` tokenizes it into words."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def deterministic_uniform(salt: str) -> Column:
    """Return a value in [0, 1) derived only from ``doc_id`` and ``salt``, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), doc_id()), 11) / float(1 << 53)


@frees_scratch
def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` for the operators that compare documents with each other.

    Rows with a null ``doc_id`` are dropped. For duplicate ids, the row whose text sorts last is kept.
    If the table has no null or duplicate ids, the check reads only the id column.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    row = F.struct(*map(quoted, docs.columns))
    sort_key = F.struct(*{"text"}.intersection(docs.columns), F.to_json(row))
    deduplicated = (
        keep_documents(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(F.max_by(row, sort_key).alias("row"))
    )
    return exclude_documents(docs, duplicate_ids).union(deduplicated.select("row.*"))


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    materialized_ids = broadcast_if_small(materialize(ids.select("doc_id")))
    return docs.join(materialized_ids, "doc_id", how).select(*map(quoted, docs.columns))


def keep_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with ``ids`` on ``doc_id``. Texts are shuffled only if ``ids`` is too large to broadcast."""
    return _filter_by_ids(docs, ids, "left_semi")


def exclude_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id``. Texts are shuffled only if ``ids`` is too large to broadcast."""
    return _filter_by_ids(docs, ids, "left_anti")
