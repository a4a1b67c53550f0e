"""Split a corpus into size-limited shards using extendible hashing.

A shard is identified by a prefix of the document hash. Starting from the empty prefix, only buckets over the
byte limit are split on the next bit, so as the corpus grows, documents move only when their shard splits.
A directory indexed by prefix maps each hash to its shard. Levels are added only below oversized entries,
so one very large document does not double the whole directory. Only built-in Spark SQL functions are used.

A ``shard_id`` is a leading 1 bit followed by the prefix: shard 1 is the whole corpus, and shard n splits into
2n and 2n + 1.
"""

import functools
import math
import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import quoted
from kerbline.llm.documents import doc_id, one_row_per_id, text_bytes
from kerbline.operators.salting import broadcast_if_small, fits_broadcast
from kerbline.sources.filesystem import PathLike
from kerbline.sources.readers import read_table
from kerbline.sources.scratch import frees_scratch, materialize

HASH_BITS = 62
ID_BYTES = 8

_MAX_BITS_PER_LEVEL = 16


def document_bytes() -> Column:
    """Return the document size counted towards the shard limit: its id plus its UTF-8 text."""
    return F.octet_length(text_bytes()).cast("long") + ID_BYTES


def _shard_key(identifier: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(identifier.cast("long")), 64 - HASH_BITS) + (
        1 << HASH_BITS
    )


def _key_prefix(depth: int) -> Column:
    return F.shiftright("key", HASH_BITS - depth)


def _find_leaf_buckets(
    entries: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets from ``min_depth`` to ``max_depth`` that need no further splitting.

    All splits in this range are decided at once by aggregating ``entries``: a bucket exists if its
    parent needs splitting, and is a shard if it does not need splitting itself.
    """

    def needs_split(size: Column, min_key: Column, max_key: Column) -> Column:
        return (size > max_bytes) & (min_key < max_key)

    aggregates = [F.sum("shard_bytes"), F.min("least"), F.max("greatest")]
    names = ["shard_bytes", "least", "greatest"]
    parent_window = Window.partitionBy(F.shiftright("shard_id", 1))
    return (
        entries.withColumn(
            "local_depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(
            F.expr(f"shiftright(entry, {max_depth} - local_depth) AS shard_id"),
            "local_depth",
        )
        .agg(*[agg.alias(name) for agg, name in zip(aggregates, names)])
        .withColumn(
            "exists",
            (F.col("shard_id") == 1)
            | needs_split(*[agg.over(parent_window) for agg in aggregates]),
        )
        .filter(F.col("exists") & ~needs_split(*map(F.col, names)))
    )


@frees_scratch
def _build_shard_directory(docs: DataFrame, max_bytes: int) -> DataFrame:
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending = materialize(
        docs.select(_shard_key(doc_id()).alias("key"), document_bytes().alias("bytes"))
    )
    largest_entry_bytes = pending.agg(F.sum("bytes")).first()[0] or 1
    min_depth = 0
    levels = []
    while largest_entry_bytes:
        level_bits = min(
            max(math.ceil(math.log2(largest_entry_bytes / max_bytes)), 0) + 4,
            _MAX_BITS_PER_LEVEL,
        )
        depth = min(min_depth + level_bits, HASH_BITS)
        pending = pending.withColumn("entry", _key_prefix(depth))
        entries = pending.groupBy("entry").agg(
            F.sum("bytes").alias("shard_bytes"),
            F.min("key").alias("least"),
            F.max("key").alias("greatest"),
        )
        suffix_bits = f"({depth} - local_depth)"
        level = materialize(
            _find_leaf_buckets(entries, min_depth, depth, max_bytes).selectExpr(
                f"explode(sequence(shiftleft(shard_id, {suffix_bits}), ~shiftleft(~shard_id, {suffix_bits}))) AS entry",
                f"{depth} AS depth",
                "shard_id",
                "local_depth",
                "shard_bytes",
            )
        )
        levels.append(level)
        pending = materialize(
            pending.join(broadcast_if_small(level), "entry", "left_anti")
        )
        largest_entry_bytes = (
            pending.groupBy("entry")
            .agg(F.sum("bytes").alias("bytes"))
            .agg(F.max("bytes"))
            .first()[0]
        )
        min_depth = depth
    return materialize(functools.reduce(DataFrame.union, levels))


@frees_scratch
def build_directory(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Map each directory ``entry`` of ``depth`` bits to its ``shard_id``, ``local_depth`` and ``shard_bytes``.

    Each shard holds at most ``max_bytes``, as measured by :func:`document_bytes`; a shard exactly at the limit
    is not split. A document that exceeds the limit gets its own shard, and empty buckets have no entry.

    Null text is treated as empty. Missing and duplicate ids are handled by
    :func:`~kerbline.llm.documents.one_row_per_id`. Other columns are ignored, and empty input produces an
    empty directory.
    """
    return _build_shard_directory(one_row_per_id(docs), max_bytes)


def _route_to_shards(docs: DataFrame, max_bytes: int, gather: bool) -> DataFrame:
    """Add ``shard_id`` to each document. If ``gather`` is set, co-locate each shard in a single partition.

    The join key is the hash prefix at the depth of the shallowest shard. It covers all directory levels in one
    join and never splits a shard, so texts are shuffled at most once regardless of the directory's size.
    """
    docs = one_row_per_id(docs).drop("shard_id")
    directory = _build_shard_directory(docs, max_bytes)
    prefix_bits = directory.agg(F.min("local_depth")).first()[0] or 0

    def with_join_key(df: DataFrame, column: str, depth: str | int) -> DataFrame:
        df = df.withColumn(
            "section",
            F.expr(
                f"int(shiftright({column}, {depth} - {prefix_bits}) - {1 << prefix_bits})"
            ),
        )
        return df.repartitionById(1 << prefix_bits, "section") if gather else df

    keyed_docs = docs.select(
        F.struct(*map(quoted, docs.columns)).alias("row"),
        _shard_key(doc_id()).alias("key"),
    )
    entries = with_join_key(directory, "entry", "depth").hint(
        "broadcast" if fits_broadcast(directory) else "merge"
    )
    return (
        with_join_key(keyed_docs, "key", HASH_BITS)
        .join(entries, "section")
        .filter(f"entry = shiftright(key, {HASH_BITS} - depth)")
        .select("row.*", "shard_id")
    )


@frees_scratch
def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add each document's ``shard_id`` from :func:`build_directory`, replacing any existing column of that name."""
    return _route_to_shards(docs, max_bytes, gather=False)


@frees_scratch
def write_shards(docs: DataFrame, path: PathLike, max_bytes: int) -> DataFrame:
    """Write the output of :func:`assign_shards` as one Parquet file per shard, and return the written table.

    ``path`` must not exist. Documents within a shard are sorted by hash, which gives a pseudorandom order.
    """
    sharded = _route_to_shards(docs, max_bytes, gather=True).sortWithinPartitions(
        "shard_id", _shard_key(F.col("doc_id"))
    )
    sharded.write.partitionBy("shard_id").parquet(os.fspath(path))
    return read_table(docs.sparkSession, path, sharded.schema)
