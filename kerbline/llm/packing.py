"""Packing of document pieces into training sequences with minimal padding.

Pieces are hash-partitioned into pools of a fixed target size, so each pool follows the corpus's length
distribution regardless of source or length skew. Each task packs one pool using best-fit decreasing and
swap-based local search. Packing uses only ids and lengths; tokens are joined to the placements afterwards.
"""

import math
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import quoted
from kerbline.llm.bin_search import best_fit_decreasing, improve_by_swaps
from kerbline.llm.tasks import ship_library
from kerbline.sources.scratch import frees_scratch, materialize

_PIECE_KEY_COLUMNS = ["doc_id", "piece"]


def _pack_pool(pool_id: int, pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by([(name, "descending") for name in _PIECE_KEY_COLUMNS])
    lengths = pool["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids = [0] * len(pool)
    offsets = [0] * len(pool)
    for bin_index, sizes in enumerate(
        improve_by_swaps(best_fit_decreasing(lengths, capacity), capacity)
    ):
        for length, offset in zip(sizes, accumulate(sizes, initial=0)):
            row = rows_by_length[length].pop()
            sequence_ids[row], offsets[row] = pool_id << 32 | bin_index, offset
    return (
        pool.select(_PIECE_KEY_COLUMNS)
        .append_column("sequence_id", [sequence_ids])
        .append_column("offset", [offsets])
    )


@frees_scratch
def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 16_384) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    ``pieces`` has one row per ``doc_id`` and ``piece`` with its ``length``, as produced by
    :func:`~kerbline.llm.tokenizing.tokenize_into_pieces`, which handles null texts, null ids and duplicate
    rows. A length outside 1 to ``capacity`` raises ``ValueError``. Pieces of equal length are assigned in id
    order, so the result does not depend on partitioning. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all others are preserved. Empty input returns an empty result.

    Each pool holds about ``pool_size`` pieces and may end with one partially filled sequence.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    total_count, valid_count = pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces do not have a length from 1 to {capacity}"
        )

    def pack_group(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        return _pack_pool(key[0].as_py(), pool, capacity)

    ship_library(pieces.sparkSession)
    num_pools = max(1, math.ceil(total_count / pool_size))
    placements = (
        pieces.selectExpr("bigint(doc_id) AS doc_id", "int(piece) AS piece", "length")
        .withColumn(
            "pool",
            F.pmod(F.xxhash64(*_PIECE_KEY_COLUMNS), F.lit(num_pools)).cast("int"),
        )
        .repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(
            pack_group, "doc_id long, piece int, sequence_id long, offset long"
        )
    )
    # Force a sort-merge join: both sides grow with the corpus, so neither should be broadcast.
    packed = pieces.join(placements.hint("merge"), _PIECE_KEY_COLUMNS)
    return packed.select(*map(quoted, pieces.columns), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus ``doc_ids`` and ``offsets`` for attention masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
