"""Match each seed in a corpus to its first occurrence, at a scale of about one seed per word.

Documents are stored in blocks of adjacent ids. Each block sends one request per distinct seed, so even the most
frequent seed cannot overload a bucket, and receives the first position of the seeds it shares with other blocks.

Requests and responses are rows of 64-bit integers. They are shuffled as packed binary pieces, which is far cheaper
than one Spark row each. Each batch has a fixed fan-out, and larger bucket counts take multiple shuffle passes.

The fraction of shared seeds grows with the corpus. To keep shuffle disk usage proportional to the word count,
seeds are processed in rounds, and only each round's responses are retained, sorted by block and delta-encoded.
"""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.llm.segments import offsets, find_segments
from kerbline.llm.tasks import map_batches, values
from kerbline.operators.ordering import with_running_totals
from kerbline.sources.scratch import frees_scratch, materialize

SEEDS_PER_BUCKET = 2_500_000
FAN_OUT = 256

# A block has fewer words than a bucket has seeds, since one word may start many seeds.
_SEEDS_PER_WORD = 10
_WORDS_PER_SLOT = 32

# A round's seed capacity scales with the corpus word count, with a minimum number of buckets for small corpora.
_WORDS_PER_SEED_PER_ROUND = 3
_MIN_BUCKETS_PER_ROUND = 4

_PIECES_SCHEMA = "bucket long, piece binary"
_REQUEST_FIELDS = ("seed", "place_and_is_repeated")
_INDEXED_REQUEST_FIELDS = (*_REQUEST_FIELDS, "index")

# Within a block, a seed is keyed by its position, or by its index if seeds can share a position.
_RESPONSE_FIELDS = ("block", "key", "first_and_is_common")


class Seeds(NamedTuple):
    """The seeds of a block: their hashes, corpus positions and lengths in words."""

    hashes: np.ndarray
    places: np.ndarray
    lengths: np.ndarray


Seeder = Callable[..., Seeds]


@dataclass(frozen=True)
class CorpusLayout:
    """Maps each word in a corpus to a global position, ordered by document id and then by word index.

    Documents occupy slots in proportion to their word count. A position packs the document's first slot into its
    high bits and the word index into its low ``start_bits``. A document's origin is the position of its first word.
    """

    words: int
    start_bits: int
    slots_per_block: int
    blocks: int

    def origin(self, positions: np.ndarray) -> np.ndarray:
        """Return the origin of the document containing each position."""
        return positions >> self.start_bits << self.start_bits

    def block(self, positions: np.ndarray) -> np.ndarray:
        """Return the block containing each position."""
        return (positions >> self.start_bits) // self.slots_per_block


def build_corpus_layout(
    word_counts: DataFrame, spacing: int
) -> tuple[CorpusLayout, DataFrame]:
    """Return the corpus layout and each document's ``block`` and ``origin``.

    ``word_counts`` holds the ``doc_id`` and ``words`` of materialized documents. Positions in different documents
    are more than ``spacing`` apart.
    """
    slots = F.ceil(F.col("words") / _WORDS_PER_SLOT)
    total_words, max_words, total_slots = (
        value or 0
        for value in word_counts.agg(
            F.sum("words"), F.max("words"), F.sum(slots)
        ).first()
    )
    slots_per_block = SEEDS_PER_BUCKET // (_SEEDS_PER_WORD * _WORDS_PER_SLOT) + 1
    layout = CorpusLayout(
        total_words,
        (max_words + spacing).bit_length(),
        slots_per_block,
        total_slots // slots_per_block + 1,
    )
    if total_slots.bit_length() + layout.start_bits > 62:
        raise ValueError(
            f"A corpus of {total_words} words with a text of {max_words} has too many places for 64 bits"
        )
    first_slot = F.col("slots_so_far") - slots
    return layout, with_running_totals(
        word_counts, [], ["doc_id"], {"slots_so_far": slots}
    ).select(
        "doc_id",
        F.floor(first_slot / slots_per_block).alias("block"),
        F.shiftleft(first_slot, layout.start_bits).alias("origin"),
    )


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, which maps adjacent integers to uncorrelated hashes."""
    bits = numbers.astype(np.uint64)
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        bits ^= bits >> shift
        bits *= np.uint64(multiplier)
    return bits.view(np.int64)


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map the low 32 bits of each hash to a bucket in ``[0, num_buckets)``."""
    return (hashes & 0xFFFFFFFF) * num_buckets >> 32


def _to_arrow_table(schema: pa.Schema, columns: Sequence) -> pa.Table:
    return pa.table(list(columns), schema=schema) if columns else schema.empty_table()


@dataclass(frozen=True)
class _ShuffleRouter:
    """Routes rows with the given ``fields`` to their buckets, splitting at most ``fan_out`` ways per shuffle pass."""

    fields: tuple
    bucket_of: Callable[[np.ndarray], np.ndarray]
    buckets: int
    fan_out: int

    def packed(self, rows: np.ndarray, passes: int = 1) -> list:
        """Partition rows by their first field and serialize them into the columns of ``_PIECES_SCHEMA``."""
        keys = self.bucket_of(rows[:, 0]) % self.fan_out**passes
        order = keys.astype(np.min_scalar_type(self.buckets)).argsort(kind="stable")
        rows, keys = rows.take(order, axis=0), keys[order]
        segment_starts, _ = find_segments(keys)
        return [keys[segment_starts], self._cut(rows, segment_starts)]

    def _cut(self, rows: np.ndarray, segment_starts: np.ndarray) -> list[bytes]:
        return [
            rows[start:end].tobytes()
            for start, end in pairwise([*segment_starts.tolist(), len(rows)])
        ]

    def unpacked(self, pieces: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Deserialize pieces into rows."""
        return np.frombuffer(b"".join(pieces["piece"].to_pylist()), np.int64).reshape(
            -1, len(self.fields)
        )

    def repacked(self, pieces: DataFrame, passes: int) -> DataFrame:
        """Repartition the previous pass's pieces by bucket and split them for this pass."""
        shuffled = pieces.repartition("bucket").sortWithinPartitions("bucket")
        return map_batches(
            shuffled,
            lambda batch: self.packed(self.unpacked(batch), passes),
            _PIECES_SCHEMA,
        )

    def grouped(self, pieces: DataFrame, passes: int = 1) -> GroupedData:
        """Split pieces until each holds rows for a single bucket, then group them by bucket."""
        if self.fan_out**passes >= self.buckets:
            return pieces.groupBy("bucket")
        return self.grouped(self.repacked(pieces, passes + 1), passes + 1)


class _DeltaEncodedShuffleRouter(_ShuffleRouter):
    """A router for rows that have small deltas when sorted by their first two fields.

    Each piece stores zigzag-encoded row deltas, transposed by byte: the first byte of every row, then the second,
    and so on. This produces long runs of zeros, which Spark compresses well.
    """

    def packed(self, rows: np.ndarray, passes: int = 1) -> list:
        order = rows[:, 1].argsort()
        order = order[
            rows[:, 0]
            .astype(np.min_scalar_type(self.buckets))[order]
            .argsort(kind="stable")
        ]
        return super().packed(rows.take(order, axis=0), passes)

    def _cut(self, rows: np.ndarray, segment_starts: np.ndarray) -> list[bytes]:
        deltas = np.diff(rows, axis=0, prepend=0)
        deltas[segment_starts] = rows[segment_starts]
        encoded = (deltas << 1 ^ deltas >> 63).view(np.uint8)
        return [
            encoded[start:end].tobytes("F")
            for start, end in pairwise([*segment_starts.tolist(), len(rows)])
        ]

    def unpacked(self, pieces: pa.Table | pa.RecordBatch) -> np.ndarray:
        row_bytes = 8 * len(self.fields)
        parts = [
            np.frombuffer(piece, np.uint8).reshape(row_bytes, -1)
            for piece in pieces["piece"].to_pylist()
        ]
        row_counts = np.array([part.shape[1] for part in parts], int)
        deltas = (
            np.concatenate([np.zeros((row_bytes, 1), np.uint8), *parts], axis=1)
            .T.copy()
            .view(np.uint64)
        )
        prefix_sums = (deltas >> 1 ^ -(deltas & 1)).view(np.int64).cumsum(axis=0)
        return prefix_sums[1:] - prefix_sums[offsets(row_counts)].repeat(
            row_counts, axis=0
        )


def _build_seed_requests(
    seeds: Seeds, turn: int, turns: int, by_index: bool = False
) -> np.ndarray:
    """Build one request for each distinct seed of a block that is assigned to round ``turn``.

    Rows follow ``_REQUEST_FIELDS``, or ``_INDEXED_REQUEST_FIELDS`` if ``by_index`` is set.
    """
    selected = np.flatnonzero(_hash_to_bucket(seeds.hashes, turns) == turn)
    order = selected[seeds.hashes[selected].argsort()]
    hashes = seeds.hashes[order]
    segment_starts, counts = find_segments(hashes)
    columns = [
        hashes[segment_starts],
        np.minimum.reduceat(seeds.places[order], segment_starts) << 1 | (counts > 1),
    ]
    return np.column_stack([*columns, order[segment_starts]] if by_index else columns)


def _build_seed_responses(requests: np.ndarray, layout: CorpusLayout) -> np.ndarray:
    """Build a ``_RESPONSE_FIELDS`` row for each request covering a later occurrence of a seed shared across blocks."""
    order = requests[:, 0].argsort()
    hashes = requests[:, 0][order]
    equals_previous = np.pad(hashes[1:] == hashes[:-1], 1)
    hashes, flagged_positions, *indices = requests.take(
        order[equals_previous[:-1] | equals_previous[1:]], axis=0
    ).T
    positions = flagged_positions >> 1
    is_repeated = flagged_positions & 1
    segment_starts, counts = find_segments(hashes)
    first_positions = np.minimum.reduceat(positions, segment_starts).repeat(counts)
    is_common = (counts + np.add.reduceat(is_repeated, segment_starts) > 2).repeat(
        counts
    )
    responses = np.column_stack(
        [
            layout.block(positions),
            *(indices or [positions]),
            first_positions << 1 | is_common,
        ]
    )
    return responses.compress((positions > first_positions) | (is_repeated > 0), axis=0)


def _resolve_block_matches(
    seeds: Seeds, responses: np.ndarray, layout: CorpusLayout, by_index: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's matches and a mask of the common ones. Seeds without a response are resolved locally."""
    order = seeds.hashes.argsort()
    hashes = seeds.hashes[order]
    positions = seeds.places[order]
    segment_starts, counts = find_segments(hashes)
    first_positions = np.minimum.reduceat(positions, segment_starts)
    last_positions = np.maximum.reduceat(positions, segment_starts)
    source_by_segment = np.where(
        first_positions < layout.origin(last_positions),
        first_positions << 1 | (counts > 2),
        np.iinfo(np.int64).max,
    )
    segment_ids = np.empty_like(order)
    segment_ids[order] = np.arange(len(segment_starts)).repeat(counts)
    _, keys, global_sources = responses.T
    source_by_segment[
        segment_ids[keys if by_index else seeds.places.searchsorted(keys)]
    ] = global_sources
    flagged_sources = source_by_segment[segment_ids]
    matched = np.flatnonzero(flagged_sources >> 1 < seeds.places)
    flagged_sources = flagged_sources[matched]
    return (
        np.column_stack(
            [seeds.places[matched], flagged_sources >> 1, seeds.lengths[matched]]
        ),
        flagged_sources & 1 > 0,
    )


@frees_scratch
def match_seeds(
    blocks: DataFrame,
    layout: CorpusLayout,
    seeder: Seeder,
    summary: Callable[..., Sequence],
    schema: str,
    expected_seeds: int,
    share_places: bool = False,
) -> DataFrame:
    """Match seeds shared across documents to their first occurrence, and materialize a ``summary`` of each block.

    ``blocks`` must be materialized, with one row per ``block``. ``seeder`` builds the seeds from that row's values.
    ``summary`` receives one (position, first position, length) row per match in seed order, a mask of the matches
    whose seed occurs at least three times, and the block's values. It returns the columns of ``schema``, or an empty
    sequence. Seed positions must be strictly increasing unless ``share_places`` is set.
    """
    seeds_per_round = max(
        layout.words // _WORDS_PER_SEED_PER_ROUND + 1,
        _MIN_BUCKETS_PER_ROUND * SEEDS_PER_BUCKET,
    )
    num_rounds = expected_seeds // seeds_per_round + 1
    num_buckets = max(expected_seeds // (num_rounds * SEEDS_PER_BUCKET) + 1, FAN_OUT)
    fields = _INDEXED_REQUEST_FIELDS if share_places else _REQUEST_FIELDS
    request_router = _ShuffleRouter(
        fields,
        lambda hashes: _hash_to_bucket(hashes >> 32, num_buckets),
        num_buckets,
        FAN_OUT,
    )
    response_router = _DeltaEncodedShuffleRouter(
        _RESPONSE_FIELDS, lambda block: block, layout.blocks, FAN_OUT
    )
    piece_schema, summary_schema = (
        to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (_PIECES_SCHEMA, schema)
    )

    def build_requests(turn: int, batch: pa.RecordBatch) -> list:
        rows = zip(*map(values, batch.columns))
        return request_router.packed(
            np.vstack(
                [
                    _build_seed_requests(seeder(*row), turn, num_rounds, share_places)
                    for row in rows
                ]
            )
        )

    def build_responses(bucket: pa.Table) -> pa.Table:
        return _to_arrow_table(
            piece_schema,
            response_router.packed(
                _build_seed_responses(request_router.unpacked(bucket), layout)
            ),
        )

    def summarize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        row = [values(column)[0] for column in block.columns]
        matches = _resolve_block_matches(
            seeder(*row), response_router.unpacked(responses), layout, share_places
        )
        return _to_arrow_table(summary_schema, summary(*matches, *row))

    request_dfs = (
        map_batches(blocks, functools.partial(build_requests, turn), _PIECES_SCHEMA)
        for turn in range(num_rounds)
    )
    response_dfs = (
        request_router.grouped(pieces).applyInArrow(build_responses, _PIECES_SCHEMA)
        for pieces in request_dfs
    )
    materialized_dfs = [
        materialize(response_router.repacked(pieces, passes=2))
        for pieces in response_dfs
    ]
    responses_by_block = response_router.grouped(
        functools.reduce(DataFrame.union, materialized_dfs), passes=2
    )
    return materialize(
        blocks.groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(summarize_block, schema)
    )
