"""Remove passages that exactly or nearly duplicate an earlier document, using seed-and-chain alignment.

1. Encode each text as an array of two-byte word codes, and use every k-mer as a seed.
2. Join every occurrence of a seed to its first occurrence. The number of matches is therefore linear,
   rather than quadratic, in the number of documents containing a passage.
3. A common seed (three or more occurrences) may be a stock phrase first used by an unrelated document,
   which becomes more likely as the corpus grows. Match these seeds again, paired with each nearby common
   seed. The gap within a pair may differ in content and length, so pairs tolerate edits.
4. Also match each passage-length span that contains only common seeds as a single seed.
5. Chain the matches for each document pair, and align each chain using only the surrounding words.

Every exact duplicate of ``min_words`` is found. With the default settings, every near-duplicate shares a seed with
its source, since 10 edits in 50 words leave four consecutive words intact. The two are aligned unless every seed and
seed pair they share also occurs even earlier, in which case the passage is aligned only with those earlier positions.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from kerbline.llm.chaining import (
    align_chains,
    build_chains,
    find_min_interval_cover,
    merge_diagonal_matches,
    passage_candidate_mask,
    merge_anchors,
    compute_similarities,
)
from kerbline.llm.documents import doc_id, one_row_per_id, text_bytes
from kerbline.llm.seed_matching import (
    CorpusLayout,
    Seeds,
    build_corpus_layout,
    match_seeds,
    splitmix64,
)
from kerbline.llm.segments import offsets, concat_ranges, find_segments
from kerbline.llm.tasks import map_batches, map_rows, values
from kerbline.operators.salting import broadcast_if_small, salted_join
from kerbline.sources.scratch import frees_scratch, materialize, staged

# Two distinct words collide with probability 1/65,536, and are then treated as equal during alignment.
_WORD_CODE_DTYPE = np.dtype("<u2")

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

# A document pair's chains share one fetch of word codes if they start in the same tile of this many words per side.
_BUNDLE_WORDS = 512

# To bound disk usage, source words are fetched in rounds of this many words per corpus word.
_FETCHED_PER_WORD = 3
_FETCHED_AT_LEAST = 10_000_000
_FETCHED_COLUMNS = ("codes", "source_codes")

_RUNS_SCHEMA = "block long, anchors binary, is_common binary, context_seeds long"
_BUNDLES_SCHEMA = "origin long, source_origin long, start int, source_start int, end int, source_end int, anchors binary"
_PASSAGES_SCHEMA = (
    "doc_id long, start_word int, end_word int, "
    "source_id long, source_start_word int, source_end_word int, similarity double"
)


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds and seeding parameters for duplicate passage detection.

    Similarity is one minus the word-level edit distance per word, and a passage starts and ends on matching words.
    Every k-mer of ``seed_words`` is a seed, and a common seed is paired with the ``window`` seeds after its end.
    A chain allows gaps of up to ``reach`` words between seeds, and alignment extends that far past its ends.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 4
    window: int = 16
    reach: int = 100

    def __post_init__(self) -> None:
        if (
            not 0
            < self.seed_words
            < self.seed_words + self.window
            <= self.min_words
            <= self.reach
        ):
            raise ValueError(
                "Settings must satisfy seed_words + window <= min_words <= reach"
            )

    @property
    def seeds_per_passage(self) -> int:
        """The number of seeds in a minimum-length passage."""
        return self.min_words - self.seed_words + 1


@functools.cache
def _hash_multipliers(length: int) -> np.ndarray:
    return np.random.default_rng(length).integers(1 << 64, size=length, dtype=np.uint64)


def _hash_kmers(items: np.ndarray, length: int) -> np.ndarray:
    return np.correlate(items.astype(np.uint64), _hash_multipliers(length)).view(
        np.int64
    )


def _encode_document(
    settings: PassageSettings, identifier: int, text: bytes
) -> Iterator[tuple]:
    words = text.lower().split()
    # A source may be shorter than the passage by up to the number of allowed insertions.
    if len(words) >= max(
        int(settings.min_words * settings.min_similarity), settings.seed_words, 2
    ):
        codes = np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words)).astype(
            _WORD_CODE_DTYPE
        )
        yield identifier, len(codes), codes.tobytes()


def _concat_buffers(
    buffers: Sequence[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(buffers), dtype),
        np.fromiter(map(len, buffers), int) // dtype.itemsize,
    )


def _extract_kmer_seeds(
    settings: PassageSettings, _block: int, origins: np.ndarray, texts: Sequence[bytes]
) -> Seeds:
    """Return a seed for every k-mer in a block's texts."""
    codes, word_counts = _concat_buffers(texts, _WORD_CODE_DTYPE)
    seed_counts = word_counts - settings.seed_words + 1
    kmers = _hash_kmers(codes, settings.seed_words)[
        concat_ranges(offsets(word_counts), seed_counts)
    ]
    return Seeds(
        kmers,
        concat_ranges(origins, seed_counts),
        np.broadcast_to(settings.seed_words, len(kmers)),
    )


def _locate_common_seeds(
    settings: PassageSettings, anchors: bytes, is_common: bytes
) -> tuple[np.ndarray, ...]:
    """Return each common seed's position, its first occurrence, and the position after its anchor's last seed."""
    starts, source_starts, lengths = np.frombuffer(anchors, np.int64).reshape(-1, 3).T
    counts = lengths - settings.seed_words + 1
    common_indices = np.flatnonzero(np.frombuffer(is_common, bool))
    anchor_ends = (starts + counts).repeat(counts)
    return (
        concat_ranges(starts, counts)[common_indices],
        concat_ranges(source_starts, counts)[common_indices],
        anchor_ends[common_indices],
    )


def _find_seed_pair_ranges(
    settings: PassageSettings, positions: np.ndarray, anchor_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of the seeds paired with each common seed."""
    range_starts = positions.searchsorted(
        np.maximum(positions + settings.seed_words, anchor_ends)
    )
    return range_starts, np.maximum(
        positions.searchsorted(positions + settings.seed_words + settings.window)
        - range_starts,
        0,
    )


def _merge_seed_matches(
    settings: PassageSettings,
    matches: np.ndarray,
    is_common: np.ndarray,
    block: int,
    *_: object,
) -> list:
    """Merge matches that are consecutive in both texts into anchors, returning the columns of ``_RUNS_SCHEMA``."""
    run_starts, counts = find_segments(*(matches[:, :2].T - np.arange(len(matches))))
    anchors = matches[run_starts]
    anchors[:, 2] += counts - 1
    packed = anchors.tobytes(), is_common.tobytes()
    positions, _, anchor_ends = _locate_common_seeds(settings, *packed)
    return [
        [value]
        for value in (
            block,
            *packed,
            len(positions)
            + _find_seed_pair_ranges(settings, positions, anchor_ends)[1].sum(),
        )
    ]


def _build_context_seeds(
    settings: PassageSettings, _block: int, anchors: bytes, is_common: bytes
) -> Seeds:
    """Build seeds from pairs of nearby common seeds, and from ``min_words`` spans containing only common seeds.

    A seed is identified by its first position. Pairs and spans within a single anchor are skipped, since they
    are already matched to their first occurrence.
    """
    positions, first_positions, anchor_ends = _locate_common_seeds(
        settings, anchors, is_common
    )
    seed_hashes, (range_starts, counts) = splitmix64(
        first_positions
    ), _find_seed_pair_ranges(settings, positions, anchor_ends)
    pair_hashes = (
        splitmix64(seed_hashes).repeat(counts)
        + seed_hashes[concat_ranges(range_starts, counts)]
    )

    span = settings.seeds_per_passage - 1
    span_starts = np.flatnonzero(
        (positions[span:] - positions[:-span] == span)
        & (positions[span:] >= anchor_ends[:-span])
    )
    return Seeds(
        (
            np.append(pair_hashes, _hash_kmers(seed_hashes, span + 1)[span_starts])
            if len(span_starts)
            else pair_hashes
        ),
        np.append(positions.repeat(counts), positions[span_starts]),
        np.array([settings.seed_words, settings.min_words], np.int32).repeat(
            [len(pair_hashes), len(span_starts)]
        ),
    )


def _merge_context_matches(matches: np.ndarray, length: int) -> np.ndarray:
    """Merge matches of the given length as in :func:`_merge_seed_matches`, allowing several per position."""
    length_adjustment = (0, 0, length - 1)
    return (
        merge_diagonal_matches(matches[matches[:, 2] == length] - length_adjustment)
        + length_adjustment
    )


def _filter_candidate_matches(
    matches: np.ndarray, layout: CorpusLayout, settings: PassageSettings
) -> np.ndarray:
    """Keep matches in regions with enough previously seen seeds, from any source, to contain a passage."""
    matches = matches[matches[:, 0].argsort()]
    origins = layout.origin(matches[:, 0])
    starts, seed_counts, (doc_offsets, match_counts) = (
        matches[:, 0] - origins,
        matches[:, 2] - settings.seed_words + 1,
        find_segments(origins),
    )
    padded_sizes = (
        np.maximum.reduceat(starts + seed_counts, doc_offsets) + settings.min_words + 1
    )
    starts = starts + offsets(padded_sizes).repeat(match_counts)
    total_size = padded_sizes.sum()
    coverage = np.sign(
        (
            np.bincount(starts, minlength=total_size)
            - np.bincount(starts + seed_counts, minlength=total_size)
        ).cumsum()
    )
    coverage[padded_sizes.cumsum() - 1] = -total_size
    is_candidate = passage_candidate_mask(
        coverage, settings.seed_words, settings.min_words, settings.min_similarity
    )
    return matches[is_candidate[starts]]


def _select_non_redundant_anchors(
    matches: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Merge matches into anchors. Long seeds are passages on their own, so drop those that add no coverage."""
    is_long = matches[:, 2] == settings.min_words
    long_anchors = merge_anchors(matches[is_long])
    covering_anchors = [
        long_anchors[i]
        for i in find_min_interval_cover(
            [(start, start + length) for start, _, length in long_anchors]
        )
    ]
    return merge_diagonal_matches(
        np.vstack(
            [matches[~is_long], np.array(covering_anchors, np.int64).reshape(-1, 3)]
        )
    )


def _group_anchors_by_chain(
    anchors: np.ndarray, layout: CorpusLayout, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors ordered by chain, and the number of anchors in each chain."""
    origins = layout.origin(anchors[:, :2])
    order = np.lexsort((anchors[:, 1], anchors[:, 0], origins[:, 1], origins[:, 0]))
    anchors = anchors[order]
    origins = np.pad(origins[order], ((0, 0), (0, 1)))
    pair_offsets, counts = find_segments(origins[:, 0], origins[:, 1])
    # If all anchors of a document pair overlap in the source, each forms its own chain.
    can_chain = np.minimum.reduceat(
        anchors[:, 1] + anchors[:, 2], pair_offsets
    ) <= np.maximum.reduceat(anchors[:, 1], pair_offsets)
    is_chain_start = np.ones(len(anchors), bool)
    for start, end in zip(
        pair_offsets[can_chain].tolist(), (pair_offsets + counts)[can_chain].tolist()
    ):
        chains = list(
            build_chains((anchors[start:end] - origins[start]).tolist(), max_gap)
        )
        anchors[start:end] = [anchor for chain in chains for anchor in chain] + origins[
            start
        ]
        is_chain_start[start:end] = [
            i == 0 for chain in chains for i in range(len(chain))
        ]
    return anchors, find_segments(is_chain_start.cumsum())[1]


def _bundle_chains(
    anchors: np.ndarray, chain_sizes: np.ndarray, layout: CorpusLayout, padding: int
) -> list:
    """Bundle nearby chains and return the columns of ``_BUNDLES_SCHEMA``.

    Each anchor is packed as (start, source start, length, chain start flag).
    """
    chain_offsets = offsets(chain_sizes)
    origins = layout.origin(anchors[chain_offsets, :2])
    last_anchors = anchors[chain_offsets + chain_sizes - 1]
    starts = np.maximum(anchors[chain_offsets, :2] - origins - padding, 0)
    ends = last_anchors[:, :2] + last_anchors[:, 2:] - origins + padding
    packed = np.zeros((len(anchors), 4), np.int32)
    packed[:, :2], packed[:, 2], packed[chain_offsets, 3] = (
        anchors[:, :2] - origins.repeat(chain_sizes, axis=0),
        anchors[:, 2],
        1,
    )

    keys = np.hstack([origins, starts // _BUNDLE_WORDS])
    order = np.lexsort(keys.T[::-1])
    bundle_offsets, _ = find_segments(*keys[order].T)
    payload = packed[concat_ranges(chain_offsets[order], chain_sizes[order])].tobytes()
    byte_offsets = (
        np.append(offsets(chain_sizes[order])[bundle_offsets], len(packed))
        * packed.strides[0]
    ).tolist()
    return [
        *origins[order[bundle_offsets]].T,
        *np.minimum.reduceat(starts[order], bundle_offsets).T,
        *np.maximum.reduceat(ends[order], bundle_offsets).T,
        [payload[start:end] for start, end in pairwise(byte_offsets)],
    ]


def _build_block_chains(
    settings: PassageSettings,
    layout: CorpusLayout,
    in_context: np.ndarray,
    _is_common: np.ndarray,
    _block: int,
    anchors: bytes,
    *_: object,
) -> list:
    """Build and bundle the chains linking a block's documents to earlier documents."""
    in_context = in_context[find_segments(*in_context.T)[0]]
    context_anchors = [
        _merge_context_matches(in_context, length)
        for length in (settings.seed_words, settings.min_words)
    ]
    matches = np.vstack(
        [np.frombuffer(anchors, np.int64).reshape(-1, 3), *context_anchors]
    )
    matches = _filter_candidate_matches(
        matches[matches[:, 1] < layout.origin(matches[:, 0])], layout, settings
    )
    if not len(matches):
        return []
    return _bundle_chains(
        *_group_anchors_by_chain(
            _select_non_redundant_anchors(matches, settings), layout, settings.reach
        ),
        layout,
        settings.reach,
    )


@frees_scratch
def _build_bundles(
    blocks: DataFrame, layout: CorpusLayout, settings: PassageSettings
) -> DataFrame:
    texts = blocks.select("block", "docs.origin", "docs.all_codes")
    seeder = functools.partial(_extract_kmer_seeds, settings)
    summary = functools.partial(_merge_seed_matches, settings)
    kmer_anchors = match_seeds(
        texts, layout, seeder, summary, _RUNS_SCHEMA, layout.words
    )
    expected_seeds = kmer_anchors.agg(F.sum("context_seeds")).first()[0] or 0
    seeder = functools.partial(_build_context_seeds, settings)
    summary = functools.partial(_build_block_chains, settings, layout)
    return match_seeds(
        kmer_anchors.drop("context_seeds"),
        layout,
        seeder,
        summary,
        _BUNDLES_SCHEMA,
        expected_seeds,
        share_places=True,
    )


def _align_bundle_batch(settings: PassageSettings, bundles: pa.RecordBatch) -> list:
    """Align all chains in a batch over its concatenated word codes, returning the columns of ``_PASSAGES_SCHEMA``."""
    (text, text_lengths), (source, source_lengths) = (
        _concat_buffers(values(bundles[name]), _WORD_CODE_DTYPE)
        for name in _FETCHED_COLUMNS
    )
    packed, anchor_counts = _concat_buffers(
        values(bundles["anchors"]), np.dtype((np.int32, 4))
    )
    bundle_starts = np.column_stack([offsets(text_lengths), offsets(source_lengths)])
    bundle_ends = bundle_starts + np.column_stack([text_lengths, source_lengths])
    shifts = bundle_starts - np.column_stack(
        [bundles["start"], bundles["source_start"]]
    )
    anchors = np.column_stack(
        [packed[:, :2] + shifts.repeat(anchor_counts, axis=0), packed[:, 2]]
    )

    chain_ids = packed[:, 3].cumsum() - 1
    chain_offsets, chain_sizes = find_segments(chain_ids)
    bundle_indices, last_anchors = (
        np.arange(len(bundles)).repeat(anchor_counts)[chain_offsets],
        anchors[chain_offsets + chain_sizes - 1],
    )
    bounds = np.empty((len(chain_offsets), 4), int)
    bounds[:, [0, 2]] = np.maximum(
        anchors[chain_offsets, :2] - settings.reach, bundle_starts[bundle_indices]
    )
    bounds[:, [1, 3]] = np.minimum(
        last_anchors[:, :2] + last_anchors[:, 2:] + settings.reach,
        bundle_ends[bundle_indices],
    )
    passages_by_chain = align_chains(
        text,
        source,
        anchors,
        chain_ids,
        bounds,
        settings.min_words,
        settings.min_similarity,
    )
    if not passages_by_chain:
        return []

    bundle_indices = bundle_indices[
        [chain_id for chain_id, passages in passages_by_chain.items() for _ in passages]
    ]
    passages = np.array(
        [
            field
            for chain_passages in passages_by_chain.values()
            for passage in chain_passages
            for field in passage
        ]
    ).reshape(-1, 5)
    spans = (passages[:, :4] - shifts[bundle_indices].repeat(2, axis=1)).T
    doc_ids, source_ids = (
        bundles[name].take(bundle_indices) for name in ("doc_id", "source_id")
    )
    return [doc_ids, *spans[:2], source_ids, *spans[2:], compute_similarities(passages)]


def _codes_between(start_col: str, end_col: str) -> Column:
    return F.expr(
        f"substring(all_codes, {_WORD_CODE_DTYPE.itemsize} * {start_col} + 1, {_WORD_CODE_DTYPE.itemsize} * (`{end_col}` - {start_col}))"
    )


def _align_bundles(
    bundles: DataFrame, blocks: DataFrame, settings: PassageSettings
) -> DataFrame:
    encoded_docs = blocks.select(F.inline("docs")).hint("merge")
    source_docs = encoded_docs.withColumnsRenamed(
        {"doc_id": "source_id", "origin": "source_origin"}
    )
    bundles_with_codes = (
        salted_join(bundles, source_docs, ["source_origin"], "inner")
        .withColumn("source_codes", _codes_between("source_start", "source_end"))
        .drop("all_codes")
        .join(encoded_docs, "origin")
        .withColumn("codes", _codes_between("start", "end"))
        .select(
            "doc_id", "start", "source_id", "source_start", "anchors", *_FETCHED_COLUMNS
        )
    )
    return materialize(
        map_batches(
            bundles_with_codes,
            functools.partial(_align_bundle_batch, settings),
            _PASSAGES_SCHEMA,
        )
    )


@frees_scratch
def _detect_passages(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    texts = docs.select(doc_id(), text_bytes())
    encode = functools.partial(_encode_document, settings)
    with staged(
        map_rows(texts, encode, "doc_id long, words long, all_codes binary")
    ) as encoded_docs:
        layout, doc_positions = build_corpus_layout(
            encoded_docs.drop("all_codes"), spacing=settings.min_words
        )
        block_docs = F.sort_array(
            F.collect_list(F.struct("origin", "doc_id", "all_codes"))
        ).alias("docs")
        partitioned_docs = encoded_docs.join(
            doc_positions.hint("merge"), "doc_id"
        ).repartition("block")
        blocks = materialize(partitioned_docs.groupBy("block").agg(block_docs))
    bundles = _build_bundles(blocks, layout, settings)
    total_source_words = (
        bundles.agg(F.sum(F.col("source_end") - F.col("source_start"))).first()[0] or 0
    )
    num_rounds = (
        total_source_words // max(_FETCHED_PER_WORD * layout.words, _FETCHED_AT_LEAST)
        + 1
    )
    round_id = F.pmod(F.xxhash64("origin"), F.lit(num_rounds))
    passage_dfs = [
        _align_bundles(bundles.filter(round_id == i), blocks, settings)
        for i in range(num_rounds)
    ]
    return functools.reduce(DataFrame.union, passage_dfs)


@frees_scratch
def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Find passages duplicated from a document with a smaller id, ignoring ASCII case.

    Returns ``doc_id``, ``start_word`` and ``end_word`` (zero-based, end-exclusive), the corresponding span in
    ``source_id``, and ``similarity``. Passages with different sources may overlap.

    Null, empty and short texts have no passages, and texts are never truncated. Repetition within a single
    document is ignored. Among identical texts, the one with the smallest id is the source. Missing and
    duplicate ids are handled by :func:`~kerbline.llm.documents.one_row_per_id`. Other columns are ignored,
    and empty input produces an empty result.
    """
    return _detect_passages(one_row_per_id(docs), settings)


def _cut(
    identifier: int, text: bytes | None, spans: np.ndarray, source_ids: np.ndarray
) -> Iterator[tuple]:
    merged = []
    for start, end in sorted(spans.reshape(-1, 2).tolist()):
        if merged and start <= merged[-1][1]:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    if merged:
        in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + text, np.uint8))
        word_starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
        boundaries = [0, *word_starts[np.ravel(merged)].tolist(), len(text)]
        text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    yield identifier, sum(
        end - start for start, end in merged
    ), merged, source_ids, text


@frees_scratch
def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, including each word's trailing whitespace.

    Returns one row per document: ``doc_id``, ``n_removed_words``, ``removed_spans`` as word offsets, ``source_ids``
    and the remaining ``text``. Null text stays null, and a fully duplicated text has no words left.
    Edge cases are handled as in :func:`find_repeated_passages`.
    """
    docs = one_row_per_id(docs)
    spans_by_doc = materialize(
        _detect_passages(docs, settings)
        .groupBy("doc_id")
        .agg(
            F.flatten(F.collect_set(F.array("start_word", "end_word"))).alias("spans"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        )
    )
    docs_with_spans = (
        docs.select(doc_id(), F.col("text").cast("string").cast("binary"))
        .join(broadcast_if_small(spans_by_doc), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "text",
            "nvl(spans, array()) AS spans",
            "nvl(source_ids, array()) AS source_ids",
        )
    )
    output_schema = (
        "doc_id long, n_removed_words long, removed_spans array<struct<start_word: int, end_word: int>>, "
        "source_ids array<long>, text binary"
    )
    return map_rows(docs_with_spans, _cut, output_schema).withColumn(
        "text", F.col("text").cast("string")
    )
