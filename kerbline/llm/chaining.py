"""Collinear chaining and alignment of the seed matches between two texts.

An anchor ``(start, source_start, length)`` is a span of words that a text and its source have in common.
Chaining selects anchors that advance in both texts, and alignment counts the edits between and around them.
Most chains are short, so they are stored as array rows and aligned in vectorized batches of thousands.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from kerbline.llm.segments import find_segments

Anchor = tuple[int, int, int]
Words = Sequence[int]

# Chain penalty per word skipped in either text. Each anchored word scores 1.
_GAP_COST = 0.04

# An extension scores 1 per word minus this penalty per edit, and stops after this many edits without improvement.
_EDIT_COST = 3
_MAX_NON_IMPROVING_STEPS = 3

_ROUNDING_TOLERANCE = 1e-3

# Wavefronts held in memory per batch, and runs per batch when computing edit distance tables.
_WAVEFRONT_BATCH_SIZE = 8192
_RUN_BATCH_SIZE = 416


class Alignment(NamedTuple):
    """Matching word ranges of a text and its source, with the number of edits on the alignment path."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def compute_similarities(alignments: np.ndarray) -> np.ndarray:
    """Return ``1 - edits / length of the longer range`` for each row of :class:`Alignment` fields."""
    starts, ends, source_starts, source_ends, edits = alignments.T
    max_lengths = np.maximum(ends - starts, source_ends - source_starts)
    return (max_lengths - edits) / max_lengths


class _PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries over ``(score, anchor)`` entries indexed by rank."""

    def __init__(self, size: int) -> None:
        self._nodes = [(-np.inf, -1)] * (size + 1)

    def offer(self, rank: int, entry: tuple[float, int]) -> None:
        node = rank + 1
        while node < len(self._nodes) and entry > self._nodes[node]:
            self._nodes[node] = entry
            node += node & -node

    def best(self, prefix_length: int) -> tuple[float, int]:
        max_entry = self._nodes[0]
        while prefix_length:
            max_entry = max(max_entry, self._nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return max_entry


def merge_diagonal_matches(matches: np.ndarray) -> np.ndarray:
    """Merge ``(start, source_start, length)`` rows that overlap or are adjacent on the same diagonal."""
    starts = matches[:, 0]
    diagonals = matches[:, 1] - matches[:, 0]
    ends = matches[:, 0] + matches[:, 2]
    order = np.lexsort((starts, diagonals))
    starts, diagonals, ends = (
        starts[order],
        diagonals[order],
        ends[np.lexsort((ends, diagonals))],
    )
    heads, counts = find_segments(diagonals, (starts > np.roll(ends, 1)).cumsum())
    return np.column_stack(
        [
            starts[heads],
            (starts + diagonals)[heads],
            ends[heads + counts - 1] - starts[heads],
        ]
    )


def merge_anchors(matches: np.ndarray) -> list[Anchor]:
    """Merge matches with :func:`merge_diagonal_matches` and return them as sorted anchors."""
    return sorted(map(tuple, merge_diagonal_matches(matches).tolist()))


def find_min_interval_cover(spans: Sequence[tuple[int, int]]) -> list[int]:
    """Return the indices of the fewest ``(start, end)`` spans that cover the union of all spans."""
    selected = []
    for i in sorted(range(len(spans)), key=lambda i: (spans[i][0], -spans[i][1])):
        if not selected or spans[i][1] > spans[selected[-1]][1]:
            if len(selected) > 1 and spans[i][0] <= spans[selected[-2]][1]:
                selected.pop()
            selected.append(i)
    return selected


def chain_scores(
    anchors: Sequence[Anchor], gap_cost: float = _GAP_COST
) -> tuple[list[float], list[int]]:
    """For sorted anchors, return the best score of a chain ending at each anchor, and its predecessor or -1.

    The gap cost is linear, so it splits into one term per anchor. A sweep along the text inserts each anchor
    that has ended into a Fenwick tree over source positions, which finds predecessors in logarithmic time.
    """
    source_ends = sorted({source + length for _, source, length in anchors})
    pending = sorted(
        ((start + length, i) for i, (start, _, length) in enumerate(anchors)),
        reverse=True,
    )
    tree = _PrefixMaxTree(len(source_ends))
    scores = []
    predecessors = []
    for start, source_start, length in anchors:
        while pending[-1][0] <= start:
            end, predecessor = pending.pop()
            source_end = anchors[predecessor][1] + anchors[predecessor][2]
            adjusted_score = scores[predecessor] + gap_cost * (end + source_end)
            tree.offer(
                bisect_left(source_ends, source_end), (adjusted_score, predecessor)
            )
        adjusted_score, predecessor = tree.best(bisect_right(source_ends, source_start))
        prefix_score = adjusted_score - gap_cost * (start + source_start)
        scores.append(length + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else -1)
    return scores, predecessors


def build_chains(anchors: Sequence[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Group sorted anchors into chains, highest score first. A chain ends at a gap of over ``max_gap`` words."""
    scores, predecessors = chain_scores(anchors)
    used = [False] * len(anchors)
    for i in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            start, source_start, length = anchors[i]
            if (
                chain
                and max(chain[-1][0] - start, chain[-1][1] - source_start) - length
                > max_gap
            ):
                break
            chain.append(anchors[i])
            used[i], i = True, predecessors[i]
        if chain:
            yield chain[::-1]


def passage_candidate_mask(
    is_shared: np.ndarray, k: int, min_words: int, min_similarity: float
) -> np.ndarray:
    """Return a mask of the k-mers that lie in a span with enough shared k-mers to be a passage.

    An edit changes at most ``k`` k-mers, so there are no false negatives. Texts can be concatenated: no span
    crosses a negative separator entry whose magnitude exceeds the length of the longest text.
    """
    max_miss_rate = k * (1 - min_similarity)
    positions = np.arange(len(is_shared) + 1)
    prefix_scores = (
        np.concatenate([[0], is_shared.cumsum()]) - (1 - max_miss_rate) * positions
    )
    suffix_max = np.maximum.accumulate(prefix_scores[::-1])
    ends = len(is_shared) - suffix_max.searchsorted(
        prefix_scores - (max_miss_rate * (k - 1) + _ROUNDING_TOLERANCE)
    )
    return (
        np.maximum.accumulate(ends * (ends - positions > min_words - k)) > positions
    )[:-1]


def _diagonals(front: np.ndarray) -> np.ndarray:
    return np.arange(front.shape[1]) - front.shape[1] // 2


def _apply_in_batches(
    func: Callable[..., np.ndarray], spans: np.ndarray, *args: int
) -> np.ndarray:
    batches = np.array_split(spans, len(spans) // _WAVEFRONT_BATCH_SIZE + 1)
    return np.concatenate([func(batch, *args) for batch in batches])


def _iter_run_batches(runs: np.ndarray) -> Iterator[np.ndarray]:
    return (
        runs[offset : offset + _RUN_BATCH_SIZE]
        for offset in range(0, len(runs), _RUN_BATCH_SIZE)
    )


class _TextPair:
    """Vectorized comparison of a text and a source over many spans, ``width`` words at a time.

    A span is a row ``(start, source_start, length, source_length)``. Each text is concatenated with its reverse,
    so backward spans can be processed the same way as forward spans.
    """

    def __init__(self, text: Words, source: Words, width: int) -> None:
        self._width = width
        self._mirrors = (2 * len(text), 2 * len(source))
        self._number = np.min_scalar_type(2 * width + 1)
        self._text, self._source = (
            np.lib.stride_tricks.sliding_window_view(
                np.pad(np.concatenate([words, words[::-1]]), (0, width)), width
            )
            for words in (text, source)
        )

    def outward(self, cores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the spans from each alignment to its bounds: all backward spans, then all forward spans."""
        starts, ends = cores[:, [0, 2]], cores[:, [1, 3]]
        return np.block(
            [
                [self._mirrors - starts, starts - bounds[:, [0, 2]]],
                [ends, bounds[:, [1, 3]] - ends],
            ]
        )

    def equal_words(
        self, starts: np.ndarray, source_starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Count consecutive matching words from each pair of start positions, up to its limit."""
        counts = np.zeros(len(starts), int)
        active = np.flatnonzero(limits > 0)
        active = active[
            self._text[:, 0][starts[active]]
            == self._source[:, 0][source_starts[active]]
        ]
        while len(active):
            differs = (
                self._text[starts[active] + counts[active]]
                != self._source[source_starts[active] + counts[active]]
            )
            first_diff = differs.argmax(axis=1)
            has_diff = differs[np.arange(len(active)), first_diff]
            counts[active] = np.minimum(
                counts[active] + np.where(has_diff, first_diff, self._width),
                limits[active],
            )
            active = active[~has_diff & (counts[active] < limits[active])]
        return counts

    def _wavefront(self, spans: np.ndarray, previous: np.ndarray | None) -> np.ndarray:
        """Return the furthest offset on each diagonal, or -1 if unreachable (Ukkonen, 1985).

        Allows one more edit than ``previous``, or no edits if ``previous`` is ``None``.
        """
        start, source_start, size, source_size = spans.T[:, :, None]
        if previous is None:
            front = np.zeros((len(spans), 1), int)
        else:
            has_source = previous + _diagonals(previous) < source_size
            next_offsets = np.where(
                (previous >= 0) & (previous < size), previous + 1, -1
            )
            front = np.hstack([next_offsets, np.full((len(spans), 2), -1)])
            np.maximum(
                front[:, 1:-1],
                np.where(has_source, next_offsets, -1),
                out=front[:, 1:-1],
            )
            np.maximum(
                front[:, 2:], np.where(has_source, previous, -1), out=front[:, 2:]
            )
        source_front = front + _diagonals(front)
        limits = np.minimum(size - front, source_size - source_front) * (front >= 0)
        match_lengths = self.equal_words(
            (start + front).ravel(),
            (source_start + source_front).ravel(),
            limits.ravel(),
        )
        return front + match_lengths.reshape(front.shape)

    def edit_distances(self, spans: np.ndarray) -> np.ndarray:
        """Return the word-level Levenshtein distance for each span."""
        distances = np.zeros(len(spans), int)
        active = np.arange(len(spans))
        front = None
        while len(active):
            pending = spans[active]
            front = self._wavefront(pending, front)
            is_active = ~(
                (front == pending[:, [2]])
                & (front + _diagonals(front) == pending[:, [3]])
            ).any(axis=1)
            active = active[is_active]
            front = front[is_active]
            distances[active] += 1
        return distances

    def open_ends(self, spans: np.ndarray, max_non_improving: int) -> np.ndarray:
        """Return the highest-scoring extension into each span as ``(length, source_length, edits)``."""
        best = np.zeros((len(spans), 3), int)
        best_scores = np.zeros(len(spans), int)
        active, front = np.arange(len(spans)), None
        for edits in count():
            if not len(active):
                break
            front = self._wavefront(spans[active], front)
            scores = front + (np.minimum(_diagonals(front), 0) - _EDIT_COST * edits)
            best_cols = scores.argmax(axis=1)
            rows = np.flatnonzero(
                scores[np.arange(len(active)), best_cols] > best_scores[active]
            )
            lengths, best_scores[active[rows]] = (
                front[rows, best_cols[rows]],
                scores[rows, best_cols[rows]],
            )
            best[active[rows]] = np.column_stack(
                [lengths, lengths + best_cols[rows] - edits, np.full(len(rows), edits)]
            )
            is_active = edits < best[active, 2] + max_non_improving
            active = active[is_active]
            front = front[is_active]
        return best

    def _beginnings(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and source prefixes, one column per span, padded with mismatching values."""
        text = self._text[spans[:, 0]].T.copy()
        source = self._source[spans[:, 1]].T.copy()
        offsets = np.arange(self._width, dtype=self._number)[:, None]
        lengths, source_lengths = np.minimum(spans[:, 2:], self._width).T.astype(
            self._number, order="C"
        )
        return text * (offsets < lengths), source * (offsets < source_lengths) + (
            offsets >= source_lengths
        )

    def _anti_diagonals(
        self, spans: np.ndarray
    ) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield the index (row + column), row range and word match mask of each anti-diagonal.

        Cells on one anti-diagonal of a distance table are independent, so they can be filled in one vectorized step.
        """
        (text, source), width = self._beginnings(spans), self._width
        reversed_source = source[::-1].copy()
        for index in range(2, 2 * width + 1):
            low = max(index - width, 1)
            high = min(index, width + 1)
            is_equal = (
                text[low - 1 : high - 1]
                == reversed_source[width - index + low : width - index + high]
            )
            yield index, low, high, is_equal.view(np.uint8)

    def common_words(self, spans: np.ndarray) -> np.ndarray:
        """Return longest common subsequence lengths of equal-length prefixes, indexed by prefix length and span."""
        prev2, prev, current, lcs_lengths = np.zeros(
            (4, self._width + 1, len(spans)), self._number
        )
        for index, low, high, is_equal in self._anti_diagonals(spans):
            cells = np.add(prev2[low - 1 : high - 1], is_equal, out=current[low:high])
            np.maximum(cells, prev[low - 1 : high - 1], out=cells)
            np.maximum(cells, prev[low:high], out=cells)
            if index % 2 == 0:
                lcs_lengths[index // 2] = current[index // 2]
            prev2, prev, current = prev, current, prev2
        return lcs_lengths

    def edit_tables(self, spans: np.ndarray) -> np.ndarray:
        """Return the edit distances of all prefix pairs, indexed by text length, source length and span.

        Prefix pairs that do not end on matching words are set to the maximum value of the dtype instead.
        """
        width = self._width
        tables = np.empty((width + 1, width + 1, len(spans)), self._number)
        tables[0] = tables[:, 0] = np.iinfo(self._number).max
        tables[0, 0] = 0
        cells = tables.reshape(-1, len(spans))
        prev2, prev, current = (
            np.full(tables.shape[1:], length, self._number) for length in range(3)
        )
        for index, low, high, is_equal in self._anti_diagonals(spans):
            edits = np.minimum(
                prev[low - 1 : high - 1], prev[low:high], out=current[low:high]
            )
            edits += 1
            np.minimum(edits, prev2[low - 1 : high - 1] + (1 - is_equal), out=edits)
            diagonal = cells[low * width + index : high * width + index : width]
            np.bitwise_or(
                edits, np.subtract(is_equal, 1, dtype=self._number), out=diagonal
            )
            if index <= width:
                current[0] = current[index] = index
            prev2, prev, current = prev, current, prev2
        return tables


def edit_distance(text: Words, source: Words) -> int:
    """Return the word-level Levenshtein distance between ``text`` and ``source``."""
    return (
        _TextPair(text, source, len(text) + 1)
        .edit_distances(np.array([[0, 0, len(text), len(source)]]))
        .item()
    )


def _extend_anchors(
    texts: _TextPair, anchors: np.ndarray, chain_ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Extend anchors in both directions while the words match, and return the exact runs and their chain IDs."""
    starts = anchors[:, 0]
    source_starts = anchors[:, 1]
    limits = (bounds[chain_ids][:, [1, 3]] - anchors[:, :2]).min(axis=1)
    # Extend an anchor only up to the next anchor on its diagonal, whose own extension covers the rest.
    with_successor = np.flatnonzero(
        (np.diff(chain_ids) == 0) & (np.diff(source_starts - starts) == 0)
    )
    limits[with_successor] = np.diff(starts)[with_successor]
    lengths = texts.equal_words(starts, source_starts, limits)
    is_head = np.ones(len(starts), bool)
    is_head[with_successor + 1] = (lengths < limits)[with_successor]
    heads, counts = find_segments(is_head.cumsum())
    tails = heads + counts - 1
    chain_ids = chain_ids[heads]
    runs = np.zeros((len(heads), 5), int)
    runs[:, [0, 2]], runs[:, [1, 3]] = (
        anchors[heads, :2],
        anchors[tails, :2] + lengths[tails, None],
    )
    before = texts.outward(runs, bounds[chain_ids])[: len(runs)]
    runs[:, [0, 2]] -= texts.equal_words(
        before[:, 0], before[:, 1], before[:, 2:].min(axis=1)
    )[:, None]
    has_words = runs[:, 1] > runs[:, 0]
    return runs[has_words], chain_ids[has_words]


def _remove_overlaps(
    runs: np.ndarray, chain_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    path, (heads, counts) = runs.copy(), find_segments(chain_ids)
    for head, size in zip(heads[counts > 1].tolist(), counts[counts > 1].tolist()):
        last_end = last_source_end = 0
        for i, (start, end, source_start, source_end, _) in enumerate(
            runs[head : head + size].tolist(), head
        ):
            if overlap := max(last_end - start, last_source_end - source_start, 0):
                path[i, 0], path[i, 2] = start + overlap, source_start + overlap
            if overlap < end - start:
                last_end, last_source_end = end, source_end
    has_words = path[:, 1] > path[:, 0]
    return path[has_words], chain_ids[has_words]


def _extend_alignments(
    cores: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    before, after = before.T, after.T
    return (
        cores
        + np.array([-before[0], after[0], -before[1], after[1], before[2] + after[2]]).T
    )


def _split_by_similarity(
    texts: _TextPair,
    path: np.ndarray,
    chain_ids: np.ndarray,
    bounds: np.ndarray,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Align each chain's exact runs, splitting at the highest-cost gaps until every part meets ``min_similarity``.

    Returns the parts in reverse order, along with their chain IDs.
    """
    gaps = np.flatnonzero(np.diff(chain_ids) == 0)
    costs = np.zeros(len(path), int)
    ends = path[gaps][:, [1, 3]]
    costs[gaps] = _apply_in_batches(
        texts.edit_distances, np.hstack([ends, path[gaps + 1][:, [0, 2]] - ends])
    )
    prefix_costs, (lows, counts) = costs.cumsum() - costs, find_segments(chain_ids)
    highs, parts = lows + counts - 1, np.zeros_like(path)
    while len(lows):
        cores = path[lows]
        cores[:, [1, 3]], cores[:, 4] = (
            path[highs][:, [1, 3]],
            prefix_costs[highs] - prefix_costs[lows],
        )
        for max_non_improving in (_MAX_NON_IMPROVING_STEPS, 0):
            extensions = _apply_in_batches(
                texts.open_ends,
                texts.outward(cores, bounds[chain_ids[lows]]),
                max_non_improving,
            )
            extended = _extend_alignments(cores, *np.split(extensions, 2))
            below_threshold = compute_similarities(extended) < min_similarity
            parts[lows[~below_threshold]] = extended[~below_threshold]
            lows, highs, cores = (
                lows[below_threshold],
                highs[below_threshold],
                cores[below_threshold],
            )
        split_points = np.array(
            [low + costs[low:high].argmax() for low, high in zip(lows, highs)], int
        )
        lows, highs = np.append(lows, split_points + 1), np.append(split_points, highs)
    accepted = np.flatnonzero(parts[:, 1])[::-1]
    return parts[accepted], chain_ids[accepted]


def _find_candidate_ends(
    table: np.ndarray, lengths: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return ``(length, source_length, edits)`` rows for extensions of the given ``lengths`` that end on a match.

    Each length keeps the best source length for two cases: the text range is longer, or the source range is longer.
    """
    edits = table[lengths]
    text_best = edits.argmin(axis=1)
    source_best = (edits - (1 - min_similarity) * np.arange(edits.shape[1])).argmin(
        axis=1
    )
    (extra,) = (source_best != text_best).nonzero()
    rows = np.concatenate([np.arange(len(lengths)), extra])
    cols = np.concatenate([text_best, source_best[extra]])
    ends = np.array([lengths[rows], cols, edits[rows, cols]]).T
    return ends[ends[:, 2] < np.iinfo(table.dtype).max]


def _find_feasible_ends(
    slack: np.ndarray, sizes: np.ndarray, min_words: int, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of runs that may lie in a passage, and a mask of feasible extension lengths for each side.

    ``slack`` is an upper bound on a side's allowed edits minus its actual edits, indexed by length and span.
    """
    lengths = np.arange(len(slack))[:, None]
    slack = slack.reshape(len(slack), 2, len(sizes))
    min_slack = -(1 - min_similarity) * sizes - _ROUNDING_TOLERANCE
    # One of the two sides must supply at least half of the words needed to reach min_words.
    longer_side = np.where(
        2 * lengths[:, None] >= min_words - sizes, slack, -np.inf
    ).max(axis=0)
    runs = np.flatnonzero(
        (longer_side + slack.max(axis=0)[::-1] >= min_slack).any(axis=0)
    )
    slack = slack[:, :, runs]
    other_side = np.maximum.accumulate(slack[::-1, ::-1])[::-1]
    missing_words = np.maximum(min_words - sizes[runs] - lengths, 0)[:, None]
    is_feasible = (
        slack + np.take_along_axis(other_side, missing_words, axis=0) >= min_slack[runs]
    ).T
    has_ends = is_feasible.any(axis=(1, 2))
    return runs[has_ends], is_feasible[has_ends]


def _find_candidate_runs(
    texts: _TextPair,
    runs: np.ndarray,
    bounds: np.ndarray,
    min_words: int,
    min_similarity: float,
) -> np.ndarray:
    """Return the indices of runs whose surrounding words have a long enough common subsequence.

    Every word outside the subsequence costs an edit, so there are no false negatives.
    """
    lcs_lengths = texts.common_words(texts.outward(runs, bounds))
    slack = lcs_lengths - min_similarity * np.arange(len(lcs_lengths))[:, None]
    return _find_feasible_ends(
        slack, runs[:, 1] - runs[:, 0], min_words, min_similarity
    )[0]


def _extend_runs_to_passages(
    texts: _TextPair,
    runs: np.ndarray,
    bounds: np.ndarray,
    min_words: int,
    min_similarity: float,
) -> Iterator[tuple[int, Alignment]]:
    """Yield each exact run's index and best enclosing passage, if any, within ``2 * min_words`` on either side."""
    spans = texts.outward(runs, bounds)
    sizes = runs[:, 1] - runs[:, 0]
    tables = texts.edit_tables(spans)
    # The source range exceeds the text range by at most the number of edits.
    slack = (1 - min_similarity) * np.arange(len(tables))[
        :, None
    ] - min_similarity * tables.min(axis=1)
    for i, is_feasible in zip(
        *_find_feasible_ends(slack, sizes, min_words, min_similarity)
    ):
        before, after = (
            _find_candidate_ends(
                tables[:, : spans[side, 3] + 1, side],
                ends[ends <= spans[side, 2]],
                min_similarity,
            )
            for side, ends in zip((i, i + len(runs)), map(np.flatnonzero, is_feasible))
        )
        lengths, source_lengths, edits = before.T[:, :, None] + after.T[:, None, :]
        max_lengths = np.maximum(lengths, source_lengths) + sizes[i]
        is_passage = (lengths + sizes[i] >= min_words) & (
            (max_lengths - edits) / max_lengths >= min_similarity
        )
        if is_passage.any():
            scores = np.where(
                is_passage,
                np.minimum(lengths, source_lengths) - _EDIT_COST * edits,
                -np.inf,
            )
            left, right = divmod(scores.argmax(), len(after))
            yield i, Alignment(
                *_extend_alignments(runs[i], before[left], after[right]).tolist()
            )


def _is_contained(
    runs: np.ndarray,
    chain_ids: np.ndarray,
    others: np.ndarray,
    other_chain_ids: np.ndarray,
) -> np.ndarray:
    """Return whether each run's text range is contained in an alignment in ``others`` from the same chain."""
    starts, ends = (chain_ids << 32) + runs[:, :2].T
    other_starts, other_ends = (other_chain_ids << 32) + others[:, :2].T
    order = other_starts.argsort()
    max_ends = np.maximum.accumulate(np.append(0, other_ends[order]))
    return max_ends[other_starts[order].searchsorted(starts, "right")] >= ends


def align_chains(
    text: Words,
    source: Words,
    anchors: np.ndarray,
    chain_ids: np.ndarray,
    bounds: np.ndarray,
    min_words: int,
    min_similarity: float,
) -> dict[int, list[Alignment]]:
    """Return the passages that meet ``min_words`` and ``min_similarity``, keyed by chain ID.

    ``anchors`` must be grouped by chain, and ``chain_ids`` gives the chain of each anchor. A chain is
    aligned within its row of ``bounds``: ``(start, end, source_start, source_end)``.

    A passage starts and ends on matching words. Aligning along the chain finds most passages quickly, and an
    exhaustive search over start and end positions handles the remaining exact runs. Every exact run of at
    least ``min_words`` words is covered.
    """
    texts = _TextPair(text, source, 2 * min_words)
    passages = {}

    def is_covered(chain_id: int, start: int, end: int) -> bool:
        return chain_id in passages and any(
            other.start <= start and end <= other.end for other in passages[chain_id]
        )

    runs, chain_ids = _extend_anchors(texts, anchors, chain_ids, bounds)
    parts, part_chain_ids = _split_by_similarity(
        texts, *_remove_overlaps(runs, chain_ids), bounds, min_similarity
    )
    is_long = parts[:, 1] - parts[:, 0] >= min_words
    parts = parts[is_long]
    part_chain_ids = part_chain_ids[is_long]
    is_uncovered = ~_is_contained(runs, chain_ids, parts, part_chain_ids)
    is_long = runs[:, 1] - runs[:, 0] >= min_words
    long = np.flatnonzero(is_uncovered & is_long)
    short = np.flatnonzero(is_uncovered & ~is_long)
    for chain_id, fields in zip(
        np.append(part_chain_ids, chain_ids[long]).tolist(),
        np.vstack([parts, runs[long]]).tolist(),
    ):
        if not is_covered(chain_id, fields[0], fields[1]):
            passages.setdefault(chain_id, []).append(Alignment(*fields))
    candidates = [
        run
        for batch in _iter_run_batches(short)
        for run in batch[
            _find_candidate_runs(
                texts, runs[batch], bounds[chain_ids[batch]], min_words, min_similarity
            )
        ]
    ]
    for batch in _iter_run_batches(np.array(candidates)):
        for i, passage in _extend_runs_to_passages(
            texts, runs[batch], bounds[chain_ids[batch]], min_words, min_similarity
        ):
            if not is_covered(
                chain_id := int(chain_ids[batch[i]]), *runs[batch[i], :2]
            ):
                retained = [
                    p
                    for p in passages.get(chain_id, [])
                    if p.start < passage.start or passage.end < p.end
                ]
                passages[chain_id] = [*retained, passage]
    return passages


def align(
    text: Words,
    source: Words,
    chain: Sequence[Anchor],
    min_words: int,
    min_similarity: float,
) -> list[Alignment]:
    """Run :func:`align_chains` on a single chain, using the full texts as bounds."""
    chain_ids = np.zeros(len(chain), int)
    bounds = np.array([[0, len(text), 0, len(source)]])
    return align_chains(
        text, source, np.array(chain), chain_ids, bounds, min_words, min_similarity
    ).get(0, [])
