"""Corpus-wide deduplication of runs of lines, using winnowing over line hashes.

The minimum hash in each window of ``min_run`` lines is a fingerprint, so identical runs of that length are
guaranteed to share one (Schleimer, Wilkerson and Aiken, 2003). Each occurrence of a fingerprint is joined
to the earliest one, and the match is extended line by line in both directions. An occurrence stores only
the lines within one window of it: matches from neighbouring fingerprints overlap to cover longer runs.

A run may share its fingerprint with an earlier occurrence whose surrounding lines differ. Windows not
covered by the extended match are matched against each other, so the result is exact without an all-pairs
comparison. Shorter repeats, such as a single boilerplate line, are matched directly by hash.
Only built-in Spark SQL functions are used.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import prevent_filter_pushdown
from kerbline.llm.documents import doc_id, one_row_per_id
from kerbline.operators.salting import broadcast_if_small, lookup
from kerbline.sources.scratch import frees_scratch, materialize

_HASHED_LINES_SQL = r"""
    filter(
        transform(split(text, '\n'), (line, number) ->
            named_struct('number', number, 'chars', length(line), 'hash', if(line RLIKE '\\S', xxhash64(line), NULL))),
        line -> line.hash IS NOT NULL)"""


@dataclass(frozen=True)
class ShortRepeatRule:
    """Thresholds for removing a repeat shorter than a run: ``min_chars`` characters or ``min_count`` occurrences."""

    min_chars: int
    min_count: int


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the ``hashes``, line ``numbers`` and lengths (``chars``) of each document's non-blank lines."""
    lines = docs.select(
        doc_id(), prevent_filter_pushdown(F.expr(_HASHED_LINES_SQL)).alias("lines")
    )
    return lines.selectExpr(
        "doc_id",
        "lines.hash AS hashes",
        "lines.number AS numbers",
        "lines.chars AS chars",
    )


def _hashes_at(position: str, offsets: Iterable[int]) -> str:
    """Build SQL for the hashes at the in-bounds offsets. ``slice`` would copy the whole array for each position."""
    elements_sql = ", ".join(
        f"get(hashes, {position} + {offset})" for offset in offsets
    )
    return f"array_compact(CAST(array({elements_sql}) AS array<bigint>))"


def winnow(lines: DataFrame, min_run: int) -> DataFrame:
    """Select each ``fingerprint`` from ``hashes``, with its ``position`` and the hashes ``behind`` and ``ahead``.

    Both context arrays are ordered nearest first. Ties for a window's minimum go to the first position.
    Runtime is linear in the number of lines in a document.
    """
    window_sql = ", ".join(
        f"named_struct('hash', hashes[start + {i}], 'at', start + {i})"
        for i in range(min_run)
    )
    positions_sql = f"transform(sequence(0, size(hashes) - {min_run}), start -> array_min(array({window_sql})).at)"
    occurrence_sql = f"""named_struct(
        'position', position,
        'fingerprint', hashes[position],
        'behind', {_hashes_at("position", range(-1, -min_run, -1))},
        'ahead', {_hashes_at("position", range(1, min_run))})"""
    return lines.filter(F.size("hashes") >= min_run).selectExpr(
        "doc_id",
        f"inline(transform(array_distinct({positions_sql}), position -> {occurrence_sql}))",
    )


def _find_repeat_occurrences(
    occurrences: DataFrame, key: str, *context_cols: str
) -> DataFrame:
    """Return all but the first occurrence of each ``key``, joined to the ``earliest`` one and its ``context_cols``."""
    earliest = F.min(F.struct("doc_id", "position", *context_cols)).alias("earliest")
    duplicate_keys = materialize(
        occurrences.groupBy(key)
        .agg(earliest, F.count("*").alias("count"))
        .filter("count > 1")
    )
    joined = lookup(
        occurrences, duplicate_keys, [key], "inner", key_counts=duplicate_keys
    )
    return joined.filter("doc_id != earliest.doc_id OR position != earliest.position")


def _match_length_sql(side: str) -> str:
    """Build SQL that counts the lines on one side matching the earliest occurrence, up to the first mismatch."""
    matches_sql = f"zip_with({side}, earliest.{side}, (here, there) -> here <=> there)"
    return f"int(array_position(array_append({matches_sql}, false), false)) - 1"


def _find_repeated_runs(lines: DataFrame, min_run: int) -> DataFrame:
    """Return the ``doc_id`` and ``first`` and ``last`` positions of runs that occurred earlier. Ranges may overlap."""
    context_size = min_run - 1
    extended_matches = materialize(
        _find_repeat_occurrences(
            winnow(lines, min_run), "fingerprint", "behind", "ahead"
        ).selectExpr(
            "doc_id",
            f"position - ({_match_length_sql('behind')}) AS first",
            f"position + ({_match_length_sql('ahead')}) AS last",
            "position - size(behind) AS around_start",
            "concat(reverse(behind), array(fingerprint), ahead) AS around",
        )
    )
    uncovered = (
        extended_matches.withColumn(
            "offset", F.expr(f"explode(sequence(0, size(around) - {min_run}))")
        )
        .withColumn("position", F.expr("around_start + offset"))
        .filter(f"position < first OR position + {context_size} > last")
        .selectExpr(
            "doc_id", "position", f"slice(around, offset + 1, {min_run}) AS run"
        )
    )
    matched = _find_repeat_occurrences(uncovered, "run").selectExpr(
        "doc_id", "position", f"position + {context_size}"
    )
    return (
        extended_matches.filter(f"last - first >= {context_size}")
        .select("doc_id", "first", "last")
        .union(matched)
    )


def _line_windows_sql(size: int, min_chars: int) -> str:
    """Build SQL for a document's sliding windows of ``size`` lines.

    Multi-line windows in which every line reaches ``min_chars`` are skipped, as those lines match individually.
    """
    hashes, chars = (
        [f"{column}[start + {i}]" for i in range(size)]
        for column in ("hashes", "chars")
    )
    starts_sql = (
        f"if(size(hashes) < {size}, array(), sequence(0, size(hashes) - {size}))"
    )
    if size > 1:
        starts_sql = (
            f"filter({starts_sql}, start -> least({', '.join(chars)}) < {min_chars})"
        )
    return f"""transform({starts_sql}, start -> named_struct(
        'position', start,
        'last', start + {size - 1},
        'stretch', xxhash64({", ".join(hashes)}),
        'is_long', {" + ".join(chars)} >= {min_chars}))"""


def _find_short_repeats(
    lines: DataFrame, min_run: int, rule: ShortRepeatRule
) -> DataFrame:
    """Find repeats of fewer than ``min_run`` lines that meet ``rule``, in the schema of :func:`_find_repeated_runs`."""
    windows_sql = ", ".join(
        _line_windows_sql(size, rule.min_chars) for size in range(1, min_run)
    )
    repeats = _find_repeat_occurrences(
        lines.selectExpr("doc_id", f"inline(concat({windows_sql}))"), "stretch"
    )
    return repeats.filter(f"is_long OR count >= {rule.min_count}").selectExpr(
        "doc_id", "position AS first", "last"
    )


@frees_scratch
def remove_repeated_lines(
    docs: DataFrame, min_run: int = 3, short_repeats: ShortRepeatRule | None = None
) -> DataFrame:
    """Remove duplicate runs of ``min_run`` or more lines, keeping the first occurrence.

    If ``short_repeats`` is set, shorter runs down to one line are also removed if they meet either threshold.

    Occurrences are ordered by document id, then by start position. Lines are split on ``\\n`` and compared
    by 64-bit hash without normalization. Blank lines are ignored when matching and never removed. Returns
    one row per document: ``doc_id``, ``n_removed_lines``, ``removed_lines`` (zero-based line numbers) and
    the remaining ``text``.

    Null and empty texts are unchanged, and long texts are not truncated. Null and duplicate ids are
    handled by :func:`~kerbline.llm.documents.one_row_per_id`. Other columns are ignored, and empty input
    returns an empty result.
    """
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    docs = one_row_per_id(docs).select(doc_id(), F.col("text").cast("string"))
    lines = materialize(_hash_lines(docs))
    repeats = _find_repeated_runs(lines, min_run)
    if short_repeats and min_run > 1:
        repeats = repeats.union(_find_short_repeats(lines, min_run, short_repeats))
    removed_lines = materialize(
        repeats.selectExpr("doc_id", "explode(sequence(first, last)) AS position")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
        .join(lines, "doc_id")
        .selectExpr(
            "doc_id", "transform(positions, position -> numbers[position]) AS removed"
        )
    )
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    return (
        docs.join(broadcast_if_small(removed_lines), "doc_id", "left")
        .withColumn(
            "lines",
            prevent_filter_pushdown(
                F.when(F.col("removed").isNotNull(), F.split("text", "\n"))
            ),
        )
        .selectExpr(
            "doc_id",
            "bigint(nvl(array_size(removed), 0)) AS n_removed_lines",
            "nvl(removed, array()) AS removed_lines",
            f"if(removed IS NULL, text, array_join({remaining_lines_sql}, '\\n')) AS text",
        )
    )
