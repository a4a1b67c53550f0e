"""Entity resolution that maps each street name spelling to a canonical street.

Case, whitespace, accents and abbreviations are normalized by rule. Typos are inferred from the data: a name
is a typo of another if it is one edit away, much less frequent, and reported in the same locations. The
location check avoids merging distinct streets with similar names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import row_count, sum_columns
from kerbline.functions.geo import grid_cell_columns, explode_neighbour_cells
from kerbline.functions.streets import (
    extract_street_from_address,
    matching_key,
    standardize_street_name,
    extract_distinguishing_tokens,
    typo_signatures,
)
from kerbline.functions.text import normalize_street
from kerbline.operators.crashes import deduplicate_reports
from kerbline.sources.scratch import frees_scratch, materialize

# Locations are compared in grid cells of about 200 metres. Adjacent cells count as the same location.
_CELLS_PER_DEGREE = 500
_CELL_COLUMNS = ["cell_row", "cell_column"]
_UNLOCATED_CELL_INDEX = 360 * _CELLS_PER_DEGREE


def _count_street_mentions(raw: DataFrame) -> DataFrame:
    """Count mentions of each ``street_name`` per grid cell, across the intersection and address columns."""
    names = F.array(
        "on_street_name",
        "cross_street_name",
        extract_street_from_address("off_street_name"),
    )
    return (
        deduplicate_reports(
            raw, names.alias("names"), *grid_cell_columns(_CELLS_PER_DEGREE)
        )
        .select(F.explode("names").alias("street_name"), *_CELL_COLUMNS)
        .filter("street_name IS NOT NULL")
        .groupBy("street_name", *_CELL_COLUMNS)
        .agg(row_count("mentions"))
    )


def _find_shared_typo_signatures(keys: DataFrame) -> DataFrame:
    """Return one row per key and typo signature, keeping only signatures shared by multiple keys."""
    signatures = (
        keys.withColumn("marks", extract_distinguishing_tokens("key"))
        .withColumn("signature", F.explode(typo_signatures("key", "marks")))
        .drop("marks")
    )
    return signatures.join(
        signatures.groupBy("signature").count().filter("count > 1"),
        "signature",
        "left_semi",
    )


def _find_typo_corrections(
    keys: DataFrame, cell_counts: DataFrame, dominance: int
) -> DataFrame:
    """Map each misspelled ``key`` to its corrected ``target``.

    To avoid an all-pairs comparison, a key is compared only with the most frequent key per signature and cell.
    Every key is also added to a sentinel cell, so keys never reported with coordinates can still be matched.
    """
    sentinel_rows = keys.select(
        "key", *[F.lit(_UNLOCATED_CELL_INDEX)] * len(_CELL_COLUMNS), F.lit(0)
    )
    candidates = materialize(
        _find_shared_typo_signatures(keys).join(cell_counts.union(sentinel_rows), "key")
    )
    most_frequent = F.max(
        F.struct(
            F.col("mentions").alias("target_mentions"), F.col("key").alias("target")
        )
    )
    top_candidates = candidates.groupBy("signature", *_CELL_COLUMNS).agg(
        most_frequent.alias("leader")
    )
    shared_mentions = F.col("shared")
    located_mentions = F.col("located")
    return (
        explode_neighbour_cells(
            candidates.withColumn("place", F.struct(*_CELL_COLUMNS))
        )
        .join(top_candidates, ["signature", *_CELL_COLUMNS])
        .filter(F.col("leader.target_mentions") >= F.col("mentions") * dominance)
        .select("key", "located", "leader", "place", "mentions_here")
        .distinct()
        .groupBy("key", "located", "leader")
        .agg(F.sum("mentions_here").alias("shared"))
        .filter(shared_mentions * 2 >= located_mentions)
        .groupBy("key")
        .agg(
            F.max_by("leader.target", F.struct(shared_mentions, "leader")).alias(
                "target"
            )
        )
    )


def _resolve_transitive_corrections(corrections: DataFrame) -> DataFrame:
    """Resolve correction chains to their final target. Terminates because each step leads to a more frequent key."""
    while True:
        corrections = materialize(corrections)
        with_next_target = corrections.join(
            corrections.toDF("target", "next_target"), "target", "left"
        )
        if with_next_target.filter("next_target IS NOT NULL").isEmpty():
            return corrections
        corrections = with_next_target.select(
            "key", F.coalesce("next_target", "target").alias("target")
        )


@frees_scratch
def resolve_street_names(raw: DataFrame, dominance: int = 5) -> DataFrame:
    """Build a lookup table with one row per raw ``street_name`` and its ``canonical_street``.

    ``difference`` is the most significant correction applied: ``none``, ``case_or_spacing``,
    ``abbreviation_or_accent`` or ``typo``. ``mentions`` counts occurrences of the raw spelling and
    ``street_mentions`` counts all spellings of the street. A name is corrected as a typo only if its
    target is at least ``dominance`` times as frequent.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2")
    mentions = materialize(_count_street_mentions(raw))
    located_mentions = F.sum(
        F.when(F.isnotnull("cell_row"), F.col("mentions")).otherwise(0)
    )
    names = materialize(
        mentions.groupBy("street_name")
        .agg(*sum_columns("mentions"), located_mentions.alias("located"))
        .withColumn("spelling", standardize_street_name("street_name"))
        .withColumn("key", matching_key("spelling"))
    ).filter("key IS NOT NULL")

    keys = names.groupBy("key").agg(*sum_columns("mentions", "located"))
    cell_counts = (
        mentions.dropna()
        .join(names.select("street_name", "key"), "street_name")
        .groupBy("key", *_CELL_COLUMNS)
        .agg(F.sum("mentions").alias("mentions_here"))
    )
    corrections = _resolve_transitive_corrections(
        _find_typo_corrections(keys, cell_counts, dominance)
    )

    resolved = names.join(corrections, "key", "left").withColumn(
        "street", F.coalesce("target", "key")
    )
    best_spelling = F.max_by(
        "spelling", F.struct(F.isnull("target"), "mentions", "spelling")
    )
    streets = resolved.groupBy("street").agg(
        best_spelling.alias("canonical_street"),
        F.sum("mentions").alias("street_mentions"),
    )
    canonical = F.col("canonical_street")
    difference = (
        F.when(F.isnotnull("target"), "typo")
        .when(F.col("street_name") == canonical, "none")
        .when(normalize_street("street_name") == canonical, "case_or_spacing")
        .otherwise("abbreviation_or_accent")
    )
    return resolved.join(streets, "street").select(
        "street_name",
        canonical,
        difference.alias("difference"),
        "mentions",
        "street_mentions",
    )
