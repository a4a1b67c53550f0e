"""Corpus sampling to target proportions of source, language and topic, using iterative proportional fitting.

Token counts are aggregated per cell (a combination of categories). The cells' sampling rates are raked:
rescaled one dimension at a time until all marginals match their targets. This meets the targets with the
least distortion of the corpus. Each document is then sampled at its cell's rate using a hash of its id.
Only built-in Spark SQL functions are used, and only per-dimension aggregates are collected to the driver.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import prevent_filter_pushdown, quoted
from kerbline.llm.documents import (
    WORD_PATTERN,
    doc_id,
    one_row_per_id,
    keep_documents,
    deterministic_uniform,
)
from kerbline.operators.salting import lookup
from kerbline.sources.readers import create_small_table
from kerbline.sources.scratch import frees_scratch, materialize

log = logging.getLogger(__name__)

_CELLS_IN_A_WINDOW = 1_000_000
_ITERATIONS_PER_CHECK = 2
_MIN_IMPROVEMENT = 0.02
_TOPIC_WORD_BYTES = 8


@dataclass(frozen=True)
class ExponentSmoothedTarget:
    """Target shares proportional to the corpus shares raised to ``exponent``: 1 preserves them, 0 is uniform."""

    exponent: float


Target = Mapping[str | None, float] | ExponentSmoothedTarget


@dataclass(frozen=True)
class Mixture:
    """The target distribution for each column and the token budget.

    A target is an :class:`ExponentSmoothedTarget` or a mapping from value to relative weight; omitted values
    get zero weight. ``budget_share`` is the mixture's size as a fraction of the corpus's tokens. A document
    is sampled at most ``ceil(max_epochs)`` times, and any resulting shortfall in a category is redistributed
    to the others. Raking stops when no dimension has more than ``tolerance`` of the budget misallocated.
    """

    targets: Mapping[str, Target]
    budget_share: float
    max_epochs: float = 1.0
    tolerance: float = 1e-3
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.targets
            or min(self.budget_share, self.max_epochs, self.tolerance) <= 0
        ):
            raise ValueError(
                "A mixture needs a target, and a positive budget, epoch limit and tolerance"
            )


def mixing_features(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Derive ``topic`` and ``n_tokens`` for a corpus that lacks them, keeping ``doc_id``, ``source`` and ``lang``.

    Each word counts as one token. The topic is a lexical cluster based on the MinHash of the text's long
    words, so texts with more shared vocabulary are more likely to share a topic. It is null for a text
    without long words.
    """
    words = F.regexp_extract_all(
        F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD_PATTERN), 0
    )
    hashes_sql = f"transform(words, word -> if(octet_length(word) >= {_TOPIC_WORD_BYTES}, xxhash64(word), NULL))"
    return docs.select(
        "doc_id", "source", "lang", prevent_filter_pushdown(words).alias("words")
    ).selectExpr(
        "doc_id",
        "source",
        "lang",
        f"int(pmod(array_min({hashes_sql}), {topics})) AS topic",
        "bigint(size(words)) AS n_tokens",
    )


def _weighted_categories(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the relative target ``weight`` for each ``dimension`` and ``value``."""
    targets = list(mixture.targets.values())
    explicit = [
        (dimension, None if value is None else str(value), float(weight))
        for dimension, target in enumerate(targets)
        if not isinstance(target, ExponentSmoothedTarget)
        for value, weight in target.items()
    ]
    explicit = create_small_table(
        cells.sparkSession, explicit, "dimension int, value string, stated double"
    )
    exponents = F.array(
        *[F.lit(getattr(target, "exponent", None)).cast("double") for target in targets]
    )
    smoothed = F.when(
        F.sum("tokens") > 0, F.pow(F.sum("tokens"), exponents[F.col("dimension")])
    )
    return (
        cells.select("tokens", F.posexplode("cell").alias("dimension", "value"))
        .unionByName(explicit, allowMissingColumns=True)
        .groupBy("dimension", "value")
        .agg(F.coalesce(F.max("stated"), smoothed, F.lit(0.0)).alias("weight"))
    )


def _join_category_values(
    cells: DataFrame, categories: DataFrame, column: str, num_dimensions: int
) -> DataFrame:
    """Join ``column`` from ``categories`` onto each cell as an array with one element per dimension."""
    lookup_cols = [f"found_{dimension}" for dimension in range(num_dimensions)]
    categories = categories.select(
        F.struct("dimension", "value").alias("category"), column
    )
    for dimension, name in enumerate(lookup_cols):
        category = F.struct(
            F.lit(dimension).alias("dimension"), F.col("cell")[dimension].alias("value")
        )
        cells = lookup(
            cells.withColumn("category", category),
            categories.toDF("category", name),
            ["category"],
        )
    return cells.withColumn(column, F.array(*lookup_cols)).drop(
        "category", *lookup_cols
    )


def _compute_token_targets(
    cells: DataFrame, budget: float, mixture: Mixture
) -> DataFrame:
    """Compute each category's token target (``goal``), proportional to its weight and capped at its supply."""
    categories = materialize(
        cells.select(
            "tokens", "weight", F.posexplode("cell").alias("dimension", "value")
        )
        .groupBy("dimension", "value")
        .agg(
            F.expr("max(weight[dimension]) AS weight"),
            (F.sum("tokens") * mixture.max_epochs).alias("supply"),
        )
    )
    scales = [0.0] * len(mixture.targets)
    while True:
        requested_tokens = F.col("weight") * F.lit(scales)[F.col("dimension")]
        is_exhausted = requested_tokens >= F.col("supply")
        remaining_budget = budget - F.zeroifnull(
            F.sum(F.when(is_exhausted, F.col("supply")))
        )
        scale = F.coalesce(
            remaining_budget / F.sum(F.when(~is_exhausted, F.col("weight"))),
            F.lit(math.inf),
        )
        new_scales = [
            row[1]
            for row in sorted(categories.groupBy("dimension").agg(scale).collect())
        ]
        if all(new <= old * (1 + 1e-9) for new, old in zip(new_scales, scales)):
            goal = F.struct(
                F.least(requested_tokens, "supply").alias("tokens"),
                is_exhausted.alias("spent"),
            )
            return categories.withColumn("goal", goal)
        scales = list(map(max, new_scales, scales))


def _max_marginal_error(cells: DataFrame, rate: Column) -> float:
    """Return the largest number of tokens in any dimension that must change category to meet the targets."""
    sampled_tokens = (F.col("tokens") * rate).alias("drawn")
    errors_by_dimension = (
        cells.select(
            sampled_tokens, "goal", F.posexplode("cell").alias("dimension", "value")
        )
        .groupBy("dimension", "value")
        .agg(F.expr("abs(sum(drawn) - max(goal[dimension].tokens)) / 2 AS misplaced"))
        .groupBy("dimension")
        .agg(F.sum("misplaced"))
    )
    return max((error for _, error in errors_by_dimension.collect()), default=0.0)


def _add_sampled_tokens_by_window(cells: DataFrame, rate: Column) -> DataFrame:
    """Add ``drawn``, the expected number of tokens sampled from each cell's ``category``, using a window."""
    return cells.withColumn(
        "drawn", F.sum(F.col("tokens") * rate).over(Window.partitionBy("category"))
    )


def _add_sampled_tokens_by_join(cells: DataFrame, rate: Column) -> DataFrame:
    """Add ``drawn`` using a join when there are too many cells for one task, e.g. one source per web domain."""
    cells = materialize(cells)
    category_totals = cells.groupBy("category").agg(
        F.sum(F.col("tokens") * rate).alias("drawn")
    )
    return lookup(cells, materialize(category_totals), ["category"])


@frees_scratch
def rake(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the sampling ``rate`` of each eligible ``cell`` (an array of categories) from its ``tokens``.

    Targets can conflict, for example when an included source only has documents in an excluded language.
    Raking then stops converging and logs a warning with the residual error. The last target is matched best.
    """
    num_dimensions = len(mixture.targets)
    weighted = _join_category_values(
        cells,
        materialize(_weighted_categories(cells, mixture)),
        "weight",
        num_dimensions,
    )
    weighted = materialize(
        weighted.withColumn("wanted", F.expr("array_min(weight) > 0 AND tokens > 0"))
    )
    total, supply = weighted.selectExpr(
        "nvl(sum(tokens), 0)", "nvl(sum(if(wanted, tokens, 0)), 0)"
    ).first()
    budget = min(mixture.budget_share * total, mixture.max_epochs * supply)
    cells = weighted.filter("wanted")
    cells = _join_category_values(
        cells, _compute_token_targets(cells, budget, mixture), "goal", num_dimensions
    )

    # If a category's target needs its entire supply, all of its cells must be sampled at the maximum rate.
    initial_factor = F.when(F.array_contains("goal.spent", True), math.inf).otherwise(
        budget / max(supply, 1)
    )
    cells = cells.select("cell", "tokens", "goal", initial_factor.alias("factor"))
    rate = F.least("factor", F.lit(float(mixture.max_epochs)))
    error = math.inf
    add_totals = (
        _add_sampled_tokens_by_window
        if weighted.count() <= _CELLS_IN_A_WINDOW
        else _add_sampled_tokens_by_join
    )
    while error > mixture.tolerance * budget:
        for dimension in list(range(num_dimensions)) * _ITERATIONS_PER_CHECK:
            adjustment = F.coalesce(
                F.try_divide(F.col("goal")[dimension]["tokens"], "drawn"), F.lit(1.0)
            )
            cells = add_totals(
                cells.withColumn("category", F.slice("cell", dimension + 1, 1)), rate
            )
            cells = cells.select(
                "cell", "tokens", "goal", (F.col("factor") * adjustment).alias("factor")
            )
        cells = materialize(cells)
        previous_error = error
        error = _max_marginal_error(cells, rate)
        if error > (1 - _MIN_IMPROVEMENT) * previous_error:
            log.warning(
                "The targets conflict: %.1f%% of the tokens stay misplaced",
                100 * error / budget,
            )
            break
    return cells.select("cell", rate.alias("rate"))


@frees_scratch
def mix(features: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many times to sample each document, based on ``n_tokens`` and the target columns.

    Returns ``doc_id``, the target columns, ``n_tokens``, the calibrated ``probability`` (the expected number
    of copies if above 1), ``copies`` and ``kept``. The random draw depends only on the id and the seed, so
    otherwise identical documents are sampled independently.

    Null is treated as its own category. Null token counts become 0, and cells without tokens are not
    sampled. Documents are never partially sampled, however long. Null and duplicate ids are handled by
    :func:`~kerbline.llm.documents.one_row_per_id`. Other columns are ignored, and empty input returns an
    empty result.
    """
    target_cols = list(map(quoted, mixture.targets))
    cell = F.array(*[F.col(name).cast("string") for name in target_cols]).alias("cell")
    tokens = F.zeroifnull(F.col("n_tokens").cast("long")).alias("n_tokens")
    docs = one_row_per_id(
        materialize(
            features.select(doc_id(), F.struct(*target_cols).alias("row"), cell, tokens)
        )
    )
    cells = materialize(
        docs.groupBy("cell").agg(
            F.sum("n_tokens").alias("tokens"), F.count("*").alias("count")
        )
    )
    probability = F.zeroifnull("rate")
    copies = F.ceil(
        probability - deterministic_uniform(f"mixture {mixture.seed}")
    ).cast("int")
    return lookup(docs, rake(cells, mixture), ["cell"], key_counts=cells).select(
        "doc_id",
        "row.*",
        "n_tokens",
        probability.alias("probability"),
        copies.alias("copies"),
        (copies > 0).alias("kept"),
    )


@frees_scratch
def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the documents sampled by :func:`mix` using :func:`mixing_features`, once each and with all columns."""
    docs = one_row_per_id(docs)
    return keep_documents(docs, mix(mixing_features(docs), mixture).filter("kept"))
