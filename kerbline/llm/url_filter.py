"""Allow or block URLs using manual site rules, falling back to mined association rules.

FP-growth finds the combinations of URL tokens that are frequent among unwanted pages. Those that also
predict the label with enough confidence, and that no shorter rule makes redundant, become blocking rules.
Each rule is indexed by its rarest token, so a URL is only checked against rules that it might match.
Everything runs in the JVM.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import prevent_filter_pushdown
from kerbline.operators.salting import lookup
from kerbline.sources.readers import create_small_table
from kerbline.sources.scratch import frees_scratch, materialize

RULES_SCHEMA = (
    "tokens array<string>, index_token string, support long, confidence double"
)

# Hostname keywords that indicate a spam site.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_TOKENS_PER_BASKET = 12


class SiteRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule must match at least a ``min_support`` fraction of the unwanted URLs and at least ``min_urls`` of
    them. At least a ``min_confidence`` fraction of the labelled URLs that it matches must be unwanted.
    ``max_tokens`` limits the rule's length.
    """

    min_support: float = 0.001
    min_urls: int = 5
    min_confidence: float = 0.9
    max_tokens: int = 3


def _url_part(group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url").cast("string"), F.lit("")), _URL_PARTS, group_index
    )


def url_host() -> Column:
    """Extract the host of ``url``: the text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lowercased."""
    return F.translate(_url_part(1), ascii_uppercase, ascii_lowercase)


def url_path() -> Column:
    """Extract the path of ``url``: the text after the host up to ``?`` or ``#``."""
    return _url_part(2)


def url_tokens() -> Column:
    """Extract the distinct tokens of ``url``, prefixed by component (e.g. ``host:shop``). Numbers become 0."""

    def tokenize_part(group_index: int, prefix: str) -> Column:
        text = F.regexp_replace(F.lower(_url_part(group_index)), "[0-9]+", "0")
        words = F.regexp_extract_all(text, F.lit(r"[\p{L}0]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def label_pages(
    pages: DataFrame, ratings: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Label each rated page's ``url`` as ``unwanted`` if it is ``rated_bad`` or has a spam word in its host.

    Ratings only assess a page's text, so they miss well-written pages on spam sites. The spam words are only
    used to label rated pages; blocking is decided by the rules mined from these labels.
    """
    spam_tokens = F.array(*[F.lit(f"host:{word}") for word in spam_words])
    is_unwanted = F.col("rated_bad") | F.arrays_overlap(url_tokens(), spam_tokens)
    rated_pages = pages.select("page_id", "url").join(
        ratings.select("page_id", "rated_bad"), "page_id"
    )
    return rated_pages.select("url", is_unwanted.alias("unwanted"))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the materialized rules that its ``url_tokens`` satisfy, using the inverted index."""
    postings = urls.withColumn("index_token", F.explode_outer("url_tokens"))
    candidates = lookup(postings, rules, ["index_token"], "inner")
    return candidates.filter(
        "forall(tokens, token -> array_contains(url_tokens, token))"
    )


def _build_baskets(urls: DataFrame, min_count: int) -> DataFrame:
    """Collect each unwanted URL's frequent ``items``. Tokens found in exactly the same URLs form one item."""
    postings = urls.select("url_id", "unwanted", F.explode("url_tokens").alias("token"))
    frequent_items = materialize(
        postings.groupBy("token")
        .agg(
            F.count("*").alias("count"),
            F.count_if("unwanted").alias("support"),
            F.bit_xor(F.xxhash64("url_id")).alias("signature"),
        )
        .filter(F.col("support") >= min_count)
        .groupBy("count", "signature")
        .agg(F.array_join(F.sort_array(F.collect_list("token")), " ").alias("twins"))
        .selectExpr("substring_index(twins, ' ', 1) AS token", "twins", "count")
    )
    return (
        lookup(
            postings.filter("unwanted"),
            frequent_items,
            ["token"],
            "inner",
            key_counts=frequent_items,
        )
        .groupBy("url_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "twins"))).alias("items"))
    )


def _split_baskets(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Split each basket's ``items`` into blocks and emit one row per combination of ``max_tokens`` blocks.

    Short baskets are unchanged. Any ``max_tokens`` items of a long basket share at least one combination.
    """
    block_size = max(1, _TOKENS_PER_BASKET // max_tokens)
    combinations = baskets.selectExpr("slice(items, 1, 0) AS items", "items AS rest")
    for blocks_needed in range(max_tokens, 0, -1):
        max_skipped = (
            f"greatest(int(ceil(size(rest) / {block_size})) - {blocks_needed}, 0)"
        )
        combinations = combinations.withColumn(
            "skipped", F.expr(f"explode(sequence(0, {max_skipped}))")
        ).selectExpr(
            f"concat(items, slice(rest, skipped * {block_size} + 1, {block_size})) AS items",
            f"slice(rest, (skipped + 1) * {block_size} + 1, size(rest)) AS rest",
        )
    return combinations.select("items")


def _mine_candidate_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return a superset of the frequent itemsets of up to ``max_tokens`` items, as ``tokens``, rarest first.

    FP-growth enumerates all subsets of a frequent basket, which is infeasible for a long URL template, so
    baskets are split first. Splitting can overcount an itemset's support but never undercounts it.
    """
    sub_baskets = materialize(_split_baskets(baskets, max_tokens))
    min_support = (min_count - 0.5) / sub_baskets.count()
    return (
        FPGrowth(itemsCol="items", minSupport=min_support)
        .fit(sub_baskets)
        .freqItemsets.filter(F.size("items") <= max_tokens)
        .selectExpr("split(array_join(sort_array(items).twins, ' '), ' ') AS tokens")
        .distinct()
    )


@frees_scratch
def mine_url_rules(
    labelled: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine blocking rules from rows of ``url`` and ``unwanted``.

    Returns each rule's ``tokens``, its ``index_token`` in the inverted index, its ``support`` in unwanted
    URLs and its ``confidence``. Tokens that always co-occur count as one towards the rule's length, and the
    rule requires all of them.

    Rows with a null in either column are dropped. Duplicate URLs count once, as unwanted if a strict majority
    of their labels are. Other columns are ignored, and too few labels give no rules.
    """
    urls = materialize(
        labelled.filter("url IS NOT NULL AND unwanted IS NOT NULL")
        .groupBy("url")
        .agg((2 * F.count_if("unwanted") > F.count("*")).alias("unwanted"))
        .select(
            F.monotonically_increasing_id().alias("url_id"),
            "unwanted",
            url_tokens().alias("url_tokens"),
        )
    )
    min_count = max(
        1,
        settings.min_urls,
        math.ceil(settings.min_support * urls.filter("unwanted").count()),
    )
    baskets = materialize(_build_baskets(urls, min_count))
    if baskets.isEmpty():
        return create_small_table(labelled.sparkSession, [], RULES_SCHEMA)

    candidates = _mine_candidate_itemsets(baskets, min_count, settings.max_tokens)
    rules = materialize(
        _match_rules(
            urls, materialize(candidates.withColumn("index_token", F.col("tokens")[0]))
        )
        .groupBy("tokens", "index_token")
        .agg(
            F.count_if("unwanted").alias("support"),
            F.avg(F.col("unwanted").cast("int")).alias("confidence"),
        )
        .filter(
            (F.col("support") >= min_count)
            & (F.col("confidence") >= settings.min_confidence)
        )
    )
    redundant_rules = _match_rules(
        rules.selectExpr("tokens AS url_tokens"), rules
    ).filter("tokens != url_tokens")
    return materialize(
        rules.join(
            redundant_rules.selectExpr("url_tokens AS tokens"), "tokens", "left_anti"
        )
    )


def _match_site_rule(site_rules: Sequence[SiteRule]) -> Column:
    """Return the name and verdict of the longest rule matching ``host`` and ``path``. Block rules win ties."""
    sorted_rules = sorted(
        site_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted_rules
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


@frees_scratch
def judge_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Apply the longest matching site rule to each page. Without one, block the page if a mined rule matches.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the site rule, or null), ``verdict``, and the matching
    ``mined_rule`` with the highest ``confidence``, or null. Ties are broken by higher support.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. URLs are never truncated.
    Every row is returned, even with a missing or duplicate id. Other columns are ignored, and empty input
    gives an empty result.
    """
    pages = pages.select("page_id", F.col("url").cast("string"))
    urls = pages.select(
        "url", prevent_filter_pushdown(url_tokens()).alias("url_tokens")
    )
    best_rule = F.max(F.struct("confidence", "support", "tokens")).alias("mined")
    matched_urls = materialize(
        _match_rules(urls, materialize(mined_rules)).groupBy("url").agg(best_rule)
    )
    page_urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    return (
        lookup(page_urls, matched_urls, ["url"])
        .withColumns({"host": url_host(), "path": url_path()})
        .withColumn("site", _match_site_rule(site_rules))
        .selectExpr(
            "page_id",
            "host",
            "path",
            "site.name AS rule",
            "coalesce(site.verdict, if(mined IS NULL, 'allow', 'block')) AS verdict",
            "array_join(sort_array(mined.tokens), ' ') AS mined_rule",
            "mined.confidence",
        )
    )
