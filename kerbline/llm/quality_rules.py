"""Rule-based document quality filtering and host blocking.

If most of a host's documents fail the rules, its other documents are rejected too. Raw failure rates are
noisy for hosts with few documents, so each rate is shrunk towards a beta prior fitted to all hosts
(empirical Bayes): the lower the variance between hosts, the more evidence it takes to flag an outlier.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import ColumnOrName
from kerbline.llm.documents import doc_id, text_bytes
from kerbline.llm.tasks import map_rows
from kerbline.operators.salting import lookup
from kerbline.sources.scratch import frees_scratch, materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Whitespace and UTF-8 continuation bytes.
_NON_WORD_CHAR_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document metrics and for a host's smoothed failure rate.

    Repeated words are a percentage of all words, symbols of word characters, and duplicate lines of non-blank
    lines. ``max_prior_documents`` caps the prior's effective sample size, however similar the hosts are.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5
    max_prior_documents: float = 1000.0

    def base_failed(self) -> Column:
        """Return a predicate on the metric columns that is true if a document is too short or too repetitive."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive

    def failed(self) -> Column:
        """Return a predicate on the metric columns that is true if a document fails any rule."""
        too_many_symbols = 100 * F.col("n_symbols") > self.max_symbol_percent * F.col(
            "word_chars"
        )
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_dup_line_percent * F.col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a repeated n-gram, including its first occurrence."""
    ngram_count = len(words) - REPEAT_WINDOW + 1
    if ngram_count < 2:
        return 0
    first_seen = {}
    ngrams = zip(*(words[offset:] for offset in range(REPEAT_WINDOW)))
    first_positions = list(map(first_seen.setdefault, ngrams, range(ngram_count)))
    if len(first_seen) == ngram_count:
        return 0
    is_repeated = np.bincount(first_positions)[first_positions] > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW)))


def _compute_quality_metrics(
    identifier: int | None, host: str | None, text: bytes
) -> Iterator[tuple]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _NON_WORD_CHAR_BYTES))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    n_dup_lines = len(lines) - len(set(lines))
    yield identifier, host, len(
        words
    ), word_chars, n_symbols, n_dup_lines, _count_repeated_words(words), len(lines)


def fit_beta_prior(hosts: DataFrame, max_documents: float) -> tuple[float, float]:
    """Fit a beta prior to the host failure rates and return its mean and effective sample size in documents.

    Uses the method of moments for the beta-binomial model: variance in ``failures / documents`` beyond
    sampling noise is attributed to the prior. If it cannot be estimated, the effective sample size is two.
    """
    n_hosts, n_docs, n_failures, sum_sq_sizes, sum_sq_rates = hosts.selectExpr(
        "count(*)",
        "sum(documents)",
        "sum(failures)",
        "sum(pow(documents, 2))",
        "sum(pow(failures, 2) / documents)",
    ).first()
    mean = n_failures / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_hosts == n_docs or mean in (0, 1):
        return mean, min(2.0, max_documents)
    chi_squared = (sum_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / (
        n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
    )
    prior_strength = 1 / correlation - 1 if correlation > 0 else max_documents
    return mean, min(max(prior_strength, 0.0), max_documents)


def evaluate_hosts(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate the ``failed`` flags by ``host`` into counts, a smoothed failure rate and a blocked flag."""
    hosts = materialize(
        doc_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    prior_mean, prior_strength = fit_beta_prior(hosts, rules.max_prior_documents)
    rate = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("documents") + prior_strength
    )
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


@frees_scratch
def judge_quality(
    docs: DataFrame, host: ColumnOrName = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics on each full text, setting ``kept`` if it passes all rules and its host is not blocked.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier one), ``n_repeat_words`` (words covered by repeated 5-grams),
    ``base_failed``, ``kept``, ``failed``, ``host``, ``host_failure_rate`` and ``host_blocked``.

    Null and empty texts have no words and fail. Documents without a host skip the host check. A value
    equal to its threshold passes. Every row is counted and returned, including those with null or
    duplicate ids. Other columns are ignored, and empty input returns an empty result.
    """
    host = F.col(host) if isinstance(host, str) else host
    texts = docs.select(doc_id(), host.cast("string").alias("host"), text_bytes())
    metrics = materialize(
        map_rows(
            texts,
            _compute_quality_metrics,
            f"doc_id long, host string, {_METRICS_SCHEMA}",
        )
    )
    doc_results = metrics.withColumns(
        {"base_failed": rules.base_failed(), "failed": rules.failed()}
    )
    host_results = evaluate_hosts(doc_results, rules)
    host_counts = host_results.selectExpr("host", "documents AS count")
    return lookup(
        doc_results, host_results, ["host"], key_counts=host_counts
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "NOT failed AND host_blocked IS NOT TRUE AS kept",
        "failed",
        "host",
        "host_failure_rate",
        "host_blocked IS TRUE AS host_blocked",
    )
