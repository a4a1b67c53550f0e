"""Test document quality rules at their thresholds, and the shrinkage of host failure rates."""

import random

import numpy as np
import pytest

from kerbline.llm.quality_rules import fit_beta_prior, judge_quality
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text, split_words


def test_quality_metrics_and_thresholds(spark):
    def make_filler(n_words):
        return " ".join(f"{i:02}" for i in range(n_words))

    cases = [
        (make_filler(9), (9, 18, 0, 0, 0, True, False)),
        (make_filler(10), (10, 20, 0, 0, 0, False, True)),
        (f"a b c d e {make_filler(40)} a b c d e", (50, 90, 0, 0, 10, False, True)),
        (f"a b c d e {make_filler(39)} a b c d e", (49, 88, 0, 0, 10, True, False)),
        (f"a b c d e {make_filler(10)} A b c d e", (20, 30, 0, 0, 0, False, True)),
        ("x x x x x x", (6, 6, 0, 0, 6, True, False)),
        (f"{make_filler(9)} <>", (10, 20, 2, 0, 0, False, True)),
        (f"{make_filler(9)} #*$%&|", (10, 24, 6, 0, 0, False, False)),
        (f"é\n \né\n \né\r\n{make_filler(9)}", (12, 21, 0, 1, 0, False, True)),
        (f"é\né\né\né\n{make_filler(9)}", (13, 22, 0, 3, 0, False, False)),
    ]
    quality_df = judge_quality(
        make_documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    )
    assert_rows(
        quality_df.select(quality_df.columns[:8]),
        [(i, *values) for i, (_, values) in enumerate(cases)],
    )


def test_returns_metrics_for_every_edge_case_row(spark):
    quality_df = judge_quality(make_documents(spark, EDGE_CASE_ROWS)).select(
        "doc_id", "n_words", "word_chars", "kept"
    )
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len("".join(split_words(text))),
            doc_id == 9004,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(quality_df, expected)


def test_high_host_failure_rate_drops_passing_documents_unless_sample_is_small(
    as_if_large,
):
    counts = {f"good{i}": (38, 2) for i in range(30)} | {
        "farm": (10, 50),
        "unlucky": (1, 2),
    }
    passing_text, rows = random_text(random.Random(1), 20), []
    for host, (n_passing, n_failing) in (counts | {None: (1, 50)}).items():
        rows += [
            (len(rows), text, None, host)
            for text in [passing_text] * n_passing + ["stub"] * n_failing
        ]
    passing_df = judge_quality(make_documents(as_if_large, rows)).filter("NOT failed")
    assert_rows(
        passing_df.select("host", "kept").distinct(),
        [(host, host != "farm") for host in [*counts, None]],
    )


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(2)
    doc_counts = rng.integers(1, 80, 5000)
    rows = zip(
        doc_counts.tolist(), rng.binomial(doc_counts, rng.beta(2, 8, 5000)).tolist()
    )
    prior = fit_beta_prior(table(spark, "documents long, failures long", rows), 1000)
    assert prior == pytest.approx((0.2, 10), rel=0.1)
