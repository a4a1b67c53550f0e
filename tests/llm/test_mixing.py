"""Test raked sampling rates against dense iterative proportional fitting, and check the resulting samples."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm.mixing import (
    ExponentSmoothedTarget,
    Mixture,
    mix,
    mixing_features,
    rake,
    sample_mixture,
)
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    texts_by_id,
    split_words,
)

CELLS_SCHEMA = "cell array<string>, tokens long"


def compute_sampling_rates(spark, token_counts, mixture):
    cells_df = table(
        spark,
        CELLS_SCHEMA,
        [(list(cell), count) for cell, count in token_counts.items()],
    )
    return {tuple(row.cell): row.rate for row in rake(cells_df, mixture).collect()}


@pytest.mark.parametrize("cells_in_a_window", [12, 0], ids=["windows", "joins"])
def test_rates_match_dense_iterative_proportional_fitting(
    spark, monkeypatch, cells_in_a_window
):
    monkeypatch.setattr("kerbline.llm.mixing._CELLS_IN_A_WINDOW", cells_in_a_window)
    counts = np.random.default_rng(1).integers(100, 1000, (3, 2, 2))
    topic_weights = counts.sum(axis=(0, 1)) ** 0.5
    shares = [
        np.array([0.2, 0.3, 0.5]),
        np.array([0.7, 0.3]),
        topic_weights / topic_weights.sum(),
    ]
    fitted = counts
    for axis in [0, 1, 2] * 50:
        marginal = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted = (
            fitted
            * (0.1 * counts.sum() * shares[axis]).reshape(marginal.shape)
            / marginal
        )

    cells = list(itertools.product("abc", ["en", None], "01"))
    targets = {
        "source": {"a": 2, "b": 3, "c": 5},
        "lang": {"en": 0.7, None: 0.3},
        "topic": ExponentSmoothedTarget(0.5),
    }
    rates = compute_sampling_rates(
        spark,
        dict(zip(cells, counts.ravel().tolist())),
        Mixture(targets, 0.1, tolerance=1e-6),
    )
    assert rates == pytest.approx(dict(zip(cells, (fitted / counts).ravel())), rel=1e-4)


@pytest.mark.parametrize(
    ("max_epochs", "expected"), [(1, [1, 0.29, 0.145]), (4, [4, 0.26, 0.13])]
)
def test_redistributes_small_source_shortfall_to_other_sources(
    spark, max_epochs, expected
):
    token_counts = {"a": 20, "b": 1000, "c": 2000, "x": 2980}
    mixture = Mixture(
        {"source": dict.fromkeys(["a", "b", "c", "absent"], 1)}, 0.1, max_epochs
    )
    assert compute_sampling_rates(spark, token_counts, mixture) == pytest.approx(
        dict(zip(map(tuple, "abc"), expected))
    )


def test_conflicting_targets_warn_and_last_target_takes_precedence(spark, caplog):
    mixture = Mixture({"lang": {"e": 9, "f": 1}, "source": {"a": 1, "b": 1}}, 0.2)
    assert list(
        compute_sampling_rates(spark, {"ea": 100, "fb": 100}, mixture).values()
    ) == pytest.approx([0.2, 0.2])
    assert "The targets conflict: 40.0% of the tokens stay misplaced" in caplog.messages


def test_sampling_meets_targets_and_upsamples_rare_source(spark):
    features_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "if(id % 10 = 0, 'rare', 'web') AS source",
        "id % 7 * 10 AS n_tokens",
        "0 AS rate",
    )
    sampled_df = mix(
        features_df,
        Mixture({"source": ExponentSmoothedTarget(0)}, budget_share=0.5, max_epochs=4),
    )
    stats_df = sampled_df.groupBy("source").agg(
        F.sum(F.expr("copies * n_tokens")), F.min("copies"), F.max("copies")
    )
    half_budget = pytest.approx(300_000, rel=0.03)
    assert sorted(map(tuple, stats_df.collect())) == [
        ("rare", half_budget, 2, 3),
        ("web", half_budget, 0, 1),
    ]


def test_features_count_words_and_cluster_by_vocabulary(spark):
    words = random_text(random.Random(2), 50).split()
    rows = [(1, " ".join(words)), (2, " of ".join(reversed(words))), *EDGE_CASE_ROWS]
    actual = mixing_features(make_documents(spark, rows), topics=1000).collect()
    assert [row.n_tokens for row in actual] == [
        len(split_words(text)) for _, text in rows
    ]
    assert (
        actual[0].topic == actual[1].topic != actual[5].topic
        and actual[2].topic is None
    )


def test_full_budget_samples_each_non_blank_edge_case_document_once(spark):
    docs = make_documents(
        spark,
        [
            (*row, None, "with words" if split_words(row[1]) else None)
            for row in EDGE_CASE_ROWS
        ],
    )
    sampled_df = sample_mixture(
        docs,
        Mixture(
            {"lang": ExponentSmoothedTarget(1), "source": ExponentSmoothedTarget(1)},
            1.0,
        ),
    )
    assert sampled_df.columns == docs.columns
    assert_rows(
        sampled_df.select("doc_id", "text"),
        [row for row in texts_by_id(EDGE_CASE_ROWS).items() if split_words(row[1])],
    )
