"""Test Bloom filter language identification on synthetic languages and held-out documents."""

import random

import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries
from kerbline.llm.language_id import (
    fit_language_model,
    identify_languages,
    keep_languages,
)
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text

# Ten synthetic languages with overlapping alphabets, enough to need a multi-byte bitmask.
ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzäöüéèñαβγδ"[3 * i :][:7] for i in range(10)
}


def make_labelled_rows(seed, n_words):
    rng = random.Random(seed)
    return [
        (i, random_text(rng, n_words, alphabet), lang)
        for i, (lang, alphabet) in enumerate(ALPHABETS.items())
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents(
            spark, [*make_labelled_rows(1, 1000), *EDGE_CASE_ROWS, (20, None, "l0")]
        )
    )


def test_identifies_language_of_unseen_text_ignoring_case(spark, model):
    rows = make_labelled_rows(2, 12)
    actual = identify_languages(
        make_documents(spark, [(doc_id, text.upper()) for doc_id, text, _ in rows]),
        model,
    )
    assert_rows(
        actual.filter("score > 0.9").drop("score"),
        [(doc_id, lang) for doc_id, _, lang in rows],
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 34 ²!"), (2, "語"), (3, "a")]
    actual = identify_languages(make_documents(spark, rows), model).collect()
    assert [row.doc_id for row in actual] == [row[0] for row in rows]
    assert [row.doc_id for row in actual if row.lang_pred == "und"] == [
        9001,
        9002,
        9003,
        1,
    ]
    assert all(0 <= row.score <= 1 for row in actual) and tuple(actual[-2]) == (
        2,
        "l0",
        0.0,
    )


def test_prediction_does_not_truncate_long_text(model):
    rng = random.Random(3)
    text = random_text(rng, 15_000, ALPHABETS["l1"]) + random_text(
        rng, 20_000, ALPHABETS["l9"]
    )
    assert model.predict(text.encode())[0] == "l9"


def test_score_corrects_for_false_positives_of_saturated_filter(spark):
    rng = random.Random(4)
    rows = [
        (1, random_text(rng, 9000, "ghijklmnopqrstuv"), "rich"),
        (2, random_text(rng, 500, "abc"), "poor"),
    ]
    saturated_model = fit_language_model(make_documents(spark, rows), slot_bits=12)
    assert (
        dict(zip(saturated_model.languages, saturated_model.false_positive_rates))[
            "rich"
        ]
        > 0.8
    )
    lang, score = saturated_model.predict(
        f"{random_text(rng, 600, 'abc')} {random_text(rng, 400, 'αβγδεζηθικ')}".encode()
    )
    assert (lang, score) == ("poor", pytest.approx(0.6, abs=0.05))


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    rows = make_labelled_rows(5, 30)
    docs = make_documents(
        spark, [*rows, rows[0], (50, None), (51, "語語 語"), (None, rows[1][1])]
    )
    assert_rows(
        keep_languages(docs, model),
        make_documents(spark, [*rows, rows[0], (None, rows[1][1])]),
    )
    assert_rows(keep_languages(docs, model, ["l8"]), make_documents(spark, [rows[8]]))


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_root, tmp_path
):
    docs = queries.read_corpus_table(spark, sample_root / "sf0.01")
    masked_df = docs.withColumn(
        "lang", F.when(queries.is_held_out(), "leak").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = (
        queries.document_languages(spark, tmp_path)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert len(actual) > 150 and sum(
        row.lang_pred == row.lang for row in actual
    ) >= 0.99 * len(actual)
