"""Test chaining, alignment and passage deduplication using brute-force references and injected duplicates."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbline.llm import seed_matching
from kerbline.llm.chaining import (
    align,
    chain_scores,
    build_chains,
    edit_distance,
    find_min_interval_cover,
    merge_anchors,
)
from kerbline.llm.substring_dedup import (
    PassageSettings,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    texts_by_id,
)

ANCHORS = st.lists(
    st.tuples(st.integers(0, 200), st.integers(0, 200), st.integers(1, 9)), max_size=25
)
WORDS = st.lists(st.integers(0, 2), max_size=12)


def reference_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@given(ANCHORS.map(sorted))
def test_fenwick_tree_chain_scores_match_brute_force(anchors):
    best_scores = []
    for start, source_start, length in anchors:
        predecessor_scores = [
            score - 0.04 * (start - a - n + source_start - b - n)
            for score, (a, b, n) in zip(best_scores, anchors)
            if a + n <= start and b + n <= source_start
        ]
        best_scores.append(length + max([0, *predecessor_scores]))
    assert chain_scores(anchors, 0.04)[0] == pytest.approx(best_scores)
    assert (
        sorted(anchor for chain in build_chains(anchors, 30) for anchor in chain)
        == anchors
    )


@given(WORDS, WORDS)
def test_wavefront_edit_distance_matches_reference(a, b):
    assert edit_distance(a, b) == reference_edit_distance(a, b)


@given(ANCHORS)
def test_interval_cover_is_complete_and_has_no_redundant_spans(anchors):
    spans = [(start // 5, start // 5 + length) for start, _, length in anchors]
    cover = [set(range(*spans[i])) for i in find_min_interval_cover(spans)]
    assert set().union(*cover) == {word for span in spans for word in range(*span)}
    assert all(
        span.difference(*(other for other in cover if other is not span))
        for span in cover
    )


def test_merges_only_overlapping_or_adjacent_anchors_on_same_diagonal():
    matches = np.array([(5, 2, 5), (3, 0, 20), (23, 20, 5), (29, 26, 5), (4, 9, 5)])
    assert merge_anchors(matches) == [(3, 0, 25), (4, 9, 5), (29, 26, 5)]


def test_alignment_splits_chain_at_long_mismatch():
    first = list(range(60))
    second = list(range(100, 160))
    text = first + [-1] * 50 + second
    source = first + [-2] * 50 + second
    alignments = align(text, source, [(10, 10, 5), (120, 120, 5)], 50, 0.8)
    assert sorted(alignments) == [(0, 60, 0, 60, 0), (110, 170, 110, 170, 0)]


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    rng = random.Random(7)
    passage = random_text(rng, 90)
    too_short = random_text(rng, 49)
    intra_doc_repeat = random_text(rng, 70)
    edited = passage.split()
    edited[8], edited[50:52], edited[70:70] = "changed", [], ["two", "more"]
    rows = [
        (1, f"{too_short} first {passage} end"),
        (2, f"Before it,\n{passage.upper()}\n\nafter it."),
        (3, f"start {' '.join(edited)} finish"),
        (4, f"{too_short} {intra_doc_repeat} {intra_doc_repeat}"),
        (9999, f"{LONG_TEXT} tail"),
        *EDGE_CASE_ROWS,
    ]
    expected = {
        doc_id: (0, [], [], text) for doc_id, text in texts_by_id(rows).items()
    } | {
        2: (90, [(2, 92)], [1], "Before it,\nafter it."),
        3: (90, [(1, 91)], [1], "start finish"),
        9999: (72_000, [(0, 72_000)], [9004], "tail"),
    }
    actual = remove_repeated_passages(make_documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, *rest) for doc_id, rest in expected.items()
    ]


def test_passages_cover_all_exact_duplicates_and_meet_similarity_threshold(as_if_large):
    rng = random.Random(8)
    phrases = [random_text(rng, rng.randint(2, 9)).split() for _ in range(10)] + [
        ["la"] * 14,
        ["to", "fro"] * 4,
    ]
    texts = [
        sum(rng.choices(phrases, k=rng.randrange(1, 9)), [f"own{doc_id}"])
        for doc_id in range(150)
    ]
    docs = make_documents(
        as_if_large, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    covered = set()
    for row in find_repeated_passages(
        docs, PassageSettings(12, 0.8, 3, 4, 20)
    ).collect():
        passage = texts[row.doc_id][row.start_word : row.end_word]
        source_passage = texts[row.source_id][
            row.source_start_word : row.source_end_word
        ]
        true_similarity = 1 - reference_edit_distance(passage, source_passage) / max(
            len(passage), len(source_passage)
        )
        assert row.source_id < row.doc_id and len(passage) >= 12
        assert 0.8 <= row.similarity <= true_similarity + 1e-9
        covered |= {(row.doc_id, word) for word in range(row.start_word, row.end_word)}

    first_seen, repeated = {}, set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 11):
            if first_seen.setdefault(tuple(words[start : start + 12]), doc_id) < doc_id:
                repeated |= {(doc_id, word) for word in range(start, start + 12)}
    assert repeated and repeated <= covered


def test_finds_edited_passage_when_all_ngrams_first_occur_in_another_document(spark):
    words = random_text(random.Random(9), 104).split()
    phrases = [" ".join(words[start : start + 8]) for start in range(len(words))]
    edited = ["changed" if i % 21 == 20 else word for i, word in enumerate(words)]
    docs = make_documents(
        spark,
        enumerate([" / ".join(reversed(phrases)), " ".join(words), " ".join(edited)]),
    )
    assert list(map(tuple, find_repeated_passages(docs).collect())) == [
        (2, 0, 104, 1, 0, 104, 100 / 104)
    ]


@pytest.mark.parametrize("step", [6, 12])
def test_finds_edited_passage_sharing_only_short_previously_seen_ngrams(
    spark, monkeypatch, step
):
    monkeypatch.setattr("kerbline.llm.seed_matching.SEEDS_PER_BUCKET", 1000)
    # Synthetic text with deliberate substitutions.
    rng = random.Random(10)
    words = random_text(rng, 203).split()
    phrases = [
        " ".join([*words[start : start + 7], random_text(rng, 50)])
        for start in range(len(words))
    ]
    edited = [
        "changed" if i % step == step - 1 else word for i, word in enumerate(words)
    ]
    docs = make_documents(
        spark, [*enumerate(phrases), (500, " ".join(words)), (501, " ".join(edited))]
    )
    similarity = (203 - edited.count("changed")) / 203
    assert list(map(tuple, find_repeated_passages(docs).collect())) == [
        (501, 0, 203, 500, 0, 203, similarity)
    ]


def test_finds_all_passages_at_minimum_length_and_similarity(spark):
    # Synthetic text with deliberate edits: every fifth word in the first trial, a random 20% in the rest.
    rng, texts = random.Random(11), []
    for trial, size in enumerate([54, *[50, 55, 60, 100] * 50]):
        words = random_text(rng, size).split()
        source = [[word] for word in words]
        for i in (
            rng.sample(range(1, size - 1), size // 5) if trial else range(4, size, 5)
        ):
            source[i] = (
                rng.choice([["changed"], [], ["added", words[i]]])
                if trial % 3
                else ["changed"]
            )
        texts += [["before", *sum(source, []), "after"], ["head", *words, "tail"]]
    actual = find_repeated_passages(
        make_documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert {(row.doc_id, row.source_id) for row in actual} == {
        (i, i - 1) for i in range(1, len(texts), 2)
    }
    for row in actual:
        passage = texts[row.doc_id][row.start_word : row.end_word]
        source_passage = texts[row.source_id][
            row.source_start_word : row.source_end_word
        ]
        assert len(passage) >= 50 and (passage[0], passage[-1]) == (
            source_passage[0],
            source_passage[-1],
        )
        assert 5 * reference_edit_distance(passage, source_passage) <= max(
            len(passage), len(source_passage)
        )


def make_repetitive_texts(count):
    """Generate synthetic (doc_id, text) rows that share edited phrases and long runs of one word."""
    rng = random.Random(12)
    phrases = [random_text(rng, 30).split() for _ in range(4)] + [
        ["la"] * size for size in (20, 44, 70)
    ]
    texts = [
        sum(rng.choices(phrases, k=3), [f"own{doc_id}"]) for doc_id in range(count)
    ]
    return list(
        enumerate(
            " ".join(word if rng.random() > 0.04 else "changed" for word in words)
            for words in texts
        )
    )


def test_passages_are_independent_of_partitioning(spark, monkeypatch):
    docs = make_documents(spark, make_repetitive_texts(30))
    baseline = sorted(find_repeated_passages(docs).collect())
    monkeypatch.setattr(seed_matching, "SEEDS_PER_BUCKET", 200)
    monkeypatch.setattr(seed_matching, "FAN_OUT", 4)
    monkeypatch.setattr("kerbline.llm.substring_dedup._FETCHED_AT_LEAST", 1)
    assert baseline and sorted(find_repeated_passages(docs).collect()) == baseline


def test_materialized_row_count_grows_at_most_linearly_with_corpus(spark, monkeypatch):
    materialize = seed_matching.materialize
    row_counts = []

    def materialize_spy(df):
        materialized = materialize(df)
        row_counts[-1] += materialized.count()
        return materialized

    monkeypatch.setattr(seed_matching, "materialize", materialize_spy)
    monkeypatch.setattr(seed_matching, "SEEDS_PER_BUCKET", 1000)
    monkeypatch.setattr(seed_matching, "FAN_OUT", 2, raising=False)
    for count in (10, 40):
        # Synthetic texts, each appearing twice.
        texts = [random_text(random.Random(i), 400) for i in range(count)] * 2
        row_counts.append(0)
        assert (
            find_repeated_passages(make_documents(spark, enumerate(texts))).count()
            == count
        )
    assert row_counts[1] <= 5 * row_counts[0]


def test_materialized_responses_for_duplicates_are_smaller_than_encoded_words(
    spark, monkeypatch
):
    materialize = seed_matching.materialize
    file_sizes = []

    def materialize_spy(df):
        result = materialize(df)
        file_sizes.extend(
            row.length
            for row in spark.read.format("binaryFile")
            .load(result.inputFiles())
            .collect()
        )
        return result

    monkeypatch.setattr(seed_matching, "materialize", materialize_spy)
    monkeypatch.setattr(seed_matching, "SEEDS_PER_BUCKET", 100_000)
    # Synthetic texts, each appearing twice.
    texts = [random_text(random.Random(i), 2000) for i in range(20)]
    actual = find_repeated_passages(
        make_documents(spark, enumerate(texts * 2))
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id + 20, 0, 2000, doc_id, 0, 2000, 1.0) for doc_id in range(20)
    ]
    assert sum(file_sizes) < 2 * 20 * 2000


def test_shuffle_size_per_pass_is_bounded_when_all_seeds_are_frequent(
    spark, monkeypatch
):
    map_batches = seed_matching.map_batches
    shuffle_sizes = []

    def map_batches_spy(df, func, schema):
        result = map_batches(df, func, schema)
        if "block" in df.columns:
            shuffle_sizes.append(sum(len(row.piece) for row in result.collect()))
        return result

    # Synthetic texts with a vocabulary small enough that every seed occurs many times.
    rng = random.Random(13)
    settings = PassageSettings(12, 0.8, 3, 2, 20)
    docs = make_documents(
        spark, [(doc_id, " ".join(rng.choices("abcde", k=100))) for doc_id in range(30)]
    )
    baseline = sorted(find_repeated_passages(docs, settings).collect())
    monkeypatch.setattr(seed_matching, "map_batches", map_batches_spy)
    monkeypatch.setattr(seed_matching, "SEEDS_PER_BUCKET", 250)
    monkeypatch.setattr(seed_matching, "FAN_OUT", 8)
    assert (
        baseline
        and sorted(find_repeated_passages(docs, settings).collect()) == baseline
    )
    assert max(shuffle_sizes) < 10 * 30 * 100


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_delta_encoding_round_trips_rows(count):
    rows = np.random.default_rng(14).integers([300, 2**62, 2**63 - 1], size=(count, 3))
    router = seed_matching._DeltaEncodedShuffleRouter(
        seed_matching._RESPONSE_FIELDS, lambda block: block, buckets=300, fan_out=4
    )
    _, payloads = router.packed(rows)
    assert sorted(router.unpacked(pa.table({"piece": payloads})).tolist()) == sorted(
        rows.tolist()
    )


def test_seed_requests_are_deduplicated_within_a_block():
    seeds = seed_matching.Seeds(
        np.full(10_000, 7), np.arange(5, 10_005), np.full(10_000, 4)
    )
    assert seed_matching._build_seed_requests(seeds, turn=0, turns=1).tolist() == [
        [7, 5 << 1 | 1]
    ]


def test_rejects_settings_that_would_miss_exact_duplicates():
    with pytest.raises(ValueError, match="min_words"):
        PassageSettings(min_words=19)
