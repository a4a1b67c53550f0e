"""Test chunk-based exact deduplication against direct text comparison."""

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from kerbline.llm.exact_dedup import (
    Chunker,
    build_chunk_dictionary,
    drop_exact_copies,
    find_exact_copies,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    ascii_lower,
    random_text,
    texts_by_id,
)

SMALL = Chunker(min_bytes=8, spacing=16, max_bytes=40)


def make_corpus():
    rng = random.Random(1)
    texts = (
        [random_text(rng, rng.randrange(1, 40)) for _ in range(30)]
        + list("abcdefghij")
        + ["a ", "É", "é"]
    )
    return [
        (doc_id, rng.choice([str.upper, str])(rng.choice(texts)))
        for doc_id in range(200)
    ]


def reference_exact_dedup(rows):
    texts = {doc_id: ascii_lower(text) for doc_id, text in texts_by_id(rows).items()}
    for doc_id, text in texts.items():
        group = [other_id for other_id in texts if texts[other_id] == text]
        yield doc_id, max(group), len(group), doc_id == max(group), hashlib.sha256(
            text.encode()
        ).hexdigest()


@given(st.binary(max_size=400))
def test_chunks_reconstruct_text_and_respect_size_limits(text):
    chunks = list(SMALL.chunks(text))
    assert b"".join(chunks) == text
    assert all(0 < len(chunk) <= 40 for chunk in chunks) and all(
        len(chunk) >= 8 for chunk in chunks[:-1]
    )


def test_insertion_changes_only_adjacent_chunks():
    before, after = (
        set(Chunker().chunks(text.encode()))
        for text in (LONG_TEXT, "New! " + LONG_TEXT)
    )
    assert len(before) > 100 and len(after - before) <= 2


def test_finds_duplicates_with_edge_case_rows(spark):
    rows = [
        *make_corpus(),
        *EDGE_CASE_ROWS,
        (1000, LONG_TEXT.upper()),
        (1001, LONG_TEXT[:-1] + "?"),
    ]
    assert_rows(
        find_exact_copies(make_documents(spark, rows)).drop("recipe"),
        reference_exact_dedup(rows),
    )


def test_hash_collisions_do_not_affect_deduplication_or_reconstruction(as_if_large):
    rows = make_corpus()
    colliding_chunker = Chunker(min_bytes=8, spacing=16, max_bytes=40, hash_bits=1)
    docs = make_documents(as_if_large, rows)
    actual = find_exact_copies(docs, colliding_chunker).collect()
    assert sorted(row[:5] for row in actual) == list(reference_exact_dedup(rows))
    chunks = {
        (row.hash, row.variant): row.chunk
        for row in build_chunk_dictionary(docs, colliding_chunker).collect()
    }
    reconstructed = {
        row.doc_id: b"".join(chunks[tuple(key)] for key in row.recipe).decode()
        for row in actual
    }
    assert reconstructed == {doc_id: ascii_lower(text) for doc_id, text in rows}


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_documents(
        spark,
        [(1, "Same"), (2, "same"), (2, "same"), (3, None), (4, ""), (None, "other")],
    )
    deduped_df = drop_exact_copies(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df, make_documents(spark, [(2, "same"), (4, "")]))
