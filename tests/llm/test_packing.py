"""Test tokenization against the reference tokenizer, and bin packing local search against brute-force swaps."""

import itertools
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbline.llm.bin_search import best_fit_decreasing, improve_by_swaps
from kerbline.llm.packing import assemble_sequences, pack_pieces
from kerbline.llm.queries import VOCABULARY, tokenize_with_checksums
from kerbline.llm.tokenizing import (
    _CachingEncoder,
    tokenize_into_pieces,
    tokenizer_file,
)
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text, texts_by_id

PIECES_SCHEMA = "doc_id long, piece int, length long, offset string"


def reference_pieces(rows, vocabulary, max_length, eos_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(vocabulary)))
    for doc_id, text in texts_by_id(rows).items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece = token_ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


@pytest.fixture(scope="module")
def encoder():
    return _CachingEncoder(tokenizer_file(VOCABULARY).read_text(encoding="utf-8"))


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("aA's 1,.<\n\x1c\x85\xa0\u0301\u2003İΣ語😀"), min_size=1
    )
)
def test_word_cache_does_not_change_token_ids(encoder, texts):
    column = pa.array([text.encode() for text in texts])
    assert encoder.by_word(column).equals(encoder.whole(column))


def test_per_word_encoding_matches_full_text_encoding(spark):
    texts = [
        "a " * 2047,
        "a " * 2048,
        "It's 'll  <|endoftext|>x 12,5 \u0301e \u0085ΟΔΟΣ\u3000b",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = [
        (*piece, zlib.crc32(piece[-1]))
        for piece in reference_pieces(rows, VOCABULARY, 2048, 0)
    ]
    assert_rows(tokenize_with_checksums(make_documents(spark, rows)), expected)


def test_sequences_contain_every_token_exactly_once(as_if_large):
    rng = random.Random(1)
    vocabulary = "byte_bpe_50k.json"
    rows = [
        (doc_id, random_text(rng, rng.randrange(30)) + "\n\n ") for doc_id in range(300)
    ]
    pieces_df = tokenize_into_pieces(
        make_documents(as_if_large, rows), tokenizer_file(vocabulary), 64, 50256
    )
    packed_df = pack_pieces(pieces_df, 64, pool_size=150)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    unpacked_pieces = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert sorted(unpacked_pieces) == list(
        reference_pieces(rows, vocabulary, 64, 50256)
    )
    n_tokens = sum(row[3] for row in unpacked_pieces)
    assert (
        sum(map(len, sequences.values())) == 4 * n_tokens
        and max(map(len, sequences.values())) == 4 * 64
    )
    assert len(sequences) <= 1.03 * n_tokens / 64


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces_df = table(
        spark,
        PIECES_SCHEMA,
        [(doc_id, 0, doc_id % 3 + 2, "unrelated") for doc_id in range(60)],
    )
    assert_rows(
        pack_pieces(pieces_df.repartition(5), 10, 25), pack_pieces(pieces_df, 10, 25)
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(spark, PIECES_SCHEMA, [(1, 0, 11), (2, 0, None), (3, 0, 10)]), 10
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=30))
def test_local_search_stops_at_lower_bound_or_local_optimum(sizes):
    bins = improve_by_swaps([[size] for size in sizes], 30)
    assert sorted(itertools.chain(*bins)) == sorted(sizes) and all(
        0 < sum(items) <= 30 for items in bins
    )
    if len(bins) > max(math.ceil(sum(sizes) / 30), sum(size > 15 for size in sizes)):
        for (a, b), (n_out, n_in) in itertools.product(
            itertools.permutations(bins, 2), [(1, 0), (1, 1), (2, 1)]
        ):
            for from_a, from_b in itertools.product(
                itertools.combinations(a, n_out), itertools.combinations(b, n_in)
            ):
                loads = sum(a) - sum(from_a) + sum(from_b), sum(b) + sum(from_a) - sum(
                    from_b
                )
                assert (
                    max(loads) > 30
                    or loads[0] ** 2 + loads[1] ** 2 <= sum(a) ** 2 + sum(b) ** 2
                )


def test_swaps_reduce_best_fit_bin_count():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert (
        len(initial_bins) == 3
        and list(map(sorted, improve_by_swaps(initial_bins, 10))) == [[3, 3, 4]] * 2
    )
