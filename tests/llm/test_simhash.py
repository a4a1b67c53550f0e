"""Test SimHash fingerprints and near-duplicate clusters against brute-force references."""

import random

import numpy as np
import pytest
import xxhash

from kerbline.llm.hamming import cell_masks, hamming_components
from kerbline.llm.simhash import drop_near_copies, find_near_copies
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    ascii_lower,
    random_text,
    texts_by_id,
    split_words,
)
from tests.test_building_blocks import brute_force_components, to_member_sets


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def test_clusters_match_all_pairs_comparison(spark):
    rng, rows = random.Random(2), list(EDGE_CASE_ROWS)
    for base_id in range(12):
        words = random_text(rng, rng.choice([2, 5, 200, 400])).split()
        for variant in range(8):
            rows.append(
                (variant * 100 + base_id, rng.choice([" ", "\n\t"]).join(words).title())
            )
            words[rng.randrange(len(words))] += "x" * rng.randrange(2)
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in texts_by_id(rows).items()
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    clusters = brute_force_components(edges)
    assert any(
        len({fingerprints[doc_id] for doc_id in cluster}) > 2 for cluster in clusters
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(cluster))
        for cluster in clusters
        for doc_id in cluster
    ]
    assert_rows(find_near_copies(make_documents(spark, rows)), expected)


@pytest.mark.parametrize("count", [10, 10**7, 10**11])
def test_similar_fingerprints_share_a_cell_at_any_corpus_size(count):
    rng = random.Random(3)
    masks = cell_masks(count, 4)
    assert (
        len(masks) <= 70
        and count / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 200
    )
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_splitting_oversized_cells_preserves_components(as_if_large):
    rng = random.Random(4)
    clustered = {
        sum(1 << bit for bit in rng.sample(range(0, 60, 5), 3)) for _ in range(150)
    }
    scattered_bits = [bit for bit in range(60) if bit % 5 < 2]
    scattered = {
        sum(1 << bit for bit in scattered_bits if rng.random() < 0.4)
        for _ in range(400)
    }
    fingerprints = sorted(clustered | scattered | {~fp for fp in list(clustered)[:9]})
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= 4
    ]
    nodes = table(as_if_large, "node long", [(fp,) for fp in fingerprints])
    actual = hamming_components(nodes, 4, tile_size=40)
    assert to_member_sets(actual.collect()) == brute_force_components(edges)


def test_splitting_cell_of_unrelated_fingerprints_preserves_matching_pairs(spark):
    rng = random.Random(7)
    free_bits = [bit for bit in range(63) if bit % 5]
    fingerprints = [
        sum(1 << bit for bit in free_bits if rng.random() < 0.5) for _ in range(20_000)
    ]
    pairs = [
        (fp, fp ^ sum(1 << bit for bit in rng.sample(free_bits, 4)))
        for fp in fingerprints[:2000]
    ]
    nodes = table(
        spark, "node long", [(fp,) for fp in [*fingerprints, *dict(pairs).values()]]
    )
    assert to_member_sets(
        hamming_components(nodes, 4, tile_size=8).collect()
    ) == brute_force_components(pairs)


def test_deduplication_keeps_full_row_with_lowest_id_per_cluster(spark):
    text = random_text(random.Random(5), 3000)
    other = random_text(random.Random(6), 50)
    docs = make_documents(
        spark,
        [(2, text + " more"), (1, text), (1, text), (3, other), (4, None), (5, "")],
    )
    assert_rows(
        drop_near_copies(docs),
        make_documents(spark, [(1, text), (3, other), (4, None)]),
    )
