"""Test sharding by extendible hashing against a reference that splits buckets recursively."""

import random

import pytest
import xxhash
from pyspark.errors import AnalysisException

from kerbline.llm import sharding
from kerbline.llm.sharding import assign_shards, build_directory, write_shards
from tests.builders import list_data_files, list_partitions
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, texts_by_id
from tests.test_query_plans import operators


def reference_shards(rows, max_bytes):
    sizes = {
        doc_id: len((text or "").encode()) + 8
        for doc_id, text in texts_by_id(rows).items()
    }
    hashes = {
        doc_id: xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
        for doc_id in sizes
    }

    def split_bucket(bucket, doc_ids):
        if len(doc_ids) < 2 or sum(map(sizes.get, doc_ids)) <= max_bytes:
            return dict.fromkeys(doc_ids, bucket)
        ids_with_bit_set = {
            doc_id
            for doc_id in doc_ids
            if hashes[doc_id] >> (64 - bucket.bit_length()) & 1
        }
        return split_bucket(2 * bucket, doc_ids - ids_with_bit_set) | split_bucket(
            2 * bucket + 1, ids_with_bit_set
        )

    return split_bucket(1, set(sizes))


def make_corpus(n_docs):
    rng = random.Random(1)
    return [
        (doc_id, "é" * int(rng.paretovariate(1.2) * 10)) for doc_id in range(n_docs)
    ]


def test_splits_only_oversized_buckets_with_skewed_document_sizes(as_if_large):
    rows = [*make_corpus(2000), *EDGE_CASE_ROWS]
    docs = make_documents(as_if_large, rows)
    sharded_df = assign_shards(docs, 40_000)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert_rows(
        sharded_df.select("doc_id", "shard_id"), reference_shards(rows, 40_000).items()
    )


def test_corpus_exactly_at_size_limit_fits_in_one_shard(spark):
    directory_df = build_directory(make_documents(spark, [(1, "ab"), (2, None)]), 18)
    assert_rows(
        directory_df.select("shard_id", "local_depth", "shard_bytes").distinct(),
        [(1, 0, 18)],
    )


def test_writes_one_file_per_shard_and_fails_if_output_exists(spark, tmp_path):
    rows = make_corpus(200)
    output_dir = tmp_path / "shards"
    expected_shards = reference_shards(rows, 3000)
    written_df = write_shards(make_documents(spark, rows), output_dir, 3000)
    assert_rows(
        written_df.select("doc_id", "text", "shard_id"),
        [(*row, expected_shards[row[0]]) for row in rows],
    )
    assert list_partitions(output_dir) == {
        f"shard_id={shard_id}" for shard_id in expected_shards.values()
    }
    assert len(list_data_files(output_dir)) == len(list_partitions(output_dir)) > 5
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(make_documents(spark, rows[:1]), output_dir, 3000)


def test_shuffles_texts_once_when_directory_is_too_large_to_broadcast(as_if_large):
    plan_nodes = operators(
        sharding._route_to_shards(
            make_documents(as_if_large, make_corpus(200)), 3000, gather=True
        )
    )
    assert [node for node in plan_nodes if "Join" in node or "Exchange" in node] == [
        "Exchange"
    ] * 2 + ["SortMergeJoin"]
