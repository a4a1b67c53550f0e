"""Near-duplicate detection with SimHash: similar texts get fingerprints with a small Hamming distance.

Texts are read once and never shuffled. Fingerprints are deduplicated before the similarity search,
which :mod:`kerbline.llm.hamming` implements with pivot distance tables.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from kerbline.llm.documents import doc_id, one_row_per_id, exclude_documents, text_bytes
from kerbline.llm.hamming import hamming_components
from kerbline.llm.tasks import map_rows
from kerbline.operators.salting import lookup
from kerbline.sources.scratch import frees_scratch, materialize

HASH_SEED = 42

# The largest batch that cannot overflow a uint16 counter.
_SHINGLE_BATCH_SIZE = 65_535


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than a shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def fingerprint_document(identifier: int, text: bytes) -> Iterator[tuple]:
        yield identifier, compute_simhash(text, shingle_words)

    fingerprints = materialize(
        map_rows(
            docs.select(doc_id(), text_bytes()),
            fingerprint_document,
            "doc_id long, node long",
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("count")
        )
    )
    duplicate_nodes = materialize(
        nodes.join(
            hamming_components(nodes.select("node"), max_distance), "node", "left"
        )
        .filter("component IS NOT NULL OR count > 1")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = materialize(
        duplicate_nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    node_components = materialize(
        lookup(duplicate_nodes, component_ids, ["component"]).select(
            "node", "component_id"
        )
    )
    return lookup(
        fingerprints, node_components, ["node"], key_counts=duplicate_nodes
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
    )


@frees_scratch
def find_near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ by at most ``max_distance`` bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` as 16 hexadecimal digits, and ``component_id``,
    the smallest id in its component.

    Null texts and texts with no words have fingerprint 0 and are linked like any other. Texts are never
    truncated, and a bit set in exactly half of the shingle hashes is 0. Missing and duplicate ids are handled by
    :func:`~kerbline.llm.documents.one_row_per_id`. Other columns are ignored, and empty input produces an
    empty result.
    """
    return _group_near_duplicates(one_row_per_id(docs), shingle_words, max_distance)


@frees_scratch
def drop_near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_copies` component, with all its columns."""
    docs = one_row_per_id(docs)
    return exclude_documents(
        docs,
        _group_near_duplicates(docs, shingle_words, max_distance).filter(
            "doc_id != component_id"
        ),
    )
