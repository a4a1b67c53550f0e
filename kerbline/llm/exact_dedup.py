"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries, each distinct chunk gets an id that is verified against its
bytes, and each document is represented by its recipe: the ordered list of its chunk ids. Equal recipes imply
equal texts, even if hashes collide. Chunk bytes are shuffled once, after map-side deduplication; later
stages shuffle only recipes, which are about 1/200 the size of the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kerbline.llm.documents import (
    doc_id,
    one_row_per_id,
    exclude_documents,
    keep_documents,
    text_bytes,
)
from kerbline.llm.tasks import map_rows
from kerbline.operators.salting import lookup
from kerbline.sources.scratch import frees_scratch, materialize

# The rolling hash reads a 16-byte window as two integers and multiplies them by these odd weights.
_WINDOW = 16
_WEIGHTS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


@dataclass(frozen=True)
class Chunker:
    """Splits texts into content-defined chunks and hashes them. No setting affects which documents are duplicates.

    After ``min_bytes``, a boundary occurs every ``spacing`` bytes on average, and chunks never exceed ``max_bytes``.
    Fewer ``hash_bits`` give smaller recipes but more hash collisions, which cost an extra pass.
    """

    min_bytes: int = 512
    spacing: int = 2048
    max_bytes: int = 16384
    hash_bits: int = 63

    def _cut_points(self, text: bytes) -> list[int]:
        if len(text) <= max(self.min_bytes, _WINDOW):
            return []
        uint64_windows = np.ndarray(len(text) - 7, "<u8", text, strides=1)
        rolling_hashes = (
            uint64_windows[:-8] * _WEIGHTS[0] + uint64_windows[8:] * _WEIGHTS[1]
        )
        return (
            np.flatnonzero(rolling_hashes <= ((1 << 64) - 1) // self.spacing) + _WINDOW
        ).tolist()

    def chunks(self, text: bytes) -> Iterator[bytes]:
        """Yield the chunks of a text in order. An empty text yields no chunks."""
        start = 0
        for end in [*self._cut_points(text), len(text)]:
            while end - start > self.max_bytes:
                yield text[start : start + self.max_bytes]
                start += self.max_bytes
            if end > start and (end - start >= self.min_bytes or end == len(text)):
                yield text[start:end]
                start = end

    def hash(self, chunk: bytes) -> int:
        """Return the hash part of a chunk's id."""
        return xxh3_64_intdigest(chunk) >> (64 - self.hash_bits)


def _chunk_documents(docs: DataFrame, chunker: Chunker) -> DataFrame:
    def chunk_document(document_id: int, text: bytes) -> Iterator[tuple]:
        for position, chunk in enumerate(chunker.chunks(text.lower())):
            yield document_id, position, chunker.hash(chunk), chunk

    texts = docs.select(doc_id(), text_bytes())
    return map_rows(
        texts, chunk_document, "doc_id long, position int, hash long, chunk binary"
    )


def build_chunk_dictionary(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each distinct ``chunk`` of the lower-cased texts, keyed by ``hash`` and ``variant``.

    Chunks with the same hash are compared byte by byte, and distinct ones get variant numbers starting at 0.
    """
    chunks_by_hash = (
        _chunk_documents(docs, chunker)
        .groupBy("hash")
        .agg(F.collect_set("chunk").alias("chunks"))
    )
    return chunks_by_hash.select(
        "hash", F.posexplode(F.sort_array("chunks")).alias("variant", "chunk")
    )


def _resolve_chunk_variants(
    docs: DataFrame, hashed: DataFrame, collisions: DataFrame, chunker: Chunker
) -> DataFrame:
    """Map chunk positions to nonzero variants per document. Only documents with a colliding hash are reread."""
    doc_hashes = hashed.select("doc_id", F.explode("hashes").alias("hash"))
    affected_docs = lookup(
        doc_hashes, materialize(collisions.select("hash").distinct()), ["hash"], "inner"
    )
    chunks = _chunk_documents(
        keep_documents(docs, affected_docs.select("doc_id").distinct()), chunker
    )
    return (
        lookup(chunks, collisions, ["hash", "chunk"], "inner")
        .groupBy("doc_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", "variant"))).alias(
                "variants"
            )
        )
    )


def _build_chunk_recipes(docs: DataFrame, chunker: Chunker) -> DataFrame:
    def hash_document(document_id: int, text: bytes) -> Iterator[tuple]:
        text = text.lower()
        yield document_id, sha256(text).hexdigest(), list(
            map(chunker.hash, chunker.chunks(text))
        )

    collisions = materialize(
        build_chunk_dictionary(docs, chunker).filter("variant > 0")
    )
    texts = docs.select(doc_id(), text_bytes())
    hashed = materialize(
        map_rows(
            texts, hash_document, "doc_id long, text_sha256 string, hashes array<long>"
        )
    )
    if collisions.isEmpty():
        hashed = hashed.withColumn("variants", F.lit(None).cast("map<int, int>"))
    else:
        hashed = materialize(
            hashed.join(
                _resolve_chunk_variants(docs, hashed, collisions, chunker),
                "doc_id",
                "left",
            )
        )
    recipe_expr = "transform(hashes, (hash, at) -> named_struct('hash', hash, 'variant', nvl(variants[at], 0)))"
    return hashed.select("doc_id", "text_sha256", F.expr(recipe_expr).alias("recipe"))


def _group_exact_duplicates(docs: DataFrame, chunker: Chunker) -> DataFrame:
    recipes = _build_chunk_recipes(docs, chunker)
    duplicate_groups = materialize(
        recipes.groupBy("recipe")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    return lookup(
        recipes, duplicate_groups, ["recipe"], key_counts=duplicate_groups
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(count, 1) AS group_size",
        "coalesce(keep_id, doc_id) = doc_id AS kept",
        "text_sha256",
        "recipe",
    )


@frees_scratch
def find_exact_copies(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group documents whose texts are identical after ASCII lower-casing.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest id in its group), ``group_size``,
    ``kept``, ``text_sha256`` of the lower-cased text, and the ``recipe`` for reconstructing that text
    from the output of :func:`build_chunk_dictionary`.

    Null text is treated as empty, and texts are compared in full regardless of length. Null and duplicate ids
    are handled by :func:`~kerbline.llm.documents.one_row_per_id`. Other columns are ignored, and an empty
    table gives an empty result.
    """
    return _group_exact_duplicates(one_row_per_id(docs), chunker)


@frees_scratch
def drop_exact_copies(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Drop exact duplicates, returning the documents that :func:`find_exact_copies` keeps with all their columns."""
    docs = one_row_per_id(docs)
    return exclude_documents(
        docs, _group_exact_duplicates(docs, chunker).filter("NOT kept")
    )
