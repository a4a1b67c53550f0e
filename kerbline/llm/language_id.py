"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are
stored side by side, one bit per language in each slot, so one lookup returns the bitmask of all languages
that contain an n-gram. The prediction is the language with the highest hit rate after correcting for its
filter's false positive rate. Inference requires no shuffle.
"""

import functools
import sys
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.columns import quoted
from kerbline.llm.documents import doc_id, text_bytes, deterministic_uniform
from kerbline.llm.tasks import map_batches, values
from kerbline.sources.readers import create_small_table
from kerbline.sources.scratch import frees_scratch, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Odd 64-bit multipliers: one for the n-gram hash, and one for each Bloom filter probe.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROBE_MULTIPLIERS = np.array(
    [0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_NGRAM_BATCH_SIZE = 1 << 16


@functools.cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters),
        np.uint32,
    )


def _iter_ngram_hashes(text: bytes, gram_length: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes of the full text in batches. Consecutive non-letters collapse to one word boundary."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace')} ".encode("utf-32-le"), "<u4"
    )
    letters = _letter_table().take(code_points)
    keep_mask = letters != 0
    if not keep_mask.any():
        return
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    letters = letters[keep_mask]
    if len(letters) < gram_length:
        letters = np.pad(letters, (0, gram_length - len(letters)))
    for start in range(0, len(letters) - gram_length + 1, _NGRAM_BATCH_SIZE):
        block = letters[start : start + _NGRAM_BATCH_SIZE + gram_length - 1].astype(
            np.uint64
        )
        hashes = np.zeros(len(block) - gram_length + 1, np.uint64)
        for offset in range(gram_length):
            hashes += block[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        yield hashes


def _bloom_slots(hashes: np.ndarray, slot_bits: int) -> np.ndarray:
    """Return the Bloom filter slot of each n-gram hash, with one row per probe."""
    return (_PROBE_MULTIPLIERS[:, None] * hashes >> np.uint64(64 - slot_bits)).view(
        np.int64
    )


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters for ``languages``. Each row of ``masks`` packs eight filters, one per bit."""

    languages: tuple[str, ...]
    gram_length: int
    slot_bits: int
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the best-matching language and the estimated fraction of the text's n-grams that match it."""
        hits = np.zeros((len(self.masks), 8))
        ngram_count = 0
        for hashes in _iter_ngram_hashes(text, self.gram_length):
            slots = _bloom_slots(hashes, self.slot_bits)
            ngram_count = ngram_count + len(hashes)
            for counts, masks in zip(hits, self.masks):
                match_masks = np.bitwise_and.reduce(masks.take(slots))
                counts += np.bincount(match_masks, minlength=256) @ _BITS_OF_BYTE
        if not ngram_count or not self.languages:
            return UNDETERMINED, 0.0
        fp_rates = self.false_positive_rates
        scores = (hits.ravel()[: len(fp_rates)] / ngram_count - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        scores = scores.clip(0, 1)
        return self.languages[scores.argmax()], float(scores.max())


def _count_ngrams(labelled: DataFrame, gram_length: int) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        hashes_by_language = {}
        for language, text in zip(*map(values, batch.columns)):
            for hashes in _iter_ngram_hashes(text, gram_length):
                hashes_by_language.setdefault(language, []).append(
                    hashes.view(np.int64)
                )
        parts = []
        for language, blocks in hashes_by_language.items():
            hashes, counts = np.unique(np.concatenate(blocks), return_counts=True)
            parts.append((np.full(len(hashes), language), hashes, counts))
        return [np.concatenate(column) for column in zip(*parts)]

    batch_counts = map_batches(
        labelled.select("language", text_bytes()),
        count_batch,
        "language long, gram long, n long",
    )
    return batch_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def _build_bloom_filters(
    ngrams: DataFrame, num_languages: int, slot_bits: int
) -> np.ndarray:
    """Build one Bloom filter per language as 64-bit words. Executors set the bits, so only the words are collected."""

    def compute_slots(batch: pa.RecordBatch) -> list[np.ndarray]:
        slots = _bloom_slots(batch["gram"].to_numpy().view(np.uint64), slot_bits)
        return [np.tile(batch["language"].to_numpy(), len(slots)), slots.ravel()]

    words = (
        map_batches(
            ngrams.select("language", "gram"), compute_slots, "language long, slot long"
        )
        .groupBy("language", F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
        .toArrow()
    )
    filters = np.zeros((num_languages, 1 << (slot_bits - 6)), "<i8")
    filters[words["language"].to_numpy(), words["word"].to_numpy()] = words[
        "bits"
    ].to_numpy()
    return filters


@frees_scratch
def fit_language_model(
    docs: DataFrame,
    max_documents: int = 20_000,
    gram_length: int = 3,
    min_share: float = 1e-5,
    min_relative_share: float = 0.1,
    slot_bits: int = 19,
) -> LanguageModel:
    """Fit a language identification model on the documents with non-null ``text`` and ``lang``.

    Languages with more than ``max_documents`` documents are downsampled to about that many by ``doc_id``.
    An n-gram is added to a language's filter if its relative frequency there is at least ``min_share``, and
    at least ``min_relative_share`` times its highest relative frequency in any language. The first threshold
    bounds the filter's load, and the second excludes quotations and foreign boilerplate. Each filter has
    ``2 ** slot_bits`` bits.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", "text", "lang"
    )
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    rates = create_small_table(
        docs.sparkSession,
        [
            (name, index, max_documents / count)
            for index, (name, count) in enumerate(doc_counts)
        ],
        "lang string, language long, rate double",
    )
    sample = labelled.join(F.broadcast(rates), "lang").filter(
        deterministic_uniform("languages") < F.col("rate")
    )

    ngram_counts = materialize(_count_ngrams(sample, gram_length))
    totals = ngram_counts.groupBy("language").agg(F.sum("n").alias("total"))
    selected_ngrams = (
        ngram_counts.join(F.broadcast(totals), "language")
        .withColumn("share", F.expr("n / total"))
        .filter(F.col("share") >= min_share)
        .withColumn("largest_share", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= min_relative_share * F.col("largest_share"))
    )
    filters = _build_bloom_filters(selected_ngrams, len(doc_counts), slot_bits).view(
        np.uint8
    )
    bits = np.unpackbits(filters, axis=1, bitorder="little")
    fp_rates = bits.mean(axis=1) ** len(_PROBE_MULTIPLIERS)
    languages = tuple(name for name, _ in doc_counts)
    return LanguageModel(
        languages, gram_length, slot_bits, np.packbits(bits, axis=0), fp_rates
    )


def _with_predictions(
    docs: DataFrame, model: LanguageModel, passthrough_col: Column
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> list:
        return [batch[0], *zip(*map(broadcast_model.value.predict, values(batch[1])))]

    inputs = docs.select(passthrough_col, text_bytes())
    schema = StructType(
        [inputs.schema[0], *StructType.fromDDL("lang_pred string, score double")]
    )
    return map_batches(inputs, predict_batch, schema)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each full text, returning ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    Ties go to the language with more labelled documents, then to the first by name. Rows are scored
    independently, so rows with null or duplicate ids are retained. Other columns are ignored, and empty
    input returns an empty result.
    """
    return _with_predictions(docs, model, doc_id())


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Filter to rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Predictions match :func:`identify_languages`, and rows are returned unchanged. ``languages`` defaults to
    all languages in the model. ``und`` is always excluded.
    """
    allowed = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    predictions = _with_predictions(
        docs, model, F.struct(*map(quoted, docs.columns)).alias("row")
    )
    return predictions.filter(
        F.col("lang_pred").isin(allowed) & (F.col("score") >= min_score)
    ).select("row.*")
