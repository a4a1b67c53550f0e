"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results are
materialized as Parquet in the cluster's shared directory between stages, so losing an executor recomputes
at most part of one stage. Every stage except the last preserves its input columns.

Rows with a null id are dropped, rows are deduplicated by id, and an empty corpus produces an empty result.
See each operator's docstring for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm import queries
from kerbline.llm.exact_dedup import drop_exact_copies
from kerbline.llm.language_id import fit_language_model, keep_languages
from kerbline.llm.mixing import sample_mixture
from kerbline.llm.packing import pack_pieces
from kerbline.llm.simhash import drop_near_copies
from kerbline.sources.scratch import frees_scratch, materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages, e.g. null text or text with no letters."""
    return keep_languages(docs, fit_language_model(docs.filter(~queries.is_held_out())))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, keeping the largest id."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_copies(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions."""
    return sample_mixture(docs, queries.MIXTURE)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting chunks, with their token ids, into training sequences."""
    return pack_pieces(queries.tokenize_with_checksums(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", packing),
]


@frees_scratch
def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run ``stages`` and return the final result, freeing each stage's input once its output is materialized."""
    if not stages:
        return queries.read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, stage) = stages
    return materialize(
        stage(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir)
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline on the ``documents`` table in ``sf_dir``."""
    return _run_stages(spark, sf_dir, STAGES)
