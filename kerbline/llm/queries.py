"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

The data directory contains the ``documents``, ``pages`` and ``labels`` tables as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.exact_dedup import find_exact_copies
from kerbline.llm.language_id import fit_language_model, identify_languages
from kerbline.llm.line_dedup import ShortRepeatRule, remove_repeated_lines
from kerbline.llm.mixing import ExponentSmoothedTarget, Mixture, mix, mixing_features
from kerbline.llm.packing import pack_pieces
from kerbline.llm.quality_rules import judge_quality
from kerbline.llm.sharding import document_bytes, write_shards
from kerbline.llm.simhash import find_near_copies
from kerbline.llm.substring_dedup import remove_repeated_passages
from kerbline.llm.tokenizing import tokenize_into_pieces, tokenizer_file
from kerbline.llm.url_filter import SiteRule, judge_urls, label_pages, mine_url_rules
from kerbline.sources import filesystem
from kerbline.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 0

SHORT_REPEAT_RULE = ShortRepeatRule(min_chars=20, min_count=3)

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

SHARD_BYTES = 16 << 20

MIXTURE = Mixture(
    {
        "topic": ExponentSmoothedTarget(0.7),
        "lang": ExponentSmoothedTarget(0.7),
        "source": ExponentSmoothedTarget(0.7),
    },
    budget_share=0.6,
)

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out when fitting the language model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces no longer than one sequence, each with the CRC-32 of its token ids."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(VOCABULARY), SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_copies(read_corpus_table(spark, data_dir)).drop("recipe")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines, except short ones that recur only once and may be coincidental."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir), short_repeats=SHORT_REPEAT_RULE
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 80% training split, and flag held-out rows."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the quality rules."""
    return judge_quality(read_corpus_table(spark, data_dir), host="source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the site rules, falling back to rules mined from the labelled pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    labels = read_corpus_table(spark, data_dir, "labels")
    ratings = labels.selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS rated_bad"
    )
    return judge_urls(pages, mine_url_rules(label_pages(pages, ratings)), SITE_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_pieces(
        tokenize_with_checksums(read_corpus_table(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards of at most 16 MiB and return each document's shard assignment."""
    sharded_docs = write_shards(
        read_corpus_table(spark, data_dir),
        new_scratch_path(spark, "shards"),
        SHARD_BYTES,
    )
    prefix = F.expr("substring(bin(shard_id), 2)")
    return sharded_docs.select(
        "doc_id",
        "shard_id",
        prefix.alias("hash_prefix"),
        document_bytes().alias("n_bytes"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome after rebalancing sources, languages and topics."""
    return mix(mixing_features(read_corpus_table(spark, data_dir)), MIXTURE)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_copies(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
