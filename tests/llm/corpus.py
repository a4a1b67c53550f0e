"""Builders for small test corpora. All texts, sources and addresses are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names of the operators' intermediate and output columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "count salt row key entry node seed hash start position lines words cell host kept score "
    "fingerprint recipe shard_id topic n_tokens length ids a.b"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, n_words: int, alphabet: str = ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(random_text(random.Random(seed), 8) for seed in range(9000))

# Null, empty, blank, very long and non-ASCII texts, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, LONG_TEXT),
    (9005, "ÉTÉ İstanbul\u00a0ΣΟΦΟΣ 😀 e\u0301\x00\x1c\u2028end"),
    (9006, "Twice delivered"),
    (9006, "Twice delivered"),
    (9007, "a first draft"),
    (9007, "b second draft"),
    (-(2**63), "the least id"),
    (None, "no id"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("unrelated").alias(name) for name in CONFLICTING_COLUMNS]
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition corpus from ``(doc_id, text, ...)`` rows.

    Omitted fields are null, and ``CONFLICTING_COLUMNS`` are added to expose column name collisions.
    """
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def texts_by_id(rows) -> dict[int, str | None]:
    """Map each non-null ID to its text, in ID order. Duplicate IDs keep the lexicographically greatest text."""
    valid_rows = [(row[0], row[1]) for row in rows if row[0] is not None]
    return dict(
        sorted(valid_rows, key=lambda row: (row[0], row[1] is not None, row[1]))
    )
