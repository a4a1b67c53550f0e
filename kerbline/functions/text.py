"""Free-text trimming and normalization. Whitespace always means Unicode whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.columns import quoted

SPACE = r"\p{IsWhite_Space}"

# The characters that SPACE matches: Python's whitespace, minus four ASCII separators that Unicode excludes.
_WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def _trim_sql(text: str) -> str:
    return f"btrim(string({quoted(text)}), '{_WHITE_SPACE}')"


def trim_whitespace(text: str) -> Column:
    """Trim leading and trailing whitespace."""
    return F.expr(_trim_sql(text))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def category(text: str) -> Column:
    """Trim and lowercase a manually entered category; null if blank."""
    return F.expr(f"lower(nullif({_trim_sql(text)}, ''))")


def normalize_borough(text: str) -> Column:
    """Trim and uppercase a borough name; null if blank."""
    return F.expr(f"upper(nullif({_trim_sql(text)}, ''))")


def normalize_street(text: str) -> Column:
    """Trim and uppercase a street name and collapse its whitespace; null if blank."""
    return F.expr(
        f"upper(nullif(trim(regexp_replace({quoted(text)}, r'{SPACE}+', ' ')), ''))"
    )


def is_full_zip(text: str) -> Column:
    """Check whether a ZIP code is exactly five digits."""
    return F.expr(quoted(text) + r" RLIKE r'^[0-9]{5}\z'")
