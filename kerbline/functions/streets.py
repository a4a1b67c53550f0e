"""Street name standardization and fuzzy matching."""

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.columns import ColumnOrName
from kerbline.functions.text import SPACE, empty_as_null

# Common abbreviations of street type suffixes.
STREET_TYPES = {
    "AV": "AVENUE",
    "AVE": "AVENUE",
    "BLVD": "BOULEVARD",
    "CT": "COURT",
    "DR": "DRIVE",
    "EXPY": "EXPRESSWAY",
    "HWY": "HIGHWAY",
    "LN": "LANE",
    "PKWY": "PARKWAY",
    "PL": "PLACE",
    "RD": "ROAD",
    "SQ": "SQUARE",
    "ST": "STREET",
    "TER": "TERRACE",
    "TPKE": "TURNPIKE",
}

# Common abbreviations of a name's first word, where ST means SAINT and E means EAST.
PREFIX_ABBREVIATIONS = {
    "AV": "AVENUE",
    "AVE": "AVENUE",
    "E": "EAST",
    "FT": "FORT",
    "MT": "MOUNT",
    "N": "NORTH",
    "S": "SOUTH",
    "ST": "SAINT",
    "W": "WEST",
}

# Map accented Latin capitals to ASCII. Stroked letters are listed because Unicode does not decompose them.
_ACCENT_FOLDING_MAP = {"Đ": "D", "Ł": "L", "Ø": "O"} | {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x180))
    if letter.isupper() and unicodedata.normalize("NFD", letter) != letter
}

_ADDRESS_PATTERN = rf"(?s)^{SPACE}*[0-9]+(?:-[0-9]+)?[A-Za-z]?{SPACE}++(.*)"


def extract_street_from_address(address: ColumnOrName) -> Column:
    """Extract the street that follows the house number; null if there is no leading house number."""
    return empty_as_null(F.regexp_extract(address, _ADDRESS_PATTERN, 1))


def _expand_abbreviation(word: Column, abbreviations: Mapping[str, str]) -> Column:
    lookup = F.str_to_map(
        F.lit(
            ",".join(f"{abbr}:{expansion}" for abbr, expansion in abbreviations.items())
        )
    )
    return F.coalesce(F.try_element_at(lookup, word), word)


def standardize_street_name(street: ColumnOrName) -> Column:
    """Uppercase a street name, expand abbreviations and remove periods, commas and ordinal suffixes."""
    cleaned = F.upper(
        empty_as_null(F.trim(F.regexp_replace(street, f"[.,{SPACE}]+", " ")))
    )
    words = F.split(F.regexp_replace(cleaned, r"(?<=[0-9])(?:ST|ND|RD|TH)\b", ""), " ")
    # A single letter followed only by a street type, as in "E Street", is not an abbreviation.
    is_single_letter_name = (F.size(words) == 2) & (F.length(F.get(words, 0)) == 1)
    is_single_letter_name &= F.get(words, 1).isin(
        [*STREET_TYPES, *STREET_TYPES.values()]
    )

    def expand_word(word: Column, index: Column) -> Column:
        first_word = F.when(is_single_letter_name, word).otherwise(
            _expand_abbreviation(word, PREFIX_ABBREVIATIONS)
        )
        return F.when(index == 0, first_word).otherwise(
            _expand_abbreviation(word, STREET_TYPES)
        )

    return F.array_join(F.transform(words, expand_word), " ")


def matching_key(street: ColumnOrName) -> Column:
    """Build a match key from :func:`standardize_street_name` output, without accents, hyphens or apostrophes."""
    return F.translate(
        street,
        "".join(_ACCENT_FOLDING_MAP) + "-'’",
        "".join(_ACCENT_FOLDING_MAP.values()) + " ",
    )


def extract_distinguishing_tokens(key: ColumnOrName) -> Column:
    """Extract the numbers, single letters and directions that must be identical for two keys to match."""
    return F.regexp_extract_all(
        key, F.lit(r"[0-9]+|\b(?:[A-Z]|NORTH|SOUTH|EAST|WEST)\b"), 0
    )


def typo_signatures(key_col: str, tokens_col: str) -> Column:
    """Hash a key and each of its single-character deletions.

    Two keys share a signature if they differ by one insertion, deletion, substitution or adjacent
    transposition and have the same :func:`extract_distinguishing_tokens` output.
    """

    def hash_deletion(position: Column) -> Column:
        return F.xxhash64(F.overlay(key_col, F.lit(""), position, F.lit(1)), tokens_col)

    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(key_col) + 1), hash_deletion)
    )
