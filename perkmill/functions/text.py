"""Normalize names, cities and URLs. Lengths and positions are measured in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkmill.functions.columns import ColumnOrName, as_column

# Unicode whitespace: category Z separators and the control characters that act as separators.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Length of the title prefix used as the lookup key when a deal has no brand.
TITLE_KEY_LENGTH = 10


def or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_tai(text: ColumnOrName) -> Column:
    """Replace 臺 with 台; both spellings are common in Taiwanese place names."""
    return F.replace(text, F.lit("臺"), F.lit("台"))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim the text and replace 臺 with 台. Return '' for null."""
    return or_empty(normalize_tai(trim(text)))


def is_missing_brand(brand: ColumnOrName) -> Column:
    """Return whether a brand is null, empty or the string 'null' (case-insensitive)."""
    return or_empty(brand).rlike(r"(?i)\A(?:null)?\z")


def brand_key(brand: ColumnOrName) -> Column:
    """Return the normalized join key for a brand, or null if the brand is missing."""
    key = F.lower(normalize_tai(trim(brand)))
    return F.nullif(F.nullif(key, F.lit("")), F.lit("null"))


def place_query(brand: ColumnOrName, title: ColumnOrName, city: ColumnOrName) -> Column:
    """Build the places service query from the brand (or title prefix, if missing) and the city."""
    name = F.when(is_missing_brand(brand), F.substring(title, 1, TITLE_KEY_LENGTH))
    return trim(F.concat_ws(" ", name.otherwise(as_column(brand)), city))


def city_match(address: ColumnOrName, city: ColumnOrName) -> Column:
    """Return whether an address contains the city name. False if either is null or empty."""
    both_present = (or_empty(address) != "") & (or_empty(city) != "")
    return both_present & normalize_tai(address).contains(normalize_text(city))


def url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL, or '' if it has no scheme."""
    return F.lower(F.regexp_extract(url, "://([^/?#:]*)", 1))


def character_ngrams(
    text: ColumnOrName, n: int, char_pattern: str = "(?s:.)"
) -> Column:
    """Return the distinct character n-grams whose characters all match ``char_pattern``."""
    ngram_pattern = F.lit(f"(?=({char_pattern}{{{n}}}))(?s:.)")
    return F.array_distinct(F.regexp_extract_all(or_empty(text), ngram_pattern, 1))
