"""Normalizing free-text country cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantry.functions.text import col_, null_if_sentinel, trim_blanks

# A two-character prefix 'xx:' that starts a word and is directly followed by a word
# character (Unicode letters, digits, underscore).
COUNTRY_PREFIX = r"(?<![\p{L}\p{N}_])[\p{L}\p{N}_]{2}:(?=[\p{L}\p{N}_])"


def normalize_country(c) -> Column:
    """Sentinels to NULL, lower-case, language prefixes removed, blanks trimmed.

    Sentinels are tested before prefixes go, so 'en:unknown' reads 'unknown'.
    """
    return trim_blanks(F.regexp_replace(F.lower(null_if_sentinel(col_(c))), COUNTRY_PREFIX, ""))


def collapse_multivalued(c, value: str = "world") -> Column:
    """A cell that still lists several values (holds a comma) becomes ``value``."""
    c = col_(c)
    return F.when(c.contains(","), F.lit(value)).otherwise(c)
