"""Parsing numbers typed as text, and clamping scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantry.functions.text import col_

# A plain decimal number with optional sign and exponent, blanks allowed around it.
# 'NaN', 'Infinity', hexadecimal and quoted values do not match.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_number(c) -> Column:
    """Text to double when it is a decimal number, else NULL ('0' is the number 0)."""
    c = col_(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def clamp(c, low: float = 0.0, high: float = 100.0) -> Column:
    """Values below ``low`` become ``low``, above ``high`` become ``high``; NULL stays."""
    c = col_(c)
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)


def clamp_score(c) -> Column:
    """Environmental score text parsed and clamped to [0, 100]."""
    return clamp(parse_number(c))


def finite(c) -> Column:
    """NULL for NaN; other values unchanged."""
    c = col_(c)
    return F.when(~F.isnan(c), c)
