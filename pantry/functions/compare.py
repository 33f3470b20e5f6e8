"""Comparing predicted and true grade labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantry.functions.text import col_


def mismatch_pct(a, b) -> Column:
    """Percent of character positions that differ once the shorter label is right-padded
    with blanks (a Hamming distance, case-sensitive).

    NULL when either label is NULL; two empty labels give 0.
    """
    a, b = col_(a), col_(b)
    n = F.greatest(F.length(a), F.length(b))
    pa, pb = F.rpad(a, n, " "), F.rpad(b, n, " ")
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    differ = F.size(F.filter(positions, lambda i: F.substr(pa, i, F.lit(1)) != F.substr(pb, i, F.lit(1))))
    pct = F.when(n == 0, F.lit(0.0)).otherwise(100.0 * differ / n)
    # greatest() skips NULLs, so a NULL label must be caught before it.
    return F.when(a.isNotNull() & b.isNotNull(), pct)
