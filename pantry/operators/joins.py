"""Lookup joins: one plain equi-join, whatever the sizes.

Adaptive execution broadcasts the lookup side when its measured size allows, and otherwise
splits the partitions of keys that carry a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "left") -> DataFrame:
    """Joins ``big`` to a lookup table on big[big_key] == small[small_key].

    Column names of the two sides must not clash, except for the key: when it has the same
    name on both sides it appears once.
    """
    return big.join(small, big_key if big_key == small_key else big[big_key] == small[small_key], how)
