"""Fingerprints of documents that can be added, subtracted and compared.

Each paragraph is hashed to a wide vector; a text's fingerprint is the sum of its paragraphs'
vectors, every lane modulo 2^32. So the order of paragraphs does not matter, equal texts have
equal fingerprints, and the fingerprint of a changed text follows from the old one by adding
the vectors of new paragraphs and subtracting those of deleted ones.

A vector has two parts. The first lanes are hashes of the whole paragraph and tell different
texts apart. The others add up one random sign for each pair of neighbouring words, so the inner
product of two fingerprints estimates how many word pairs their texts share.

Everything is a Spark expression; no Python runs on the rows.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_LANES = 8
SIGN_LANES = 64
MODULUS = 1 << 32


def _modulo(value: Column) -> Column:
    return value.bitwiseAND(F.lit(MODULUS - 1))


def _exact_lanes(text: Column) -> list[Column]:
    """Sums of paragraph hashes, each lane with its own hash function: its number seeds the hash
    of the paragraph, so paragraphs that collide in one lane do not in the others."""

    def lane(number: int) -> Column:
        return F.aggregate(F.split(text, "\n"), F.lit(0).cast("long"), lambda total, p: _modulo(total + _modulo(F.xxhash64(F.lit(number), p))))

    return [lane(k) for k in range(EXACT_LANES)]


def _pair_hashes(text: Column) -> Column:
    """One hash for each two neighbouring words of a paragraph; a lone word stands for itself."""

    def pairs(words: Column) -> Column:
        last = F.greatest(F.size(words) - 2, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.xxhash64(F.get(words, k), F.get(words, k + 1)))

    # Words are bound to a variable first, so that each paragraph is split once.
    words = F.transform(F.split(text, "\n"), lambda paragraph: F.split(paragraph, " "))
    return F.flatten(F.transform(words, pairs))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Adds up one fingerprint (array of 72 longs) for each row.

    ``keys`` name columns that together tell rows apart; they are returned with the
    fingerprint, other columns are not. Rows with the same keys are summed as one text. A null
    text is an empty one, with a fingerprint like any other."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lanes = [f"exact_{k}" for k in range(EXACT_LANES)]
    # In two steps, or the paragraphs would be hashed again for every pair.
    hashed = texts.select(*keys, *(c.alias(n) for c, n in zip(_exact_lanes(whole), lanes)), _pair_hashes(whole).alias("hashes"))
    rows = hashed.select(*keys, *lanes, F.posexplode_outer("hashes").alias("at", "pair"))
    # Bits 0 and 32 of the shifted hash are added up in the two halves of one long.
    two = F.lit((1 << 32) + 1)
    halves = [F.sum(F.shiftrightunsigned("pair", k).bitwiseAND(two)).alias(f"halves_{k}") for k in range(SIGN_LANES // 2)]
    exact = [_modulo(F.sum(F.when(F.col("at") == 0, F.col(n)).otherwise(0))).alias(n) for n in lanes]
    sums = rows.groupBy(*keys).agg(F.count("*").alias("pairs"), *exact, *halves)
    low = [_modulo(F.col(f"halves_{k}")) for k in range(SIGN_LANES // 2)]
    high = [F.shiftrightunsigned(f"halves_{k}", 32) for k in range(SIGN_LANES // 2)]
    signs = [_modulo(2 * c - F.col("pairs")) for c in low + high]
    return sums.select(*keys, F.array(*map(F.col, lanes), *signs).alias("fingerprint"))


def combined(first: Column, second: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return F.zip_with(first, second, lambda a, b: _modulo(a + b))


def without(whole: Column, part: Column) -> Column:
    """The fingerprint of a text once the paragraphs of ``part`` are deleted."""
    return F.zip_with(whole, part, lambda a, b: _modulo(a - b))


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits per lane."""
    return F.array_join(F.transform(fingerprint, lambda lane: F.lpad(F.lower(F.hex(lane)), 8, "0")), "")


def likeness(first: Column, second: Column) -> Column:
    """How alike the texts of two fingerprints are, from 0 to 1: about the share of word pairs
    that they have in common, with a standard error near 0.1. Exactly 1 for equal ones."""

    def signs(fingerprint: Column) -> Column:
        lanes = F.slice(fingerprint, EXACT_LANES + 1, SIGN_LANES)
        return F.transform(lanes, lambda v: F.when(v >= MODULUS // 2, v - MODULUS).otherwise(v).cast("double"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), add)

    a, b = signs(first), signs(second)
    shared = 2 * total(F.zip_with(a, b, lambda x, y: x * y)) / (total(F.transform(a, lambda x: x * x)) + total(F.transform(b, lambda x: x * x)))
    return F.when(first == second, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(shared, F.lit(0.0)))))
