"""Grade letters, grade codes, food-family codes and score bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantry.functions.numeric import finite
from pantry.functions.text import col_
from pantry.schema import FOOD_FAMILIES, GRADE_LETTERS, SCORE_BANDS


def _lookup(key: Column, pairs) -> Column:
    out = None
    for k, v in pairs:
        out = (F if out is None else out).when(key == F.lit(k), F.lit(v))
    return out


def first_tag(tags) -> Column:
    """First element of a tag list; NULL for a NULL or empty list."""
    return F.get(col_(tags), 0)


def listed_text(tags) -> Column:
    """A tag list rendered as a Python list literal ("['b']", "[]"), NULL as "nan"."""
    tags = col_(tags)
    quoted = F.concat(F.lit("['"), F.array_join(tags, "', '"), F.lit("']"))
    return F.when(tags.isNull(), F.lit("nan")).when(F.size(tags) == 0, F.lit("[]")).otherwise(quoted)


def _first_contained(text: Column, pairs) -> Column:
    out = None
    for k, v in pairs:
        out = (F if out is None else out).when(text.contains(F.lit(k)), F.lit(v))
    return out


def grade_code(tags, legacy: bool = False) -> Column:
    """First tag lower-cased, a..e as 0..4 (int); anything else NULL. Not trimmed.

    ``legacy`` reproduces a substring search on the whole list rendered as text, trying
    a to e in order: a missing list ("nan") and 'not-applicable' then read as 0.
    """
    if legacy:
        text = F.lower(listed_text(tags))
        return _first_contained(text, [(g, i) for i, g in enumerate(GRADE_LETTERS)]).cast("int")
    letter = F.lower(first_tag(tags))
    return _lookup(letter, [(g, i) for i, g in enumerate(GRADE_LETTERS)]).cast("int")


def food_family_code(c, legacy: bool = False) -> Column:
    """Lower-cased family name matched as a whole to its code (double); else NULL.

    ``legacy`` reproduces a first-substring match in list order, under which
    'alcoholic beverages' reads as 'beverages'.
    """
    if legacy:
        return _first_contained(F.lower(col_(c)), FOOD_FAMILIES).cast("double")
    return _lookup(F.lower(col_(c)), FOOD_FAMILIES).cast("double")


def score_band(score) -> Column:
    """Grade code of a 0..100 score: [80,100] 0, [60,80) 1, [40,60) 2, [20,40) 3, [0,20) 4.

    NaN, NULL and values outside [0, 100] give NULL.
    """
    s = finite(col_(score))
    out = F.when(s > 100, F.lit(None))
    for low, code in SCORE_BANDS:
        out = out.when(s >= low, F.lit(code))
    return out.cast("int")


def backfill_grade(grade, clamped_score) -> Column:
    """Keeps a present grade; fills a NULL grade from the score band."""
    return F.coalesce(col_(grade), score_band(clamped_score))


def code_letter(code) -> Column:
    """The letter of a grade code, a for 0 to e for 4."""
    return _lookup(code, [(i, g) for i, g in enumerate(GRADE_LETTERS)])


def score_letter(score) -> Column:
    """Grade letter of a 0..100 score, without clamping; outside, NULL or NaN give NULL."""
    return code_letter(score_band(score))
