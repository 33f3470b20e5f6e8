"""Text cleaning of product names, stores, tag lists and calculation records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantry.schema import PLACEHOLDER, PUNCTUATION, SENTINELS

# Two word characters that start a word and are followed by a colon and any blanks:
# a language prefix such as "en:" or "fr: ".
LANGUAGE_PREFIX = r"(?<![\p{L}\p{N}_])[\p{L}\p{N}_]{2}:\s*"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_sentinel(c, sentinels=SENTINELS) -> Column:
    """NULL when the whole cell is a sentinel (exact, case-sensitive) or NULL."""
    c = col_(c)
    return F.when(~c.isin(*sentinels), c)


def is_missing(c, sentinels=SENTINELS) -> Column:
    """True when the cell is NULL or a sentinel; never NULL itself."""
    return null_if_sentinel(c, sentinels).isNull()


def or_placeholder(c, sentinels=SENTINELS, placeholder=PLACEHOLDER) -> Column:
    """Sentinels and NULL become the placeholder word."""
    return F.coalesce(null_if_sentinel(c, sentinels), F.lit(placeholder))


def blank_punctuation(c, chars=PUNCTUATION) -> Column:
    """Each punctuation character becomes one blank; nothing is trimmed or squeezed."""
    return F.translate(col_(c), chars, " " * len(chars))


def squeeze_blanks(c) -> Column:
    """Runs of white space become one blank, and the ends are trimmed."""
    return F.regexp_replace(F.regexp_replace(col_(c), r"\s+", " "), r"^ | $", "")


def trim_blanks(c) -> Column:
    """Removes white space at both ends."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def clean_name(c, legacy: bool = False) -> Column:
    """Product name: lower-case, placeholder for sentinels, punctuation to blanks.

    ``legacy`` only renders the name as text and lower-cases it (NULL reads 'none').
    """
    if legacy:
        return F.lower(F.coalesce(col_(c), F.lit("None")))
    return blank_punctuation(or_placeholder(F.lower(col_(c))))


def clean_stores(c) -> Column:
    """Store list: placeholder for sentinels first, then lower-case and punctuation."""
    return blank_punctuation(F.lower(or_placeholder(col_(c))))


def english_tags(tags, prefix: str = "en:") -> Column:
    """Text after the last colon of each tag starting with ``prefix``, joined with ', '.

    NULL for a NULL list; order and repeats are kept.
    """
    kept = F.filter(col_(tags), lambda x: x.startswith(prefix))
    return F.array_join(F.transform(kept, lambda x: F.substring_index(x, ":", -1)), ", ")


def english_tags_text(tags, prefix: str = "en:") -> Column:
    """English tags as text: placeholder when nothing usable remains, then punctuation."""
    return blank_punctuation(or_placeholder(english_tags(tags, prefix)))


def _replace(c: Column, search: str, repl: str) -> Column:
    return F.replace(c, F.lit(search), F.lit(repl))


def tags_text(tags) -> Column:
    """All tags joined with ', ', each 'en:' made a blank and commas deleted.

    Other language prefixes stay as words ('fr:x' reads 'fr x').
    """
    joined = _replace(_replace(F.array_join(col_(tags), ", "), "en:", " "), ",", "")
    return blank_punctuation(or_placeholder(joined))


def single_tag_text(c) -> Column:
    """One tag as text: 'en:' made a blank, placeholder for sentinels, punctuation."""
    return blank_punctuation(or_placeholder(_replace(col_(c), "en:", " ")))


def strip_prefixes_text(tags) -> Column:
    """Tags joined with ', ', every two-character language prefix (with the blanks after
    its colon) replaced by one blank, commas deleted, then placeholder and punctuation."""
    joined = F.regexp_replace(F.array_join(col_(tags), ", "), LANGUAGE_PREFIX, " ")
    return blank_punctuation(or_placeholder(_replace(joined, ",", "")))


def keywords_text(words) -> Column:
    """Keywords joined with single blanks, commas deleted, placeholder, punctuation."""
    joined = _replace(F.array_join(col_(words), " "), ",", "")
    return blank_punctuation(or_placeholder(joined))


# A JSON null with all text since the last one, and text up to the next quote that is not escaped.
# Strings and escapes are passed over whole.
JSON_NULL = r'(?s)\G((?:[^"n]++|n(?!ull)|"(?:[^"\\]++|\\.)*+")*+)null'
TO_QUOTE = r'(?s)\G((?:[^"\\]++|\\.)*+)"'


def record_text(c) -> Column:
    """A JSON calculation record as lower-case words.

    JSON nulls read 'none', a string that says null stays. Escapes are decoded at every depth:
    without its quotes, the whole record is read as one JSON string. Numbers stay as written;
    punctuation becomes blanks; runs of blanks are squeezed. Sentinel cells give the placeholder,
    and text with broken escapes keeps them.
    """
    c = col_(c)
    plain = F.regexp_replace(F.regexp_replace(c, JSON_NULL, "$1none"), TO_QUOTE, "$1 ")
    decoded = F.from_json(F.concat(F.lit('["'), plain, F.lit('"]')), "array<string>", {"allowUnquotedControlChars": "true"})
    words = squeeze_blanks(blank_punctuation(F.lower(F.coalesce(F.get(decoded, F.lit(0)), plain))))
    return F.when(is_missing(c), F.lit(PLACEHOLDER)).otherwise(words)


def model_text(columns, sep: str = " ") -> Column:
    """The cleaned text columns joined into one model text."""
    return F.concat_ws(sep, *[col_(c) for c in columns])
