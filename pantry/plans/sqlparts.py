"""Building blocks of the DuckDB statements that state what each job returns. The jobs
themselves never run this SQL; tests compare the two."""

from __future__ import annotations

from pantry.schema import FOOD_FAMILIES, GRADE_LETTERS, PUNCTUATION, SENTINELS


def sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


SENTINEL_LIST = "(" + ", ".join(sql_str(s) for s in SENTINELS) + ")"
PUNCT_FROM = sql_str(PUNCTUATION)
PUNCT_TO = sql_str(" " * len(PUNCTUATION))
NUMBER_RE = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN {SENTINEL_LIST})"


def placeholder(x: str) -> str:
    return f"(CASE WHEN {missing(x)} THEN 'empty' ELSE {x} END)"


def punct(x: str) -> str:
    return f"translate({x}, {PUNCT_FROM}, {PUNCT_TO})"


def number(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, {NUMBER_RE}) THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END)"


def clamp(x: str) -> str:
    return f"(CASE WHEN {x} < 0 THEN 0.0 WHEN {x} > 100 THEN 100.0 ELSE {x} END)"


def grade(tags: str) -> str:
    cases = " ".join(f"WHEN lower({tags}[1]) = {sql_str(g)} THEN {i}" for i, g in enumerate(GRADE_LETTERS))
    return f"(CASE {cases} END)"


def family(x: str) -> str:
    cases = " ".join(f"WHEN lower({x}) = {sql_str(k)} THEN {v}" for k, v in FOOD_FAMILIES)
    return f"CAST((CASE {cases} END) AS DOUBLE)"


def band(score: str) -> str:
    return (
        f"(CASE WHEN isnan({score}) OR {score} > 100 THEN NULL WHEN {score} >= 80 THEN 0 WHEN {score} >= 60 THEN 1 "
        f"WHEN {score} >= 40 THEN 2 WHEN {score} >= 20 THEN 3 WHEN {score} >= 0 THEN 4 END)"
    )


def letter(score: str) -> str:
    cases = " ".join(f"WHEN {i} THEN {sql_str(g)}" for i, g in enumerate(GRADE_LETTERS))
    return f"(CASE {band(score)} {cases} END)"


def backfilled(tags: str, score_text: str) -> str:
    return f"coalesce({grade(tags)}, {band(clamp(number(score_text)))})"


def english(tags: str) -> str:
    return f"array_to_string(list_transform(list_filter({tags}, lambda x: starts_with(x, 'en:')), lambda x: regexp_extract(x, '[^:]*$')), ', ')"


def tags_joined(tags: str) -> str:
    return f"replace(replace(array_to_string({tags}, ', '), 'en:', ' '), ',', '')"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def normalized_country(x: str) -> str:
    nulled = f"(CASE WHEN {missing(x)} THEN NULL ELSE lower({x}) END)"
    stripped = f"regexp_replace({nulled}, '(^|[^\\p{{L}}\\p{{N}}_])[\\p{{L}}\\p{{N}}_]{{2}}:([\\p{{L}}\\p{{N}}_])', '\\1\\2', 'g')"
    return trim_ws(stripped)


def joined(tags: str, sep: str = ", ") -> str:
    return f"array_to_string({tags}, {sql_str(sep)})"


def strip_prefixes(x: str) -> str:
    """Two word characters that start a word, a colon and the blanks after it become one blank."""
    return f"regexp_replace({x}, '(^|[^\\p{{L}}\\p{{N}}_])[\\p{{L}}\\p{{N}}_]{{2}}:\\s*', '\\1 ', 'g')"


def record_words(x: str) -> str:
    """A JSON record as its words: every key (not array positions) and every leaf value
    in document order, strings decoded, JSON null as the word none; then lower-cased,
    punctuation to blanks, blanks squeezed and trimmed. Text that is not valid JSON is
    used as it is."""
    key = "(CASE WHEN ends_with(j.fullkey, ']') THEN '' ELSE coalesce(j.key, '') END)"
    leaf = (
        "(CASE j.type WHEN 'VARCHAR' THEN json_extract_string(j.value, '$') WHEN 'NULL' THEN 'none' "
        "WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE CAST(j.value AS VARCHAR) END)"
    )
    words = f"(SELECT string_agg({key} || ' ' || {leaf}, ' ' ORDER BY j.id) FROM json_tree(CASE WHEN json_valid({x}) THEN {x} END) j)"
    text = f"lower(coalesce({words}, {x}))"
    squeezed = f"trim(regexp_replace({punct(text)}, '\\s+', ' ', 'g'))"
    return f"(CASE WHEN {missing(x)} THEN 'empty' ELSE {squeezed} END)"


def text_columns_sql() -> dict[str, str]:
    """The ten cleaned model-text columns over raw product fields."""
    return {
        "name": punct(placeholder("lower(product_name)")),
        "ecoscore_data": record_words("ecoscore_data"),
        "food_group": punct(placeholder(tags_joined("food_groups_tags"))),
        "nutrient_level": punct(placeholder(tags_joined("nutrient_levels_tags"))),
        "categories": punct(placeholder(english("categories_tags"))),
        "stores": punct(f"lower({placeholder('stores')})"),
        "main_category": punct(placeholder("replace(compared_to_category, 'en:', ' ')")),
        "keywords": punct(placeholder("replace(array_to_string(_keywords, ' '), ',', '')")),
        "packaging": punct(placeholder(f"replace({strip_prefixes(joined('packaging_tags'))}, ',', '')")),
        "ingredients": punct(placeholder(english("ingredients_tags"))),
    }
