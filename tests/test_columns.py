"""Unit cases for the column expressions, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pantry.functions.compare import mismatch_pct
from pantry.functions.countries import normalize_country
from pantry.functions.grades import backfill_grade, food_family_code, grade_code, score_letter
from pantry.functions.numeric import clamp_score, parse_number
from pantry.functions.text import (
    clean_name,
    clean_stores,
    english_tags_text,
    keywords_text,
    record_text,
    single_tag_text,
    strip_prefixes_text,
    tags_text,
)


def one(spark, expr, value, ddl):
    df = spark.createDataFrame([(value,)], f"x {ddl}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "text,expected",
    [("-7", 0.0), ("55.5", 55.5), ("130", 100.0), ("x", None), ("NaN", None), (None, None), ("0", 0.0),
     (" 42 ", 42.0), ("1e1", 10.0), ("n/a", None), ("-", None), ("", None), ('"3"', None), ("Infinity", None)],
)
def test_clamp_score(spark, text, expected):
    assert one(spark, clamp_score, text, "string") == expected


@pytest.mark.parametrize("text,expected", [("4.0", 4.0), ("1e1", 10.0), ("-1", -1.0), ("unknown", None), ("many", None), ('"3"', None)])
def test_parse_number(spark, text, expected):
    assert one(spark, parse_number, text, "string") == expected


@pytest.mark.parametrize(
    "tags,expected",
    [(["a"], 0), (["E"], 4), (["b", "unknown"], 1), (["unknown"], None), (["not-applicable"], None),
     (["a-plus"], None), ([], None), (None, None), ([" a"], None)],
)
def test_grade_code(spark, tags, expected):
    assert one(spark, grade_code, tags, "array<string>") == expected


@pytest.mark.parametrize(
    "text,expected",
    [("Sugary snacks", 0), ("alcoholic beverages", 8), ("beverages", 7), ("sugary-snacks", 10), ("beverages ", None),
     ("fish, meat, eggs", None), ("fruits-and-vegetables", None), ("unknown", None), (None, None)],
)
def test_food_family(spark, text, expected):
    assert one(spark, food_family_code, text, "string") == expected


@pytest.mark.parametrize(
    "score,expected", [(0.0, 4), (19.9, 4), (20.0, 3), (40.0, 2), (60.0, 1), (80.0, 0), (100.0, 0), (None, None)]
)
def test_backfill_fills_null_grade(spark, score, expected):
    df = spark.createDataFrame([(None, score)], "g int, s double")
    assert df.select(backfill_grade("g", "s").alias("y")).first()["y"] == expected


def test_backfill_keeps_present_grade(spark):
    df = spark.createDataFrame([(1, 5.0)], "g int, s double")
    assert df.select(backfill_grade("g", "s").alias("y")).first()["y"] == 1


@pytest.mark.parametrize(
    "score,expected", [(-0.1, None), (0.0, "e"), (79.9, "b"), (100.0, "a"), (100.1, None), (None, None), (float("nan"), None)]
)
def test_score_letter(spark, score, expected):
    assert one(spark, score_letter, score, "double") == expected


@pytest.mark.parametrize(
    "a,b,expected",
    [("a", "a", 0.0), ("a", "b", 100.0), ("abc", "bca", 100.0), ("ab", "abcd", 50.0), ("B", "b", 100.0),
     ("", "", 0.0), (None, "a", None), ("a", None, None)],
)
def test_mismatch_pct(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert df.select(mismatch_pct("a", "b").alias("y")).first()["y"] == expected


@pytest.mark.parametrize(
    "name,expected", [("Oat-Bar", "oat bar"), (None, "empty"), ("Unknown", "empty"), ("NaN", "empty"), ("  ", "  ")]
)
def test_clean_name(spark, name, expected):
    assert one(spark, clean_name, name, "string") == expected


@pytest.mark.parametrize("stores,expected", [("UNKNOWN", "unknown"), ("", "empty"), ("Shop-A,Shop_B", "shop a shop b")])
def test_clean_stores(spark, stores, expected):
    assert one(spark, clean_stores, stores, "string") == expected


@pytest.mark.parametrize(
    "tags,expected",
    [(["en:snacks", "en:sweet-snacks", "fr:gaches"], "snacks  sweet snacks"), (["fr:sel"], "empty"),
     (["en:unknown"], "empty"), (None, "empty"), ([], "empty"), (["en:a", "en:a"], "a  a")],
)
def test_english_tags(spark, tags, expected):
    assert one(spark, english_tags_text, tags, "array<string>") == expected


@pytest.mark.parametrize(
    "tags,expected",
    [(["en:sugary-snacks", "en:pastries"], " sugary snacks  pastries"), (["fr:x"], "fr x"), (None, "empty"), ([], "empty")],
)
def test_tags_text(spark, tags, expected):
    assert one(spark, tags_text, tags, "array<string>") == expected


@pytest.mark.parametrize("tag,expected", [("fr:gaches", "fr gaches"), ("en:oat-bars", " oat bars"), (None, "empty")])
def test_single_tag(spark, tag, expected):
    assert one(spark, single_tag_text, tag, "string") == expected


@pytest.mark.parametrize(
    "tags,expected", [(["en:glass", "fr:pot-en-verre"], " glass  pot en verre"), (None, "empty"), ([], "empty"), (["zh:玻璃"], " 玻璃")]
)
def test_strip_prefixes(spark, tags, expected):
    assert one(spark, strip_prefixes_text, tags, "array<string>") == expected


@pytest.mark.parametrize("words,expected", [(["eu-organic", "oat"], "eu organic oat"), (None, "empty"), ([], "empty"), (["a,b"], "ab")])
def test_keywords(spark, words, expected):
    assert one(spark, keywords_text, words, "array<string>") == expected


@pytest.mark.parametrize(
    "record,expected",
    [('{"a_b":{"v":-5,"w":null}}', "a b v 5 w none"), (None, "empty"), ("NaN", "empty"), ('{"n":"comt\\u00e9"}', "n comté"),
     ('{"x":[1,"Y"]}', "x 1 y")],
)
def test_record_text(spark, record, expected):
    assert one(spark, record_text, record, "string") == expected


@pytest.mark.parametrize(
    "text,expected",
    [("en:france", "france"), ("France, Spain", "france, spain"), ("en:france,en:belgium", "france,belgium"),
     (" FRANCE ", "france"), ("World", "world"), ("法国", "法国"), ("en:unknown", "unknown"), ("unknown", None), (None, None)],
)
def test_normalize_country(spark, text, expected):
    assert one(spark, normalize_country, text, "string") == expected


def test_prune_rare_values_example(spark):
    from pantry.operators.countries import prune_rare_values

    # Made-up country cells: one dominant value and three rare cells.
    cells = ["france"] * 1997 + ["tonga", "tonga, france", "fiji, france"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i long, c string")
    out = {r["i"]: r["c"] for r in prune_rare_values(df, "c").collect()}
    assert [out[1997], out[1998], out[1999]] == [None, "france", "fiji, france"]
    assert out[0] == "france"


def test_resolve_aliases_ambiguous_and_null_targets(spark):
    from pantry.operators.countries import resolve_aliases

    # Made-up alias rows: a repeat, a conflict and a NULL target.
    aliases = spark.createDataFrame(
        [("frankreich", "france"), ("frankreich", "france"), ("holland", "netherlands"), ("holland", "germany"), ("nowhere", None)],
        "alias string, canonical string",
    )
    df = spark.createDataFrame([("frankreich",), ("holland",), ("nowhere",), ("frankreich, spain",), (None,)], "c string")
    got = [r["c"] for r in resolve_aliases(df, "c", aliases).collect()]
    assert sorted(got, key=str) == sorted(["france", "holland", None, "frankreich, spain", None], key=str)


@pytest.mark.parametrize("tags,expected", [(["not-applicable"], 0), (None, 0), (["b"], 1), (["unknown"], None)])
def test_grade_code_legacy(spark, tags, expected):
    assert one(spark, lambda c: grade_code(c, legacy=True), tags, "array<string>") == expected


def test_food_family_legacy(spark):
    assert one(spark, lambda c: food_family_code(c, legacy=True), "Alcoholic beverages", "string") == 7


@pytest.mark.parametrize("name,expected", [("Oat-Bar", "oat-bar"), (None, "none")])
def test_clean_name_legacy(spark, name, expected):
    assert one(spark, lambda c: clean_name(c, legacy=True), name, "string") == expected


def test_legacy_cleaning_keeps_every_row(spark, sf_dir):
    from pantry.plans.cleaning import clean_product_rows, country_tables
    from pantry.plans.common import products

    aliases, dim = country_tables(spark, sf_dir)
    raw = products(spark, sf_dir)
    assert clean_product_rows(raw, aliases, dim, keep=(), legacy=True).count() == raw.count()
