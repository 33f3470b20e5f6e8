"""From raw product rows to the flat clean product table.

The clean table holds the barcode, the grade code (the label), the parsed score, six
numeric features and ten cleaned text columns. Everything but the country encoding is
one projection; the country encoding adds an aggregation over distinct country cells
and lookups against small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions.countries import normalize_country
from pantry.functions.grades import food_family_code, grade_code
from pantry.functions.numeric import parse_number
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
from pantry.operators.countries import encode_countries
from pantry.operators.filters import drop_uninformative, drop_unnamed, exclude_label
from pantry.plans.common import lookup_table, products
from pantry.schema import FEATURES, LABEL, ROW_ID, TEXT_COLUMNS


def text_columns(legacy: bool = False) -> dict[str, Column]:
    """The ten cleaned model-text columns, by clean name, over raw product fields."""
    return {
        "name": clean_name("product_name", legacy),
        "ecoscore_data": record_text("ecoscore_data"),
        "food_group": tags_text("food_groups_tags"),
        "nutrient_level": tags_text("nutrient_levels_tags"),
        "categories": english_tags_text("categories_tags"),
        "stores": clean_stores("stores"),
        "main_category": single_tag_text("compared_to_category"),
        "keywords": keywords_text("_keywords"),
        "packaging": strip_prefixes_text("packaging_tags"),
        "ingredients": english_tags_text("ingredients_tags"),
    }


def with_country_ids(raw: DataFrame, aliases: DataFrame, dim: DataFrame, out: str = "_country_id") -> DataFrame:
    """Adds the country id of each row's country text (normalized, alias-resolved,
    pruned of rare values, multi-country and unknown cells NULL)."""
    df = raw.withColumn(out, normalize_country("countries"))
    return encode_countries(df, out, aliases, dim)


def encode_products(raw: DataFrame, aliases: DataFrame, dim: DataFrame, keep=ROW_ID) -> DataFrame:
    """Clean columns of every raw row, no row dropped: code, grade code, parsed score,
    the six features, the ten texts, plus ``keep`` columns present in the input."""
    return encode_products_from_ids(with_country_ids(raw, aliases, dim), keep)


def filter_products(raw: DataFrame) -> DataFrame:
    """Row filters of the cleaning step: no usable name; no calculation record and no
    English ingredients or food groups; a grade marked not applicable."""
    return exclude_label(drop_uninformative(drop_unnamed(raw)))


def clean_product_rows(raw: DataFrame, aliases: DataFrame, dim: DataFrame, keep=ROW_ID, legacy: bool = False) -> DataFrame:
    """Raw to clean: countries are encoded over all raw rows (so rarity is a share of
    the whole table), then the row filters apply, then the clean projection.

    ``legacy`` keeps every row and uses the looser substring grade and family matches
    and the lower-case-only name.
    """
    df = with_country_ids(raw, aliases, dim)
    return encode_products_from_ids(df if legacy else filter_products(df), keep, legacy)


def encode_products_from_ids(df: DataFrame, keep=ROW_ID, legacy: bool = False) -> DataFrame:
    """The clean projection of rows that already carry ``_country_id``."""
    feats = {
        "pnns_1": food_family_code("pnns_groups_1", legacy),
        "countries": F.col("_country_id").cast("double"),
        "nova": parse_number("nova_group"),
        "palm_oil": parse_number("ingredients_from_or_that_may_be_from_palm_oil_n"),
        "nutriscore_tags": grade_code("nutriscore_tags", legacy).cast("double"),
        "additives": parse_number("additives_old_n"),
    }
    texts = text_columns(legacy)
    return df.select(
        *[c for c in keep if c in df.columns],
        "code",
        grade_code("ecoscore_tags", legacy).alias(LABEL),
        parse_number("ecoscore_score").alias("ecoscore_score"),
        *[feats[c].alias(c) for c in FEATURES],
        *[texts[c].alias(c) for c in TEXT_COLUMNS],
    )


def country_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return lookup_table(spark, data_dir, "country_aliases"), lookup_table(spark, data_dir, "country_dim")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat clean product table: encoded grade, family, countries, numbers and
    cleaned texts, after the row filters."""
    aliases, dim = country_tables(spark, data_dir)
    return clean_product_rows(products(spark, data_dir), aliases, dim, keep=())
