"""Column jobs over the product table: one output row per product row.

Each job is a single projection over a parquet scan, so the scan reads only the
columns the job uses and the whole job is one whole-stage-codegen stage with no
shuffle. Each has a DuckDB statement of the same result for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
from pantry.operators.filters import rename_columns as rename
from pantry.plans import sqlparts as q
from pantry.plans.common import products, table
from pantry.plans.cleaning import text_columns
from pantry.schema import RENAMES, TEXT_COLUMNS


def encode_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade tags as codes: a..e to 0..4, first element only, case ignored."""
    df = products(spark, data_dir)
    return df.select(
        "code",
        grade_code("ecoscore_tags").alias("ecoscore_tags"),
        grade_code("nutriscore_tags").cast("double").alias("nutriscore_tags"),
    )


ENCODE_GRADES_SQL = f"""
SELECT code, {q.grade('ecoscore_tags')} AS ecoscore_tags,
       CAST({q.grade('nutriscore_tags')} AS DOUBLE) AS nutriscore_tags
FROM products
"""


def clamp_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score text parsed as a number and clamped to [0, 100]."""
    df = products(spark, data_dir)
    return df.select("code", clamp_score("ecoscore_score").alias("ecoscore_score"))


CLAMP_SCORES_SQL = f"SELECT code, {q.clamp(q.number('ecoscore_score'))} AS ecoscore_score FROM products"


def coerce_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOVA group, additive count and palm-oil count texts parsed as numbers."""
    df = products(spark, data_dir)
    return df.select(
        "code",
        parse_number("nova_group").alias("nova"),
        parse_number("additives_old_n").alias("additives"),
        parse_number("ingredients_from_or_that_may_be_from_palm_oil_n").alias("palm_oil"),
    )


COERCE_COUNTS_SQL = f"""
SELECT code, {q.number('nova_group')} AS nova, {q.number('additives_old_n')} AS additives,
       {q.number('ingredients_from_or_that_may_be_from_palm_oil_n')} AS palm_oil
FROM products
"""


def encode_food_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-level food family as a code 0..10."""
    df = products(spark, data_dir)
    return df.select("code", food_family_code("pnns_groups_1").alias("pnns_1"))


ENCODE_FOOD_FAMILY_SQL = f"SELECT code, {q.family('pnns_groups_1')} AS pnns_1 FROM products"


def clean_names_and_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and store lists as lower-case text without punctuation."""
    df = products(spark, data_dir)
    return df.select("code", clean_name("product_name").alias("name"), clean_stores("stores").alias("stores"))


CLEAN_NAMES_AND_STORES_SQL = f"""
SELECT code, {q.punct(q.placeholder('lower(product_name)'))} AS name,
       {q.punct(f"lower({q.placeholder('stores')})")} AS stores
FROM products
"""


def extract_english_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """English ingredient and category tags as text."""
    df = products(spark, data_dir)
    return df.select(
        "code",
        english_tags_text("ingredients_tags").alias("ingredients"),
        english_tags_text("categories_tags").alias("categories"),
    )


EXTRACT_ENGLISH_TAGS_SQL = f"""
SELECT code, {q.punct(q.placeholder(q.english('ingredients_tags')))} AS ingredients,
       {q.punct(q.placeholder(q.english('categories_tags')))} AS categories
FROM products
"""


def tags_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food-group and nutrient-level tags as text, other languages kept as words."""
    df = products(spark, data_dir)
    return df.select(
        "code",
        tags_text("food_groups_tags").alias("food_group"),
        tags_text("nutrient_levels_tags").alias("nutrient_level"),
    )


TAGS_TO_TEXT_SQL = f"""
SELECT code, {q.punct(q.placeholder(q.tags_joined('food_groups_tags')))} AS food_group,
       {q.punct(q.placeholder(q.tags_joined('nutrient_levels_tags')))} AS nutrient_level
FROM products
"""


def clean_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison category tag as text."""
    df = products(spark, data_dir)
    return df.select("code", single_tag_text("compared_to_category").alias("main_category"))


CLEAN_MAIN_CATEGORY_SQL = f"""
SELECT code, {q.punct(q.placeholder("replace(compared_to_category, 'en:', ' ')"))} AS main_category
FROM products
"""


def strip_packaging_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packaging tags as text with every two-letter language prefix removed."""
    df = products(spark, data_dir)
    return df.select("code", strip_prefixes_text("packaging_tags").alias("packaging"))


STRIP_PACKAGING_PREFIXES_SQL = f"""
SELECT code, {q.punct(q.placeholder(f"replace({q.strip_prefixes(q.joined('packaging_tags'))}, ',', '')"))} AS packaging
FROM products
"""


def keywords_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword list as one line of text."""
    df = products(spark, data_dir)
    return df.select("code", keywords_text("_keywords").alias("keywords"))


KEYWORDS_TO_TEXT_SQL = f"""
SELECT code, {q.punct(q.placeholder("replace(array_to_string(_keywords, ' '), ',', '')"))} AS keywords
FROM products
"""


def ecoscore_data_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grade calculation record as lower-case words."""
    df = products(spark, data_dir)
    return df.select("code", record_text("ecoscore_data").alias("ecoscore_data"))


ECOSCORE_DATA_TO_TEXT_SQL = f"SELECT code, {q.record_words('ecoscore_data')} AS ecoscore_data FROM products"


def normalize_country_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country text lower-cased, without language prefixes, trimmed."""
    df = products(spark, data_dir)
    return df.select("code", normalize_country("countries").alias("countries"))


NORMALIZE_COUNTRY_TEXT_SQL = f"SELECT code, {q.normalized_country('countries')} AS countries FROM products"


def backfill_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade codes with missing ones filled from the clamped score's band."""
    df = products(spark, data_dir)
    return df.select(
        "code", backfill_grade(grade_code("ecoscore_tags"), clamp_score("ecoscore_score")).alias("ecoscore_tags")
    )


BACKFILL_GRADES_SQL = f"SELECT code, {q.backfilled('ecoscore_tags', 'ecoscore_score')} AS ecoscore_tags FROM products"


def score_to_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and predicted scores as grade letters, without clamping."""
    df = table(spark, data_dir, "score_predictions")
    return df.select(
        "code",
        score_letter("ecoscore_score").alias("score_grade"),
        score_letter("predictions").alias("predicted_grade"),
    )


SCORE_TO_GRADE_SQL = f"""
SELECT code, {q.letter('ecoscore_score')} AS score_grade, {q.letter('predictions')} AS predicted_grade
FROM score_predictions
"""

RENAMED_COLUMNS = ("code", "name", "pnns_1", "ingredients", "food_group", "main_category", "nova", "palm_oil", "additives", "keywords")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw field names to the clean names; the raw categories text is dropped."""
    df = rename(products(spark, data_dir), RENAMES, drop=("categories",))
    return df.select(*RENAMED_COLUMNS)


RENAME_COLUMNS_SQL = """
SELECT code, product_name AS name, pnns_groups_1 AS pnns_1, ingredients_tags AS ingredients,
       food_groups_tags AS food_group, compared_to_category AS main_category, nova_group AS nova,
       ingredients_from_or_that_may_be_from_palm_oil_n AS palm_oil, additives_old_n AS additives,
       _keywords AS keywords
FROM products
"""


def assemble_text_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cleaned text columns of each product joined into one model text."""
    df = products(spark, data_dir)
    texts = text_columns()
    return df.select("code", F.concat_ws(" ", *[texts[c] for c in TEXT_COLUMNS]).alias("text"))


ASSEMBLE_TEXT_FEATURE_SQL = (
    "SELECT code, concat_ws(' ', "
    + ", ".join(q.text_columns_sql()[c] for c in TEXT_COLUMNS)
    + ") AS text FROM products"
)
