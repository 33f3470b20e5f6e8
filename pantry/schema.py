"""Column names, vocabularies and schemas of the food-product catalogue.

Only this module, ``plans`` and ``streaming`` know the catalogue's column names;
operators take names and vocabularies as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Whole-cell values that stand for "missing" in the catalogue. Matching is exact and
# case-sensitive; SQL NULL is always missing as well.
SENTINELS = ("unknown", "Unknown", "None", "none", "", "not-applicable", "nan", "NaN", "0", "e m p t y")

# Text written in place of a missing value by the text cleaners.
PLACEHOLDER = "empty"

# Characters that the text cleaners turn into one blank each.
PUNCTUATION = ":{}'\",_[]-"

# Grade letters in code order: a is 0 (best) ... e is 4 (worst).
GRADE_LETTERS = ("a", "b", "c", "d", "e")

# First-level food families (lower case) and their codes.
FOOD_FAMILIES = (
    ("sugary snacks", 0),
    ("fat and sauces", 1),
    ("composite foods", 2),
    ("fruits and vegetables", 3),
    ("milk and dairy products", 4),
    ("cereals and potatoes", 5),
    ("fish meat eggs", 6),
    ("beverages", 7),
    ("alcoholic beverages", 8),
    ("salty snacks", 9),
    ("sugary-snacks", 10),
)

# Environmental score bands: (inclusive lower bound, grade code). The top band also
# includes 100; each band runs up to the next band's lower bound.
SCORE_BANDS = ((80, 0), (60, 1), (40, 2), (20, 3), (0, 4))

# Split quotas in per-mille (valid, test, train) for each stratum, filled in that order.
SPLIT_QUOTAS = {"scored": (1, 150, 849), "unscored": (0, 200, 800)}
SPLIT_ORDER = ("valid", "test", "train")

# Keys the one-level flattener never expands or copies.
FLATTEN_SKIP = (
    "_keywords",
    "additives_debug_tags",
    "additives_old_tags",
    "additives_prev_original_tags",
    "data_sources_tags",
    "debug_param_sorted_langs",
    "packagings",
    "nutrition",
)

TAG_FIELDS = (
    "ecoscore_tags",
    "nutriscore_tags",
    "ingredients_tags",
    "categories_tags",
    "food_groups_tags",
    "nutrient_levels_tags",
    "packaging_tags",
    "_keywords",
)

# Scalar fields of a raw product record, read as text (numbers keep their spelling).
SCALAR_FIELDS = (
    "code",
    "product_name",
    "stores",
    "countries",
    "categories",
    "compared_to_category",
    "pnns_groups_1",
    "ecoscore_score",
    "nova_group",
    "additives_old_n",
    "ingredients_from_or_that_may_be_from_palm_oil_n",
    "lang",
)

# The fields kept from a raw dump record, in order.
KEPT_FIELDS = (
    "code",
    "product_name",
    "stores",
    "countries",
    "categories",
    "compared_to_category",
    "pnns_groups_1",
    "ecoscore_data",
    "ecoscore_score",
    "nova_group",
    "additives_old_n",
    "ingredients_from_or_that_may_be_from_palm_oil_n",
    "ecoscore_tags",
    "nutriscore_tags",
    "ingredients_tags",
    "categories_tags",
    "food_groups_tags",
    "nutrient_levels_tags",
    "packaging_tags",
    "_keywords",
)

_STR = T.StringType()
_TAGS = T.ArrayType(T.StringType())

# A typed product record: the kept fields plus edit time and language.
PRODUCT_SCHEMA = T.StructType(
    [T.StructField(name, _TAGS if name in TAG_FIELDS else _STR) for name in KEPT_FIELDS]
    + [T.StructField("last_modified_t", T.TimestampType()), T.StructField("lang", _STR)]
)
PRODUCT_COLUMNS = tuple(PRODUCT_SCHEMA.fieldNames())

# Raw field -> clean name.
RENAMES = {
    "product_name": "name",
    "pnns_groups_1": "pnns_1",
    "ingredients_tags": "ingredients",
    "categories_tags": "categories_new",
    "food_groups_tags": "food_group",
    "nutrient_levels_tags": "nutrient_level",
    "compared_to_category": "main_category",
    "packaging_tags": "packaging",
    "_keywords": "keywords",
    "nova_group": "nova",
    "ingredients_from_or_that_may_be_from_palm_oil_n": "palm_oil",
    "additives_old_n": "additives",
}

# The six numeric model inputs, in vector order.
FEATURES = ("pnns_1", "countries", "nova", "palm_oil", "nutriscore_tags", "additives")

# The ten cleaned text columns, in model-text order.
TEXT_COLUMNS = (
    "name",
    "ecoscore_data",
    "food_group",
    "nutrient_level",
    "categories",
    "stores",
    "main_category",
    "keywords",
    "packaging",
    "ingredients",
)

LABEL = "ecoscore_tags"

# Columns of a clean product row.
CLEAN_COLUMNS = ("code", "ecoscore_tags", "ecoscore_score") + FEATURES + TEXT_COLUMNS

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("code", _STR),
        T.StructField("ecoscore_score", T.DoubleType()),
        T.StructField("predictions", T.DoubleType()),
        T.StructField("ecoscore_tags", _STR),
    ]
)

# Row identity columns attached when a table is scanned (file hash, row position in file).
ROW_CONTENT = "_row_content"
ROW_PLACE = "_row_place"
ROW_ID = (ROW_CONTENT, ROW_PLACE)
