"""Row filters of the cleaning step, each returning the kept rows unchanged.

Each is a pure filter over the scan: no shuffle, and the predicate runs inside the
scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.operators.filters import drop_uninformative, drop_unnamed, exclude_label
from pantry.plans import sqlparts as q
from pantry.plans.common import products


def drop_unnamed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose lower-cased name is usable (not NULL, not a placeholder)."""
    return drop_unnamed(products(spark, data_dir))


DROP_UNNAMED_PRODUCTS_SQL = f"SELECT * FROM products WHERE NOT {q.missing('lower(product_name)')}"


def drop_uninformative_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that have a calculation record, or both English ingredients and food groups."""
    return drop_uninformative(products(spark, data_dir))


DROP_UNINFORMATIVE_PRODUCTS_SQL = f"""
SELECT * FROM products
WHERE NOT ({q.missing('ecoscore_data')}
           AND ({q.missing(q.english('ingredients_tags'))} OR {q.missing(q.joined('food_groups_tags'))}))
"""


def exclude_not_applicable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose first grade tag is not exactly 'not-applicable'."""
    return exclude_label(products(spark, data_dir))


EXCLUDE_NOT_APPLICABLE_SQL = """
SELECT * FROM products WHERE ecoscore_tags[1] IS DISTINCT FROM 'not-applicable'
"""
