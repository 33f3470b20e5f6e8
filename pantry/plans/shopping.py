"""Jobs for shoppers: how stores and users' scans score, and better products to buy instead.

A product counts once, by its current row: the latest edit, of several the best scored one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pantry.functions.numeric import clamp_score
from pantry.functions.text import blank_punctuation, single_tag_text, squeeze_blanks
from pantry.operators.joins import lookup_join
from pantry.plans import sqlparts as q
from pantry.plans.common import products, table
from pantry.schema import PLACEHOLDER, SENTINELS
from pantry.sources.scans import scanned_codes

# What a missing value reads like once a store name is cleaned.
NO_STORE = sorted({s.lower().replace("-", " ") for s in SENTINELS} | {PLACEHOLDER})
ALTERNATIVES = 3


def store_names(stores) -> Column:
    """The distinct stores of a comma-separated text, lower-case and without punctuation."""
    names = F.transform(F.split(stores, ","), lambda s: squeeze_blanks(blank_punctuation(F.lower(s))))
    return F.array_distinct(F.filter(names, lambda s: ~s.isin(*NO_STORE)))


def category() -> Column:
    """The comparison category as stored; NULL where it holds a placeholder."""
    return F.when(single_tag_text("compared_to_category") != PLACEHOLDER, F.col("compared_to_category"))


def current_products(prods: DataFrame) -> DataFrame:
    """(code, score, stores, category), one row per code: that of the latest edit, then the
    highest score, then the smallest stores text and category, NULLs last. The choice is a
    minimum, which every task takes over its own rows before any are shuffled."""
    rows = prods.select("code", "last_modified_t", "stores", clamp_score("ecoscore_score").alias("score"), category().alias("category"))
    order = [-F.unix_micros("last_modified_t"), F.col("score").isNull(), -F.col("score"), F.col("stores").isNull(), F.col("stores"), F.col("category").isNull()]
    keys = [key.alias(f"_{k}") for k, key in enumerate(order)]
    best = rows.groupBy("code").agg(F.min(F.struct(*keys, "category", "score", "stores")).alias("best"))
    return best.select("code", "best.score", "best.stores", "best.category")


def report_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: its products, how many have a score, and the mean of those scores."""
    sold = current_products(products(spark, data_dir)).select("score", F.explode(store_names("stores")).alias("store"))
    return sold.groupBy("store").agg(F.count("*").alias("n_products"), F.count("score").alias("n_scored"), F.avg("score").alias("mean_score"))


def report_user_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: uploaded lists, distinct scanned codes, how many of them are known products
    and have a score, and the mean of those scores. Users without a readable list count 0 codes."""
    lists = table(spark, data_dir, "scan_lists")
    known = current_products(products(spark, data_dir)).select("code", "score", F.lit(1).alias("known"))
    codes = lookup_join(scanned_codes(lists, keep=("user_id",)).distinct(), known, "code", "code", "left")
    per_user = codes.groupBy("user_id").agg(
        F.count("*").alias("n_codes"), F.count("known").alias("n_found"), F.count("score").alias("n_scored"), F.avg("score").alias("mean_score")
    )
    uploads = lists.groupBy("user_id").agg(F.count("*").alias("n_lists"))
    return uploads.join(per_user, "user_id", "left").fillna(0, ["n_codes", "n_found", "n_scored"])


def recommend_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three better-scored products of the same category for each product, sold by one
    of its stores.

    Whatever a product's own score, its best alternatives in a store are among the first three
    of the store's category, so only those meet the products of that category, never all pairs.
    """
    current = current_products(products(spark, data_dir)).where(F.col("category").isNotNull())
    sold = current.select("code", "category", "score", F.explode(store_names("stores")).alias("store"))
    shelf = Window.partitionBy("category", "store").orderBy(F.desc("score"), "code")
    top = sold.where(F.col("score").isNotNull()).withColumn("place", F.row_number().over(shelf)).where(F.col("place") <= ALTERNATIVES)
    top = top.select("category", "store", F.col("code").alias("alternative_code"), F.col("score").alias("alternative_score"))
    better = sold.join(top, ["category", "store"]).where(F.col("score").isNull() | (F.col("alternative_score") > F.col("score")))
    found = better.select("code", "category", "score", "alternative_code", "alternative_score").distinct()
    order = Window.partitionBy("code").orderBy(F.desc("alternative_score"), "alternative_code")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ALTERNATIVES)
    return ranked.select("code", "category", "score", "rank", "alternative_code", "alternative_score")


def fill_scores_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product row with its own score or, without one, the mean score of its category."""
    rows = products(spark, data_dir).select("code", category().alias("category"), clamp_score("ecoscore_score").alias("score"))
    means = rows.where("category is not null and score is not null").groupBy(F.col("category").alias("_category")).agg(F.avg("score").alias("mean"))
    filled = lookup_join(rows, means, "category", "_category")
    source = F.when(F.col("score").isNotNull(), "own").when(F.col("mean").isNotNull(), "category")
    return filled.select("code", "category", F.coalesce("score", "mean").alias("ecoscore_score"), source.alias("source"))


_CATEGORY = f"CASE WHEN {q.text_columns_sql()['main_category']} <> 'empty' THEN compared_to_category END"

_CURRENT = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC, score DESC NULLS LAST, stores NULLS LAST, category NULLS LAST) AS place
  FROM (SELECT code, last_modified_t, stores, {q.clamp(q.number('ecoscore_score'))} AS score, {_CATEGORY} AS category FROM products)
),
current AS (SELECT code, score, stores, category FROM ranked WHERE place = 1),
parts AS (SELECT code, score, category, unnest(string_split(stores, ',')) AS part FROM current),
named AS (SELECT DISTINCT code, score, category, trim(regexp_replace({q.punct('lower(part)')}, '\\s+', ' ', 'g')) AS store FROM parts),
sold AS (SELECT * FROM named WHERE store NOT IN ('', 'unknown', 'none', 'nan', '0', 'empty', 'e m p t y', 'not applicable'))
"""

REPORT_STORES_SQL = f"""{_CURRENT}
SELECT store, count(*) AS n_products, count(score) AS n_scored, avg(score) AS mean_score FROM sold GROUP BY store
"""

RECOMMEND_ALTERNATIVES_SQL = f"""{_CURRENT},
pairs AS (
  SELECT DISTINCT a.code, a.category, a.score, b.code AS alternative_code, b.score AS alternative_score
  FROM sold a JOIN sold b ON a.category = b.category AND a.store = b.store AND a.code <> b.code
  WHERE b.score > a.score OR (a.score IS NULL AND b.score IS NOT NULL)
),
best AS (SELECT *, CAST(row_number() OVER (PARTITION BY code ORDER BY alternative_score DESC, alternative_code) AS INTEGER) AS rank FROM pairs)
SELECT code, category, score, rank, alternative_code, alternative_score FROM best WHERE rank <= 3
"""

REPORT_USER_SCANS_SQL = f"""{_CURRENT},
bodies AS (
  SELECT user_id, json_extract(body, '$[*]') AS elements FROM scan_lists WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
elements AS (SELECT user_id, unnest(elements) AS element FROM bodies),
codes AS (SELECT DISTINCT user_id, json_extract_string(element, '$') AS code FROM elements WHERE json_type(element) = 'VARCHAR'),
scores AS (
  SELECT user_id, count(*) AS n_codes, count(current.code) AS n_found, count(score) AS n_scored, avg(score) AS mean_score
  FROM codes LEFT JOIN current USING (code) GROUP BY user_id
)
SELECT user_id, n_lists, coalesce(n_codes, 0) AS n_codes, coalesce(n_found, 0) AS n_found, coalesce(n_scored, 0) AS n_scored, mean_score
FROM (SELECT user_id, count(*) AS n_lists FROM scan_lists GROUP BY user_id) LEFT JOIN scores USING (user_id)
"""

FILL_SCORES_BY_CATEGORY_SQL = f"""
WITH rows AS (SELECT code, {_CATEGORY} AS category, {q.clamp(q.number('ecoscore_score'))} AS score FROM products),
means AS (SELECT category, avg(score) AS mean FROM rows GROUP BY category HAVING category IS NOT NULL)
SELECT code, rows.category, coalesce(score, mean) AS ecoscore_score,
       CASE WHEN score IS NOT NULL THEN 'own' WHEN mean IS NOT NULL THEN 'category' END AS source
FROM rows LEFT JOIN means ON rows.category = means.category
"""
