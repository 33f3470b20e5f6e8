"""Country jobs: normalize free text, resolve aliases, prune rare values, encode ids.

Aliases and the country dimension are small lookup tables joined with a size check;
rarity is counted once per distinct cell with map-side partial counts, so a country
that dominates the catalogue costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantry.functions.countries import normalize_country
from pantry.functions.grades import backfill_grade, grade_code
from pantry.functions.numeric import clamp_score
from pantry.operators.countries import encode_countries as encode_ids
from pantry.operators.countries import prune_countries, resolve_aliases
from pantry.operators.joins import lookup_join
from pantry.plans import sqlparts as q
from pantry.plans.cleaning import country_tables
from pantry.plans.common import products

RARE_SHARE = 0.001


def _normalized(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    return products(spark, data_dir).select("code", *extra, normalize_country("countries").alias("countries"))


def resolve_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized country cells replaced, as a whole, by their canonical name."""
    aliases, _ = country_tables(spark, data_dir)
    return resolve_aliases(_normalized(spark, data_dir), "countries", aliases)


def prune_rare_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias-resolved country cells with values rarer than one in a thousand rows removed."""
    aliases, _ = country_tables(spark, data_dir)
    return prune_countries(_normalized(spark, data_dir), "countries", aliases, RARE_SHARE)


def encode_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's country id; multi-country, world and unknown cells NULL."""
    aliases, dim = country_tables(spark, data_dir)
    return encode_ids(_normalized(spark, data_dir), "countries", aliases, dim, RARE_SHARE)


def country_grade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (resolved country name, back-filled grade), NULLs as values.

    Rows are counted per (country id, grade) first; only that small table is joined
    back to the dimension for the names.
    """
    aliases, dim = country_tables(spark, data_dir)
    grade = backfill_grade(grade_code("ecoscore_tags"), clamp_score("ecoscore_score")).alias("ecoscore_tags")
    df = _normalized(spark, data_dir, extra=[grade])
    encoded = encode_ids(df, "countries", aliases, dim, RARE_SHARE)
    counts = encoded.groupBy(F.col("countries").cast("int").alias("_id"), "ecoscore_tags").agg(F.count(F.lit(1)).alias("n"))
    names = dim.select(F.col("id").alias("_dim_id"), F.col("country"))
    named = lookup_join(counts, names, "_id", "_dim_id", "left")
    return named.select("country", "ecoscore_tags", F.col("n").cast("long"))


def country_product_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers behind a chart of the catalogue by country: for each resolved country
    name and back-filled grade, the rows, their share of the country's rows and their
    share of all rows (NULL country and NULL grade are groups of their own).

    The shares are window sums over the report of :func:`country_grade_report`, which
    holds at most one row per dimension country (plus NULL) and grade code (plus NULL),
    so the unpartitioned window for the grand total sees a few hundred rows at any
    scale; the product rows are read once, by the report.
    """
    report = country_grade_report(spark, data_dir)
    n = F.col("n")
    in_country = F.sum(n).over(Window.partitionBy("country"))
    overall = F.sum(n).over(Window.partitionBy())
    return report.select(
        "country",
        "ecoscore_tags",
        "n",
        (n / in_country).cast("double").alias("share_in_country"),
        (n / overall).cast("double").alias("share_of_products"),
    )


def _country_ctes(rare_share: float = RARE_SHARE) -> str:
    """DuckDB CTEs: aliases (unique, unambiguous), resolved cells, rare values and the
    pruned and encoded cell of every product row (CTE ``enc``)."""
    per_mille = int(round(1 / rare_share))
    part = q.trim_ws("x")
    return f"""
WITH al AS (
  SELECT alias, min(canonical) AS canonical
  FROM (SELECT DISTINCT alias, canonical FROM country_aliases)
  GROUP BY alias HAVING count(*) = 1
),
res AS (
  SELECT p.*, CASE WHEN al.alias IS NOT NULL THEN al.canonical ELSE p.c END AS rc
  FROM (SELECT *, {q.normalized_country('countries')} AS c FROM products) p
  LEFT JOIN al ON p.c = al.alias
),
tot AS (SELECT count(*) AS t FROM res),
rare AS (
  SELECT coalesce(list(v), []) AS rl FROM (
    SELECT rc AS v, count(*) AS k FROM res GROUP BY rc
  ) cnt, tot WHERE v IS NOT NULL AND k * {per_mille} < t
),
pr AS (
  SELECT res.*, list_filter(list_transform(string_split(rc, ','), lambda x: {part}), lambda x: NOT list_contains(rare.rl, x)) AS kept
  FROM res, rare
),
pruned AS (
  SELECT pr.*, CASE WHEN rc IS NULL OR len(kept) = 0 THEN NULL ELSE array_to_string(kept, ', ') END AS pc FROM pr
),
enc AS (
  SELECT pruned.*, CAST(cd.id AS DOUBLE) AS cid
  FROM pruned LEFT JOIN country_dim cd
    ON cd.country = (CASE WHEN {q.missing("(CASE WHEN contains(pc, ',') THEN 'world' ELSE pc END)")} THEN NULL
                          ELSE (CASE WHEN contains(pc, ',') THEN 'world' ELSE pc END) END)
)
"""


RESOLVE_COUNTRY_ALIASES_SQL = _country_ctes() + "SELECT code, rc AS countries FROM res"
PRUNE_RARE_COUNTRIES_SQL = _country_ctes() + "SELECT code, pc AS countries FROM pruned"
ENCODE_COUNTRIES_SQL = _country_ctes() + "SELECT code, cid AS countries FROM enc"
COUNTRY_GRADE_REPORT_SQL = _country_ctes() + f"""
SELECT cd.country AS country, e.g AS ecoscore_tags, CAST(count(*) AS BIGINT) AS n
FROM (SELECT cid, {q.backfilled('ecoscore_tags', 'ecoscore_score')} AS g FROM enc) e
LEFT JOIN country_dim cd ON CAST(cd.id AS DOUBLE) = e.cid
GROUP BY cd.country, e.g
"""

COUNTRY_PRODUCT_SHARES_SQL = f"""
SELECT country, ecoscore_tags, n,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY country) AS share_in_country,
       CAST(n AS DOUBLE) / sum(n) OVER () AS share_of_products
FROM ({COUNTRY_GRADE_REPORT_SQL}) report
"""
