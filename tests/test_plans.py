"""Plan checks: the jobs run as JVM expressions, never as Python evaluated per row, and
column jobs read only the columns they use."""

from __future__ import annotations

import pytest

from pantry.plans import columns, countries


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_column_job_reads_only_used_columns(spark, sf_dir, capsys):
    plan = _plan(columns.clamp_scores(spark, sf_dir), capsys)
    read = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert read == "ReadSchema: struct<code:string,ecoscore_score:string>"


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_country_shares_add_up(spark, sf_dir, odd_dir, folder):
    data_dir = sf_dir if folder == "sf" else odd_dir
    shares = countries.country_product_shares(spark, data_dir).collect()
    n_products = spark.read.parquet(f"{data_dir}/products.parquet").count()
    assert sum(r["n"] for r in shares) == n_products
    assert sum(r["share_of_products"] for r in shares) == pytest.approx(1.0)
    per_country: dict = {}
    for r in shares:
        per_country[r["country"]] = per_country.get(r["country"], 0.0) + r["share_in_country"]
    assert all(v == pytest.approx(1.0) for v in per_country.values())
    assert len({(r["country"], r["ecoscore_tags"]) for r in shares}) == len(shares)
