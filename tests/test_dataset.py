"""Invariants of the random-but-repeatable dataset steps and of the exact statistics."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pantry.operators.impute import fit_medians as fit
from pantry.operators.sampling import balance_classes, stratified_split, thin_rows
from pantry.plans import dataset, exports, lookups, predictions
from pantry.schema import FEATURES, PRODUCT_COLUMNS
from pantry.sources.documents import read_documents, shard_documents, write_documents
from pantry.sources.jsonl import record_json

QUOTAS = {"scored": (1, 150, 849), "unscored": (0, 200, 800)}


def _expected_counts(n, quota):
    v, t, r = (n * q // 1000 for q in quota)
    return {"valid": v, "test": t, "train": r, "unassigned": n - v - t - r}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def any_dir(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf0.01" else odd_dir


def test_stratified_split_quotas_are_exact(spark, any_dir):
    rows = dataset.stratified_split(spark, any_dir).groupBy("stratum", "split").count().collect()
    got = {}
    for r in rows:
        got.setdefault(r["stratum"], {})[r["split"]] = r["count"]
    for stratum, splits in got.items():
        n = sum(splits.values())
        want = {k: v for k, v in _expected_counts(n, QUOTAS[stratum]).items() if v}
        assert splits == want


def test_split_of_7500_scored_rows(spark):
    df = spark.range(7500).select(F.lit("h").alias("_row_content"), F.col("id").alias("_row_place"), F.lit("scored").alias("s"))
    counts = {r["split"]: r["count"] for r in stratified_split(df, "s").groupBy("split").count().collect()}
    assert counts == {"valid": 7, "test": 1125, "train": 6367, "unassigned": 1}


def test_split_does_not_depend_on_partitioning(spark, sf_dir):
    first = {(r["code"], r["split"]) for r in dataset._split_products(spark, sf_dir).select("_row_place", "code", "split").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {(r["code"], r["split"]) for r in dataset._split_products(spark, sf_dir).select("_row_place", "code", "split").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_audit_split(spark, sf_dir):
    rows = {r["stratum"]: r for r in dataset.audit_split(spark, sf_dir).collect()}
    assert set(rows) == {"scored", "unscored", "all"}
    assert all(r["ok"] for r in rows.values())
    assert rows["all"]["n"] == rows["scored"]["n"] + rows["unscored"]["n"]
    assert rows["all"]["pct_sum"] == pytest.approx(100.0)


def test_thin_keeps_one_in_ten_unscored(spark):
    df = spark.createDataFrame(
        [("h", i, "train", i < 25) for i in range(40)] + [("h", 100 + i, "test", True) for i in range(1)],
        "_row_content string, _row_place long, split string, unscored boolean",
    )
    kept = thin_rows(df, "split", F.col("unscored"), ("train", "test"), 9, 7)
    counts = Counter((r["split"], r["unscored"]) for r in kept.collect())
    assert counts == {("train", True): 3, ("train", False): 15, ("test", True): 1}


def test_thin_unscored_counts(spark, any_dir):
    split = dataset._split_products(spark, any_dir).filter("split != 'unassigned'")
    before = Counter((r["split"], r["stratum"]) for r in split.select("split", "stratum").collect())
    after = Counter((r["split"], r["stratum"]) for r in dataset.thin_unscored(spark, any_dir).collect())
    for (sp, st), n in before.items():
        thinned = st == "unscored" and sp in ("train", "test")
        assert after[(sp, st)] == (n - (n * 9 // 10) if thinned else n)


def test_balance_five_three_nine_and_nulls(spark):
    labels = [0] * 5 + [1] * 3 + [2] * 9 + [None] * 4
    df = spark.createDataFrame(
        [("h", i, "train", g) for i, g in enumerate(labels)], "_row_content string, _row_place long, split string, g int"
    )
    counts = Counter(r["g"] for r in balance_classes(df, "g").collect())
    assert counts == {0: 3, 1: 3, 2: 3}


def test_class_counts_per_split_are_equal(spark, any_dir):
    rows = dataset.class_counts_per_split(spark, any_dir).collect()
    graded = dataset._graded_split(spark, any_dir).filter("ecoscore_tags IS NOT NULL")
    smallest = {r["split"]: r["m"] for r in graded.groupBy("split", "ecoscore_tags").count().groupBy("split").agg(F.min("count").alias("m")).collect()}
    for r in rows:
        assert r["n"] == smallest[r["split"]]
        assert r["ecoscore_tags"] is not None


def test_medians_are_exact(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert fit(df, ["x"]).first()["x"] == 2.5


def test_median_of_all_null_column_is_an_error(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    with pytest.raises(Exception):
        fit(df, ["x"]).collect()


def test_fit_medians_uses_train_rows_only(spark, sf_dir):
    train = dataset._encoded_split(spark, sf_dir).filter("split = 'train'").select(*FEATURES).toPandas()
    got = dataset.fit_medians(spark, sf_dir).first().asDict()
    for c in FEATURES:
        assert got[c] == pytest.approx(float(np.median(train[c].dropna())))


def test_impute_leaves_no_nulls(spark, sf_dir):
    df = dataset.impute_medians(spark, sf_dir)
    nulls = df.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in FEATURES]).first().asDict()
    assert set(nulls.values()) == {0}
    assert df.filter("split = 'unassigned'").count() == 0


def test_shuffle_positions_are_a_permutation(spark, any_dir):
    rows = dataset.shuffle_products(spark, any_dir).collect()
    n = len(rows)
    assert sorted(r["position"] for r in rows) == list(range(1, n + 1))
    codes = Counter(r["code"] for r in spark.read.parquet(f"{any_dir}/products.parquet").select("code").collect())
    assert Counter(r["code"] for r in rows) == codes


def test_sample_is_500_input_rows(spark, sf_dir):
    sample = [tuple(r) for r in predictions.sample_predictions(spark, sf_dir).collect()]
    table = Counter(tuple(r) for r in spark.read.parquet(f"{sf_dir}/score_predictions.parquet").collect())
    assert len(sample) == min(500, sum(table.values()))
    assert not Counter(sample) - table


def test_latest_versions_match_pandas(spark, any_dir):
    got = {r["code"]: r["last_modified_t"] for r in lookups.latest_product_versions(spark, any_dir).select("code", "last_modified_t").collect()}
    pdf = pd.read_parquet(f"{any_dir}/products.parquet")
    want = pdf.groupby("code")["last_modified_t"].max()
    assert len(got) == len(want)
    for code, t in want.items():
        assert pd.Timestamp(got[code]).tz_localize(None) == t.tz_localize(None)


def test_jsonl_round_trip(spark, any_dir):
    back = Counter(tuple(json.dumps(x, default=str) for x in r) for r in exports.export_products_jsonl(spark, any_dir).collect())
    src = spark.read.parquet(f"{any_dir}/products.parquet").select(*exports.EXPORT_COLUMNS)
    assert back == Counter(tuple(json.dumps(x, default=str) for x in r) for r in src.collect())


def test_documents_hold_every_row_once(spark, odd_dir, tmp_path):
    df = spark.read.parquet(f"{odd_dir}/products.parquet").select(*PRODUCT_COLUMNS).repartition(3)
    manifest = write_documents(shard_documents(df, shard_size=100), str(tmp_path / "out"))
    docs = read_documents(manifest, str(tmp_path / "out")).collect()
    assert sorted(d["shard"] for d in docs) == list(range(1, len(docs) + 1))
    assert all(d["n_records"] == len(json.loads(d["document"])) <= 100 for d in docs)
    records = Counter(json.dumps(rec) for d in docs for rec in json.loads(d["document"]))
    assert records == Counter(json.dumps(json.loads(r[0])) for r in df.select(record_json(df)).collect())
    assert len(list((tmp_path / "out" / "documents").glob("*.txt"))) == len(docs)


def test_exported_products_are_complete(spark, any_dir):
    docs = exports.export_product_documents(spark, any_dir)
    assert docs.agg(F.sum("n_records")).first()[0] == spark.read.parquet(f"{any_dir}/products.parquet").count()


def test_approx_quantiles_rank_error(spark, sf_dir):
    res = sorted(r["residual"] for r in predictions.evaluate.residuals(spark.read.parquet(f"{sf_dir}/score_predictions.parquet"), "ecoscore_score", "predictions").collect())
    n = len(res)
    for r in predictions.approx_residual_quantiles(spark, sf_dir).collect():
        assert r["n"] == n
        lo = np.searchsorted(res, r["value"], "left")
        hi = np.searchsorted(res, r["value"], "right")
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_exact_median_narrowing_matches_numpy(spark, monkeypatch):
    from pantry.operators import evaluate

    monkeypatch.setattr(evaluate, "EXACT_BAND_ROWS", 50)
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=3000), np.full(500, 0.25)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    assert evaluate.exact_median(df, "x") == pytest.approx(float(np.median(values)))
