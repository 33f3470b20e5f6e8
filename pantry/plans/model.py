"""Training, selecting and applying the environmental-grade regressor.

The model learns the grade code (0 for a to 4 for e) from the six numeric features
and the hashed first 128 tokens of the product's cleaned texts (the calculation
record is left out, since it holds the grade it is meant to predict).
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions.grades import backfill_grade, code_letter
from pantry.functions.numeric import clamp
from pantry.operators.impute import impute_medians
from pantry.operators.evaluate import mean_squared_error
from pantry.operators.model import (
    TEXT_FEATURES,
    Selection,
    default_grid,
    regression_pipeline,
    same_predictions,
    save_and_reload,
    select_best,
    text_stages,
    tokens,
    tree_grid,
    tree_pipeline,
    word_weights,
)
from pantry.plans.cleaning import clean_product_rows, country_tables, filter_products, text_columns
from pantry.plans.common import products, table
from pantry.plans.dataset import build_dataset
from pantry.schema import FEATURES, LABEL, ROW_ID, TEXT_COLUMNS
from pantry.session import new_run_dir
from pantry.sources.jsonl import write_jsonl

log = logging.getLogger(__name__)

MODEL_TEXT = tuple(c for c in TEXT_COLUMNS if c != "ecoscore_data")
PREDICTION = "predicted_ecoscore_tags"


def with_tokens(df: DataFrame, text_cols=MODEL_TEXT) -> DataFrame:
    return df.withColumn("_tokens", tokens(F.concat_ws(" ", *[F.col(c) for c in text_cols])))


def _balanced(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    aliases, dim = country_tables(spark, data_dir)
    raw = table(spark, data_dir, "graded_products", with_row_id=True)
    return build_dataset(raw, aliases, dim, out)


def _training_data(spark: SparkSession, data_dir: str, job: str, text_cols=MODEL_TEXT) -> tuple[str, DataFrame]:
    """A new folder for the job, and the balanced splits with their tokens and labels."""
    out = new_run_dir(spark, job)
    data = with_tokens(_balanced(spark, data_dir, f"{out}/data"), text_cols)
    return out, data.withColumn("_label", F.col(LABEL).cast("double"))


def _select(data: DataFrame, pipeline, grid: list) -> Selection:
    selection = select_best(pipeline, grid, data.filter(F.col("split") == "train"), data.filter(F.col("split") == "valid"), "_label")
    log.info("selected candidate %d with validation loss %s", selection.best_index, selection.best_loss)
    return selection


def _fit(spark: SparkSession, data_dir: str, job: str, text_cols=MODEL_TEXT):
    out, data = _training_data(spark, data_dir, job, text_cols)
    pipeline, lr = regression_pipeline(FEATURES, "_tokens", "_label")
    return out, data, _select(data, pipeline, default_grid(lr))


def _score(model, data: DataFrame) -> DataFrame:
    scored = model.transform(data.filter(F.col("split").isin("test", "valid")))
    return scored.withColumn(PREDICTION, F.col("prediction"))


def train_grade_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits candidates on the balanced train split, keeps the best on valid, saves and
    reloads it (checking the predictions agree), writes test and valid predictions
    per split and returns them."""
    out, data, selection = _fit(spark, data_dir, "train_grade_regressor")
    reloaded = save_and_reload(selection.model, f"{out}/model")
    scored = _score(reloaded, data)
    if not same_predictions(selection.model, reloaded, data.filter(F.col("split").isin("test", "valid"))):
        raise RuntimeError("reloaded model predicts differently from the fitted one")
    result = scored.select("code", "split", F.col(PREDICTION).cast("double"))
    write_jsonl(result, f"{out}/predictions", partition_by=("split",))
    return spark.read.json(f"{out}/predictions", schema="code string, predicted_ecoscore_tags double, split string").select(
        "code", "split", PREDICTION
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate's parameters and validation loss, the selected one flagged."""
    _, _, selection = _fit(spark, data_dir, "select_best_model")
    return selection.candidates


def predict_grades(spark: SparkSession, data_dir: str, text_cols=MODEL_TEXT) -> DataFrame:
    """Test and valid rows scored by the saved and reloaded model, all columns kept,
    written as JSON Lines per split. ``text_cols`` picks the texts the model reads;
    adding the calculation record lets it read the grade it predicts."""
    out, data, selection = _fit(spark, data_dir, "predict_grades", text_cols)
    reloaded = save_and_reload(selection.model, f"{out}/model")
    scored = _score(reloaded, data)
    if not same_predictions(selection.model, reloaded, data.filter(F.col("split").isin("test", "valid"))):
        raise RuntimeError("reloaded model predicts differently from the fitted one")
    kept = [c for c in data.columns if not c.startswith("_")]
    result = scored.select(*kept, F.col(PREDICTION).cast("double"))
    write_jsonl(result, f"{out}/predictions", partition_by=("split",))
    return result.select("code", "split", LABEL, PREDICTION)


def evaluate_grade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the model grades the test and valid splits: per split the rows, how many
    rounded predictions miss the true grade, the mean squared error, and the error of always
    predicting the mean grade of train. A split without rows has counts of 0."""
    _, data, selection = _fit(spark, data_dir, "evaluate_grade_model")
    mean = data.filter(F.col("split") == "train").agg(F.avg("_label")).first()[0]
    scored = _score(selection.model, data).select("split", F.col("_label"), PREDICTION)
    return grade_errors(scored, mean)


def grade_errors(scored: DataFrame, mean: float) -> DataFrame:
    """Errors per split of rows (split, _label, predicted_ecoscore_tags); ``mean`` is the
    prediction to compare with."""
    missed = F.bround(PREDICTION, 0) != F.col("_label")
    errors = scored.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.count_if(missed).alias("n_miss"),
        F.avg(F.pow(F.col(PREDICTION) - F.col("_label"), 2)).alias("mse"),
        F.avg(F.pow(F.lit(mean) - F.col("_label"), 2)).alias("baseline_mse"),
    )
    splits = scored.sparkSession.createDataFrame([("test",), ("valid",)], "split string")
    counted = splits.join(errors, "split", "left").fillna(0, ["n_rows", "n_miss"])
    share = 100.0 * F.try_divide("n_miss", "n_rows")
    return counted.select("split", "n_rows", "n_miss", share.alias("pct_miss"), "mse", "baseline_mse")


def compare_grade_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best linear model and the best boosted trees, with their errors on valid and test, and
    which of the two is kept: the one with the lower error on valid, else the linear one. The kept
    model is saved, and the reloaded one must predict the same."""
    out, data = _training_data(spark, data_dir, "compare_grade_learners")
    test = data.filter(F.col("split") == "test")
    mean = data.filter(F.col("split") == "train").agg(F.avg("_label")).first()[0]
    baseline = test.agg(F.avg(F.pow(F.lit(mean) - F.col("_label"), 2))).first()[0]
    linear, lr = regression_pipeline(FEATURES, "_tokens", "_label")
    trees, booster = tree_pipeline(FEATURES, "_tokens", "_label")
    found = {"linear": _select(data, linear, default_grid(lr)), "trees": _select(data, trees, tree_grid(booster))}
    losses = {name: s.best_loss for name, s in found.items()}
    kept = "trees" if losses["trees"] is not None and losses["trees"] < losses["linear"] else "linear"
    reloaded = save_and_reload(found[kept].model, f"{out}/model")
    if not same_predictions(found[kept].model, reloaded, data.filter(F.col("split").isin("test", "valid"))):
        raise RuntimeError("reloaded model predicts differently from the fitted one")
    errors = {name: mean_squared_error(s.model.transform(test), "_label", "prediction").first()["mse"] for name, s in found.items()}
    rows = [(name, losses[name], errors[name], baseline, name == kept) for name in found]
    return spark.createDataFrame(rows, "learner string, valid_mse double, test_mse double, baseline_mse double, kept boolean")


def weigh_model_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many products have each word of the model texts, and its weight by rarity. The weights
    are saved together with the fitted text features that use them."""
    texts = text_columns()
    rows = products(spark, data_dir).select(F.concat_ws(" ", *[texts[c] for c in MODEL_TEXT]).alias("text"))
    out = new_run_dir(spark, "weigh_model_words")
    word_weights(rows).write.parquet(f"{out}/weights")
    features = Pipeline(stages=text_stages("_tokens", "features")).fit(rows.select(tokens("text").alias("_tokens")))
    save_and_reload(features, f"{out}/features")
    return spark.read.parquet(f"{out}/weights").select("word", F.col("n_rows").alias("n_products"), "weight")


def predict_missing_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades every usable product that has neither a grade nor a score, with the saved and
    reloaded model: the model's number and the letter nearest to it."""
    out, _, selection = _fit(spark, data_dir, "predict_missing_grades")
    model = save_and_reload(selection.model, f"{out}/model")
    clean = clean_product_rows(table(spark, data_dir, "graded_products"), *country_tables(spark, data_dir), keep=())
    ungraded = clean.filter(backfill_grade(LABEL, clamp("ecoscore_score")).isNull())
    ready = impute_medians(ungraded, spark.read.parquet(f"{out}/data/medians"), FEATURES)
    scored = model.transform(with_tokens(ready))
    letter = code_letter(clamp(F.bround("prediction", 0), 0.0, 4.0).cast("int"))
    return scored.select("code", F.col("prediction").alias(PREDICTION), letter.alias("predicted_grade"))


def featurize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean product's model text as a fixed-width hashed vector of its first 128
    lower-cased tokens, weighed by rarity. Only the row filters and text cleaners of the cleaning step are
    needed, so the country encoding is left out of this plan."""
    texts = text_columns()
    clean = filter_products(products(spark, data_dir)).select("code", *[texts[c].alias(c) for c in TEXT_COLUMNS])
    tokenized = with_tokens(clean, TEXT_COLUMNS)
    hashed = Pipeline(stages=text_stages("_tokens", "features")).fit(tokenized).transform(tokenized)
    return hashed.select("code", F.size("_tokens").alias("n_tokens"), "features")
