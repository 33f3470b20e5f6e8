"""The grade regressor: every held-out row is scored, the model beats the mean, and a
reloaded model predicts the same."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from pantry.operators.model import save_and_reload, text_stages, word_weights
from pantry.plans import model


def _test_mse(preds):
    test = preds.filter("split = 'test'")
    mse = test.agg(F.avg(F.pow(F.col("ecoscore_tags") - F.col("predicted_ecoscore_tags"), 2))).first()[0]
    # The balanced train split has equal classes 0..4, so its label mean is 2.
    baseline = test.agg(F.avg(F.pow(F.col("ecoscore_tags") - F.lit(2.0), 2))).first()[0]
    return mse, baseline


def test_train_grade_regressor_scores_every_held_out_row(spark, sf_dir):
    preds = model.predict_grades(spark, sf_dir).cache()
    assert preds.filter(F.col("predicted_ecoscore_tags").isNull()).count() == 0
    assert {r["split"] for r in preds.select("split").distinct().collect()} <= {"test", "valid"}
    mse, baseline = _test_mse(preds)
    assert mse <= 0.8 * baseline


def test_pipeline_learns_a_grade_that_follows_the_features(spark):
    import random

    from pantry.operators.model import regression_pipeline
    from pantry.schema import FEATURES

    # Made-up rows for this test: the grade follows the nutrition grade and one word.
    rnd = random.Random(11)
    rows = []
    for i in range(2000):
        nutri = float(rnd.randint(0, 4))
        word = ["organic", "plain", "palm"][rnd.randint(0, 2)]
        label = min(4.0, nutri + (1.0 if word == "palm" else 0.0))
        rows.append((i % 4 == 0, [float(rnd.randint(0, 10)), 1.0, 2.0, 0.0, nutri, 3.0], [word, "x"], label))
    df = spark.createDataFrame(rows, "is_test boolean, f array<double>, _tokens array<string>, _label double")
    df = df.select("is_test", "_tokens", "_label", *[F.col("f")[i].alias(c) for i, c in enumerate(FEATURES)])
    pipeline, lr = regression_pipeline(FEATURES, "_tokens", "_label")
    fitted = pipeline.fit(df.filter(~F.col("is_test")), {lr.regParam: 0.01, lr.elasticNetParam: 0.0})
    test = fitted.transform(df.filter("is_test"))
    mse = test.agg(F.avg(F.pow(F.col("_label") - F.col("prediction"), 2))).first()[0]
    mean = df.filter(~F.col("is_test")).agg(F.avg("_label")).first()[0]
    baseline = test.agg(F.avg(F.pow(F.col("_label") - F.lit(mean), 2))).first()[0]
    assert mse < 0.25 * baseline


def test_select_best_model_flags_lowest_loss(spark, sf_dir):
    rows = model.select_best_model(spark, sf_dir).collect()
    chosen = [r for r in rows if r["selected"]]
    assert len(chosen) == 1
    best = min(r["validation_mse"] for r in rows)
    first_best = min(r["candidate"] for r in rows if r["validation_mse"] == best)
    assert chosen[0]["candidate"] == first_best


def test_featurize_text_is_fixed_width(spark, sf_dir):
    rows = model.featurize_text(spark, sf_dir).limit(50).collect()
    assert {r["features"].size for r in rows} == {model.TEXT_FEATURES}
    assert all(r["n_tokens"] <= 128 for r in rows)


def test_grade_errors_count_every_split(spark):
    rows = [("test", 2.0, 2.5), ("test", 3.0, 2.5), ("test", 0.0, -1.0)]
    scored = spark.createDataFrame(rows, f"split string, _label double, {model.PREDICTION} double")
    test, valid = model.grade_errors(scored, 2.0).orderBy("split").collect()
    assert (test["n_rows"], test["n_miss"]) == (3, 2)
    assert round(test["mse"], 6) == 0.5 and round(test["baseline_mse"], 6) == round(5 / 3, 6)
    assert tuple(valid) == ("valid", 0, 0, None, None, None)


def test_model_evaluation_beats_the_mean(spark, sf_dir):
    test = model.evaluate_grade_model(spark, sf_dir).where("split = 'test'").first()
    assert test["n_rows"] > 0 and test["mse"] <= 0.8 * test["baseline_mse"]


def test_missing_grades_are_all_predicted(spark, sf_dir):
    found = model.predict_missing_grades(spark, sf_dir)
    assert not found.isEmpty()
    assert found.where(f"{model.PREDICTION} is null or predicted_grade not in ('a', 'b', 'c', 'd', 'e')").isEmpty()


def test_words_weigh_by_their_rarity(spark):
    import math

    texts = [("Pâté pate PATE",), ("pate 12",), ("e\u0301t\u00e9 x_y",), ("",), (None,)]
    found = {r.word: (r.n_rows, r.weight) for r in word_weights(spark.createDataFrame(texts, "text string")).collect()}
    assert {w: n for w, (n, _) in found.items()} == {"pâté": 1, "pate": 2, "12": 1, "e\u0301té": 1, "x": 1, "y": 1}
    assert math.isclose(found["pate"][1], math.log(6 / 3)) and math.isclose(found["12"][1], math.log(6 / 2))


def test_only_the_first_words_count(spark):
    found = word_weights(spark.createDataFrame([(" ".join(f"w{k // 2}" for k in range(300)),)], "text string"))
    assert {r.word for r in found.collect()} == {f"w{k}" for k in range(64)}


def test_fitted_text_weights_survive_saving(spark, tmp_path):
    import math

    rows = spark.createDataFrame([(["a", "b"],), (["a", "a"],), (["a"],)], "_tokens array<string>")
    fitted = save_and_reload(Pipeline(stages=text_stages("_tokens", "v")).fit(rows), str(tmp_path / "features"))
    (row,) = fitted.transform(rows.limit(1)).select("v").collect()
    # Every row has a, so it weighs nothing; one of three has b.
    assert sorted(row.v.toArray())[-2:] == [0.0, math.log(4 / 2)]


def test_model_words_cover_all_products(spark, odd_dir):
    found = model.weigh_model_words(spark, odd_dir)
    assert found.columns == ["word", "n_products", "weight"]
    assert found.where("word = 'empty'").first().n_products > 0 and found.where("weight < 0").isEmpty()


def test_learners_compete_on_the_validation_split(spark, sf_dir):
    linear, trees = model.compare_grade_learners(spark, sf_dir).orderBy("learner").collect()
    assert (linear.learner, trees.learner) == ("linear", "trees")
    assert linear.kept != trees.kept and trees.kept == (trees.valid_mse is not None and trees.valid_mse < linear.valid_mse)
    assert all(r.test_mse <= 0.8 * r.baseline_mse for r in (linear, trees))
