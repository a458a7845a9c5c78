"""The default model must rank applicants it has not seen, and accept a cleaned training table."""

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyframe.operators.models import ModelSpec, cross_validated_scores, prepare, training_means
from tallyframe.plans import credit_jobs


def test_held_out_auc(spark, data_root):
    report = credit_jobs.credit_cv_auc(spark, f"{data_root}/sf0.01").collect()
    assert len(report) == credit_jobs.FOLDS + 1
    assert next(r["auc"] for r in report if r["fold"] is None) > 0.55


def test_features_without_outliers(spark, data_root):
    folder = f"{data_root}/sf0.001"
    bounds = {"AMT_INCOME_TOTAL": (0, 150_000)}
    kept = credit_jobs.application_drop_outliers(spark, folder, bounds)
    made = credit_jobs.credit_features_round0(spark, folder, bounds)
    train = made.where("split = 'train'")
    assert 0 < train.count() == kept.count()
    assert train.agg(F.max("AMT_INCOME_TOTAL")).first()[0] <= 150_000
    assert made.where("split = 'test'").agg(F.max("AMT_INCOME_TOTAL")).first()[0] > 150_000


def test_stored_model_fills_a_template(spark, data_root, tmp_path):
    folder, template = f"{data_root}/sf0.01", str(tmp_path / "template")
    stored = credit_jobs.model_stage(spark, folder, credit_jobs.MAIN_MODEL).path
    applicants = credit_jobs.credit_features_round1(spark, folder).where("split = 'test'")
    applicants.select("SK_ID_CURR", F.lit(0.5).alias("TARGET")).orderBy(F.desc("SK_ID_CURR")).write.csv(template, header=True)
    first, again = (
        credit_jobs.score_applicants(spark, stored, rows, template).orderBy("row_no").collect()
        for rows in (applicants, applicants.orderBy("SK_ID_CURR"))
    )
    assert first == again
    ids = [r["SK_ID_CURR"] for r in first]
    assert ids == sorted(ids, reverse=True)
    predicted = {r["SK_ID_CURR"]: r["TARGET"] for r in credit_jobs.credit_train_predict(spark, folder).collect()}
    assert {r["SK_ID_CURR"]: r["TARGET"] for r in first} == predicted


def test_training_means(spark):
    rows = spark.createDataFrame([(1, None, None), (4, 2.5, None)], "a int, `b c` double, empty double")
    assert training_means(rows, ["b c", "a", "empty"]) == {"b c": 2.5, "a": 2.5, "empty": 0.0}
    assert training_means(rows.limit(0), ["a"]) == {"a": 0.0}


def test_risk_bands(spark, data_root):
    draw = random.Random(2)
    rows = [(i, int(draw.random() < 0.2), round(draw.random(), 1)) for i in range(123)]
    found = credit_jobs.risk_bands(spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, score double")).orderBy("band").collect()
    ordered, at, seen = sorted(rows, key=lambda r: (-r[2], r[0])), 0, 0
    for band, r in enumerate(found, 1):
        own = ordered[at : at + 12 + (band <= 3)]
        at, seen = at + len(own), seen + sum(t for _, t, _ in own)
        assert (r["band"], r["applicants"], r["defaults"]) == (band, len(own), sum(t for _, t, _ in own))
        assert (r["min_score"], r["max_score"]) == (own[-1][2], own[0][2])
        assert abs(r["captured"] - seen / sum(t for _, t, _ in rows)) < 1e-12
    assert at == len(rows)
    bands = credit_jobs.credit_risk_bands(spark, f"{data_root}/sf0.01").collect()
    assert sum(r["applicants"] for r in bands) == spark.read.parquet(f"{data_root}/sf0.01/application_train.parquet").count()


@pytest.mark.parametrize("kind", ["rf_classifier", "logistic"])
def test_classifiers_score_rows_in_a_session_that_observes(spark, kind):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    rows = spark.range(60).select((F.col("id") % 2).alias("x"), (F.col("id") % 2).alias("y"), (F.col("id") % 3).alias("fold"))
    held, _ = cross_validated_scores(prepare(rows, ["x"], "y", {"x": 0.0}, ["fold"]), "fold", ModelSpec(kind, kind, {}), range(3))
    assert all((r["_score"] > 0.5) == (r["_label"] == 1) for r in held.collect()) and held.count() == 60
