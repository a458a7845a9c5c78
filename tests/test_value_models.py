"""The value models on a made-up matrix whose columns carry the target, large enough for the usual screens."""

import random

import pytest
from pyspark.sql import functions as F
from tallyframe.plans import value, value_jobs

ROWS = 6000
NAMES = [f"v_{i:09x}" for i in range(8)]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Two columns that often equal the target and else lie below it, their copy, a constant, and noise."""
    draw, rows = random.Random(9), []
    for i in range(ROWS):
        target = 1000.0 * draw.randint(1, 10_000)
        first, second = (target if draw.random() < 0.5 else draw.choice([0.0, target * draw.random()]) for _ in range(2))
        noise = [draw.choice([0.0, 1e9 * draw.random()]) for _ in range(3)]
        # Only the last third tells these two apart.
        late = first if i < 2 * ROWS // 3 else 0.0
        rows.append((f"{i:09x}", target, first, second, first, 7.0, late, *noise))
    folder = str(tmp_path_factory.mktemp("planted"))
    schema = "ID string, target double, " + ", ".join(f"{c} double" for c in NAMES)
    train = spark.createDataFrame(rows, schema).coalesce(1)
    train.write.parquet(f"{folder}/value_train.parquet")
    train.drop("target").limit(500).write.parquet(f"{folder}/value_test.parquet")
    return folder


def spread(spark, folder):
    return spark.read.parquet(f"{folder}/value_train.parquet").agg(F.var_pop(F.log1p("target"))).first()[0]


def test_regressors_beat_the_mean(spark, planted):
    kept = value_jobs.target_match_screen(spark, planted).where("kept").collect()
    assert {r["column"] for r in kept} == {NAMES[0], NAMES[1], NAMES[4]}
    scores = {r["fold"]: r["neg_mse"] for r in value_jobs.value_cv_score(spark, planted).collect()}
    assert set(scores) == {None, 0, 1, 2} and scores[None] > -0.5 * spread(spark, planted)
    board = value_jobs.value_baseline_compare(spark, planted).collect()
    assert len(board) == 2 and all(r["mean_neg_mse"] > -0.5 * spread(spark, planted) for r in board)
    predicted = value_jobs.value_train_predict(spark, planted).collect()
    assert len({r["ID"] for r in predicted}) == 500 and all(r["target"] > 0 for r in predicted)


def test_screens_without_a_fold_equal_screening_the_other_rows(spark, planted):
    found = value_jobs.value_cv_fold_screens(spark, planted).collect()
    train = value.contiguous_folds(value.read_split(spark, planted, "train"))
    for fold in range(3):
        alone = value.fit_screens(train.where(F.col("fold") != fold).drop("fold"))
        rows = [tuple(r)[1:5] for r in found if r["fold"] == fold and r["column"]]
        assert sorted(rows) == sorted(alone.target_stats)
        assert (NAMES[4] in alone.duplicates) == (fold == 2)
    errors = {r["fold"]: r["neg_mse"] for r in found if not r["column"]}
    assert set(errors) == {None, 0, 1, 2}
    assert abs(errors[None] - sum(errors[f] for f in range(3)) / 3) < 1e-12
    assert errors[None] > -0.5 * spread(spark, planted)


def test_held_out_rows_never_change_their_own_screens(spark, planted):
    train = value.contiguous_folds(value.read_split(spark, planted, "train"))
    changed = train.withColumns({c: F.when(F.col("fold") == 1, F.col("target")).otherwise(F.col(c)) for c in NAMES})
    before, after = value.fold_screens(train), value.fold_screens(changed)
    assert before[1] == after[1] and before[0] != after[0]
