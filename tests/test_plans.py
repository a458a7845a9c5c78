"""Plan shape: partial top-k before the shuffle, no Python in built-in operators, checked joins."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyframe.plans import credit as C
from tallyframe.plans import credit_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_recent_windows_limit_rows_before_shuffle(spark, data_root):
    df = C.installments_trend_table(C.history(spark, f"{data_root}/sf0.01", "installments_payments"))
    text = plan_text(df)
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", ["bureau_rollup", "installments_history_profile", "credit_card_features", "previous_application_recent"])
def test_no_python_in_feature_jobs(spark, data_root, name):
    text = plan_text(getattr(credit_jobs, name)(spark, f"{data_root}/sf0.01"))
    assert "Python" not in text and "ArrowEval" not in text


def test_repeated_key_refuses_join(spark):
    left = spark.createDataFrame([(1, "train"), (2, "train")], "SK_ID_CURR long, split string")
    feats = spark.createDataFrame([(1, 1.0), (1, 2.0)], "SK_ID_CURR long, f double")
    with pytest.raises(PySparkException, match="features"):
        C.attach_features(left, {"features": feats}).collect()


def test_orphan_history_rows_are_ignored_and_rows_kept(spark, data_root):
    d = f"{data_root}/odd"
    out = credit_jobs.attach_history_features(spark, d)
    apps = C.applications(spark, d)
    assert out.count() == apps.count()
    assert out.where(F.col("bureau_size").isNull()).count() > 0


def test_whole_history_quartiles_do_not_buffer_rows(spark, data_root):
    df = C.installments_profile_table(C.history(spark, f"{data_root}/sf0.01", "installments_payments"))
    text = plan_text(df)
    assert "percentile(" not in text


def test_shift_matching_is_hash_aggregated_without_pairs(spark, data_root):
    from tallyframe.plans import value as V
    from tallyframe.plans import value_jobs

    d = f"{data_root}/sf0.01"
    m = V.all_matches(value_jobs.stacked(spark, d), value_jobs.groups(spark, d))
    text = plan_text(m)
    assert "SortAggregate" not in text and "CartesianProduct" not in text and "NestedLoop" not in text


def test_applicants_are_not_shuffled_by_category_or_column(spark, data_root):
    """As with large tables, for which Spark plans no broadcast by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (credit_jobs.application_group_stats, credit_jobs.feature_histograms, credit_jobs.train_test_distribution_compare):
            text = plan_text(job(spark, f"{data_root}/sf0.001"))
            assert "BroadcastHashJoin" in text
        stats = plan_text(credit_jobs.application_group_stats(spark, f"{data_root}/sf0.001"))
        assert "hashpartitioning" not in stats and "SortMergeJoin" not in stats
        assert "SortMergeJoin" not in plan_text(credit_jobs.feature_histograms(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
