"""Declared inputs: columns by name, rows that don't fit, missing numbers, and settings kept as given."""

import pytest
from pyspark.sql import functions as F

from tallyframe.plans.credit import attach_features, loan_counts
from tallyframe.plans.value_jobs import chosen_settings
from tallyframe.sources.tables import CREDIT_SCHEMAS, load_declared, read_table
from tallyframe.streaming.installments import latest_totals, run_stream_rollup


def test_csv_columns_are_found_by_header_name(spark, tmp_path):
    (tmp_path / "t.csv").write_text("b,extra,a\n1.5,x,7\n,y,8\nword,z,9\n")
    rows = read_table(spark, str(tmp_path / "t.csv"), "a long, b double").orderBy("a").collect()
    assert [(r["a"], r["b"]) for r in rows] == [(7, 1.5), (8, None), (9, None)]


def test_quarantined_rows_keep_their_stored_values(spark):
    stored = spark.createDataFrame([("1", "2.5"), ("2", "many"), (None, "3")], "k string, x string")
    good, bad = load_declared(stored, "k long, x double", key="k")
    assert [tuple(r) for r in good.collect()] == [(1, 2.5)]
    assert sorted(map(tuple, bad.collect()), key=str) == [("2", "many"), (None, "3")]


def test_streamed_nan_counts_as_missing(spark, tmp_path):
    nan = float("nan")
    rows = [(1, 9, 0.0, 1, -10.0, nan, 50.0, nan), (2, 9, 0.0, 1, -10.0, -8.0, 50.0, 60.0)]
    names = [part.split()[0] for part in CREDIT_SCHEMAS["installments_payments"].split(",")]
    values = dict(zip(["SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
                       "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT"], range(8)))
    table = spark.createDataFrame([tuple(r[values[n]] for n in names) for r in rows], CREDIT_SCHEMAS["installments_payments"])
    table.write.parquet(str(tmp_path / "in"))
    run_stream_rollup(spark, str(tmp_path / "in"), str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    total = latest_totals(spark, str(tmp_path / "out")).first()
    assert (total["rows"], total["late_payments"], total["paid_over_sum"]) == (2, 1, 10.0)


def test_chosen_settings_keep_their_types():
    grid = [{"stepSize": 1e-05, "featureSubsetStrategy": "sqrt"}, {"stepSize": 0.1, "featureSubsetStrategy": "all"}]
    assert chosen_settings(grid, {"stepSize": "1e-05", "featureSubsetStrategy": "sqrt"}) == grid[0]


def test_join_error_names_the_split_that_repeats_a_key(spark):
    left = spark.createDataFrame([(1, "train"), (2, "test"), (2, "test")], "SK_ID_CURR long, split string")
    right = spark.createDataFrame([(1, 1.0)], "SK_ID_CURR long, x double")
    with pytest.raises(Exception, match="side test repeats key 2"):
        attach_features(left, {"features": right}).collect()


def test_loans_are_counted_exactly_for_a_hot_applicant(spark):
    hot = spark.range(20_000).select(F.lit(1).cast("long").alias("SK_ID_CURR"), (F.col("id") % 7_001).alias("SK_ID_PREV"))
    rest = spark.createDataFrame([(2, None), (1, 3), (1, 9_000)], "SK_ID_CURR long, SK_ID_PREV long")
    assert {r[0]: r[1] for r in loan_counts({"a": hot, "b": rest}).collect()} == {1: 7_002, 2: 0}
