"""Operators against small hand-computed examples, including missing values and repeated keys."""

import math

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import rowwise
from tallyframe.functions.columns import drop_outliers, outside_bounds
from tallyframe.functions.moments import grouped, slope_sql, stat_sql
from tallyframe.operators.aggregate import exact_quantiles, exact_quantiles_many, nested_aggregate
from tallyframe.operators.joins import GroupRecipe, group_stats
from tallyframe.operators.ordering import assign_contiguous_folds, assign_stratified_folds, periodic_flags, prefix_sums, rank_within

PROFILE = ("sum", "var", "median", "iqr", "skew", "skew_pop", "kurt")

# Values listed newest first (rank 1 = newest) and the expected statistics.
CASES = {
    "k1": ([1, 2, 4, 9], dict(sum=16, var=12.666667, median=3, iqr=3.5, skew=1.330938, skew_pop=0.768417, kurt=-1, trend=2.6)),
    "k2": ([2, 2, 2], dict(sum=6, var=0, median=2, iqr=0, skew=0, skew_pop=None, kurt=None, trend=0)),
    "k3": ([2], dict(sum=2, var=None, median=2, iqr=0, skew=None, skew_pop=None, kurt=None, trend=0)),
    "k4": ([1, None, 3], dict(sum=4, var=2, median=2, iqr=None, skew=None, skew_pop=None, kurt=None, trend=None)),
    "k5": ([None, None], dict(sum=0, var=None, median=None, iqr=None, skew=None, skew_pop=None, kurt=None, trend=None)),
}


def close(a, b, tol=1e-5):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)


def test_profile_statistics_and_trend(spark):
    rows = [(k, i + 1, None if v is None else float(v)) for k, (vals, _) in CASES.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k string, rank int, x double")
    aggs = [f"{stat_sql('x', s)} AS {s}" for s in PROFILE] + [f"{slope_sql('x', 'rank')} AS trend"]
    got = {r["k"]: r.asDict() for r in grouped(df, ["k"], aggs).collect()}
    for k, (_, expected) in CASES.items():
        for name, value in expected.items():
            assert close(got[k][name], value), (k, name, got[k][name], value)


def test_exact_quantiles_match_interpolated_percentiles(spark):
    rows = [(k, None if v is None else float(v)) for k, (vals, _) in CASES.items() for v in vals]
    df = spark.createDataFrame(rows, "k string, x double")
    q = {r["k"]: r for r in exact_quantiles(df, ["k"], "x", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()}
    assert close(q["k1"]["q2"], 3) and close(q["k1"]["q3"] - q["k1"]["q1"], 3.5)
    assert close(q["k4"]["q2"], 2)
    assert "k5" not in q


def test_exact_quantiles_hot_key_with_repeats(spark):
    values = [float(i % 7) for i in range(5000)] + [100.0]
    df = spark.createDataFrame([("hot", v) for v in values] + [("cold", 1.0)], "k string, x double")
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "x", [0.5, 0.9], ["m", "p90"]).collect()}
    ordered = sorted(values)
    pos = (len(ordered) - 1) * 0.9
    lo, hi = ordered[math.floor(pos)], ordered[math.ceil(pos)]
    assert close(got["hot"]["m"], ordered[(len(ordered) - 1) // 2])
    assert close(got["hot"]["p90"], lo + (hi - lo) * (pos - math.floor(pos)))
    assert close(got["cold"]["m"], 1.0)


@pytest.mark.parametrize("most_values", [1_000_000, 300, 5])
def test_exact_quantiles_of_one_key_with_most_rows(spark, most_values):
    values = [(i * 7919 % 100_003) / 7 for i in range(6000)]
    rows = [("hot", v, -v) for v in values] + [("cold", 1.0, None), ("cold", 4.0, None)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    points = [0.0, 0.25, 0.5, 0.75, 1.0]
    made = exact_quantiles_many(df, ["k"], ["x", "y"], points, lambda c, p: f"{c}{int(p * 100)}", most_values)
    expected = df.groupBy("k").agg(*[F.percentile(c, F.lit(p)).alias(f"{c}{int(p * 100)}") for c in ("x", "y") for p in points])
    wanted = {r["k"]: r for r in expected.collect()}
    got = made.collect()
    assert {r["k"] for r in got} == {"hot", "cold"}
    assert all(close(r[c], wanted[r["k"]][c], 1e-12) for r in got for c in expected.columns[1:])


def test_group_stats_null_key_gets_no_statistic(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0)], "g string, x double")
    out = group_stats(df, [GroupRecipe(("g",), (("x", "mean"),))]).collect()
    means = sorted((r["g"] is None, r["g_mean_x"]) for r in out)
    assert means == [(False, 2.0), (False, 2.0), (True, None)]


def test_group_stats_of_several_key_sets(spark):
    rows = [("s", "a", 1, 1.0), ("s", "a", 2, 3.0), ("s", "b", 1, 8.0), ("t", "a", 1, 100.0), ("s", None, 1, 0.0)]
    df = spark.createDataFrame(rows, "split string, g string, h int, x double")
    recipes = [GroupRecipe(("g",), (("x", "mean"), ("x", "max"))), GroupRecipe(("h",), (("x", "mean"),)), GroupRecipe(("h", "g"), (("x", "sum"),))]
    got = {tuple(r[c] for c in ("split", "g", "h")): tuple(r[n] for q in recipes for n in q.names()) for r in group_stats(df, recipes, ["split"]).collect()}
    assert got == {
        ("s", "a", 1): (2.0, 3.0, 3.0, 1.0),
        ("s", "a", 2): (2.0, 3.0, 3.0, 3.0),
        ("s", "b", 1): (8.0, 8.0, 3.0, 8.0),
        ("t", "a", 1): (100.0, 100.0, 100.0, 100.0),
        ("s", None, 1): (None, None, 3.0, None),
    }


def test_outliers_name_the_columns_at_fault(spark):
    df = spark.createDataFrame([(1, 5.0, 1), (2, 11.0, -1), (3, None, 9), (4, 10.0, None)], "id int, x double, y int")
    bounds = {"x": (0, 10), "y": (0, None)}
    assert [r["id"] for r in drop_outliers(df, bounds).collect()] == [1, 3, 4]
    assert [r[0] for r in df.select(outside_bounds(bounds)).collect()] == [[], ["x", "y"], [], []]


def test_nested_aggregate_sums_per_loan_maxima(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 1, 3.0), (1, 2, 2.0), (1, 2, 5.0)], "c int, loan int, x double")
    out = nested_aggregate(df, ["c"], ["loan"], F.max("x"), F.sum, "total").collect()
    assert out[0]["total"] == 8.0


def test_row_statistics_and_log_mean(spark):
    df = spark.createDataFrame([(0.0, 3.0, 0.0, 8.0)], "w double, x double, y double, z double")
    stats = rowwise.row_stats(["w", "x", "y", "z"])
    r = df.select(*[e.alias(n) for n, e in stats.items()], rowwise.nonzero_log_mean(rowwise.cells(["w", "x", "y", "z"])).alias("lm")).first()
    assert (r["nz_mean"], r["nz_min"], r["nz_max"], r["ez"]) == (5.5, 3.0, 8.0, 2.0)
    assert close(r["lm"], 5.0)


def test_periodic_flags(spark):
    df = spark.range(5).withColumnRenamed("id", "position")
    flags = periodic_flags(F.col("position"), [3])
    assert [r["index3"] for r in df.select("position", flags["index3"].alias("index3")).orderBy("position").collect()] == [0, 1, 0, 0, 1]


def test_contiguous_folds(spark):
    df = spark.range(7).withColumnRenamed("id", "position")
    folds = [r["fold"] for r in assign_contiguous_folds(df, "position", 3).orderBy("position").collect()]
    assert folds == [0, 0, 0, 1, 1, 2, 2]


def test_stratified_folds_balance_classes(spark):
    rows = [(i, 1 if i % 5 == 0 else 0) for i in range(1, 203)]
    df = spark.createDataFrame(rows, "id long, y int")
    out = assign_stratified_folds(df, "y", "id", 6).collect()
    for y in (0, 1):
        ids = sorted(r["id"] for r in rows_of(out, y))
        by_id = {r["id"]: r["fold"] for r in rows_of(out, y)}
        folds = [by_id[i] for i in ids]
        assert folds == sorted(folds)
        counts = [folds.count(f) for f in range(6)]
        assert max(counts) - min(counts) <= 1


def rows_of(rows, y):
    return [r for r in rows if r["y"] == y]


def test_exact_quantiles_many_matches_single(spark):
    rows = [("a", float(i), float(i * i % 11)) for i in range(40)] + [("b", None, 2.0)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    many = {r["k"]: r for r in exact_quantiles_many(df, ["k"], ["x", "y"], [0.25, 0.5], lambda c, p: f"{c}_{int(p * 100)}").collect()}
    for c in ("x", "y"):
        single = {r["k"]: r for r in exact_quantiles(df, ["k"], c, [0.25, 0.5], ["q25", "q50"]).collect()}
        for k, r in single.items():
            assert close(many[k][f"{c}_25"], r["q25"]) and close(many[k][f"{c}_50"], r["q50"])
    assert many["b"]["x_50"] is None and close(many["b"]["y_50"], 2.0)


def test_approx_quantiles_within_rank_bound(spark, data_root):
    import pandas as pd

    from tallyframe.plans import credit as C

    inst = C.history(spark, f"{data_root}/odd", "installments_payments")
    got = {r["SK_ID_CURR"]: r for r in C.approx_payment_quantiles(inst).collect()}
    pdf = inst.select("SK_ID_CURR", (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("late")).toPandas()
    for key, grp in pdf.groupby("SK_ID_CURR"):
        values = sorted(v for v in grp["late"].tolist() if not pd.isna(v))
        row = got[key]
        assert row["n"] == len(values)
        if not values:
            assert row["median"] is None
            continue
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            q = row[name]
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            target = p * len(values)
            assert q in values
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1, (key, name)


def test_running_sums_over_many_ranges(spark):
    rows = [("ab"[i % 7 == 0], float(i * 7919 % 5003), i % 5) for i in range(3000)] + [("a", None, 2), ("c", 1.0, 1)]
    df = spark.createDataFrame(rows, "g string, x double, v long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_sums(df, ["g"], "x", ["v"]).collect()
        ranks = rank_within(df.where("x IS NOT NULL").drop("g"), [], "x").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    totals, expected = {}, {}
    for g, x, v in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1])):
        expected[g, x] = totals.get(g, 0)
        totals[g] = expected[g, x] + v
    assert {(r["g"], r["x"]): r["_before_v"] for r in found} == expected and len(found) == len(rows)
    ordered = sorted(r["x"] for r in ranks)
    assert all(ordered[r["rank"]] == r["x"] for r in ranks) and len({r["rank"] for r in ranks}) == len(ranks)
