"""Declared-schema loading: NaN becomes NULL, keyless or unparseable rows are quarantined."""

import math
import tempfile
from tallyframe.sources.tables import load_declared, read_with_position


def test_quarantine_and_nan(spark):
    # Made-up rows: one good, one with an unparseable amount, one without a key, one NaN amount.
    raw = spark.createDataFrame(
        [(1, "10.5", float("nan")), (2, "abc", 1.0), (None, "3", 2.0), (4, None, float("nan"))],
        "SK_ID_CURR long, AMT_A string, AMT_B double",
    )
    loaded, bad = load_declared(raw, "SK_ID_CURR bigint, AMT_A double, AMT_B double")
    good = {r["SK_ID_CURR"]: (r["AMT_A"], r["AMT_B"]) for r in loaded.collect()}
    assert good == {1: (10.5, None), 4: (None, None)}
    assert sorted((r["SK_ID_CURR"] is None, r["AMT_A"]) for r in bad.collect()) == [(False, "abc"), (True, "3")]


def test_positions_follow_file_and_row_order(spark):
    path = tempfile.mkdtemp(prefix="positions-") + "/t"
    spark.range(0, 25, numPartitions=3).selectExpr("id AS k", "id * 2 AS v").write.parquet(path)
    rows = read_with_position(spark, path).collect()
    by_pos = sorted((r["position"], r["k"]) for r in rows)
    assert [p for p, _ in by_pos] == list(range(25))
    assert [k for _, k in by_pos] == list(range(25))
    assert not any(isinstance(r["v"], float) and math.isnan(r["v"]) for r in rows)
