"""Restartable stages, exactly-once stream totals, and the feature-table upsert."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyframe.plans import credit as C
from tallyframe.operators.aggregate import rollup
from tallyframe.operators.states import merge_states, rollup_from_state, rollup_state
from tallyframe.plans.upsert import rollup_states, upsert_round0
from tallyframe.sources.stages import WIDE_COLUMNS, StageStore
from tallyframe.sources.tables import HISTORY_TABLES
from tallyframe.streaming.installments import latest_totals, payment_totals, run_stream_rollup


def test_stage_reused_after_completion(spark):
    store = StageStore(spark, tempfile.mkdtemp(prefix="stages-"))
    calls = []

    def build():
        calls.append(1)
        return spark.range(10)

    first = store.run("demo", "fp1", build)
    second = store.run("demo", "fp1", build)
    assert (first.reused, second.reused, first.rows, second.path) == (False, True, 10, first.path)
    assert len(calls) == 1
    third = store.run("demo", "fp2", build)
    assert not third.reused and third.path != first.path


def test_wide_tables_are_written_without_dictionaries(spark, tmp_path):
    """Looking up each value of hundreds of columns took most of the time of writing them."""
    wide = spark.range(50).selectExpr("id", *[f"CAST(id % {i + 2} AS DOUBLE) AS c{i}" for i in range(WIDE_COLUMNS)])
    store = StageStore(spark, str(tmp_path))
    paths = [store.run("one", "fp", lambda: wide).path, f"{store.write_many('many', 'fp', lambda: {'wide': wide}).path}/wide"]
    for path in paths:
        assert sorted(spark.read.parquet(path).collect()) == sorted(wide.collect())
        groups = [f.metadata.row_group(g) for f in pq.ParquetDataset(path).fragments for g in range(f.metadata.num_row_groups)]
        assert not any("DICTIONARY" in e for g in groups for c in range(g.num_columns) for e in g.column(c).encodings)


def _land(part, staging, landing, name):
    """Write one arriving file: stage it, then move the finished file into the landing folder."""
    out = os.path.join(staging, name)
    part.coalesce(1).write.parquet(out)
    (data_file,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
    os.rename(os.path.join(out, data_file), os.path.join(landing, f"{name}.parquet"))


def test_stream_totals_exactly_once_after_restart(spark, data_root):
    source = spark.read.parquet(f"{data_root}/odd/installments_payments.parquet")
    staging = tempfile.mkdtemp(prefix="staging-")
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    parts = source.randomSplit([0.5, 0.3, 0.2], seed=5)
    _land(parts[0], staging, landing, "a0")
    run_stream_rollup(spark, landing, f"{work}/checkpoint", f"{work}/out", max_files_per_trigger=1)
    # A restart over the same files adds nothing; then two more files arrive.
    run_stream_rollup(spark, landing, f"{work}/checkpoint", f"{work}/out", max_files_per_trigger=1)
    _land(parts[1], staging, landing, "a1")
    _land(parts[2], staging, landing, "a2")
    run_stream_rollup(spark, landing, f"{work}/checkpoint", f"{work}/out", max_files_per_trigger=1)
    got = {r["SK_ID_CURR"]: r.asDict() for r in latest_totals(spark, f"{work}/out").collect()}
    want = {r["SK_ID_CURR"]: r.asDict() for r in payment_totals(source.where(F.col("SK_ID_CURR").isNotNull())).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g["rows"], g["late_payments"]) == (w["rows"], w["late_payments"])
        assert abs(g["paid_over_sum"] - w["paid_over_sum"]) < 1e-6 * max(1.0, abs(w["paid_over_sum"]))
        assert g["max_days_late"] == w["max_days_late"]


def test_upsert_equals_full_recompute(spark, data_root):
    d = f"{data_root}/sf0.01"
    hist = {n: C.history(spark, d, n) for n in HISTORY_TABLES}
    early = {n: df.where(F.xxhash64(*df.columns) % 10 != 0) for n, df in hist.items()}
    late = {n: df.where(F.xxhash64(*df.columns) % 10 == 0) for n, df in hist.items()}
    apps = C.applications(spark, d)
    existing = C.round0_features(spark, d, apps, early)
    states = rollup_states(late, rollup_states(early))
    merged = upsert_round0(existing, states, late, hist["bureau"], hist["credit_card_balance"])
    full = C.round0_features(spark, d, apps, hist)
    prefixes = ("bureau_", "credit_card_", "cc_", "inst_", "pos_", "prev_")
    cols = ["SK_ID_CURR", "split", *[c for c in full.columns if c.startswith(prefixes)]]
    assert len(cols) > 200
    a, b = (sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: r[:2]) for df in (merged, full))
    assert len(a) == len(b) == apps.count()
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        for u, v in zip(x[2:], y[2:]):
            assert (u is None and v is None) or abs(u - v) <= 1e-6 * max(1.0, abs(v))


def test_states_of_parts_give_the_rollup_of_all(spark):
    rows = [("a", 1.0, "x"), ("a", 1e9 + 1, None), ("a", 1e9 + 2, "y"), ("b", None, "x"), ("c", 5.0, None), ("b", None, None), ("a", 1e9, "z")]
    parts = [spark.createDataFrame(rows[i:j], "k string, v double, t string") for i, j in ((0, 3), (3, 5), (5, 7))]
    state = None
    for part in parts:
        new = rollup_state(part, ["k"], ["v"], ["t"])
        state = merge_states(state, new, ["k"]) if state else new
    found = {r["k"]: r for r in rollup_from_state(state, ["k"], ["v"]).collect()}
    whole = rollup(spark.createDataFrame(rows, "k string, v double, t string"), ["k"], ["v"])
    for r in whole.collect():
        assert all(found[r["k"]][c] == r[c] or abs(found[r["k"]][c] - r[c]) <= 1e-12 * abs(r[c]) for c in whole.columns[1:])
    assert {r["k"]: (r["_size"], r["t"]) for r in state.collect()} == {"a": (4, 3), "b": (2, 1), "c": (1, 0)}
