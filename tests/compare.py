"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "application_train", "application_test", "bureau", "previous_application", "credit_card_balance",
    "pos_cash_balance", "installments_payments", "value_train", "value_test", "column_groups",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-7, abs_tol: float = 1e-7) -> None:
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (sorted(got.columns), sorted(expected.columns))
    cols = list(expected.columns)
    assert len(got) == len(expected), f"rows: got {len(got)}, expected {len(expected)}"
    floats = [c for c in cols if pd.api.types.is_float_dtype(expected[c]) or pd.api.types.is_float_dtype(got[c])]
    keys = [c for c in cols if c not in floats]
    g = [tuple(_norm(x) for x in row) for row in got[cols].itertuples(index=False)]
    e = [tuple(_norm(x) for x in row) for row in expected[cols].itertuples(index=False)]
    idx = [cols.index(k) for k in keys]

    def sort_key(r):
        return tuple((r[i] is None, str(r[i])) for i in idx) + tuple(
            (r[i] is None, round(r[i], 6) if isinstance(r[i], float) else 0) for i in range(len(cols)) if i not in idx
        )

    g.sort(key=sort_key)
    e.sort(key=sort_key)
    for a, b in zip(g, e):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, a, b)
            else:
                if x != y and not (x is not None and y is not None and str(x) == str(y)):
                    raise AssertionError((c, a, b))


SQL_DIR = Path(__file__).resolve().parent.parent / "tallyframe" / "plans" / "sql"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
