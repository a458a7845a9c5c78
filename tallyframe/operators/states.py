"""Rollups that can be continued: what new rows add to an aggregate, without the rows before them.

A state holds, for every key and column, the number of values, their sum, extremes and summed squared
deviations. States of disjoint rows merge exactly in all but the last digits, and a merged state gives
the same rollup as all rows together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyframe.functions.columns import quote
from tallyframe.functions.moments import grouped, project


def rollup_state(df: DataFrame, keys: Sequence[str], columns: Sequence[str], counted: Sequence[str] = ()) -> DataFrame:
    """One row per key: the number of rows (`_size`), a struct for each of `columns`, and the number of
    non-null values of each of `counted`."""
    aggs = ["count(1) AS _size", *[f"count({quote(c)}) AS {quote(c)}" for c in counted]]
    for c in columns:
        v = f"CAST({quote(c)} AS DOUBLE)"
        aggs.append(
            f"named_struct('n', count({v}), 'sum', coalesce(sum({v}), 0D), 'low', min({v}), 'high', max({v}), "
            f"'squares', coalesce(var_pop({v}) * count({v}), 0D)) AS {quote(c)}"
        )
    return grouped(df, keys, aggs)


def merge_states(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The states of all rows behind either table; both hold each key once and have equal columns."""
    cells = [quote(k) for k in keys]
    for c, kind in old.dtypes:
        if c in keys:
            continue
        a, b = f"a.{quote(c)}", f"b.{quote(c)}"
        if not kind.startswith("struct"):
            cells.append(f"coalesce({a}, 0L) + coalesce({b}, 0L) AS {quote(c)}")
            continue
        n, total, squares = (f"coalesce({a}.{x}, {zero}) + coalesce({b}.{x}, {zero})" for x, zero in (("n", "0L"), ("sum", "0D"), ("squares", "0D")))
        # Two means apart add to the deviations from the common mean.
        apart = f"pow({a}.sum / {a}.n - {b}.sum / {b}.n, 2) * {a}.n * {b}.n / ({a}.n + {b}.n)"
        cells.append(
            f"named_struct('n', {n}, 'sum', {total}, 'low', least({a}.low, {b}.low), 'high', greatest({a}.high, {b}.high), "
            f"'squares', {squares} + CASE WHEN {a}.n > 0 AND {b}.n > 0 THEN {apart} ELSE 0D END) AS {quote(c)}"
        )
    return old.alias("a").join(new.alias("b"), list(keys), "full").selectExpr(*cells)


def rollup_from_state(state: DataFrame, keys: Sequence[str], columns: Sequence[str], prefix: str = "") -> DataFrame:
    """The columns of `aggregate.rollup`: mean, min, max, sum and sample variance of each column."""

    def cell(c: str) -> dict[str, str]:
        s = quote(c)
        return {
            "mean": f"CASE WHEN {s}.n > 0 THEN {s}.sum / {s}.n END",
            "min": f"{s}.low",
            "max": f"{s}.high",
            "sum": f"{s}.sum",
            "var": f"CASE WHEN {s}.n > 1 THEN {s}.squares / ({s}.n - 1) END",
        }

    return project(state, [*[quote(k) for k in keys], *[f"{sql} AS {quote(f'{prefix}{fn}_{c}')}" for c in columns for fn, sql in cell(c).items()]])
