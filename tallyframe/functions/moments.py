"""Aggregate expressions for distribution profiles: moments, quantiles and their missing-value rules.

Each builder returns one aggregate as SQL text (and, through `stat`, as a Column) for use inside
a single grouped aggregation, so a whole profile costs one shuffle with map-side partial
aggregation. SQL text lets a profile of hundreds of statistics be planned with one call (see
`grouped`). `scope` restricts a statistic to the rows where a boolean SQL condition holds (for
example "one of the last k rows").

Missing-value rules:

- ``sum`` of only missing values is 0; other statistics are NULL.
- ``std`` and ``var`` are sample forms, NULL below two values.
- ``skew`` is the sample-corrected skewness: population skewness times sqrt(n(n-1))/(n-2), NULL for
  fewer than three values and 0 when all values are equal.
- ``skew_pop`` and ``kurt`` are population skewness and excess kurtosis, NULL on constant input.
- ``kurt``, ``iqr`` and ``skew_pop`` (the "strict" statistics) are NULL if any row in scope is
  missing, like numerical routines that propagate NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import quote

STRICT = {"kurt", "iqr", "skew_pop"}


def stat_sql(x: str, name: str, scope: str | None = None, strict_nulls: bool | None = None) -> str:
    """SQL for one named statistic of the SQL expression `x` over the rows in scope."""
    v = f"CAST({x} AS DOUBLE)" if scope is None else f"CASE WHEN {scope} THEN CAST({x} AS DOUBLE) END"
    rows = "count(1)" if scope is None else f"count_if({scope})"
    n = f"count({v})"
    if name == "sum":
        out = f"coalesce(sum({v}), 0D)"
    elif name == "mean":
        out = f"avg({v})"
    elif name in ("max", "min"):
        out = f"{name}({v})"
    elif name == "std":
        out = f"stddev_samp({v})"
    elif name == "var":
        out = f"var_samp({v})"
    elif name == "count":
        out = f"CAST({n} AS DOUBLE)"
    elif name == "size":
        out = f"CAST({rows} AS DOUBLE)"
    elif name == "median":
        out = f"percentile({v}, 0.5)"
    elif name == "iqr":
        out = f"percentile({v}, 0.75) - percentile({v}, 0.25)"
    elif name == "skew":
        out = (f"CASE WHEN {n} < 3 THEN NULL WHEN max({v}) = min({v}) THEN 0D "
               f"ELSE skewness({v}) * sqrt({n} * ({n} - 1)) / ({n} - 2) END")
    elif name == "skew_pop":
        out = f"CASE WHEN max({v}) = min({v}) THEN NULL ELSE skewness({v}) END"
    elif name == "kurt":
        out = f"CASE WHEN max({v}) = min({v}) THEN NULL ELSE kurtosis({v}) END"
    else:
        raise ValueError(f"unknown statistic {name!r}")
    strict = (name in STRICT) if strict_nulls is None else strict_nulls
    if strict:
        out = f"CASE WHEN {n} = {rows} THEN {out} END"
    return f"CAST({out} AS DOUBLE)"


def stat(x: Column | str, name: str, scope: str | None = None, strict_nulls: bool | None = None) -> Column:
    """One named statistic as an aggregate Column; `x` is a column name or a Column."""
    if isinstance(x, str):
        return F.expr(stat_sql(quote(x), name, scope, strict_nulls))
    return _column_stat(x, name, scope, strict_nulls)


def _column_stat(x: Column, name: str, scope: str | None, strict_nulls: bool | None) -> Column:
    """`stat` for a Column argument, built from Column operations."""
    v = x.cast("double") if scope is None else F.when(F.expr(scope), x.cast("double"))
    rows = F.count(F.lit(1)) if scope is None else F.count_if(F.expr(scope))
    n = F.count(v)
    simple = {
        "sum": lambda: F.coalesce(F.sum(v), F.lit(0.0)),
        "mean": lambda: F.avg(v),
        "max": lambda: F.max(v),
        "min": lambda: F.min(v),
        "std": lambda: F.stddev_samp(v),
        "var": lambda: F.var_samp(v),
        "count": lambda: n.cast("double"),
        "size": lambda: rows.cast("double"),
    }
    if name not in simple:
        raise ValueError(f"statistic {name!r} needs a column name")
    out = simple[name]()
    if (name in STRICT) if strict_nulls is None else strict_nulls:
        out = F.when(n == rows, out)
    return out.cast("double")


def slope_sql(y: str, rank: str, scope: str | None = None) -> str:
    """SQL: least-squares slope of y on x = rank - 1 (x = 0 for the newest row).

    A positive slope means the value has fallen over time. NULL if any y in scope is missing;
    0 for a single row.
    """
    v = f"CAST({y} AS DOUBLE)" if scope is None else f"CASE WHEN {scope} THEN CAST({y} AS DOUBLE) END"
    x = f"CAST({rank} - 1 AS DOUBLE)" if scope is None else f"CASE WHEN {scope} THEN CAST({rank} - 1 AS DOUBLE) END"
    rows = "count(1)" if scope is None else f"count_if({scope})"
    return (f"CAST(CASE WHEN count({v}) <> {rows} THEN NULL WHEN {rows} = 1 THEN 0D "
            f"ELSE regr_slope({v}, {x}) END AS DOUBLE)")


def grouped(df: DataFrame, keys: Sequence[str], aggregates: Sequence[str]) -> DataFrame:
    """One GROUP BY over `df` with aggregates given as SQL text (`expr AS name`), planned in one call."""
    key_sql = ", ".join(quote(k) for k in keys)
    select = ", ".join([key_sql, *aggregates]) if keys else ", ".join(aggregates)
    group = f" GROUP BY {key_sql}" if keys else ""
    return df.sparkSession.sql(f"SELECT {select} FROM {{t}}{group}", t=df)


def project(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """A projection given as SQL text, planned in one call however many columns it has."""
    return df.sparkSession.sql(f"SELECT {', '.join(expressions)} FROM {{t}}", t=df)
