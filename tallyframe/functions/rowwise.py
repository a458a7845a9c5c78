"""Statistics across the cells of one row, built from higher-order array functions.

All of these stay inside the JVM: the row's cells become one array, and `filter`, `aggregate`
and `array_sort` reduce it. No Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.columns import quote


def cells(columns: Sequence[str]) -> Column:
    """The row's cells as array<double>; an empty selection gives an empty array."""
    if not columns:
        return F.array().cast("array<double>")
    return F.expr("array(" + ", ".join(f"CAST({quote(c)} AS DOUBLE)" for c in columns) + ")")


def present(arr: Column) -> Column:
    """Non-null cells."""
    return F.filter(arr, lambda x: x.isNotNull())


def nonzero(arr: Column) -> Column:
    """Non-null, non-zero cells."""
    return F.filter(arr, lambda x: x.isNotNull() & (x != 0))


def array_sum(arr: Column) -> Column:
    """Sum of the non-null cells; 0 for none."""
    return F.aggregate(present(arr), F.lit(0.0), lambda acc, x: acc + x)


def array_mean(arr: Column) -> Column:
    """Mean of the non-null cells; NULL for none."""
    p = present(arr)
    return F.when(F.size(p) > 0, F.aggregate(p, F.lit(0.0), lambda acc, x: acc + x) / F.size(p))


def array_min(arr: Column) -> Column:
    return F.array_min(present(arr))


def array_max(arr: Column) -> Column:
    return F.array_max(present(arr))


def array_median(arr: Column) -> Column:
    """Median of the non-null cells (mean of the two middle values for an even count); NULL for none."""
    s = F.array_sort(present(arr))
    n = F.size(s)
    lo = F.get(s, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(s, F.floor(n / 2).cast("int"))
    return F.when(n > 0, (lo + hi) / 2)


def zero_count(arr: Column) -> Column:
    """Number of cells equal to 0, as a double."""
    return F.size(F.filter(arr, lambda x: x == 0)).cast("double")


def nonzero_log_mean(arr: Column) -> Column:
    """expm1(mean(log1p(x))) over the non-zero, non-null cells; NULL if there are none."""
    nz = nonzero(arr)
    logs = F.transform(nz, lambda x: F.log1p(x))
    return F.when(
        F.size(nz) > 0,
        F.expm1(F.aggregate(logs, F.lit(0.0), lambda acc, x: acc + x) / F.size(nz)),
    )


def row_stats(columns: Sequence[str], prefix: str = "") -> dict[str, Column]:
    """The value workload's seven row statistics over the listed columns."""
    arr = cells(columns)
    nz = nonzero(arr)
    return {
        f"{prefix}nz_mean": array_mean(nz),
        f"{prefix}nz_max": F.array_max(nz),
        f"{prefix}nz_min": F.array_min(nz),
        f"{prefix}ez": zero_count(arr),
        f"{prefix}mean": array_mean(arr),
        f"{prefix}max": array_max(arr),
        f"{prefix}min": array_min(arr),
    }
