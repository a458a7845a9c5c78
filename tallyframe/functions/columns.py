"""Column-level building blocks: placeholders, ratios, flags and small arithmetic helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sentinel_to_null(c: ColumnOrName, value) -> Column:
    """NULL where the column holds a placeholder value (for example 365243 or 'XNA')."""
    return F.nullif(col(c), F.lit(value))


def sentinels_to_null(df: DataFrame, sentinels: Mapping[str, object]) -> DataFrame:
    return df.withColumns({name: sentinel_to_null(name, value) for name, value in sentinels.items()})


def zeros_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Zero means absent in sparse matrices: NULL every zero of the listed columns in one projection."""
    wanted = set(columns)
    exprs = [f"nullif({quote(c)}, 0) AS {quote(c)}" if c in wanted else quote(c) for c in df.columns]
    return df.sparkSession.sql(f"SELECT {', '.join(exprs)} FROM {{t}}", t=df)


def safe_ratio(num: ColumnOrName, den: ColumnOrName, offset: float = 0.0) -> Column:
    """num / (den + offset); NULL when either side is NULL or the divisor is 0."""
    d = col(den).cast("double")
    if offset:
        d = d + F.lit(float(offset))
    return F.try_divide(col(num).cast("double"), F.nullif(d, F.lit(0.0)))


def flag(pred: Column) -> Column:
    """0/1 integer indicator; a NULL comparison gives 0, as a boolean mask cast to int does."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0)).cast("int")


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Sum of weight * column; NULL if any input is NULL (no normalisation)."""
    total = None
    for name, w in weights.items():
        term = F.col(name).cast("double") * F.lit(float(w))
        total = term if total is None else total + term
    return total


def outside_bounds(bounds: Mapping[str, tuple[float | None, float | None]]) -> Column:
    """Names of the columns whose value lies outside its inclusive [low, high].

    Either bound may be None; a NULL value is never outside.
    """
    return F.array_compact(F.array(*[
        F.when((F.col(quote(c)) < F.lit(low)) | (F.col(quote(c)) > F.lit(high)), F.lit(c)) for c, (low, high) in bounds.items()
    ]))


def drop_outliers(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """The rows that have no value outside its bounds."""
    return df.where(F.size(outside_bounds(bounds)) == 0)
