"""Grouped aggregation operators: rollups, profiles, two-level aggregates and exact quantiles.

Every operator here emits a single `groupBy().agg()` per key set, so Spark runs one shuffle with
map-side partial aggregation. A key that holds a large share of all rows is therefore reduced on
the map side before it reaches one reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import safe_ratio
from tallyframe.functions.columns import quote
from tallyframe.functions.moments import grouped, stat_sql
from tallyframe.operators.joins import join_small
from tallyframe.operators.profile import to_long
from tallyframe.sources.stages import fresh_path, write_table

# Distinct values of one key that a task ranks to find its quantiles.
RANKED_VALUES = 1_000_000
ROLLUP_FUNCTIONS = ("mean", "min", "max", "sum", "var")


def rollup_sql(
    columns: Sequence[str],
    fns: Sequence[str] = ROLLUP_FUNCTIONS,
    name: Callable[[str, str], str] = lambda fn, c: f"{fn}_{c}",
) -> list[str]:
    """Aggregates (SQL text) for every function x column, named `name(fn, column)`, function-major."""
    return [f"{stat_sql(quote(c), fn)} AS {quote(name(fn, c))}" for fn in fns for c in columns]


def rollup(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fns: Sequence[str] = ROLLUP_FUNCTIONS,
    prefix: str = "",
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per key with every function over every column.

    `mean, min, max, var` skip NULLs (`var` is the sample variance); `sum` of only NULLs is 0.
    Names are `{prefix}{fn}_{column}`. `extra` adds further aggregates (SQL text) to the same pass.
    """
    return grouped(df, keys, [*extra, *rollup_sql(columns, fns, lambda fn, c: f"{prefix}{fn}_{c}")])


def count_and_size(column: str, prefix: str = "") -> list[str]:
    """Non-null count of a column and the row count of the group (SQL text)."""
    return [f"count({quote(column)}) AS {quote(prefix + 'count_' + column)}", f"count(1) AS {quote(prefix + 'size')}"]


def nested_aggregate(
    df: DataFrame,
    outer: Sequence[str],
    inner: Sequence[str],
    inner_agg: Column,
    outer_agg: Callable[[Column], Column],
    name: str,
) -> DataFrame:
    """Aggregate per (outer + inner) keys, then aggregate those results per outer key.

    Example: the maximum matured-instalment count per loan, summed per customer.
    """
    per_inner = df.groupBy(*outer, *inner).agg(inner_agg.alias("_inner"))
    return per_inner.groupBy(*outer).agg(outer_agg(F.col("_inner")).alias(name))


def peak_ratio_mean(
    df: DataFrame, outer: Sequence[str], inner: Sequence[str], used: str, limit: str, name: str
) -> DataFrame:
    """max(used) / max(limit) per inner group, then their mean per outer key; zero limits are skipped."""
    per_inner = df.groupBy(*outer, *inner).agg(safe_ratio(F.max(used), F.max(limit)).alias("_ratio"))
    return per_inner.groupBy(*outer).agg(F.avg("_ratio").alias(name))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """`exact_quantiles_many` of one column, with a name for each probability."""
    named = dict(zip(probabilities, names, strict=True))
    return exact_quantiles_many(df, keys, [value], probabilities, lambda _, p: named[p])


def exact_quantiles_many(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
    name: Callable[[str, float], str],
    most_values: int = RANKED_VALUES,
) -> DataFrame:
    """Exact linearly interpolated quantiles of several columns per key; no task ranks more than
    `most_values` distinct values of a key.

    The rows are first collapsed to (key, column, value, multiplicity). A quantile lies between two
    values, and where a key has too many to rank, they are cut into ranges, and only the ranges that
    hold such a value are kept, until these are small. The result has one row per key with at least one
    non-null value; rows with a NULL key are left out.
    """
    k = [*keys, "_measure"]
    long = to_long(df, columns, ids=keys).withColumnRenamed("column", "_measure")
    known = long.where(F.col("value").isNotNull() & reduce(and_, [F.col(c).isNotNull() for c in keys], F.lit(True)))
    hist = _stored(known.groupBy(*k, "value").agg(F.count(F.lit(1)).alias("_m")))

    def places(n: Column) -> dict[float, Column]:
        return {p: (n - 1) * F.lit(float(p)) for p in probabilities}

    # `_from` counts the rows of the key below a range, `_n` all of its rows.
    whole = hist.groupBy(*k).agg(F.count(F.lit(1)).alias("_values"), F.sum("_m").alias("_n"))
    large = _stored(whole.where(F.col("_values") > most_values).select(*k, "_n"))
    if large.isEmpty():
        ranges = hist.select("*", F.lit(0).cast("long").alias("_from"), F.sum("_m").over(Window.partitionBy(*k)).alias("_n"))
    else:
        small = join_small(hist, large.select(*k), k, "left_anti")
        ranges = small.select("*", F.lit(0).cast("long").alias("_from"), F.sum("_m").over(Window.partitionBy(*k)).alias("_n"))
        open_ranges = join_small(hist, large.withColumn("_from", F.lit(0).cast("long")), k, "inner")
        while not open_ranges.isEmpty():
            cut = _stored(_sought_ranges(open_ranges, k, lambda n: places(n).values(), max(2, min(1000, most_values // 2))))
            columns_kept = [*k, "value", "_m", "_from", "_n"]
            ranges = ranges.select(*columns_kept).unionByName(cut.where(F.col("_values") <= most_values).select(*columns_kept))
            open_ranges = cut.where(F.col("_values") > most_values).select(*columns_kept)

    inside = Window.partitionBy(*k, "_from").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranges.withColumn("_through", F.col("_from") + F.sum("_m").over(inside))
    picks = []
    for c in columns:
        mine = F.col("_measure") == c
        for p, place in places(F.col("_n")).items():

            def value_at(index: Column) -> Column:
                here = mine & (F.col("_through") - F.col("_m") <= index) & (index < F.col("_through"))
                return F.max(F.when(here, F.col("value")))

            low, high = value_at(F.floor(place)), value_at(F.ceil(place))
            share = F.max(F.when(mine, place - F.floor(place)))
            picks.append((low + (high - low) * share).alias(name(c, p)))
    return ranked.groupBy(*keys).agg(*picks)


def _stored(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.read.parquet(write_table(df, fresh_path(spark, "value_counts")))


def _sought_ranges(rows: DataFrame, keys: list[str], places: Callable[[Column], Iterable[Column]], pieces: int) -> DataFrame:
    """Cut each range (keys, _from) of distinct values into `pieces`; the rows of those pieces that hold
    a sought place, with their own `_from` and their number of `_values`."""
    one = [*keys, "_from"]
    cuts = rows.groupBy(*one).agg(F.percentile_approx("value", [i / pieces for i in range(1, pieces)], 10 * pieces).alias("_cuts"))
    placed = join_small(rows, cuts, one, "inner")
    # The number of cuts below the value, by halving: cuts are sorted.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(pieces.bit_length()))])
    below = F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.coalesce(F.get("_cuts", at + step - 1) < F.col("value"), F.lit(False)), at + step).otherwise(at),
    )
    placed = placed.withColumn("_piece", below).drop("_cuts")
    so_far = Window.partitionBy(*one).orderBy("_piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = placed.groupBy(*one, "_n", "_piece").agg(F.sum("_m").alias("_rows"), F.count(F.lit(1)).alias("_values"))
    sizes = sizes.withColumn("_to", F.col("_from") + F.sum("_rows").over(so_far)).withColumn("_start", F.col("_to") - F.col("_rows"))
    sought = reduce(or_, [(F.ceil(p) >= F.col("_start")) & (F.floor(p) < F.col("_to")) for p in places(F.col("_n"))])
    held = sizes.where(sought).select(*one, "_piece", "_start", "_values")
    return join_small(placed, held, [*one, "_piece"], "inner").drop("_from", "_piece").withColumnRenamed("_start", "_from")
