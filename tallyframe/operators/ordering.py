"""Global order without a single-partition window: positions, ranks, running sums and folds.

A window with no PARTITION BY moves every row to one task. Instead, `prefix_sums` sorts the rows into
ranges of the order column, as many as the data's size and the session's settings ask for, and stores
them with the number of their range. A row's running total is then the sum of the earlier ranges of its
group, from a table of their totals, and the running sum inside its own range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import join_small
from tallyframe.sources.stages import fresh_path, write_table


def prefix_sums(df: DataFrame, group: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Add `_before_{v}`: the sum of v over rows of the same group that come strictly earlier.

    Rows are ordered by `order` (ascending, NULLs first), which should be unique within a group for
    exact results.
    """
    if not group:
        return prefix_sums(df.withColumn("_all", F.lit(0)), ["_all"], order, values).drop("_all")
    g, spark = list(group), df.sparkSession
    first = F.col(order).asc_nulls_first()
    # Stored, since sampled ranges would differ if they were computed again.
    ranged = df.repartitionByRange(*g, first).withColumn("_range", F.spark_partition_id())
    ranged = spark.read.parquet(write_table(ranged, fresh_path(spark, "ranges")))
    totals = ranged.groupBy(*g, "_range").agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    earlier = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_range", *[F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values])
    inside = Window.partitionBy(*g, "_range").orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select("*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_in_{v}") for v in values])
    return join_small(within, offsets, [*g, "_range"]).select(
        *df.columns, *[(F.col(f"_off_{v}") + F.col(f"_in_{v}")).alias(f"_before_{v}") for v in values]
    )


def rank_within(df: DataFrame, group: Sequence[str], order: str, name: str = "rank") -> DataFrame:
    """Zero-based position of each row inside its group under a unique `order` column."""
    ranked = prefix_sums(df.withColumn("_one", F.lit(1)), group, order, ["_one"])
    return ranked.withColumn(name, F.col("_before__one").cast("long")).drop("_one", "_before__one")


def contiguous_fold(position: Column, n: Column, k: int) -> Column:
    """Fold of a zero-based position when n rows are cut into k contiguous folds.

    The first n mod k folds hold floor(n/k) + 1 rows, the others floor(n/k).
    """
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return (
        F.when(position < big, F.floor(position / (q + 1)))
        .otherwise(r + F.floor((position - big) / F.greatest(q, F.lit(1))))
        .cast("int")
    )


def assign_contiguous_folds(df: DataFrame, position: str, k: int, group: Sequence[str] = ()) -> DataFrame:
    """`fold` from `position` (zero-based, dense within each group) with k contiguous folds."""
    if not group:
        out = assign_contiguous_folds(df.withColumn("_all", F.lit(0)), position, k, ["_all"])
        return out.drop("_all")
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    return join_small(df, sizes, list(group)).withColumn(
        "fold", contiguous_fold(F.col(position), F.col("_n"), k)
    ).drop("_n")


def assign_stratified_folds(df: DataFrame, label: str, order: str, k: int) -> DataFrame:
    """Class-balanced, unshuffled folds: within each label value, rows in `order` are cut into k
    contiguous folds, so every fold's class counts differ by at most one."""
    ranked = rank_within(df, [label], order, "_pos")
    return assign_contiguous_folds(ranked, "_pos", k, [label]).drop("_pos")


def assign_group_folds(groups: DataFrame, key: str, size: str, k: int) -> DataFrame:
    """`fold` for whole groups, one row each with a unique `key` and its `size`.

    Groups are dealt in turn, the largest first. So the sizes of two folds differ by no more than the
    largest group.
    """
    ordered = groups.withColumn("_order", F.struct((-F.col(size)).alias("size"), F.col(key).alias("key")))
    ranked = rank_within(ordered, [], "_order", "_rank")
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_order", "_rank")


def periodic_flags(position: Column, periods: Sequence[int], offset: int = 2, prefix: str = "index") -> dict[str, Column]:
    """`{prefix}{i}` = 1 when (position + offset) is divisible by i, else 0."""
    return {f"{prefix}{i}": ((position + offset) % i == 0).cast("int") for i in periods}
