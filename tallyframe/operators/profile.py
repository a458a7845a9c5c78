"""Profiling wide tables: shapes, category frequencies, equal-width histograms, train/test drift.

Wide tables are profiled in long form: `unpivot` turns (row, c1..cn) into (column, value) rows,
so one `groupBy(column, ...)` covers every column in a single shuffle, however many columns
there are, and per-column ranges are a table of one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import quote, sql_string
from tallyframe.operators.joins import join_small

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [c for c, t in df.dtypes if (t in NUMERIC_TYPES or t.startswith("decimal")) and c not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [c for c, t in df.dtypes if t == "string" and c not in exclude]


def shape(df: DataFrame, name: str) -> DataFrame:
    """(table, rows, columns) of one table; the row count is a plain aggregate."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), F.col("rows").cast("long"), F.lit(len(df.columns)).cast("int").alias("columns")
    )


def shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        s = shape(df, name)
        out = s if out is None else out.unionByName(s)
    return out


def to_long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (), cast: str = "double") -> DataFrame:
    """(ids..., column, value) with one row per cell of the listed columns (NULL cells kept).

    Written as one `stack()` generator expression, so a table of thousands of columns is
    unpivoted by a single projection planned in one call.
    """
    pairs = ", ".join(f"{sql_string(c)}, CAST({quote(c)} AS {cast})" for c in columns)
    return df.selectExpr(*[quote(i) for i in ids], f"stack({len(columns)}, {pairs}) AS (`column`, `value`)")


def category_counts(splits: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """(column, split, value, count): frequency of each exact value, NULL counted as its own value."""
    out = None
    for split, df in splits.items():
        present = [c for c in columns if c in df.columns]
        if not present:
            continue
        long = to_long(df, present, cast="string").withColumn("split", F.lit(split))
        counts = long.groupBy("column", "split", "value").agg(F.count(F.lit(1)).cast("long").alias("count"))
        out = counts if out is None else out.unionByName(counts)
    return out


def bin_index(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin in [0, bins): the maximum goes to the last bin, a constant column to bin 0."""
    width = (hi - lo) / bins
    raw = F.floor((value - lo) / width).cast("int")
    return (
        F.when(value.isNull(), F.lit(None))
        .when(hi == lo, F.lit(0))
        .otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
        .cast("int")
    )


def column_ranges(long: DataFrame) -> DataFrame:
    return long.where(F.col("value").isNotNull()).groupBy("column").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi")
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """(column, bin, lower, upper, count) over each column's own non-null min..max; NULLs left out."""
    long = to_long(df, columns).where(F.col("value").isNotNull())
    ranges = column_ranges(long)
    binned = join_small(long, ranges, "column", "inner").withColumn(
        "bin", bin_index(F.col("value"), F.col("_lo"), F.col("_hi"), bins)
    )
    counts = binned.groupBy("column", "bin", "_lo", "_hi").agg(F.count(F.lit(1)).cast("long").alias("count"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    lower = F.col("_lo") + F.col("bin") * width
    return counts.select("column", "bin", lower.alias("lower"), (lower + width).alias("upper"), "count")


def shared_bin_counts(splits: Mapping[str, DataFrame], columns: Sequence[str], bins: int) -> DataFrame:
    """(column, split, bin, lower, upper, count) with bins spanning each column's min..max over all
    splits together; NULL values land in bin NULL. A split lacking a column contributes nothing."""
    long = None
    for split, df in splits.items():
        present = [c for c in columns if c in df.columns]
        if not present:
            continue
        part = to_long(df, present).withColumn("split", F.lit(split))
        long = part if long is None else long.unionByName(part)
    ranges = column_ranges(long)
    binned = join_small(long, ranges, "column").withColumn(
        "bin", bin_index(F.col("value"), F.col("_lo"), F.col("_hi"), bins)
    )
    counts = binned.groupBy("column", "split", "bin", "_lo", "_hi").agg(F.count(F.lit(1)).cast("long").alias("count"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    lower = F.col("_lo") + F.col("bin") * width
    return counts.select(
        "column",
        "split",
        "bin",
        F.when(F.col("bin").isNotNull(), lower).alias("lower"),
        F.when(F.col("bin").isNotNull(), lower + width).alias("upper"),
        "count",
    )


def compare_distributions(train: DataFrame, test: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """(column, bin, train_share, test_share, abs_gap) over bins shared by both splits.

    A share is the bin's count over the split's non-null count for the column: 0 when the bin is
    empty in that split, NULL when the split has no non-null value of the column.
    """
    counts = shared_bin_counts({"train": train, "test": test}, columns, bins).where(F.col("bin").isNotNull())
    totals = counts.groupBy("column").agg(
        F.sum(F.when(F.col("split") == "train", F.col("count"))).alias("_nt"),
        F.sum(F.when(F.col("split") == "test", F.col("count"))).alias("_ns"),
    )
    per_bin = counts.groupBy("column", "bin").agg(
        F.sum(F.when(F.col("split") == "train", F.col("count")).otherwise(0)).alias("_ct"),
        F.sum(F.when(F.col("split") == "test", F.col("count")).otherwise(0)).alias("_cs"),
    )
    joined = per_bin.join(totals, "column")
    train_share = F.when(F.col("_nt") > 0, F.col("_ct") / F.col("_nt"))
    test_share = F.when(F.col("_ns") > 0, F.col("_cs") / F.col("_ns"))
    return joined.select(
        "column",
        "bin",
        train_share.alias("train_share"),
        test_share.alias("test_share"),
        F.abs(train_share - test_share).alias("abs_gap"),
    )
