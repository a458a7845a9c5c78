"""Joining feature tables onto entity tables, with one-to-one validation and group statistics.

Join strategy is left to Catalyst and adaptive execution, except for tables of statistics per
category, column or label: their keys are so few that a shuffle on them would put a large share of
all rows into one task. `join_small` counts such a table and broadcasts it only up to a fixed number
of rows, and `join_large` never broadcasts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.moments import stat
from tallyframe.sources.stages import fresh_path, write_table

# Computed tables of up to so many rows are sent to every task.
SMALL_ROWS = 20_000


def small_table(df: DataFrame, most_rows: int = SMALL_ROWS) -> DataFrame:
    """The table, computed once and written; marked for broadcast if it has at most `most_rows` rows."""
    spark = df.sparkSession
    stored = spark.read.parquet(write_table(df, fresh_path(spark, "small_tables")))
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def join_small(df: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "left") -> DataFrame:
    """Join a computed table that is usually small without shuffling `df` on its keys.

    If the table turns out large, both sides are shuffled; the result is the same.
    """
    return df.join(small_table(small), on, how)


def join_large(df: DataFrame, other: DataFrame, on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the data; neither is ever sent to every task.

    Spark judges a table by the size of its files, and those of keys and mostly equal cells are many times
    smaller than their rows. Left to itself, it would gather such a table on its driver and broadcast it.
    """
    return df.join(other.hint("merge"), on, how)


class OneToOneViolation(ValueError):
    """Raised when a join that must be one-to-one finds a repeated key."""


def repeated_keys(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    """(side, keys..., occurrences) for every key that appears more than once."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(side).alias("side"), *keys, "occurrences")
    )


def one_to_one_report(sides: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union of `repeated_keys` over named sides; empty means every join may proceed."""
    reports = [repeated_keys(df, keys, side) for side, df in sides.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def check_one_to_one(sides: Mapping[str, DataFrame], keys: Sequence[str]) -> None:
    """Raise `OneToOneViolation` naming the first side that repeats a key (one small action per side)."""
    for side, df in sides.items():
        bad = repeated_keys(df, keys, side).limit(1).collect()
        if bad:
            row = bad[0].asDict()
            shown = {k: row[k] for k in keys}
            raise OneToOneViolation(f"side {side!r} repeats key {shown} ({row['occurrences']} times)")


def attach(left: DataFrame, features: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Left join: every left row is kept once; entities without features get NULLs."""
    return left.join(features, on, "left")


@dataclass(frozen=True)
class GroupRecipe:
    """Statistics of columns within groups defined by `keys`: [(column, statistic), ...]."""

    keys: tuple[str, ...]
    specs: tuple[tuple[str, str], ...]

    def name(self, column: str, fn: str) -> str:
        return f"{'_'.join(self.keys)}_{fn}_{column}"

    def names(self) -> list[str]:
        return [self.name(c, fn) for c, fn in self.specs]


def group_stats(df: DataFrame, recipes: Sequence[GroupRecipe], within: Sequence[str] = ()) -> DataFrame:
    """Put each recipe's group statistics back on every row.

    One pass with grouping sets computes all statistics; each recipe's are then joined. Rows with a
    NULL in any group key match no group and get NULL statistics. `within` adds partition columns
    (such as the split) so that statistics are computed separately inside each of their values.
    """
    by = [*within, *dict.fromkeys(k for r in recipes for k in r.keys)]
    specs = {spec: f"_stat{i}" for i, spec in enumerate(dict.fromkeys(s for r in recipes for s in r.specs))}
    sets = df.groupingSets([[*within, *r.keys] for r in recipes], *by)
    table = small_table(sets.agg(F.grouping_id().alias("_set"), *[stat(c, fn).alias(n) for (c, fn), n in specs.items()]))
    out = df
    for r in recipes:
        keys = [*within, *r.keys]
        # The bits of a grouping id mark the columns that are not in the set.
        number = int("".join("0" if c in keys else "1" for c in by), 2)
        part = table.where(F.col("_set") == number).select(*keys, *[F.col(specs[s]).alias(r.name(*s)) for s in r.specs])
        out = out.join(part, keys, "left")
    return out


def group_deviations(df: DataFrame, recipes: Sequence[GroupRecipe]) -> DataFrame:
    """`{stat}_diff` = value - group statistic and `{stat}_abs_diff` = |value - group statistic|."""
    cols = {}
    for r in recipes:
        for c, fn in r.specs:
            name = r.name(c, fn)
            diff = F.col(c).cast("double") - F.col(name)
            cols[f"{name}_diff"] = diff
            cols[f"{name}_abs_diff"] = F.abs(diff)
    return df.withColumns(cols)
