"""Find ordered groups of columns that hold one series per row, from the cells alone.

Some rows are later copies of others: every series moved on by the same number of columns. A value that
such a pair of rows has in two different columns is a vote that these belong to one group, so many
columns apart. The steps are:

1. Rows that share most of their values meet by MinHash, whatever columns the values are in.
2. The target is the value that follows the main group's newest one. So the row that has another row's
   target among its cells is the newer one. This puts the columns into a first, rough order, which then
   tells for all pairs which row is newer.
3. Columns with a fair share of each other's votes form groups.
4. A pair's votes give the number of steps between its rows, and these give all distances between
   columns. The positions are their least-squares solution.

Votes are counted by Spark; the driver only sees numbers per column and per pair of neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import quote
from tallyframe.sources.stages import stored

# Rows with fewer different values say too little about columns.
MIN_VALUES = 10
# Rows that share 0.8 of their values meet in one of the bands with probability 0.998.
BANDS, BAND_ROWS = 12, 4
# Two columns are in one group if they share so many votes, and this part of all votes of either. A
# column can therefore have at most 100 such partners.
MIN_VOTES = 3
MIN_SHARE = 0.01
DIRECTION_PASSES = 3
POSITION_PASSES = 2


def single_values(df: DataFrame, split: str, columns: Sequence[str]) -> DataFrame:
    """split, row, cells and bands of all rows with enough values; equal rows are kept once.

    `cells` maps each value that a row has just once to the number of its column; `bands` are MinHash
    bands of these values. Zero and NULL are no values.
    """
    cells = ", ".join(f"CAST({quote(c)} AS DOUBLE)" for c in columns)
    rows = df.selectExpr(f"{quote(split)} AS split", f"transform(array({cells}), (x, i) -> struct(x AS value, i AS column)) AS cells")
    # `sorted` is bound once: Spark would otherwise put the whole sort in place of its name, for every cell.
    alone = "NOT (c.value <=> get(sorted, i - 1).value) AND NOT (c.value <=> get(sorted, i + 1).value)"
    single = f"transform(array(array_sort(filter(cells, c -> c.value <> 0))), sorted -> filter(sorted, (c, i) -> {alone}))[0]"
    rows = rows.selectExpr("split", f"{single} AS cells").where(F.size("cells") >= MIN_VALUES)
    least = f"array_min(transform(cells, c -> xxhash64(c.value, {BAND_ROWS} * band + r)))"
    bands = f"transform(sequence(0, {BANDS - 1}), band -> xxhash64(band, transform(sequence(0, {BAND_ROWS - 1}), r -> {least})))"
    rows = rows.dropDuplicates(["split", "cells"]).selectExpr(
        "split", "monotonically_increasing_id() AS row", "map_from_entries(cells) AS cells", f"{bands} AS bands"
    )
    return stored(rows, "single_values")


def column_votes(rows: DataFrame) -> DataFrame:
    """For each pair of similar rows, `votes`: the columns (a, b) in which they have the same value.

    All rows of a band's bucket are paired with its first row, so that large buckets stay linear.
    """
    buckets = rows.select("split", "row", F.explode("bands").alias("band"))
    first = buckets.groupBy("split", "band").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last")
    pairs = buckets.join(first, ["split", "band"]).where("row <> first").select("row", "first").distinct()
    one, other = (rows.select(F.col("row").alias(key), F.col("cells").alias(f"cells_{key}")) for key in ("row", "first"))
    votes = "filter(transform(map_entries(cells_row), c -> struct(c.value AS a, try_element_at(cells_first, c.key) AS b)), v -> v.a <> v.b)"
    return stored(pairs.join(one, "row").join(other, "first").selectExpr(f"{votes} AS votes").where(F.size("votes") > 0), "column_votes")


def _lookup(values: Sequence[float | None]) -> str:
    """SQL for an array with one number per column."""
    return "array(" + ", ".join("CAST(NULL AS DOUBLE)" if v is None else f"{float(v)!r}D" for v in values) + ")"


def column_pairs(votes: DataFrame, at: Sequence[float]) -> DataFrame:
    """older, newer, n and steps: how often a value moved from one column to another, and the mean
    number of steps between such rows, if the columns are `at` these positions."""
    total = f"aggregate(votes, 0D, (s, v) -> s + get({_lookup(at)}, v.b) - get({_lookup(at)}, v.a))"
    moved = votes.selectExpr("votes", f"{total} / size(votes) AS step").where("step <> 0")
    moved = moved.selectExpr("step", "inline(votes)").selectExpr(
        "IF(step > 0, a, b) AS older", "IF(step > 0, b, a) AS newer", "abs(round(step)) AS step"
    )
    return stored(moved.groupBy("older", "newer").agg(F.count(F.lit(1)).alias("n"), F.avg("step").alias("steps")), "column_pairs")


def column_totals(pairs: DataFrame) -> DataFrame:
    """column, its number of votes, and by how many more of them have it as the newer column."""
    ends = F.array(F.struct(F.col("newer").alias("column"), F.col("n").alias("lead")), F.struct(F.col("older").alias("column"), (-F.col("n")).alias("lead")))
    return pairs.select("n", F.inline(ends)).groupBy("column").agg(F.sum("n").alias("votes"), F.sum("lead").alias("lead"))


def partners(pairs: DataFrame) -> np.ndarray:
    """older, newer, n and steps of the pairs with a fair share of their columns' votes, without the target."""
    totals = column_totals(pairs)
    older, newer = (F.broadcast(totals.select(F.col("column").alias(end), F.col("votes").alias(f"{end}_votes"))) for end in ("older", "newer"))
    fair = (F.col("n") >= MIN_VOTES) & (F.col("n") >= MIN_SHARE * F.greatest("older_votes", "newer_votes"))
    found = pairs.where("older > 0 AND newer > 0").join(older, "older").join(newer, "newer").where(fair)
    return np.array([tuple(r) for r in found.select("older", "newer", "n", "steps").collect()], float).reshape(-1, 4)


def connected(size: int, a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """The groups of linked numbers below `size`."""
    first, before = np.arange(size), None
    while before is None or (first != before).any():
        before = first.copy()
        np.minimum.at(first, a, before[b])
        np.minimum.at(first, b, before[a])
    linked = np.union1d(a, b)
    return [linked[first[linked] == x] for x in np.unique(first[linked])]


def solved_positions(group: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Positions from 0 of a group's columns that fit all distances best, weighted by their votes."""
    inside = pairs[np.isin(pairs[:, 0], group)]
    older, newer = (np.searchsorted(group, inside[:, end]) for end in (0, 1))
    weight = np.sqrt(inside[:, 2])
    rows = np.arange(len(inside))
    system = np.zeros((len(inside), len(group)))
    system[rows, newer], system[rows, older] = weight, -weight
    found = np.linalg.lstsq(system, weight * inside[:, 3], rcond=None)[0]
    return found - found.min()


def discover_column_groups(df: DataFrame, split: str, target: str, features: Sequence[str]) -> list[list[str]]:
    """The groups' column names, newest value first; the group that the target continues comes first.

    Rows are compared within each `split`; `target` is NULL where it is unknown. Without rows that are
    copies of others with a known target there is no direction, and no group is found.
    """
    columns = [target, *features]
    votes = column_votes(single_values(df, split, columns))
    # At first, only the target is known to stand before all others.
    at = [0.0] + [1.0] * len(features)
    for _ in range(DIRECTION_PASSES):
        pairs = column_pairs(votes, at)
        at = [0.0] * len(columns)
        for r in column_totals(pairs).collect():
            at[r["column"]] = r["lead"] / (r["votes"] + 10)
    near = partners(pairs)
    groups = connected(len(columns), near[:, 0].astype(int), near[:, 1].astype(int))
    follows = {r["newer"]: r["n"] for r in pairs.where("older = 0").collect()}
    groups.sort(key=lambda group: -sum(follows.get(int(c), 0) for c in group))
    # A group's columns in their rough order; votes between groups no longer count.
    place: list[float | None] = [None] * len(columns)
    number: list[float | None] = [None] * len(columns)
    for i, group in enumerate(groups):
        for position, column in enumerate(sorted(group, key=lambda c: at[c])):
            place[column], number[column] = position, i
    same = f"filter(votes, v -> get({_lookup(number)}, v.a) = get({_lookup(number)}, v.b)) AS votes"
    votes = votes.selectExpr(same).where(F.size("votes") > 0)
    for _ in range(POSITION_PASSES if groups else 0):
        near = partners(column_pairs(votes, place))
        for group in groups:
            for column, position in zip(group, solved_positions(group, near), strict=True):
                place[column] = position
    return [[columns[c] for c in sorted(group, key=lambda c: place[c])] for group in groups]
