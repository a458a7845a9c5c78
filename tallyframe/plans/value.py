"""Value-prediction workload: a wide sparse numeric matrix, its screens, row features and leak recovery.

Rows carry an `ID`, a positive `target` (training split only) and many double feature columns where
zero means absent. Some ordered groups of columns hold one series per row, newest first; rows that
are time-shifted copies of other rows reveal each other's targets (see `operators.sequences`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import rowwise
from tallyframe.functions.columns import quote, zeros_to_null
from tallyframe.functions.moments import project
from tallyframe.operators.joins import join_large
from tallyframe.operators.links import connected_components
from tallyframe.operators.ordering import assign_contiguous_folds, assign_group_folds
from tallyframe.operators.screening import ColumnScreens, constant_columns, duplicate_columns, screens_without_fold, target_matches
from tallyframe.operators.sequences import compile_matches, lag_matches, recovered_per_lag
from tallyframe.sources.stages import stored
from tallyframe.sources.tables import read_with_position, stack_splits, table_path, value_schema

ID = "ID"
TARGET = "target"
SPLIT_TABLES = {"train": "value_train", "test": "value_test"}
BOOKKEEPING_NAMES = ("", "value_count")
PERIODS = tuple(range(2, 100))
MIN_EQUAL = 30
MIN_CLOSE = 3500
CLOSE_TOLERANCE = 0.05
MISSING_LOG_PREDICTION = 14.49
LAGS = tuple(range(0, 38))
TEST_CUTOFF = 37
FOLDS = 3
ROW_STAT_NAMES = ("nz_mean", "nz_max", "nz_min", "ez", "mean", "max", "min")


def feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (ID, TARGET, "split", "position")]


def read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """One split under its declared all-double schema, with its zero-based stored `position`."""
    path = table_path(data_dir, SPLIT_TABLES[split])
    stored = spark.read.parquet(path).columns
    features = [c for c in stored if c not in (ID, TARGET)]
    return read_with_position(spark, path, "position", value_schema(features, split == "train" and TARGET in stored))


def stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits by column name with `split` and `position`; test rows get the training mean target."""
    train = read_split(spark, data_dir, "train")
    test = read_split(spark, data_dir, "test")
    mean = train.agg(F.avg(TARGET).alias("_mean_target")).withColumn("_k", F.lit(0))
    test = test.withColumn("_k", F.lit(0)).join(F.broadcast(mean), "_k").withColumn(TARGET, F.col("_mean_target"))
    test = test.drop("_k", "_mean_target")
    both = stack_splits({"train": train, "test": test})
    return project(both, [quote(c) for c in (ID, "split", "position", TARGET, *feature_names(train))])


# ---------------------------------------------------------------------------------------------
# Column groups


def column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(group_no, columns): each group's names ordered by col_pos, bookkeeping entries removed."""
    cg = spark.read.parquet(table_path(data_dir, "column_groups"))
    kept = cg.where(~F.col("column_name").isin(*BOOKKEEPING_NAMES))
    ordered = kept.groupBy("group_no").agg(F.sort_array(F.collect_list(F.struct("col_pos", "column_name"))).alias("_c"))
    return ordered.select(F.col("group_no").cast("int"), F.transform("_c", lambda s: s["column_name"]).alias("columns"))


def group_lists(groups: DataFrame) -> list[list[str]]:
    """Column-name lists, main group (0) first. Schema metadata: one small row per group."""
    return [list(r["columns"]) for r in groups.orderBy("group_no").collect()]


# ---------------------------------------------------------------------------------------------
# Screens (fitted on the training split)


def fit_screens(train: DataFrame) -> ColumnScreens:
    """Constant, duplicate and target-match screens, each on the survivors of the previous ones."""
    features = feature_names(train)
    constant = {r["column"] for r in constant_columns(train, features).collect()}
    after_constant = [c for c in features if c not in constant]
    dups = {r["column"]: r["kept"] for r in duplicate_columns(train, ID, after_constant).collect()}
    survivors = [c for c in after_constant if c not in dups]
    order = {c: i for i, c in enumerate(survivors)}
    stats = target_matches(train, TARGET, survivors, MIN_EQUAL, MIN_CLOSE, CLOSE_TOLERANCE).collect() if survivors else []
    rows = sorted(((r["column"], r["equal"], r["close"], r["kept"]) for r in stats), key=lambda t: order[t[0]])
    return ColumnScreens(sorted(constant, key=features.index), dups, rows)


def fold_screens(folded: DataFrame) -> dict[int, ColumnScreens]:
    """The screens of `fit_screens` for each fold, fitted on the rows of the other folds."""
    return screens_without_fold(folded, "fold", ID, TARGET, [c for c in feature_names(folded) if c != "fold"], MIN_EQUAL, MIN_CLOSE, CLOSE_TOLERANCE)


def features_table(df: DataFrame, kept: list[str]) -> DataFrame:
    """ID, split, kept features, row statistics over them, position flags; then zeros as NULL."""
    stats = rowwise.row_stats(kept)
    flags = [f"CAST((position + 2) % {i} = 0 AS INT) AS index{i}" for i in PERIODS]
    base = project(df, [quote(c) for c in (ID, "split", "position", *kept)])
    table = base.withColumns(stats)
    table = project(table, [quote(c) for c in table.columns if c != "position"] + flags)
    numeric = kept + list(ROW_STAT_NAMES) + [f"index{i}" for i in PERIODS]
    return zeros_to_null(table, numeric)


def contiguous_folds(train: DataFrame, k: int = FOLDS) -> DataFrame:
    return assign_contiguous_folds(train, "position", k)


# ---------------------------------------------------------------------------------------------
# Shifted-row matching


def all_matches(both: DataFrame, groups: list[list[str]], lags=LAGS) -> DataFrame:
    """(split, lag, id, recovered, source) for every matched row, all lags, within each split.

    Rows are identified by their stored position within the split (unique and numeric); `with_ids`
    maps results back to `ID`.
    """
    return lag_matches(both, "position", "split", groups, lags)


def id_rows(both: DataFrame) -> DataFrame:
    return both.select(F.col("split"), F.col("position").alias("id"))


def with_ids(both: DataFrame, result: DataFrame) -> DataFrame:
    """Replace the positional row id of a (split, id, ...) result by the row's `ID`."""
    ids = both.select("split", F.col("position").alias("_rid"), ID)
    return join_large(result.withColumnRenamed("id", "_rid"), ids, ["split", "_rid"]).drop("_rid")


def per_lag(both: DataFrame, matches: DataFrame, lags=LAGS) -> DataFrame:
    return recovered_per_lag(id_rows(both), matches, lags)


def compiled(both: DataFrame, matches: DataFrame, cutoff: int | None = None) -> DataFrame:
    return compile_matches(id_rows(both), matches, cutoff)


def series_chains(rows: DataFrame, matches: DataFrame, k: int = FOLDS) -> DataFrame:
    """ID, split, chain, chain_rows and fold of all `rows` (ID, split, position).

    A chain holds all rows that `matches` connect, directly or through others, and is named by its
    smallest ID. Training chains are dealt whole to k folds; test rows have none.
    """
    row, source = (F.struct("split", F.col(c).alias("position")) for c in ("id", "source"))
    found = connected_components(matches.select(row.alias("a"), source.alias("b")))
    rows = rows.select(ID, "split", F.struct("split", "position").alias("node"))
    placed = stored(join_large(rows, found, "node", "left").withColumn("component", F.coalesce("component", "node")), "chains")
    chains = placed.groupBy("component").agg(F.min(ID).alias("chain"), F.count(F.lit(1)).alias("chain_rows"))
    chains = stored(chains, "chain_sizes")
    folds = assign_group_folds(chains.where("component.split = 'train'"), "component", "chain_rows", k)
    chains = join_large(chains, folds.select("component", "fold"), "component", "left")
    return join_large(placed, chains, "component").select(ID, "split", "chain", "chain_rows", "fold")


def nonzero_log_mean_column(df: DataFrame) -> DataFrame:
    return df.withColumn("fallback", rowwise.nonzero_log_mean(rowwise.cells(feature_names(df))))
