"""Value-prediction jobs: each function (spark, data_dir) runs one job over the tables in `data_dir`.

Heavy intermediate results (the stacked typed matrix, the screened feature table, all shifted-row
matches, model predictions) are stage outputs under the session's shared folder, reused by later
jobs while their inputs are unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import rowwise
from tallyframe.functions.columns import quote
from tallyframe.functions.moments import project
from tallyframe.operators.column_order import discover_column_groups
from tallyframe.operators.evaluation import regression_metrics
from tallyframe.operators.joins import join_large
from tallyframe.operators.models import (
    ModelSpec, compare_models, cross_validated_scores, fit, grid_search, prepare, score, training_means,
)
from tallyframe.operators.sequences import (
    cutoff_scores, match_report, override_predictions, per_lag_columns, single_series, unique_keys,
)
from tallyframe.plans import value as V
from tallyframe.plans.credit_jobs import store
from tallyframe.sources.stages import fresh_path, input_fingerprint, write_table
from tallyframe.sources.tables import table_path

STAGE_VERSION = 1
REGRESSOR = ModelSpec("gbt_regressor", "gbt_regressor", {"maxIter": 10, "maxDepth": 4, "stepSize": 0.1, "seed": 3})
BASELINE_REGRESSORS = (
    ModelSpec("random_forest", "rf_regressor", {"numTrees": 30, "maxDepth": 6, "seed": 0}),
    ModelSpec("gbt_regressor", "gbt_regressor", {"maxIter": 10, "maxDepth": 4, "seed": 0}),
)
# Default grid: tree counts for each combination of learning rate, depth, rows per leaf, gain and subsampling.
TREE_COUNTS = (5, 10, 20)
DEFAULT_GRID = tuple(
    {"maxIter": trees, **rest}
    for rest in (
        {"stepSize": 0.1, "maxDepth": 3, "minInstancesPerNode": 5, "minInfoGain": 0.0, "subsamplingRate": 1.0},
        {"stepSize": 0.1, "maxDepth": 5, "minInstancesPerNode": 5, "minInfoGain": 0.0, "subsamplingRate": 0.8},
        {"stepSize": 0.05, "maxDepth": 4, "minInstancesPerNode": 10, "minInfoGain": 0.01, "subsamplingRate": 0.8},
    )
    for trees in TREE_COUNTS
)


def log_label():
    """The regression label: log(1 + target)."""
    return F.log1p(F.col(V.TARGET))


def _value_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, n) for n in ("value_train", "value_test", "column_groups")]


def _fp(spark, data_dir, stage, extra=None):
    return input_fingerprint(spark, _value_paths(data_dir), {"stage": stage, "v": STAGE_VERSION, "extra": extra})


# ---------------------------------------------------------------------------------------------
# Loading


def stacked_stage(spark: SparkSession, data_dir: str):
    return store(spark).run("value_tables_load", _fp(spark, data_dir, "stacked"), lambda: V.stacked(spark, data_dir),
                            partition_by=["split"])


def stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(stacked_stage(spark, data_dir).path)
    return project(df, [quote(c) for c in (V.ID, "split", "position", V.TARGET, *V.feature_names(df))])


def value_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits typed as doubles, stacked with split and position; test target = training mean."""
    return stacked(spark, data_dir)


def column_groups_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.column_groups(spark, data_dir)


def found_groups_stage(spark: SparkSession, data_dir: str):
    """Column groups found in the value tables, written in the form of the table `column_groups`."""
    def build():
        both = stacked(spark, data_dir)
        # Test rows carry the mean target, which says nothing about them.
        known = both.withColumn(V.TARGET, F.when(F.col("split") == "train", F.col(V.TARGET)))
        found = discover_column_groups(known, "split", V.TARGET, V.feature_names(both))
        rows = [(g, i, c) for g, columns in enumerate(found) for i, c in enumerate([*V.BOOKKEEPING_NAMES, *columns])]
        return spark.createDataFrame(rows, "group_no int, col_pos int, column_name string")

    return store(spark).run("column_groups_discover", _fp(spark, data_dir, "found_groups"), build)


def column_groups_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered column groups, found from the cells where nobody has listed them."""
    found = spark.read.parquet(found_groups_stage(spark, data_dir).path).where(~F.col("column_name").isin(*V.BOOKKEEPING_NAMES))
    return found.select(
        F.col("column_name").alias("column"), "group_no", (F.col("col_pos") - len(V.BOOKKEEPING_NAMES)).cast("int").alias("position")
    )


def _train(spark, data_dir):
    return V.read_split(spark, data_dir, "train")


# ---------------------------------------------------------------------------------------------
# Screens and row features


def constant_column_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    from tallyframe.operators.screening import constant_columns

    train = _train(spark, data_dir)
    return constant_columns(train, V.feature_names(train))


def duplicate_column_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    from tallyframe.operators.screening import constant_columns, duplicate_columns

    train = _train(spark, data_dir)
    features = V.feature_names(train)
    constant = {r["column"] for r in constant_columns(train, features).collect()}
    return duplicate_columns(train, V.ID, [c for c in features if c not in constant])


def target_match_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    screens = V.fit_screens(_train(spark, data_dir))
    return spark.createDataFrame(screens.target_stats, "column string, equal bigint, close bigint, kept boolean")


def value_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    both = stacked(spark, data_dir)
    stats = rowwise.row_stats(V.feature_names(both))
    return both.select(V.ID, "split", *[e.alias(n) for n, e in stats.items()])


def nonzero_log_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    both = stacked(spark, data_dir)
    return V.nonzero_log_mean_column(both).select(V.ID, "split", "fallback")


def fallback_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    train = V.nonzero_log_mean_column(_train(spark, data_dir))
    return regression_metrics(train, V.TARGET, "fallback").select(
        F.col("rows").cast("long"), "neg_mse_log", "msle", "rmsle"
    )


def assign_folds_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(spark, data_dir).select(V.ID, "position")
    return V.contiguous_folds(train).select(V.ID, "position", "fold")


def features_stage(spark: SparkSession, data_dir: str):
    """Screens fitted on train, applied to both splits; the screened feature table, written."""
    def build():
        both = stacked(spark, data_dir)
        screens = V.fit_screens(both.where(F.col("split") == "train").drop("split"))
        return V.features_table(both, screens.kept)

    return store(spark).run("value_features_table", _fp(spark, data_dir, "features"), build, partition_by=["split"])


def value_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(features_stage(spark, data_dir).path)
    return project(df, [quote(c) for c in (V.ID, "split", *[c for c in df.columns if c not in (V.ID, "split")])])


def _model_input(spark, data_dir):
    """Training rows of the feature table with their target and contiguous fold; the feature list."""
    table = value_features_table(spark, data_dir)
    features = [c for c in table.columns if c not in (V.ID, "split")]
    train_rows = _train(spark, data_dir).select(V.ID, V.TARGET, "position")
    train = V.contiguous_folds(join_large(table.where(F.col("split") == "train"), train_rows, V.ID))
    return table, train, features


# ---------------------------------------------------------------------------------------------
# Models


def _prepared(train: DataFrame, features: list[str], keep=(V.ID, "fold")) -> tuple[DataFrame, dict]:
    means = training_means(train, features)
    return prepare(train, features, log_label(), means, keep=list(keep)).cache(), means


def regressor_stage(spark: SparkSession, data_dir: str, spec: ModelSpec = REGRESSOR):
    up = features_stage(spark, data_dir)
    fp = input_fingerprint(spark, [], {"stage": "value_model", "up": up.run_id, "spec": [spec.kind, dict(spec.params)]})
    cached = []

    def build():
        table, train, features = _model_input(spark, data_dir)
        prepared, means = _prepared(train, features)
        cached.append(prepared)
        held, _, (model,) = cross_validated_scores(prepared, "fold", spec, range(V.FOLDS), extra_fits=[prepared])
        test = prepare(table.where(F.col("split") == "test"), features, None, means, keep=[V.ID])
        heldout = held.select(V.ID, "fold", F.col("_label").alias("log_label"), F.col("_score").alias("log_prediction"))
        return {
            "heldout": heldout,
            "predictions": score(model, test, spec).select(V.ID, F.expm1("_score").alias(V.TARGET)),
            "metrics": fold_errors(heldout),
        }

    try:
        return store(spark).write_many("value_model", fp, build)
    finally:
        for df in cached:
            df.unpersist()


def _fold_errors(spark, path):
    return fold_errors(spark.read.parquet(f"{path}/heldout"))


def fold_errors(held: DataFrame) -> DataFrame:
    """(fold, rows, neg_mse) of held-out log-space errors per fold, plus the unweighted mean (fold NULL)."""
    err = F.pow(F.col("log_label") - F.col("log_prediction"), 2)
    per = held.groupBy("fold").agg(F.count(F.lit(1)).cast("long").alias("rows"), (-F.avg(err)).alias("neg_mse"))
    per = per.select(F.col("fold").cast("int"), "rows", "neg_mse")
    mean = per.groupBy().agg(F.sum("rows").cast("long").alias("rows"), F.avg("neg_mse").alias("neg_mse")).select(
        F.lit(None).cast("int").alias("fold"), "rows", "neg_mse"
    )
    return per.unionByName(mean)


def value_cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fold_errors(spark, regressor_stage(spark, data_dir).path)


def value_train_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    res = regressor_stage(spark, data_dir)
    return spark.read.parquet(f"{res.path}/predictions").select(V.ID, V.TARGET)


def value_baseline_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, features = _model_input(spark, data_dir)
    prepared, _ = _prepared(train, features, keep=["fold"])
    try:
        board = compare_models(prepared, "fold", BASELINE_REGRESSORS, range(V.FOLDS), metric="neg_mse")
        board = spark.createDataFrame(board.collect(), board.schema)
    finally:
        prepared.unpersist()
    return board.select("model", F.col("mean").alias("mean_neg_mse"), "seconds")


def fold_screens_stage(spark: SparkSession, data_dir: str, spec: ModelSpec = REGRESSOR):
    """Screens and a regressor fitted without each fold, and the errors on that fold."""
    fp = _fp(spark, data_dir, "fold_screens", [spec.kind, dict(spec.params)])

    def held_out_scores(train: DataFrame, fold: int, kept: list[str]) -> str:
        """Where the scores of one fold are written, from a model of the others."""
        table = V.features_table(train, kept)
        features = [c for c in table.columns if c not in (V.ID, "split")]
        rows = join_large(table, train.select(V.ID, V.TARGET, "fold"), V.ID)
        # Missing values are filled with means of the other folds, too.
        means = training_means(rows.where(F.col("fold") != fold), features)
        prepared = prepare(rows, features, log_label(), means, keep=["fold"]).cache()
        try:
            scored = score(fit(prepared.where(F.col("fold") != fold), spec), prepared.where(F.col("fold") == fold), spec)
            scored = scored.select("fold", F.col("_label").alias("log_label"), F.col("_score").alias("log_prediction"))
            return write_table(scored, fresh_path(spark, "fold_scores"))
        finally:
            prepared.unpersist()

    def build():
        train = V.contiguous_folds(_train(spark, data_dir)).withColumn("split", F.lit("train"))
        screens = V.fold_screens(train.drop("split"))
        # One fold at a time: each has a plan of its own, as wide as the table.
        paths = [held_out_scores(train, fold, found.kept) for fold, found in screens.items()]
        rows = [(int(fold), *stats) for fold, found in screens.items() for stats in found.target_stats]
        return {
            "screens": spark.createDataFrame(rows, "fold int, column string, equal bigint, close bigint, kept boolean"),
            "heldout": spark.read.parquet(*paths),
            "metrics": lambda path: fold_errors(spark.read.parquet(f"{path}/heldout")),
        }

    return store(spark).write_many("value_fold_screens", fp, build)


def value_cv_fold_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns each fold's model may use, chosen without that fold, and its held-out error.

    One row per fold and screened column, one per fold with its error, and one with the mean error.
    """
    path = fold_screens_stage(spark, data_dir).path
    errors = spark.read.parquet(f"{path}/metrics").select("fold", "neg_mse")
    found = spark.read.parquet(f"{path}/screens").unionByName(errors, allowMissingColumns=True)
    return found.select("fold", "column", "equal", "close", "kept", "neg_mse")


def chosen_settings(grid, shown: Mapping[str, str]) -> dict[str, object]:
    """The combination of the grid that a report shows as text, with its own types."""
    return next(dict(params) for params in grid if {k: str(v) for k, v in params.items()} == dict(shown))


def grid_stage(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID):
    """Scores of every combination, and test predictions of the best one fitted on all training rows."""
    up = features_stage(spark, data_dir)
    fp = input_fingerprint(spark, [], {"stage": "value_grid", "up": up.run_id, "grid": [dict(g) for g in grid]})
    cached = []

    def build():
        table, train, features = _model_input(spark, data_dir)
        prepared, means = _prepared(train, features, keep=["fold"])
        cached.append(prepared)
        scores = grid_search(prepared, "fold", REGRESSOR, grid, range(V.FOLDS))

        def best_predictions(path: str) -> DataFrame:
            spec = best_spec(spark, path, grid)
            test = prepare(table.where(F.col("split") == "test"), features, None, means, keep=[V.ID])
            return score(fit(prepared, spec), test, spec).select(V.ID, F.expm1("_score").alias(V.TARGET))

        return {"scores": scores, "predictions": best_predictions}

    try:
        return store(spark).write_many("value_grid_search", fp, build)
    finally:
        for df in cached:
            df.unpersist()


def best_spec(spark: SparkSession, path: str, grid=DEFAULT_GRID) -> ModelSpec:
    """The regressor with the best settings that a grid search has found."""
    shown = spark.read.parquet(f"{path}/scores").where("best").first()["params"]
    return ModelSpec("gbt_regressor_best", "gbt_regressor", {**dict(REGRESSOR.params), **chosen_settings(grid, shown)})


def value_grid_search(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID) -> DataFrame:
    """Per-combination train and held-out scores; the best combination is refit on all training rows
    and its test predictions written."""
    return spark.read.parquet(f"{grid_stage(spark, data_dir, grid).path}/scores")


# ---------------------------------------------------------------------------------------------
# Shifted-row matching and leak recovery


def groups(spark: SparkSession, data_dir: str) -> list[list[str]]:
    return V.group_lists(V.column_groups(spark, data_dir))


def matches_stage(spark: SparkSession, data_dir: str):
    """All matched (split, lag, id, recovered) rows for lags 0..37, both splits, written once."""
    def build():
        return V.all_matches(stacked(spark, data_dir), groups(spark, data_dir))

    return store(spark).run("value_lag_matches", _fp(spark, data_dir, "matches"), build)


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(matches_stage(spark, data_dir).path)


def unique_key_rows(spark: SparkSession, data_dir: str, lag: int = 0) -> DataFrame:
    train = stacked(spark, data_dir).where(F.col("split") == "train")
    lists, found = groups(spark, data_dir), None
    for side in ("head", "tail"):
        series = single_series(train, "position", "split", lists, side)
        part = unique_keys(series, lists, [lag]).select("split", "id", F.lit(side).alias("side"))
        found = part if found is None else found.unionByName(part)
    return V.with_ids(train, found).select(V.ID, "side")


def shift_match_single_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    both = stacked(spark, data_dir)
    out = V.with_ids(both, V.per_lag(both, matches(spark, data_dir)))
    return out.select(V.ID, "split", F.col("lag").cast("int"), "recovered")


def compile_lag_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    both = stacked(spark, data_dir)
    out = V.with_ids(both, V.compiled(both, matches(spark, data_dir)))
    return out.select(V.ID, "split", "first_lag", "compiled")


def value_series_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows grouped by the series they show, and folds that keep each group together.

    A model is then never tested on a shifted copy of a row that it has learnt from.
    """
    rows = stacked(spark, data_dir).select(V.ID, "split", "position")
    return V.series_chains(rows, matches(spark, data_dir).where(F.col("lag") < V.TEST_CUTOFF))


def _train_compiled(spark, data_dir):
    both = stacked(spark, data_dir)
    train = both.where(F.col("split") == "train")
    comp = V.compiled(train, matches(spark, data_dir))
    info = V.nonzero_log_mean_column(train).select("split", F.col("position").alias("id"), V.TARGET, "fallback")
    return join_large(comp, info, ["split", "id"])


def lag_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_report(_train_compiled(spark, data_dir), V.TARGET, V.LAGS)


def lag_cutoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return cutoff_scores(_train_compiled(spark, data_dir), V.TARGET, "fallback", V.LAGS, V.MISSING_LOG_PREDICTION)


def recompile_at_cutoff(spark: SparkSession, data_dir: str, cutoff: int = V.TEST_CUTOFF) -> DataFrame:
    both = stacked(spark, data_dir)
    m = matches(spark, data_dir)
    lags = [x for x in V.LAGS if x < cutoff]
    comp = V.compiled(both, m, cutoff).select("split", "id", F.col("compiled").alias("compiled_leak"))
    wide = per_lag_columns(V.per_lag(both, m, lags), lags)
    return V.with_ids(both, join_large(comp, wide, ["split", "id"])).select(
        V.ID, "split", "compiled_leak", *[f"leaked_target_{x}" for x in lags]
    )


def leak_override_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    both = stacked(spark, data_dir)
    test = both.where(F.col("split") == "test")
    comp = V.compiled(test, matches(spark, data_dir), V.TEST_CUTOFF)
    fb = V.nonzero_log_mean_column(test).select("split", F.col("position").alias("id"), F.col(V.ID).alias("_ID"), "fallback")
    hit = F.col("compiled") != 0
    return join_large(comp, fb, ["split", "id"]).select(
        F.col("_ID").alias(V.ID),
        F.when(hit, F.col("compiled")).otherwise(F.col("fallback")).alias(V.TARGET),
        F.when(hit, F.lit("leak")).otherwise(F.lit("fallback")).alias("source"),
    )


def leak_stage(spark: SparkSession, data_dir: str, spec: ModelSpec = REGRESSOR):
    """Match report, cutoff scores, per-lag columns and the submission, as a table and as CSV."""
    model = regressor_stage(spark, data_dir, spec)
    found = matches_stage(spark, data_dir)
    fp = input_fingerprint(spark, [], {"stage": "leak", "up": [found.run_id, model.run_id]})

    def build():
        both = stacked(spark, data_dir)
        test_rows = both.where(F.col("split") == "test")
        compiled = V.compiled(test_rows, spark.read.parquet(found.path), V.TEST_CUTOFF)
        recovered = V.with_ids(test_rows, compiled).withColumnRenamed(V.ID, "id")
        predictions = spark.read.parquet(f"{model.path}/predictions").select(V.ID, V.TARGET)
        return {
            "train_match_report": lag_match_report(spark, data_dir),
            "train_cutoff_scores": lag_cutoff_scores(spark, data_dir),
            "test_per_lag": recompile_at_cutoff(spark, data_dir).where(F.col("split") == "test"),
            "submission": override_predictions(predictions, recovered, V.ID, V.TARGET),
            "submission_csv": lambda path: spark.read.parquet(f"{path}/submission").select(V.ID, V.TARGET).write.csv(
                f"{path}/submission_csv", header=True
            ),
        }

    return store(spark).write_many("value_leak_recovery", fp, build)


def value_leak_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovered targets override model predictions on test; report, scores, per-lag columns and the
    final submission are written as stage outputs."""
    return spark.read.parquet(f"{leak_stage(spark, data_dir).path}/submission").select(V.ID, V.TARGET, "recovered")


def value_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from raw tables to the submission, with the best settings of the grid search.

    `reused` says whether a stage came from an earlier run.
    """
    tables = stacked_stage(spark, data_dir)
    features = features_stage(spark, data_dir)
    search = grid_stage(spark, data_dir)
    best = best_spec(spark, search.path)
    model = regressor_stage(spark, data_dir, best)
    leak = leak_stage(spark, data_dir, best)
    rows = [
        ("value_tables_load", tables.rows, tables.reused),
        ("value_features_table", features.rows, features.reused),
        ("value_grid_search", spark.read.parquet(f"{search.path}/scores").count(), search.reused),
        ("value_train_predict", spark.read.parquet(f"{model.path}/predictions").count(), model.reused),
        ("value_leak_recovery", spark.read.parquet(f"{leak.path}/submission").count(), leak.reused),
    ]
    return spark.createDataFrame(rows, "stage string, rows_written bigint, reused boolean")
