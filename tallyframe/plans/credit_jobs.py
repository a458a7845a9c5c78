"""Credit-default jobs: each function (spark, data_dir) runs one job over the tables in `data_dir`.

Jobs that produce stage outputs (typed tables, feature tables, models, submissions) write them
through `StageStore` under the session's shared folder (`spark.checkpoint.dir`), so a rerun over
unchanged inputs reuses finished stages, and a stop never leaves a half-written stage visible.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.encoding import CategoryEncoding, binary_code_usage
from tallyframe.operators.evaluation import blend, roc_auc
from tallyframe.operators.history import preview
from tallyframe.operators.joins import one_to_one_report
from tallyframe.operators.matrix import MatrixFit
from tallyframe.operators.models import MODELS, ModelSpec, compare_models, cross_validated_scores, prepare, score, training_means
from tallyframe.operators.ordering import assign_contiguous_folds, assign_stratified_folds, rank_within
from tallyframe.operators.profile import (
    category_counts, compare_distributions, histogram, numeric_columns, shapes, shared_bin_counts, string_columns,
)
from tallyframe.plans import credit as C
from tallyframe.plans.backtest import backtest_features
from tallyframe.sources.stages import StageStore, fresh_path, input_fingerprint, shared_dir, stored
from tallyframe.sources.submissions import fill_template, read_numbered_csv
from tallyframe.functions.columns import drop_outliers, outside_bounds, quote, sentinels_to_null
from tallyframe.functions.moments import project
from tallyframe.sources.tables import CREDIT_SCHEMAS, CREDIT_TABLES, HISTORY_TABLES, load_declared, read_table, stack_splits, table_path, tag_declared

STAGE_VERSION = 1
# Inclusive lower and upper bound per column.
Bounds = Mapping[str, tuple[float | None, float | None]]
OUTLIER_BOUNDS: Bounds = {"AMT_INCOME_TOTAL": (0, 1_000_000), "OWN_CAR_AGE": (0, 60)}
FOLDS = 6
MATRIX_KEYS = (C.KEY, "split", "TARGET")
SUBMISSION_SCHEMA = "SK_ID_CURR bigint, TARGET double"
MAIN_MODEL = ModelSpec("gbt_depth4", "gbt_classifier", {"maxIter": 10, "maxDepth": 4, "stepSize": 0.2, "seed": 7})
SECOND_MODEL = ModelSpec("gbt_depth6", "gbt_classifier", {
    "maxIter": 8, "maxDepth": 6, "stepSize": 0.2, "subsamplingRate": 0.8, "featureSubsetStrategy": "sqrt", "seed": 11})
BASELINE_MODELS = (
    ModelSpec("gbt_classifier", "gbt_classifier", {"maxIter": 10, "maxDepth": 4, "stepSize": 0.2, "seed": 7}),
    ModelSpec("random_forest", "rf_classifier", {"numTrees": 30, "maxDepth": 6, "seed": 7}),
)


def store(spark: SparkSession) -> StageStore:
    return StageStore(spark, f"{shared_dir(spark)}/tallyframe_stages")


def _raw_paths(data_dir: str, names=CREDIT_TABLES) -> list[str]:
    return [table_path(data_dir, n) for n in names]


# ---------------------------------------------------------------------------------------------
# Stage: typed tables


def tables_stage(spark: SparkSession, data_dir: str):
    """Every credit table under its declared schema, NaN as NULL, and a report of what was loaded.

    Rows without a key and rows with a value that does not parse go to `{table}_quarantine` as stored.
    The report is counted while the tables are written; a second scan is only made for bad rows.
    """
    fp = input_fingerprint(spark, _raw_paths(data_dir), {"stage": "credit_tables_load", "v": STAGE_VERSION})

    def build():
        raw = {n: spark.read.parquet(table_path(data_dir, n)) for n in CREDIT_TABLES}
        seen = {n: Observation() for n in CREDIT_TABLES}

        def loaded(name: str) -> DataFrame:
            tagged = tag_declared(raw[name], CREDIT_SCHEMAS[name])
            nulls = " + ".join(f"CAST({quote(c)} IS NULL AS BIGINT)" for c in tagged.columns if c != "_bad")
            counts = [F.count(F.lit(1)).alias("rows"), F.sum(F.expr(nulls)).alias("null_cells"), F.count_if(F.col("_bad")).alias("bad_rows")]
            return tagged.observe(seen[name], *counts).where("NOT _bad").drop("_bad")

        def quarantined(name: str) -> DataFrame:
            return load_declared(raw[name], CREDIT_SCHEMAS[name])[1] if seen[name].get["bad_rows"] else raw[name].limit(0)

        def report() -> DataFrame:
            rows = [(n, x["rows"], len(raw[n].columns), x["null_cells"] or 0, x["bad_rows"]) for n, x in ((n, seen[n].get) for n in CREDIT_TABLES)]
            return spark.createDataFrame(rows, "table string, rows bigint, columns int, null_cells bigint, bad_rows bigint")

        tables = {n: loaded(n) for n in CREDIT_TABLES}
        return tables | {f"{n}_quarantine": lambda _, n=n: quarantined(n) for n in CREDIT_TABLES} | {"report": lambda _: report()}

    return store(spark).write_many("credit_tables_load", fp, build)


def typed_tables(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], object]:
    res = tables_stage(spark, data_dir)
    return {n: spark.read.parquet(f"{res.path}/{n}") for n in CREDIT_TABLES}, res


def credit_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: stored rows and columns, NULL cells after NaN conversion, quarantined rows.

    Also writes the typed tables and the quarantined rows as Parquet.
    """
    return spark.read.parquet(f"{tables_stage(spark, data_dir).path}/report")


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    names = list(CREDIT_TABLES) + ["value_train", "value_test", "column_groups"]
    return shapes({n: spark.read.parquet(table_path(data_dir, n)) for n in names})


# ---------------------------------------------------------------------------------------------
# Stages: feature tables


def round0_stage(spark: SparkSession, data_dir: str, bounds: Bounds | None = None):
    """The round-0 table; training applicants with a value outside `bounds` are left out."""
    tables, up = typed_tables(spark, data_dir)
    fp = input_fingerprint(spark, [], {"stage": "round0", "up": up.run_id, "bounds": bounds, "v": STAGE_VERSION})

    def build():
        train = drop_outliers(tables["application_train"], bounds or {})
        apps = stack_splits({"train": train, "test": tables["application_test"]})
        return C.round0_features(spark, data_dir, apps, tables)

    return store(spark).run("credit_features_round0", fp, build, partition_by=["split"])


def round1_stage(spark: SparkSession, data_dir: str, bounds: Bounds | None = None):
    r0 = round0_stage(spark, data_dir, bounds)
    tables, up = typed_tables(spark, data_dir)
    fp = input_fingerprint(spark, [], {"stage": "round1", "up": r0.run_id, "v": STAGE_VERSION})

    def build():
        return C.round1_features(read_split_table(spark, r0.path), spark, data_dir, tables)

    return store(spark).run("credit_features_round1", fp, build, partition_by=["split"])


def read_split_table(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    rest = [c for c in df.columns if c not in (C.KEY, "split")]
    return project(df, [quote(c) for c in (C.KEY, "split", *rest)])


def credit_features_round0(spark: SparkSession, data_dir: str, bounds: Bounds | None = None) -> DataFrame:
    """Round-0 applicant feature table for both splits (written per split, reused on rerun)."""
    return read_split_table(spark, round0_stage(spark, data_dir, bounds).path)


def credit_features_round1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-1 table: reads the round-0 stage and appends deviations and the recent-history features."""
    return read_split_table(spark, round1_stage(spark, data_dir).path)


# ---------------------------------------------------------------------------------------------
# Single-table feature jobs


def _h(spark, data_dir, name):
    return C.history(spark, data_dir, name)


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.bureau_rollup_table(_h(spark, data_dir, "bureau"))


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.bureau_feature_table(_h(spark, data_dir, "bureau"))


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.credit_card_feature_table(_h(spark, data_dir, "credit_card_balance"))


def credit_card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rollup_of(_h(spark, data_dir, "credit_card_balance"), C.CREDIT_CARD_ROLLUP)


def installments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rollup_of(_h(spark, data_dir, "installments_payments"), C.INSTALLMENTS_ROLLUP)


def pos_cash_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rollup_of(_h(spark, data_dir, "pos_cash_balance"), C.POS_CASH_ROLLUP)


def previous_application_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rollup_of(_h(spark, data_dir, "previous_application"), C.PREVIOUS_ROLLUP)


def previous_application_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.previous_recent_table(_h(spark, data_dir, "previous_application"))


def credit_backtest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each earlier application, the applicant's history before its decision and the outcome after it."""
    return backtest_features(*[_h(spark, data_dir, n) for n in ("previous_application", "bureau", "installments_payments")])


def installment_payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps = C.payment_gaps(_h(spark, data_dir, "installments_payments"))
    return gaps.select(
        "SK_ID_PREV", C.KEY, "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "instalment_paid_late_in_days",
        "instalment_paid_late", "instalment_paid_over_amount", "instalment_paid_over",
    )


def installments_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.installments_profile_table(_h(spark, data_dir, "installments_payments"))


def installments_last_k_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.installments_last_k_table(_h(spark, data_dir, "installments_payments"))


def installments_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.installments_trend_table(_h(spark, data_dir, "installments_payments"))


def latest_instalments_per_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.latest_instalments(_h(spark, data_dir, "installments_payments"), 5)


def installments_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.approx_payment_quantiles(_h(spark, data_dir, "installments_payments"))


def applicant_loan_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("installments_payments", "credit_card_balance", "pos_cash_balance")
    return C.loan_counts({n: _h(spark, data_dir, n) for n in names})


def application_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.application_row_features(spark, data_dir)


def application_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group statistics of the application recipes, computed within each split, on every row."""
    apps = C.application_row_columns(C.applications(spark, data_dir))
    return C.application_group_columns(apps).select(C.KEY, "split", *C.group_stat_names())


def application_drop_outliers(spark: SparkSession, data_dir: str, bounds: Bounds = OUTLIER_BOUNDS) -> DataFrame:
    """Training applicants without a value outside `bounds`.

    The others are written beside them, with the names of the columns at fault in `outside`. The feature
    and model jobs take the same bounds to leave these applicants out.
    """
    path = table_path(data_dir, "application_train")
    fp = input_fingerprint(spark, [path], {"stage": "outliers", "bounds": bounds, "v": STAGE_VERSION})

    def build():
        train = read_table(spark, path, CREDIT_SCHEMAS["application_train"])
        removed = train.withColumn("outside", outside_bounds(bounds)).where(F.size("outside") > 0)
        return {"kept": drop_outliers(train, bounds), "removed": removed}

    return spark.read.parquet(f"{store(spark).write_many('application_drop_outliers', fp, build).path}/kept")


def credit_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many history rows name applicants or earlier loans that no parent table has."""
    tables = {n: read_table(spark, table_path(data_dir, n), CREDIT_SCHEMAS[n]) for n in HISTORY_TABLES}
    return C.history_integrity(C.applications(spark, data_dir), tables["previous_application"], tables)


def one_to_one_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated on either side of the bureau-feature joins; empty means the joins may proceed."""
    feats = C.bureau_feature_table(_h(spark, data_dir, "bureau"))
    sides = {
        "features": feats,
        "train": C.read_credit_table(spark, data_dir, "application_train"),
        "test": C.read_credit_table(spark, data_dir, "application_test"),
    }
    return one_to_one_report(sides, [C.KEY]).select("side", C.KEY, F.col("occurrences").cast("long"))


def attach_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """bureau_rollup left-joined onto both application splits (one row per application row)."""
    apps = C.applications(spark, data_dir).select(C.KEY, "split")
    return C.attach_features(apps, {"bureau_rollup": bureau_rollup(spark, data_dir)})


# ---------------------------------------------------------------------------------------------
# Exploration


def _train_test(spark, data_dir):
    return C.read_credit_table(spark, data_dir, "application_train"), C.read_credit_table(spark, data_dir, "application_test")


def application_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    cols = sorted(set(string_columns(train)) | set(string_columns(test)))
    return category_counts({"train": train, "test": test}, cols).select("column", "split", "value", "count")


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    return histogram(train, numeric_columns(train, exclude=[C.KEY]), bins=50)


def train_test_distribution_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    shared = [c for c in numeric_columns(train, exclude=[C.KEY]) if c in numeric_columns(test)]
    return compare_distributions(train, test, shared, bins=20)


def credit_eda_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-bin histograms per split for numeric columns (and TARGET); frequencies for strings."""
    train, test = _train_test(spark, data_dir)
    splits = {"train": train, "test": test}
    nums = numeric_columns(train, exclude=[C.KEY, "TARGET"]) + ["TARGET"]
    binned = shared_bin_counts(splits, nums, bins=50).select(
        "column", "split", "bin", F.lit(None).cast("string").alias("value"), "lower", "upper", "count"
    )
    strs = string_columns(train)
    cats = category_counts(splits, strs).select(
        "column", "split", F.lit(None).cast("int").alias("bin"), "value",
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), "count",
    )
    return binned.unionByName(cats).where(F.col("count") > 0)


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each numeric application column alone as a score for TARGET."""
    from tallyframe.operators.profile import to_long

    train, _ = _train_test(spark, data_dir)
    cols = numeric_columns(train, exclude=[C.KEY, "TARGET"])
    long = to_long(train, cols, ids=["TARGET"])
    auc = roc_auc(long, "TARGET", "value", ["column"])
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return names.join(auc, "column", "left").select(
        "column", F.coalesce(F.col("rows_used"), F.lit(0)).cast("long").alias("rows_used"), "auc"
    )


# ---------------------------------------------------------------------------------------------
# Encoding


def _encoding_fit(spark, data_dir):
    train, test = _train_test(spark, data_dir)
    enc = CategoryEncoding.fit(train, string_columns(train))
    return enc, train, test


def binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted 0/1 mapping of two-valued string columns and how often each value occurs per split."""
    enc, train, test = _encoding_fit(spark, data_dir)
    return binary_code_usage(enc, {"train": train, "test": test}).select(
        "column", "value", "code", "train_rows", "test_rows"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One int column per (column, training value) for the string columns with more than two values."""
    enc, train, test = _encoding_fit(spark, data_dir)
    stacked = stack_splits({"train": train, "test": test})
    return stacked.select(C.KEY, "split", *[e.alias(n) for n, e in enc.one_hot_columns().items()])


# ---------------------------------------------------------------------------------------------
# Folds and models


def assign_folds_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    train = C.read_credit_table(spark, data_dir, "application_train").select(C.KEY, "TARGET")
    return assign_stratified_folds(train, "TARGET", C.KEY, FOLDS).select(C.KEY, "TARGET", "fold")


def encoded_table(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Binary and one-hot encoding fitted on the training split; the numeric feature list."""
    strings = [c for c in string_columns(df) if c != "split"]
    enc = CategoryEncoding.fit(df.where(F.col("split") == "train"), strings)
    encoded = enc.transform(df)
    features = [c for c in numeric_columns(encoded) if c not in (C.KEY, "TARGET")]
    return encoded, features


def matrix_stage(spark: SparkSession, data_dir: str, bounds: Bounds | None = None):
    """The round-1 table of each split as numbers without nulls, what was fitted for it, and its first rows."""
    up = round1_stage(spark, data_dir, bounds)
    fp = input_fingerprint(spark, [], {"stage": "matrix", "up": up.run_id, "v": STAGE_VERSION})

    def build():
        table = read_split_table(spark, up.path)
        train, test = (table.where(F.col("split") == s) for s in ("train", "test"))
        fitted = MatrixFit.fit(train, exclude=MATRIX_KEYS)
        return {
            "fitted": spark.createDataFrame([(fitted.to_json(),)], "fitted string"),
            "train": fitted.transform(train, MATRIX_KEYS),
            "test": fitted.transform(test, MATRIX_KEYS),
            "preview": lambda path: preview(spark.read.parquet(f"{path}/train"), [F.col(C.KEY)]),
        }

    return store(spark).write_many("credit_model_matrix", fp, build)


def read_fit(spark: SparkSession, path: str) -> MatrixFit:
    return MatrixFit.from_json(spark.read.parquet(f"{path}/fitted").first()["fitted"])


def credit_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric matrix that the default models learn from, for both splits."""
    path = matrix_stage(spark, data_dir).path
    return spark.read.parquet(f"{path}/train").unionByName(spark.read.parquet(f"{path}/test"))


def model_stage(spark: SparkSession, data_dir: str, spec: ModelSpec, bounds: Bounds | None = None):
    """Held-out scores of six stratified folds, in-sample scores and test predictions of one model
    trained on the numeric matrix. The model and the matrix's encodings and fills are stored with them."""
    up = matrix_stage(spark, data_dir, bounds)
    fp = input_fingerprint(spark, [], {"stage": "model", "up": up.run_id, "spec": [spec.name, spec.kind, dict(spec.params)],
                                        "v": STAGE_VERSION})

    def build():
        fitted = read_fit(spark, up.path)
        train = spark.read.parquet(f"{up.path}/train")
        folds = assign_stratified_folds(train.select(C.KEY, "TARGET"), "TARGET", C.KEY, FOLDS).select(C.KEY, "fold")
        train = train.join(folds, C.KEY)
        prepared = stored(prepare(train, fitted.features(), "TARGET", fitted.no_nulls(), keep=[C.KEY, "fold"]), "model_rows")
        held, _, (model,) = cross_validated_scores(prepared, "fold", spec, range(FOLDS), extra_fits=[prepared])
        test = prepare(spark.read.parquet(f"{up.path}/test"), fitted.features(), None, fitted.no_nulls(), keep=[C.KEY])
        heldout = held.select(C.KEY, "fold", F.col("_label").cast("int").alias("TARGET"), F.col("_score").alias("score"))
        insample = score(model, prepared, spec).select(C.KEY, F.col("_label").cast("int").alias("TARGET"),
                                                       F.col("_score").alias("score"))
        return {
            "fitted": spark.read.parquet(f"{up.path}/fitted"),
            "model": lambda path: model.write().save(f"{path}/model"),
            "heldout": heldout,
            "insample": insample,
            "predictions": score(model, test, spec).select(C.KEY, F.col("_score").cast("double").alias("TARGET")),
            # From the scores just written, so that no model scores a row twice.
            "metrics": lambda path: auc_metrics(
                spark.read.parquet(f"{path}/heldout"), spark.read.parquet(f"{path}/insample")
            ),
        }

    return store(spark).write_many(f"credit_model_{spec.name}", fp, build)


def auc_metrics(heldout: DataFrame, insample: DataFrame) -> DataFrame:
    """(kind, fold, rows, auc): held-out AUC per fold, their unweighted mean, and the in-sample AUC."""
    per = roc_auc(heldout, "TARGET", "score", ["fold"]).select(
        F.lit("heldout").alias("kind"), F.col("fold").cast("int"), F.col("rows_used").alias("rows"), "auc"
    )
    mean = per.groupBy().agg(F.sum("rows").alias("rows"), F.avg("auc").alias("auc")).select(
        F.lit("heldout_mean").alias("kind"), F.lit(None).cast("int").alias("fold"), "rows", "auc"
    )
    fitted = roc_auc(insample, "TARGET", "score").select(
        F.lit("insample").alias("kind"), F.lit(None).cast("int").alias("fold"), F.col("rows_used").alias("rows"), "auc"
    )
    return per.unionByName(mean).unionByName(fitted)


def fold_report(spark: SparkSession, path: str) -> DataFrame:
    """(fold, rows, auc) per fold, a mean row with fold NULL, from a model stage's held-out scores."""
    held = spark.read.parquet(f"{path}/heldout")
    per = roc_auc(held, "TARGET", "score", ["fold"]).select(F.col("fold").cast("int"), F.col("rows_used").alias("rows"), "auc")
    mean = per.groupBy().agg(F.sum("rows").cast("long").alias("rows"), F.avg("auc").alias("auc")).select(
        F.lit(None).cast("int").alias("fold"), "rows", "auc"
    )
    return per.unionByName(mean)


def credit_cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_report(spark, model_stage(spark, data_dir, MAIN_MODEL).path)


def risk_bands(scores: DataFrame, bands: int = 10) -> DataFrame:
    """Applicants (SK_ID_CURR, TARGET, score) in bands of falling score, and how many of each defaulted.

    Bands differ by at most one applicant, the larger ones first; ties go by SK_ID_CURR. `captured` is
    the share of all defaults in a band and those before it.
    """
    ordered = scores.select("TARGET", "score", F.struct((-F.col("score")).alias("at"), F.col(C.KEY)).alias("_order"))
    banded = assign_contiguous_folds(rank_within(ordered, [], "_order", "_place"), "_place", bands)
    per_band = banded.groupBy((F.col("fold") + 1).alias("band")).agg(
        F.count(F.lit(1)).alias("applicants"), F.count_if(F.col("TARGET") == 1).alias("defaults"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
    )
    # One row for each band.
    all_bands = Window.partitionBy(F.lit(0))
    so_far = all_bands.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    captured = F.try_divide(F.sum("defaults").over(so_far), F.sum("defaults").over(all_bands))
    return per_band.select(
        "band", "applicants", "defaults", (F.col("defaults") / F.col("applicants")).alias("default_rate"), "min_score", "max_score",
        captured.alias("captured"),
    )


def credit_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten risk bands of the training applicants, by probabilities from models that have not seen them."""
    return risk_bands(spark.read.parquet(f"{model_stage(spark, data_dir, MAIN_MODEL).path}/heldout"))


def credit_train_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test default probabilities of the boosted-tree classifier fitted on all training rows."""
    res = model_stage(spark, data_dir, MAIN_MODEL)
    return spark.read.parquet(f"{res.path}/predictions").select(C.KEY, "TARGET")


def score_applicants(
    spark: SparkSession, stored: str, applicants: DataFrame, template: str, spec: ModelSpec = MAIN_MODEL
) -> DataFrame:
    """Fill a submission template with default probabilities, without fitting anything.

    `stored` is the folder of a model stage, `applicants` their round-1 features, and `template` a CSV
    with SK_ID_CURR and TARGET. Returns the written CSV's rows with `row_no`.
    """
    fitted = read_fit(spark, stored)
    matrix = prepare(fitted.transform(applicants, [C.KEY]), fitted.features(), None, fitted.no_nulls(), keep=[C.KEY])
    scores = score(MODELS[spec.kind].load(f"{stored}/model"), matrix, spec).withColumnRenamed("_score", "TARGET")
    rows = read_numbered_csv(spark, template, SUBMISSION_SCHEMA)
    path = fill_template(rows, scores, C.KEY, "TARGET", fresh_path(spark, "credit_submission"))
    return read_numbered_csv(spark, path, SUBMISSION_SCHEMA).select(C.KEY, "row_no", "TARGET")


def credit_baseline_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of several classifiers on the encoded application table by six-fold AUC."""
    tables, _ = typed_tables(spark, data_dir)
    train = sentinels_to_null(tables["application_train"], C.APPLICATION_SENTINELS).withColumn("split", F.lit("train"))
    encoded, features = encoded_table(train)
    folds = assign_stratified_folds(encoded.select(C.KEY, "TARGET"), "TARGET", C.KEY, FOLDS).select(C.KEY, "fold")
    data = encoded.join(folds, C.KEY)
    prepared = stored(prepare(data, features, "TARGET", training_means(data, features), keep=["fold"]), "model_rows")
    board = compare_models(prepared, "fold", BASELINE_MODELS, range(FOLDS), metric="auc")
    return board.select("model", F.col("mean").alias("mean_auc"), F.col("std").alias("std_auc"), "seconds")


def credit_model_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight average of two boosted-tree classifiers' test probabilities (also written)."""
    stages = [model_stage(spark, data_dir, s) for s in (MAIN_MODEL, SECOND_MODEL)]
    preds = [spark.read.parquet(f"{s.path}/predictions") for s in stages]
    blended = blend(preds, C.KEY, "TARGET")
    fp = input_fingerprint(spark, [], {"stage": "blend", "up": [s.run_id for s in stages]})
    res = store(spark).run("credit_blend_submission", fp, lambda: blended)
    return spark.read.parquet(res.path).select(C.KEY, "TARGET", "n_models")


def credit_blend_cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC per fold of the blend (mean of the models' held-out scores), plus the mean."""
    stages = [model_stage(spark, data_dir, s) for s in (MAIN_MODEL, SECOND_MODEL)]
    held = None
    for s in stages:
        h = spark.read.parquet(f"{s.path}/heldout")
        held = h if held is None else held.unionByName(h)
    avg = held.groupBy(C.KEY, "fold", "TARGET").agg(F.avg("score").alias("score"))
    per = roc_auc(avg, "TARGET", "score", ["fold"]).select(F.col("fold").cast("int"), F.col("rows_used").alias("rows"), "auc")
    mean = per.groupBy().agg(F.sum("rows").cast("long").alias("rows"), F.avg("auc").alias("auc")).select(
        F.lit(None).cast("int").alias("fold"), "rows", "auc"
    )
    return per.unionByName(mean)


def credit_full_run(spark: SparkSession, data_dir: str, bounds: Bounds | None = None) -> DataFrame:
    """The whole chain with completion markers; `reused` says whether a stage came from a previous run."""
    t = tables_stage(spark, data_dir)
    r0 = round0_stage(spark, data_dir, bounds)
    r1 = round1_stage(spark, data_dir, bounds)
    m = model_stage(spark, data_dir, MAIN_MODEL, bounds)
    test_rows = spark.read.parquet(f"{m.path}/predictions").count()
    rows = [
        ("credit_tables_load", t.rows, t.reused),
        ("credit_features_round0", r0.rows, r0.reused),
        ("credit_features_round1", r1.rows, r1.reused),
        ("credit_train_predict", test_rows, m.reused),
    ]
    return spark.createDataFrame(rows, "stage string, rows_written bigint, reused boolean")
