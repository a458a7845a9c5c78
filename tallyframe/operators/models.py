"""Tree models with Spark MLlib: imputation, fitting, cross-validation, comparison and grid search.

Features are assembled with `array_to_vector` over an array of expressions, so column names with
spaces or punctuation (such as one-hot names built from category values) need no renaming.
Missing values are imputed with training means, fitted on the rows a model is trained on; MLlib's
tree learners do not accept NaN. Each fit is a distributed job; the driver only loops over folds
and parameter combinations and receives metrics.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel, RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import quote
from tallyframe.functions.moments import grouped, project
from tallyframe.operators.evaluation import roc_auc
from tallyframe.sources.stages import fresh_path, write_table

ESTIMATORS = {
    "gbt_classifier": GBTClassifier,
    "rf_classifier": RandomForestClassifier,
    "logistic": LogisticRegression,
    "gbt_regressor": GBTRegressor,
    "rf_regressor": RandomForestRegressor,
}
# What reads back a stored model of each kind.
MODELS = {
    "gbt_classifier": GBTClassificationModel,
    "rf_classifier": RandomForestClassificationModel,
    "logistic": LogisticRegressionModel,
    "gbt_regressor": GBTRegressionModel,
    "rf_regressor": RandomForestRegressionModel,
}
CLASSIFIERS = {"gbt_classifier", "rf_classifier", "logistic"}


@dataclass(frozen=True)
class ModelSpec:
    """A named estimator kind with MLlib parameters (for example maxIter, maxDepth, stepSize)."""

    name: str
    kind: str
    params: Mapping[str, object] = field(default_factory=dict)

    def estimator(self):
        cls = ESTIMATORS[self.kind]
        return cls(featuresCol="_features", labelCol="_label", **dict(self.params))


def training_means(train: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Mean of each feature over the training rows; 0 for all-NULL features.

    Cells are grouped by their feature's position, which is much faster than one aggregate for each of many columns.
    """
    if not features:
        return {}
    cells = ", ".join(f"CAST({quote(c)} AS DOUBLE)" for c in features)
    means = grouped(project(train, [f"posexplode(array({cells})) AS (feature, value)"]), ["feature"], ["avg(value) AS mean"])
    found = {r["feature"]: r["mean"] for r in means.collect()}
    return {c: found[i] if found.get(i) is not None else 0.0 for i, c in enumerate(features)}


def with_feature_vector(df: DataFrame, features: Sequence[str], means: Mapping[str, float]) -> DataFrame:
    """Add `_features`: the imputed feature values as an MLlib vector."""
    cells = ", ".join(
        f"coalesce(nanvl(CAST({quote(c)} AS DOUBLE), CAST(NULL AS DOUBLE)), CAST({float(means[c])!r} AS DOUBLE))"
        for c in features
    )
    return df.withColumn("_features", array_to_vector(F.expr(f"array({cells})")))


def prepare(df: DataFrame, features: Sequence[str], label, means: Mapping[str, float], keep: Sequence[str] = ()) -> DataFrame:
    """keep columns, `_label` (when a label is given) and the imputed `_features` vector."""
    base = df
    if label is not None:
        lab = F.col(label) if isinstance(label, str) else label
        base = df.withColumn("_label", lab.cast("double"))
    with_vec = with_feature_vector(base, features, means)
    return with_vec.selectExpr(*[quote(c) for c in keep], *(["_label"] if label is not None else []), "_features")


def score(model, prepared: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add `_score`: class-1 probability for classifiers, the prediction for regressors."""
    scored = model.transform(prepared)
    if spec.kind in CLASSIFIERS:
        scored = scored.withColumn("_score", vector_to_array("probability")[1])
    else:
        scored = scored.withColumn("_score", F.col("prediction"))
    drop = [c for c in ("_features", "rawPrediction", "probability", "prediction") if c in scored.columns]
    return scored.drop(*drop)


def fit(prepared: DataFrame, spec: ModelSpec):
    """The fitted model, without the summary of its training rows.

    A summary holds the session, which can't be sent to the tasks that score rows; a model read back has none.
    """
    model = spec.estimator().fit(prepared)
    if not getattr(model, "hasSummary", False):
        return model
    path = fresh_path(prepared.sparkSession, "fitted_models")
    model.write().save(path)
    return MODELS[spec.kind].load(path)


def fit_many(jobs: Sequence[tuple[DataFrame, ModelSpec]], parallelism: int = 4) -> list:
    """Fit several models, submitting up to `parallelism` fits at once (as MLlib's CrossValidator
    does with its `parallelism` setting); each fit is still a distributed job."""
    if parallelism <= 1 or len(jobs) <= 1:
        return [fit(df, spec) for df, spec in jobs]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda job: fit(*job), jobs))


def cross_validated_scores(
    prepared: DataFrame, fold_col: str, spec: ModelSpec, folds: Sequence[int], train_scores: bool = False,
    parallelism: int = 4, extra_fits: Sequence[DataFrame] = (),
) -> tuple[DataFrame, DataFrame | None] | tuple[DataFrame, DataFrame | None, list]:
    """Held-out `_score` for every prepared row (each fold scored by a model fitted on the others).

    `prepared` (from `prepare`, with the fold column kept) should be written by the caller (`stored`): every
    fold's fit reads it many times, in as many tasks as it has parts. With `train_scores`, also the in-fold scores, tagged `_model_fold`.
    `extra_fits` (such as the final fit on all rows) are fitted alongside the folds and their models
    returned as a third element.
    """
    folds = list(folds)
    jobs = [(prepared.where(F.col(fold_col) != f), spec) for f in folds] + [(df, spec) for df in extra_fits]
    models = fit_many(jobs, parallelism)
    held, inside = None, None
    for f, model in zip(folds, models):
        h = score(model, prepared.where(F.col(fold_col) == f), spec)
        held = h if held is None else held.unionByName(h)
        if train_scores:
            t = score(model, prepared.where(F.col(fold_col) != f), spec).withColumn("_model_fold", F.lit(f))
            inside = t if inside is None else inside.unionByName(t)
    if extra_fits:
        return held, inside, models[len(folds):]
    return held, inside


def _mean_std(values: Sequence[float]) -> tuple[float, float]:
    m = sum(values) / len(values)
    return m, (sum((x - m) ** 2 for x in values) / len(values)) ** 0.5


def _per_fold(scored: DataFrame, fold_col: str, metric: str) -> list[float]:
    if metric == "auc":
        return [r["auc"] for r in roc_auc(scored, "_label", "_score", [fold_col]).select("auc").collect()]
    err = F.pow(F.col("_label") - F.col("_score"), 2)
    return [r["m"] for r in scored.groupBy(fold_col).agg((-F.avg(err)).alias("m")).collect()]


def compare_models(
    prepared: DataFrame, fold_col: str, specs: Sequence[ModelSpec], folds: Sequence[int], metric: str = "auc",
) -> DataFrame:
    """Leaderboard: per model, mean and population std of the per-fold metric (`auc` or `neg_mse`)
    and wall time. `prepared` holds `_label`, `_features` and the fold column."""
    spark = prepared.sparkSession
    rows = []
    for spec in specs:
        t0 = time.time()
        held, _ = cross_validated_scores(prepared, fold_col, spec, folds)
        # Stored once: the metric reads the scores several times.
        path = write_table(held.select(fold_col, "_label", "_score"), fresh_path(spark, "model_scores"))
        held = spark.read.parquet(path)
        mean, std = _mean_std(_per_fold(held, fold_col, metric))
        rows.append((spec.name, float(mean), float(std), float(time.time() - t0)))
    return spark.createDataFrame(rows, "model string, mean double, std double, seconds double")


def grid_search(
    prepared: DataFrame, fold_col: str, base: ModelSpec, grid: Sequence[Mapping[str, object]], folds: Sequence[int],
) -> DataFrame:
    """Per combination: mean and population std over folds of minus the MSE, on training folds and
    held out; `best` marks the highest mean held-out score (the first in grid order on ties).

    The first trees of a boosted model are the model with fewer trees, so combinations that differ only
    in `maxIter` take one fit.
    """
    settings = [{**dict(base.params), **dict(params)} for params in grid]
    most: dict[tuple, int] = {}
    for s in settings:
        most[_without_trees(s)] = max(most.get(_without_trees(s), 0), int(s["maxIter"]))
    jobs = [(f, rest, trees) for rest, trees in most.items() for f in folds]
    models = fit_many([(prepared.where(F.col(fold_col) != f), ModelSpec(base.name, base.kind, {**dict(rest), "maxIter": trees})) for f, rest, trees in jobs])
    # For each fit, the errors after each of its trees, on its training rows and held out.
    errors = {
        (f, rest): [model.evaluateEachIteration(prepared.where(rows), "squared") for rows in (F.col(fold_col) != f, F.col(fold_col) == f)]
        for (f, rest, _), model in zip(jobs, models, strict=True)
    }
    rows = []
    for params, s in zip(grid, settings, strict=True):
        inside, held = ([-errors[f, _without_trees(s)][part][int(s["maxIter"]) - 1] for f in folds] for part in (0, 1))
        rows.append(({k: str(v) for k, v in params.items()}, *_mean_std(inside), *_mean_std(held)))
    best = max(range(len(rows)), key=lambda i: (rows[i][3], -i))
    return prepared.sparkSession.createDataFrame(
        [(*row, i == best) for i, row in enumerate(rows)],
        "params map<string,string>, mean_train double, std_train double, mean_test double, std_test double, best boolean",
    )


def _without_trees(settings: Mapping[str, object]) -> tuple:
    return tuple(sorted((k, v) for k, v in settings.items() if k != "maxIter"))
