"""Document quality by pairwise ranking.

A Bradley-Terry model says how likely one document is to be preferred to another: the logistic
function of the difference of their scores. The score is a weighted sum of figures on how a text is
written, not what it says. It is learnt from pairs of a good and a poor document, and the documents
below a quantile of the scores are rejected.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.labelled import held_out, known_labels
from tallyframe.llm.staging import written
from tallyframe.operators.ordering import prefix_sums, rank_within

# Documents of the rarer kind that each one of the other kind is compared with.
PARTNERS = 8
# The score, from 0 to 1, of a document that lies exactly at the threshold.
AT_THRESHOLD = 0.3

_LETTERS = [*range(65, 91), *range(97, 123), *range(128, 256)]
_MARKS = [i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,;:'\"()-?"]


def text_figures(text: str) -> list[float]:
    """What the model sees of a whole text; an empty text gives zeros."""
    words = text.split()
    if not words:
        return [0.0] * 12
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), "u1"), minlength=256)
    size, n = raw.sum(), len(words)
    lines = text.split("\n")
    repeats = sum(map(operator.eq, words[1:], words))
    upper, letters = raw[65:91].sum(), raw[_LETTERS].sum()
    marks = raw[_MARKS].sum()
    return [
        float(np.log1p(n)),
        float(marks / n),
        float(min(marks / n, 0.5)),
        float(upper / max(letters, 1)),
        float(raw[48:58].sum() / size),
        float(letters / size),
        repeats / n,
        min(repeats / n, 0.2),
        1 - len(set(words)) / n,
        float(np.log1p(n) * (1 - len(set(words)) / n)),
        1 - len(set(lines)) / len(lines),
        len(text) / n / 10,
    ]


@dataclass(frozen=True)
class QualityModel:
    """`weights` on figures less `centre`, over `scale`; a sum of `threshold` is just good enough."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def ranks(self, figures: np.ndarray) -> np.ndarray:
        return np.clip((figures - self.centre) / self.scale, -8, 8) @ self.weights

    def scores(self, figures: np.ndarray) -> np.ndarray:
        """From 0 to 1; `AT_THRESHOLD` or more for documents to keep."""
        odds = AT_THRESHOLD / (1 - AT_THRESHOLD)
        return 1 / (1 + np.exp(-np.clip(self.ranks(figures) - self.threshold, -30, 30)) / odds)


def _pairs(numbered: DataFrame, good: int, poor: int) -> DataFrame:
    """Differences (features, label) between good and poor documents, each kind numbered by `place`.

    Every document takes part: each of the more frequent kind meets `PARTNERS` of the other, in turn.
    Every second difference is taken the other way round, so that there are two classes.
    """
    most, fewer = (1, 0) if good >= poor else (0, 1)
    turns = F.explode(F.sequence(F.lit(0), F.lit(PARTNERS - 1))).alias("turn")
    many = numbered.where(F.col("label") == most).select(F.col("x").alias("one"), "place", turns)
    many = many.withColumn("place", (F.col("place") * PARTNERS + F.col("turn")) % min(good, poor))
    few = numbered.where(F.col("label") == fewer).select(F.col("x").alias("other"), "place")
    turned = F.col("turn") % 2 == 0
    difference = F.zip_with("one", "other", lambda a, b: F.when(turned, a - b).otherwise(b - a))
    return many.join(few, "place").select(
        array_to_vector(difference).alias("features"), F.when(turned, float(most)).otherwise(float(fewer)).alias("label")
    )


def _threshold(ranked: DataFrame, good: int, poor: int) -> float:
    """The score that tells the labels (1: good) apart with the fewest errors; of several, the middle one."""
    per_score = ranked.groupBy("rank").agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("poor"))
    cuts = prefix_sums(per_score, [], "rank", ["good", "poor"])
    cuts = written(cuts.select("rank", (F.col("_before_good") + poor - F.col("_before_poor")).alias("errors")), "quality-cuts")
    least, top = cuts.agg(F.min("errors"), F.max("rank")).first()
    if good < least:
        return top
    above = cuts.where(F.col("errors") == least).agg(F.percentile_approx("rank", 0.5, 1_000_000)).first()[0]
    below = cuts.where(F.col("rank") < above).agg(F.max("rank")).first()[0]
    return above if below is None else (below + above) / 2


def fit_ranking(found: DataFrame) -> QualityModel:
    """Learn from all rows (doc_id, x, label), by logistic loss on the differences of good and poor documents.

    The threshold is the quantile of the learnt scores that tells the labels apart best. Without
    documents of both kinds, every document is good enough.
    """
    width = len(text_figures(""))
    cells = [F.col("x")[i] for i in range(width)]
    totals = found.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1), *map(F.avg, cells), *map(F.stddev_pop, cells)
    ).first()
    good, poor = totals[:2]
    if not good or not poor:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    centre, scale = np.array(totals[2 : 2 + width]), np.array(totals[2 + width :]) + 1e-6
    limits = [F.array(*[F.lit(float(v)) for v in values]) for values in (centre, scale)]
    moved = F.zip_with(F.zip_with("x", limits[0], lambda x, c: x - c), limits[1], lambda x, s: x / s)
    clipped = F.transform(moved, lambda v: F.greatest(F.lit(-8.0), F.least(F.lit(8.0), v)))
    rows = found.select(
        clipped.alias("x"), (F.col("label") == 1).cast("int").alias("label"),
        F.struct(F.xxhash64("doc_id").alias("at"), F.col("doc_id"), F.col("x")).alias("order"),
    )
    numbered = written(rank_within(rows, ["label"], "order", "place").drop("order"), "quality-rows")
    learner = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-3, maxIter=50)
    weights = learner.fit(written(_pairs(numbered, good, poor), "quality-pairs")).coefficients.toArray()
    products = F.zip_with("x", F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w)
    ranked = numbered.select(F.aggregate(products, F.lit(0.0), lambda a, b: a + b).alias("rank"), "label")
    return QualityModel(centre, scale, weights, float(_threshold(ranked, good, poor)))


def labelled_figures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, x, label): the figures of every document with a `quality` label outside the held-out fifth.

    Texts become figures where they are read, so that only figures move between tasks to meet their labels.
    """

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_figures(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.float64()))], ["doc_id", "x"])

    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull() & ~held_out()).select("doc_id", "text")
    schema = texts.select("doc_id", F.array(F.lit(0.0)).alias("x")).schema
    return texts.mapInArrow(figures, schema).join(known_labels(labels, "quality"), "doc_id")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from every document with a `quality` label of 1 (good) or 0 outside the held-out fifth."""
    return fit_ranking(written(labelled_figures(docs, labels), "quality-figures"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`docs` with `quality_score` from 0 to 1, judged on whole texts; null texts count as empty.

    A column of that name is replaced.
    """
    docs = docs.drop("quality_score")
    schema = docs.select("*", F.lit(0.0).alias("quality_score")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = np.array([text_figures(text.as_py() or "") for text in batch["text"]], float)
            scores = model.scores(figures) if len(figures) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(score, schema)


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of `docs`, with all their columns, whose whole text is good enough."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.scores(np.array([text_figures(text.as_py() or "")]))[0] >= AT_THRESHOLD for text in batch["text"]]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1: good enough) of every document."""
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= AT_THRESHOLD).cast("int").alias("predicted"),
    )
