"""The language of documents, by naive Bayes over hashed character n-grams.

A text is read in lower case, with one space for all that stands between letters. Every run of one to
three of its characters is hashed into one of 2^16 buckets. A multinomial model holds the logarithm of each bucket's share of a language's runs, learnt from labelled
documents; a text's language is the one in which its runs are the likeliest. Tasks get that matrix by
broadcast and score many texts with a few numpy calls.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.staging import small_side, written

LONGEST_RUN = 3
BUCKET_BITS = 16
# About so many labelled documents of each language does a model learn from.
TRAIN_ROWS = 2_000
# Long texts are scored in parts of so many characters, and short ones together up to this length.
PART = 1 << 17
UNKNOWN = "und"
_BETWEEN = re.compile(r"[\W\d_]+")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], "u4")


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents that are never learnt from, by a checksum of the number."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def parts_of(texts: Iterable[str | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Texts, or parts of long ones, laid end to end: the number of the text of each part, where the
    parts begin and end, and the characters. Between parts stand zeros for runs to end in."""
    numbers, ends, laid, size = [], [], [], 0
    gap = "\0" * (LONGEST_RUN - 1)

    def done() -> tuple[list[int], np.ndarray, np.ndarray]:
        return numbers, np.array(ends), np.frombuffer("".join(laid).encode("utf-32-le", "replace"), "u4")

    for number, text in enumerate(texts):
        lower = _BETWEEN.sub(" ", (text or "").lower())
        for at in range(0, len(lower), PART):
            if size >= PART:
                yield done()
                numbers, ends, laid, size = [], [], [], 0
            starts = min(PART, len(lower) - at)
            piece = lower[at : at + starts + len(gap)] + gap
            numbers.append(number)
            ends += [size, size + starts]
            laid.append(piece)
            size += len(piece)
    if numbers:
        yield done()


def buckets(characters: np.ndarray) -> Iterator[np.ndarray]:
    """For each length of runs, the bucket of the run that begins at each character."""
    total = np.zeros(len(characters), "u4")
    for length in range(LONGEST_RUN):
        total[: len(characters) - length] += (characters[length:] + np.uint32(1)) * _FACTORS[length]
        mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * length)
        yield mixed >> np.uint32(32 - BUCKET_BITS)


def run_counts(texts: Iterable[str]) -> np.ndarray:
    """How many runs of the texts fall into each bucket."""
    counts = np.zeros(1 << BUCKET_BITS, "i8")
    for _, ends, characters in parts_of(texts):
        inside = np.zeros(len(characters) + 1, "i1")
        inside[ends[::2]] += 1
        inside[ends[1::2]] -= 1
        own = np.cumsum(inside[:-1], dtype="i1") > 0
        for bucket in buckets(characters):
            counts += np.bincount(bucket[own], minlength=len(counts))
    return counts


def likelihoods(texts: list[str | None], logs: np.ndarray) -> np.ndarray:
    """The log likelihood of each text (row) in each language. Each character counts once, not once for
    every run that begins with it."""
    totals = np.zeros((len(texts), len(logs)))
    for numbers, ends, characters in parts_of(texts):
        for bucket in buckets(characters):
            for language, row in enumerate(logs):
                # Every second sum is that of a gap.
                totals[:, language] += np.bincount(numbers, np.add.reduceat(row[bucket], ends)[::2], len(texts))
    return totals / LONGEST_RUN


def training_rows(docs: DataFrame, rows: int) -> DataFrame:
    """lang and text of about `rows` documents of each language outside the held-out quarter, or of all
    if there are fewer, picked by a hash of their number."""
    usable = docs.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    sizes = written(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("size")), "language-sizes")
    sized = usable.select("doc_id", "lang", "text").join(small_side(sizes, sizes.count(), 64), "lang")
    return sized.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) * F.col("size").cast("double") < rows * 2.0**40).select("lang", "text")


def fit_languages(docs: DataFrame, rows: int = TRAIN_ROWS) -> tuple[list[str], np.ndarray]:
    """The languages of `docs`, and for each the log share of every bucket among its runs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                own = run_counts(batch.filter(pc.equal(batch["lang"], lang))["text"].to_pylist())
                found[lang] = found.get(lang, 0) + own
        for lang, counts in found.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(some), pa.string()), "bucket": some, "n": counts[some]})

    counted = training_rows(docs, rows).mapInArrow(count, "lang string, bucket long, n long")
    # No more rows than languages times buckets, whatever the number of documents.
    total = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(total["lang"].to_pylist()))
    counts = np.ones((len(languages), 1 << BUCKET_BITS))
    place = {lang: i for i, lang in enumerate(languages)}
    np.add.at(counts, ([place[x] for x in total["lang"].to_pylist()], total["bucket"].to_numpy()), total["n"].to_numpy())
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def predict_languages(docs: DataFrame, languages: list[str], logs: np.ndarray) -> DataFrame:
    """`docs` with `lang_pred`, one of `languages`, and `lang_score`, how sure that is (0 to 1).

    Whole texts are scored. Null texts, texts without a letter, and all texts where no language was
    learnt get `und` and 0. Languages that fit equally well go by name. Columns of these names are
    replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(logs)
    docs = docs.drop("lang_pred", "lang_score")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            known = np.array([bool(languages) and any(map(str.isalpha, text or "")) for text in texts], bool)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                fit = likelihoods(texts, model.value)
                names[known] = np.array(languages, object)[fit.argmax(1)][known]
                scores[known] = (1 / np.exp(fit - fit.max(1, keepdims=True)).sum(1))[known]
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(predict, schema)


def language_report(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document, learnt from those that name their language.

    Only text and lang of documents outside the held-out quarter are learnt from. Repeated rows are
    judged one by one; an empty table gives no rows.
    """
    found = predict_languages(docs.select("doc_id", "text"), *fit_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
