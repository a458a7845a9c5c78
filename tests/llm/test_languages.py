"""Language identification on made-up words of two invented languages, and its sums run by run."""

import random

import numpy as np
import pytest

from tallyframe.llm import languages

SOUNDS = {"aa": "ba lo mi tu ska ren".split(), "bb": "zö qui xel dra wyn lo".split()}


def text(draw, lang, words):
    return " ".join("".join(draw.choices(SOUNDS[lang], k=draw.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(6)
    rows = [(i, text(draw, lang := draw.choice(["aa", "bb"]), draw.randint(3, 60)), lang, "x") for i in range(400)]
    rows += [(500, None, "aa", "x"), (501, "", "bb", "x"), (502, "12 + ²!", "bb", "x"), (503, text(draw, "bb", 9), None, "x"), (7, rows[7][1], rows[7][2], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")


def test_held_out_documents_are_told_apart(docs):
    found = languages.language_report(docs).join(docs.select("doc_id", "lang").distinct(), "doc_id").collect()
    assert len(found) == docs.count()
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[i]["lang_pred"] for i in (500, 501, 502, 503)] == ["und", "und", "und", "bb"]
    held = [r for r in found if r["held_out"] and r["doc_id"] < 500]
    assert len(held) > 60
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_sums_equal_run_by_run(monkeypatch):
    """The same likelihoods for whole texts, for parts of them, and summed by a plain loop over their runs."""
    draw = random.Random(7)
    texts = [text(draw, "aa", 40), None, "", "x", text(draw, "bb", 300), "ab"]
    logs = np.random.default_rng(1).normal(size=(3, 1 << languages.BUCKET_BITS))
    whole = languages.likelihoods(texts, logs)
    for row, made in zip(whole, texts, strict=True):
        lower = languages._BETWEEN.sub(" ", (made or "").lower()) + "\0\0"
        total = np.zeros(3)
        for length in (1, 2, 3):
            for at in range(len(lower) - 2):
                run = np.array([ord(c) for c in lower[at : at + length]], "u4")
                total += logs[:, [*languages.buckets(run)][length - 1][0]]
        assert np.allclose(row, total / 3)
    monkeypatch.setattr(languages, "PART", 50)
    assert np.allclose(languages.likelihoods(texts, logs), whole)
    counted = languages.run_counts([t or "" for t in texts])
    assert counted.sum() == 3 * sum(len(languages._BETWEEN.sub(" ", t or "")) for t in texts)
    assert np.allclose((counted * logs).sum(1) / 3, whole.sum(0))


def test_nothing_to_learn_from(docs):
    found = languages.language_report(docs.where("lang IS NULL")).collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)]
    assert languages.language_report(docs.limit(0)).count() == 0


def test_a_bounded_sample_of_each_language(docs):
    counts = {r["lang"]: r["count"] for r in languages.training_rows(docs, 40).groupBy("lang").count().collect()}
    assert set(counts) == {"aa", "bb"} and all(20 < n < 60 for n in counts.values())
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").where(~languages.held_out())
    assert languages.training_rows(docs, 10_000).count() == known.count()
