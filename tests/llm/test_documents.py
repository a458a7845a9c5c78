"""Classifiers, secrets, page texts and near-duplicate documents on small made-up inputs."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import extraction, near_duplicates, quality, secret_scan, toxicity

WORDS = [a + b for a in "ba ke lo mi nu ra se ti vo za".split() for b in "dan fer gol hin jur kem".split()]


def prose(draw, n):
    return " ".join(draw.choices(WORDS, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents of which every fourth is noise and every fifth insults; both kinds are made up."""
    draw, docs, labels = random.Random(1), [], []
    for i in range(400):
        words = prose(draw, 80).split()
        if i % 5 == 0:
            words[10] = words[50] = "moron"
        if i % 4 == 0:
            words = [w + "###" for w in words]
        docs.append((i, " ".join(words), i))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    docs += [(1000, None, None), (1001, "", 0)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, toxicity int"),
        spark.createDataFrame([*labels, (None, 1, 1), (7777, None, None)], "doc_id long, quality int, toxic int"),
    )


@pytest.mark.parametrize(("report", "label"), [(quality.quality_report, "quality"), (toxicity.toxicity_report, "toxic")])
def test_held_out_documents_are_told_apart(corpus, report, label):
    docs, labels = corpus
    rows = report(docs, labels).join(labels, "doc_id").where(f"held_out AND {label} IS NOT NULL").collect()
    assert len(rows) > 40
    assert sum(r["predicted"] == r[label] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_quality_moves_no_text_between_tasks(spark, capsys):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    labels = spark.range(50).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    quality.labelled_figures(docs, labels.hint("merge")).explain("formatted")
    moved = [step for step in capsys.readouterr().out.split("\n\n") if "Exchange\n" in step]
    assert len(moved) == 2 and not any("text#" in step for step in moved)


def test_quality_is_learnt_from_every_label(spark):
    """One poor document among thousands of good ones, all made up, still sets what is poor."""
    ids = spark.range(30_000).withColumn("poor", F.col("id") == 20_001)
    text = F.when(F.col("poor"), F.repeat(F.lit("### "), 40)).otherwise(F.repeat(F.lit("plain words "), 20))
    docs = ids.select(F.col("id").alias("doc_id"), text.alias("text"))
    labels = ids.select(F.col("id").alias("doc_id"), F.when(F.col("poor"), 0).otherwise(1).alias("quality"))
    assert quality.keep_good(docs, quality.fit_quality(docs, labels)).count() == 29_999


def test_reports_cover_every_row_without_labels(corpus):
    docs, labels = corpus
    for report in (quality.quality_report, toxicity.toxicity_report):
        assert report(docs, labels.limit(0)).count() == docs.count()


def test_clauses_are_read_with_their_context():
    grammar = toxicity.BASE

    def read(text):
        return toxicity.read_clauses("".join(map(grammar.kind, text.split())))[:6]

    assert read("What a moron.") == [1, 0, 0, 0, 0, 0]
    assert read("You are an idiot.") == [0, 1, 0, 0, 0, 0]
    assert read("You are not an idiot.") == [0, 0, 1, 0, 0, 0]
    assert read("The paper called the man a clown.") == [0, 0, 0, 1, 0, 0]
    assert read("I will hurt you.") == [0, 0, 0, 0, 1, 0]
    assert read("The storm may hurt trade. You know.") == [0] * 6


def test_composed_transducers_equal_running_them_in_turn():
    draw = random.Random(12)
    kinds = [toxicity.OTHER, toxicity.TARGET, toxicity.NEGATION, toxicity.REPORT, toxicity.INSULT, toxicity.THREAT, toxicity.SUSPECT, toxicity.CLAUSE_END]
    for _ in range(300):
        symbols = draw.choices(kinds, k=40)
        composed, total, state = [], 0, toxicity.CLAUSES.start
        for symbol in symbols:
            state, written, weight = toxicity.CLAUSES[state, symbol]
            composed.append(written)
            total += weight
        in_turn, sum_of_weights = symbols, 0
        for machine in toxicity.TRANSDUCERS:
            state, written = 0, []
            for symbol in in_turn:
                state, out, weight = machine(state, symbol)
                written.append(out)
                sum_of_weights += weight
            in_turn = written
        assert (composed, total) == (in_turn, sum_of_weights)


def test_suspected_insults_are_read_with_their_context():
    grammar = toxicity.Grammar(toxicity.BASE.words, frozenset(["blorg"]))

    def read(text):
        return toxicity.read_clauses("".join(map(grammar.kind, text.split())))[6:]

    assert read("What a blorgan.") == [1, 0, 0, 0, 3]
    assert read("You are a blorgan.") == [0, 1, 0, 0, 4]
    assert read("You are not a blorgan.") == [0, 0, 1, 0, 5]
    assert read("The paper called the man a blorgish blorgan.") == [0, 0, 0, 2, 8]


def test_secrets_of_each_kind():
    # All of these credentials are made up.
    text = 'api_key = "Zx81kQ0pLmN4" then AKIA' + "ABCDEFGH12345678" + " and 0123456789abcdef0 token: short"
    assert [secret_scan.KINDS[k] for _, k, _ in secret_scan.find_secrets(text)] == ["assign", "access", "hex"]
    drawn = "q8Zr3LxV0bTn5KsYw1HdGu7PcE9mJf2A"
    start, kind, end = secret_scan.find_secrets(f"see {drawn} there")[0]
    assert (start, secret_scan.KINDS[kind], end) == (4, "random", 4 + len(drawn))
    for plain in ("internationalisation-of-the-2024-programme", "https/path/to/some/page/of/2024", "xyxyxyxy12xyxyxyxy12xyxyxyxy12"):
        assert secret_scan.find_secrets(plain) == []


def test_secrets_joined_to_known_ones():
    # All of these credentials are made up.
    drawn = "q8Zr3LxV0bTn5KsYw1HdGu7PcE9mJf2A"
    for known in ("AKIA" + "ABCDEFGH12345678", "0123456789abcdef0123456789abcdef"):
        for text in (f"see {known}/{drawn} there", f"see {drawn}/{known} there"):
            spans = secret_scan.find_secrets(text)
            assert len(spans) == 2
            assert secret_scan.masked_text(text, spans, "").split() == ["see", "there"]


def test_a_secret_in_a_long_text_with_rulers_and_long_words():
    # The token is made up.
    drawn = "q8Zr3LxV0bTn5KsYw1Hd"
    filler = f"{'-' * 40} well-known-state-of-the-art {'=' * 30} " * 100
    text = f"{filler}{drawn} {filler}"
    assert [text[start:end] for start, _, end in secret_scan.find_secrets(text)] == [drawn]


def test_masking_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "a password=abcdefghijkl z"), (2, None), (3, "")], "doc_id long, text string")
    assert [r["text"] for r in secret_scan.mask_secrets(docs).orderBy("doc_id").collect()] == ["a [secret] z", None, ""]


def test_page_text(spark):
    html = (
        '<body><nav><a href="/">Home</a></nav><article><h1>Tom &amp; Ann</h1><p>One\n  <b>two</b><br>three.<p>Four</article>'
        '<div class="comments"><p>First reader, with something long to say about it all.</p></div><script>"<p>x</p>"</script><footer>&copy; Us</footer>'
    )
    pages = spark.createDataFrame([(1, "u", html), (2, "v", None), (3, None, "")], "page_id long, url string, html string")
    rows = extraction.extract_text(pages).orderBy("page_id").collect()
    assert [r["text"] for r in rows] == ["Tom & Ann\n\nOne two three.\n\nFour", "", ""]
    assert rows[0]["n_chars"] == len(rows[0]["text"])


def test_text_after_an_empty_inline_image_is_kept():
    html = '<svg class="icon"/><p>One <svg/>two.</p><svg><text>Hidden</text></svg><p>Three.</p>'
    assert [b.text for b in extraction.page_blocks(html)] == ["One two.", "Three."]


def test_stray_quotes_hide_no_text():
    for html in (
        '<p class="a"">First, "quoted".</p><p class="b"">Second.</p>',
        "<p title=Tom's>First, \"quoted\".</p><p>Second.</p>",
        """<p title = 'a > b' "x>First, "quoted".</p><p data-x='"'>Second.</p>""",
    ):
        assert [b.text for b in extraction.page_blocks(html)] == ['First, "quoted".', "Second."]


def test_time_grows_with_the_page():
    def seconds(n):
        html = "<div class=x>Text.</i></b></em></section>" * n + "<p a=" + "='" * n
        begun = time.perf_counter()
        assert len(extraction.page_blocks(html)) == n
        return time.perf_counter() - begun

    seconds(100)
    assert seconds(40_000) < 40 * seconds(4_000)


def test_page_model_finds_unseen_labelled_pages():
    pages = extraction.read_labelled_pages(fillings=2, seed=11)
    model = extraction.train_pages(extraction.read_labelled_pages(fillings=2, seed=12))
    right = [a == b.main for page in pages for a, b in zip(model.label(page), page, strict=True)]
    assert np.mean(right) > 0.97


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("paired_members", [64, 2])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch, paired_members):
    monkeypatch.setattr(near_duplicates, "PAIRED_MEMBERS", paired_members)
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 3)
    draw, texts = random.Random(4), [None, "", "one", "One", "two words", " ".join(["again"] * 300)]
    for _ in range(12):
        base = prose(draw, 120).split()
        for changes in (0, 0, 1, 2, 3, 4, 6, 9):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [runs(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) > 0:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, component int")
    rows = near_duplicates.near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == group
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_copies_that_differ_in_a_repeated_line_are_linked(spark):
    # Made-up texts: each pair has 80 of 100 distinct runs in common and differs in a line repeated 20 times.
    draw, docs = random.Random(8), []
    for pair in range(20):
        body = [f"w{draw.getrandbits(40)}" for _ in range(84)]
        for copy in range(2):
            line = [f"name{pair}x{copy}x{k}" for k in range(6)]
            docs.append((2 * pair + copy, " ".join([*body, *line * 20])))
    first, second = runs(docs[0][1]), runs(docs[1][1])
    assert len(first & second) >= 0.8 * len(first | second)
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - i % 2 for i, _ in docs}


def test_every_text_outlives_repeated_numbers(spark):
    rows = [(3, "B"), (5, "B"), (5, "A"), (7, "C"), (7, "C"), (8, "D"), (8, "E"), (None, "A"), (9, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).drop("digest").collect()
    alone = [(i, i, i, True) for i in (5, 7, 8, 8, 9)]
    assert sorted(map(tuple, found)) == [(3, 3, 3, True), (5, 3, 3, False), *alone]
    left = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in left) == [(0, "A"), (3, "B"), (5, "A"), (7, "C"), (8, "D"), (8, "E"), (9, "")]


def test_registers_agree_as_often_as_the_weighted_sets_are_alike():
    runs_a = np.arange(1, 301, dtype="u8")
    runs_b = np.arange(101, 401, dtype="u8")
    both = near_duplicates.mixed(np.concatenate([runs_a, runs_b]))
    member = near_duplicates.signatures(both, np.repeat([0, 1], 300), 2, registers=4000)
    assert abs((member[0] == member[1]).mean() - 0.5) < 0.04
