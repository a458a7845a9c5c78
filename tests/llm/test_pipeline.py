"""The whole corpus pipeline on made-up documents, with missing, empty and repeated rows."""

import os
import random

import pytest

import corpus_pipeline

WORDS = [a + b for a in "ba ke lo mi nu ra se ti vo za".split() for b in "dan fer gol hin jur kem".split()]
# A made-up credential.
KEY = "AKIA" + "ABCDEFGH12345678"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Every fourth document is noise, every fifth insults, every tenth names a key."""
    draw, docs, labels = random.Random(3), [], []
    for i in range(400):
        words = draw.choices(WORDS, k=80)
        if i % 5 == 0:
            words[10] = words[50] = "moron"
        if i % 4 == 0:
            words = [w + "###" for w in words]
        if i % 10 == 1:
            words[20] = KEY
        docs.append((i, " ".join(words) + ".", "x"))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    docs += [docs[1], docs[1], (500, docs[2][1], "x"), (501, docs[3][1] + " end", None), (502, None, "x"), (503, "", "x"), (3, docs[6][1] + " other text", "x")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, offset string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_pipeline_keeps_one_of_each_good_document(spark, folder):
    from tokenizers import Tokenizer

    pieces = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        ids = [int.from_bytes(r["ids"][i : i + 4], "little") for i in range(0, len(r["ids"]), 4)]
        texts.setdefault(r["doc_id"], []).append(tokenizer.decode([x for x in ids if x != 1]))
    good = {i for i in range(400) if i % 4 and i % 5}
    kept = set(texts) - {502, 503}
    assert len(kept & good) >= 0.98 * len(good) and len(kept - good) <= 2
    assert not {500, 501} & kept and len(texts[1]) == 1
    assert not any(KEY in text or "moron" in text for found in texts.values() for text in found)
    places = {(r["sequence_id"], r["offset"]) for r in pieces}
    assert len(places) == len(pieces)


def test_no_documents(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
