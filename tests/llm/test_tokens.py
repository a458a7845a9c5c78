"""Encoders against the public libraries, round trips of token files, and packing."""

import os
import random
import zlib

import numpy as np
import pytest

from tallyframe.llm import byte_pairs, packing, token_files
from tallyframe.llm.tokens import encoder, read_definition

TEXTS = [
    None, "", " ", "\n", "a", "Don't stop: we'll go, you'd see!", "two  spaces   and three ", "\tTab\r\nand line\n\n ends \n",
    "Größe, naïve café ÉTÉ ß", "日本語のテキスト 123 ４５", "<|endoftext|> is text here", "aaaaaaaaaaaaaaaaaaaaaa", "x\x1cy\x85z\xa0w",
    "word " * 5000, "Σίσυφος ΟΔΟΣ", "🙂🙃 👩‍👩‍👧",
]
DIR = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def docs(spark):
    # The second text column only has to be passed over.
    return spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)


def library_ids(name):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(DIR, name))
    t.encode_special_tokens = True
    return [t.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_as_the_library_does(name):
    encode = encoder(read_definition(os.path.join(DIR, name))).encode
    assert [np.frombuffer(encode(t or ""), "<u4").tolist() for t in TEXTS] == library_ids(name)


def test_token_files_give_back_all_ids_in_order(spark, docs):
    path = os.path.join(DIR, "word_bpe_49k.json")
    read = token_files.read_token_files(token_files.write_token_files(docs, path, end_id=2)).orderBy("doc_id").collect()
    expected = [[*ids, 2] for ids in library_ids("word_bpe_49k.json")]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in read] == expected
    assert [r["start"] for r in read] == [sum(map(len, expected[:i])) for i in range(len(expected))]


def test_an_id_too_large_for_its_file_is_an_error(docs):
    with pytest.raises(Exception, match="id_bytes=4"):
        token_files.write_token_files(docs, os.path.join(DIR, "word_bpe_49k.json"), end_id=70_000)


def test_packing_places_every_id_once(docs):
    capacity = 64
    packed = packing.pack_documents(docs, os.path.join(DIR, "byte_bpe_50k.json"), end_id=1, capacity=capacity).collect()
    ids = {i * 3: [*x, 1] for i, x in enumerate(library_ids("byte_bpe_50k.json"))}
    found = {}
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["start"])):
        assert len(found.setdefault(r["doc_id"], [])) == r["start"]
        found[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert found == ids
    filled = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= capacity


def test_shortest_pack_is_filled_first():
    packs = packing.pack_lengths({6: 1, 5: 1, 3: 1, 2: 1}, 8)
    assert sorted(packs) == [(1, (5, 3)), (1, (6, 2))]
    assert sum(n for n, _ in packing.pack_lengths({10: 1000}, 2048)) == 5


def test_packing_equals_placing_pieces_one_by_one():
    draw = random.Random(8)
    for _ in range(200):
        capacity = draw.randint(5, 60)
        counts = {draw.randint(1, capacity): draw.randint(1, 40) for _ in range(draw.randint(1, 8))}
        rooms = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                most = max(rooms, default=-1)
                if most >= length:
                    rooms.remove(most)
                rooms.append((most if most >= length else capacity) - length)
        packs = packing.pack_lengths(counts, capacity)
        assert sorted(rooms) == sorted(capacity - sum(pattern) for n, pattern in packs for _ in range(n))
        assert counts == {k: sum(n * pattern.count(k) for n, pattern in packs) for k in counts}


def test_byte_pairs_equal_tiktoken_and_decode_back(docs):
    import tiktoken

    path = os.path.join(DIR, "byte_bpe_multi_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(byte_pairs.read_ranks(path))}
    own = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, path), path).orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == [own.encode_ordinary(t or "") for t in TEXTS]
    assert [bytes(r["decoded"]).decode() for r in rows] == [t or "" for t in TEXTS]


def test_empty_table(spark, docs):
    none = docs.limit(0)
    path = os.path.join(DIR, "byte_bpe_50k.json")
    assert packing.pack_documents(none, path, end_id=1).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, path, end_id=1)).count() == 0
    assert zlib.crc32(b"") == 0
