"""Byte-pair encoding by backtracking over dictionary matches, and decoding.

A word's encoding is the only way to cut it into vocabulary tokens in which every two neighbours are
compatible: merging their joint bytes alone would give these two tokens again. So instead of merging
step by step, the encoder takes the longest token that starts at each position and goes back where
neighbours don't agree. Positions that led nowhere are remembered, which keeps the work linear.
An Aho-Corasick automaton finds all tokens in a word; it reads text, so each byte is written as the
Latin-1 character of that value.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tokens import JoinedSpace, Memo, apart, cut_at_spaces

# How the vocabulary's texts are split before merging; white space as Unicode defines it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# What one worker remembers of token pairs, and of words; an executor runs several workers.
KEEP_PAIRS = 300_000
KEEP_WORDS = 200_000
# Documents handed back to Spark at once.
BATCH_ROWS = 500


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by id. Ranks must be 0, 1, 2, ... and include every single byte."""
    with open(path, "rb") as f:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(None, map(bytes.strip, f)))}
    return [ranked[i] for i in range(len(ranked))]


class BytePairs:
    """Encodes texts with one vocabulary; ids are ranks, and lower ranks merge first."""

    def __init__(self, tokens: list[bytes], split: str = SPLIT):
        import ahocorasick

        white = r"\t-\r\x20\x85\xa0  -     　"
        self.split = regex.compile(split.replace(r"[^\s", f"[^{white}").replace(r"\s", f"[{white}]").replace(r"\S", f"[^{white}]"))
        self.tokens = tokens
        self.ids = {token.decode("latin-1"): i for i, token in enumerate(tokens)}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.coded = [array("I", (i,)).tobytes() for i in range(len(tokens))]
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.agree = Memo(lambda pair: self.compatible(*pair), KEEP_PAIRS)
        self.pieces = Memo(self._piece, KEEP_WORDS)
        self.chunks = Memo(self._chunk, KEEP_WORDS)

    def _parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if token not in self.halves:
            text = self.tokens[token].decode("latin-1")
            found = None
            for at in range(1, len(text)):
                left, right = self.ids.get(text[:at]), self.ids.get(text[at:])
                if left is None or right is None or max(left, right) >= token:
                    continue
                if self.compatible(left, right, token):
                    found = (left, right)
                    break
            self.halves[token] = found
        return self.halves[token]

    def compatible(self, left: int, right: int, below: int | None = None) -> bool:
        """Whether the bytes of both tokens, merged together, give just these tokens.

        `below` leaves out merges of that rank and later ones. The merges that made both tokens are
        taken back, the latest first; at each step, a merge across the border that would have come
        before the one taken back rules the pair out.
        """
        a, b, limit, good = left, right, len(self.tokens) if below is None else below, True
        while True:
            across = self.ids.get((self.tokens[a] + self.tokens[b]).decode("latin-1"))
            if across is not None and across < limit:
                good = False
                break
            later_left = a > b
            parts = self._parts(a if later_left else b)
            if parts is None:  # the later one is a single byte; the other may still come apart
                later_left = not later_left
                parts = self._parts(a if later_left else b)
                if parts is None:
                    break
            if later_left:
                limit, a = a, parts[1]
            else:  # of equal merges the left one comes first, which is the one across the border
                limit, b = b + 1, parts[0]
        return good

    def _piece(self, piece: str) -> bytes:
        """The ids of one piece between splits."""
        text = piece.encode().decode("latin-1")
        whole = self.ids.get(text)
        if whole is not None:
            return self.coded[whole]
        size, agree = len(text), self.agree
        starting: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, match in self.automaton.iter(text):
            starting[end + 1 - match[0]].append(match)  # the longest comes last
        starting.append([(0, 0)])  # the end can always be reached
        taken: list[int] = []
        begins: list[int] = []
        at = 0
        while at < size:
            options = starting[at]
            while options:
                length, token = options.pop()
                # Where all options are used up nothing leads on: pass over tokens that end there.
                if starting[at + length] and (not taken or agree[taken[-1], token]):
                    taken.append(token)
                    begins.append(at)
                    at += length
                    break
            else:
                taken.pop()
                at = begins.pop()
        return array("I", taken).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        return self._pieces(apart(chunk))

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        try:
            return b"".join(map(self.chunks.__getitem__, cut_at_spaces(text)))
        except JoinedSpace:
            return self._pieces(text)


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


@lru_cache(maxsize=1)
def _byte_pairs(tokens: tuple[bytes, ...]) -> BytePairs:
    return BytePairs(list(tokens))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens and ids (array of int) of every text.

    `docs` has `doc_id` and `text`; other columns are ignored. Null and empty texts have no ids.
    Special tokens are never produced: their strings are ordinary text.
    """
    tokens = tuple(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids = _byte_pairs(tokens).encode
        for batch in _in_parts(batches):
            coded = [text_ids(text.as_py() or "") for text in batch["text"]]
            sizes = np.array([len(x) // 4 for x in coded], "i8")
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype("i4")
            ids = pa.array(np.frombuffer(b"".join(coded), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.ListArray.from_arrays(pa.array(bounds), ids)],
                ["doc_id", "n_tokens", "ids"],
            )

    source = docs.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """`encoded` (doc_id, n_tokens, ids) with `decoded`, the bytes that its ids stand for."""
    tokens = read_ranks(ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = tokens.__getitem__
        for batch in _in_parts(batches):
            ids = batch["ids"]
            flat, bounds = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            texts = [b"".join(map(spelled, flat[a:b].tolist())) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [batch["doc_id"], batch["n_tokens"], ids, pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    return encoded.mapInArrow(decode, "doc_id long, n_tokens long, ids array<int>, decoded binary")
