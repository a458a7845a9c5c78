"""Tokenizing many texts with the tokenizers library, one distinct word at a time.

Byte-pair encoders split a text into words before they merge anything, so a word's ids never depend
on its neighbours. Natural text repeats its words: each Python worker keeps the ids of the words it
has met and asks the library only for new ones. Words in characters that the quick splitter does
not cover are given to the library whole.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# Words remembered by one worker; the memory is bounded and starts anew when it is full.
KEEP_WORDS = 700_000

# Printable ASCII and the Latin-1 letters: lower-casing and composing them needs no context.
_PLAIN = re.compile("[ \n!-~À-ÖØ-öø-ÿ]+")
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zA-ZÀ-ÖØ-öø-ÿ]+|[0-9]|[^\s0-9a-zA-ZÀ-ÖØ-öø-ÿ]+")
_SPACED_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[a-zA-ZÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\s0-9a-zA-ZÀ-ÖØ-öø-ÿ]+|\s+(?!\S)|\s+"
)


class Memo(dict):
    """A mapping that computes a missing value once and forgets everything when it is full."""

    def __init__(self, make: Callable[[str], bytes], keep: int = KEEP_WORDS):
        super().__init__()
        self.make, self.keep = make, keep

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.keep:
            self.clear()
        value = self[key] = self.make(key)
        return value


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table, spare = {b: chr(b) for b in shown}, 256
    for b in range(256):
        if b not in table:
            table[b], spare = chr(spare), spare + 1
    return [table[b] for b in range(256)]


class JoinedSpace(Exception):
    """White space meets the space that a text was cut at: its parts can't be encoded apart."""


def cut_at_spaces(text: str) -> list[str]:
    """The text's parts, each but the first with the space before it."""
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]]


def apart(chunk: str) -> str:
    """The chunk, if what stands before and after it can't join with it."""
    if chunk[:1] == " ":
        if chunk[1:2].isspace() or chunk[-1].isspace():
            raise JoinedSpace
    elif chunk[-1:].isspace():
        raise JoinedSpace
    return chunk


class TextEncoder:
    """`encode(text)` gives the text's ids as little-endian unsigned 32-bit integers.

    The ids equal `Tokenizer.encode(text, add_special_tokens=False).ids` with the strings of special
    tokens read as ordinary text.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        config = json.loads(definition)
        kinds = json.dumps([config["normalizer"], config["pre_tokenizer"]])
        if config["model"]["type"] != "BPE" or "ByteLevel" not in kinds:
            raise ValueError("only byte-level BPE tokenizers are supported")
        model = config["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        named = {k: model[k] for k in ("unk_token", "continuing_subword_prefix", "end_of_word_suffix") if model[k]}
        # Without the library's own cache, which only costs time behind this one.
        self.model = BPE(vocab=model["vocab"], merges=merges, cache_capacity=0, **named)
        self.drops_space = config["normalizer"] is not None
        self.lowers = "Lowercase" in kinds
        self.bytes_shown = dict(enumerate(byte_characters()))
        self.words = Memo(self._word)
        self.chunks = Memo(self._chunk)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            shown = word.replace(" ", self.bytes_shown[32])
        else:
            shown = word.encode().decode("latin-1").translate(self.bytes_shown)
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        if not self.drops_space:
            apart(chunk)
        if not _PLAIN.fullmatch(chunk):
            return self._whole(chunk)
        return self._words(chunk)

    def _words(self, text: str) -> bytes:
        if self.drops_space:
            found = _WORDS.findall(text.lower() if self.lowers else text)
        else:
            found = _SPACED_WORDS.findall(text)
        return b"".join(map(self.words.__getitem__, found))

    def encode(self, text: str) -> bytes:
        if self.drops_space:
            return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))
        try:
            return b"".join(map(self.chunks.__getitem__, cut_at_spaces(text)))
        except JoinedSpace:
            return self._words(text) if _PLAIN.fullmatch(text) else self._whole(text)


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file's content."""
    return TextEncoder(definition)


def read_definition(path: str) -> str:
    """A tokenizer file's content, which tasks receive with their code: executors need no copy."""
    with open(path, encoding="utf-8") as f:
        return f.read()
