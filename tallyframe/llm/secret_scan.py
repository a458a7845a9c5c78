"""Secrets in texts: known forms, and strings that look drawn at random.

Known forms are assignments to names like `password`, access key ids and long hexadecimal strings.
Beside these, every long unbroken string is taken as digits of the encoding it seems to be written in
(hexadecimal or base 64) and put through three tests of randomness: a chi-squared test of its
symbols' uniformity, a runs test and a serial correlation test. Ordinary text fails the first by a
margin that grows with its length, so each string gets the probability that ordinary text of its own
length would look so uniform. Of a document's strings, those are reported that the
Benjamini-Hochberg procedure passes at a false-discovery rate of `FALSE_DISCOVERIES`.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile("[0-9a-f]{16,}")
UNBROKEN = re.compile("[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "random")
NAMES = ("password", "passwd", "secret", "token", "api")

FALSE_DISCOVERIES = 0.01
# A truly random string fails one of the two order tests this often at most.
ORDER_TEST_LEVEL = 1e-4
# Alphabets in the order of their digits, with how unevenly ordinary text uses them: the chi-squared
# statistic gains so much with each character.
ENCODINGS = {
    "hexadecimal": ("0123456789abcdef", 1.6),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 3.0),
}


def _below(z: float) -> float:
    """The share of a normal distribution below z."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def digits_of(string: str) -> tuple[str, list[int]] | None:
    """The encoding a string seems to be written in and its digits, or None for plain words and
    numbers: a random string has letters and digits."""
    body = string.rstrip("=")
    if body.isdigit() or not any(c.isdigit() for c in body) or not any(c.isalpha() for c in body):
        return None
    name = "hexadecimal" if re.fullmatch("[0-9a-f]+|[0-9A-F]+", body) else "base64"
    if name == "hexadecimal":
        body = body.lower()
    else:
        body = body.replace("-", "+").replace("_", "/")
    alphabet = ENCODINGS[name][0]
    return name, [alphabet.find(c) for c in body if c in alphabet]


def chance_of_text(string: str) -> float | None:
    """How likely ordinary text of this length is to look as random as the string; 1 if it fails a
    test of its order, None if it is no candidate: plain words, numbers, and too few digits."""
    found = digits_of(string)
    if found is None or len(found[1]) < 16:
        return None
    name, digits = found
    alphabet, excess = ENCODINGS[name]
    n, k = len(digits), len(alphabet)
    counts = [digits.count(d) for d in set(digits)]
    chi_squared = sum(c * c for c in counts) * k / n - n
    # Runs above and below the middle of the alphabet.
    high = [d >= k // 2 for d in digits]
    a = sum(high)
    b = n - a
    if not a or not b:
        return 1.0
    runs = 1 + sum(x != y for x, y in zip(high, high[1:], strict=False))
    expected = 1 + 2 * a * b / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs_p = 2 * _below(-abs(runs - expected) / spread)
    mean = sum(digits) / n
    centred = [d - mean for d in digits]
    serial = sum(x * y for x, y in zip(centred, centred[1:], strict=False)) / sum(x * x for x in centred)
    serial_p = 2 * _below(-abs(serial + 1 / n) * math.sqrt(n))
    if min(runs_p, serial_p) < ORDER_TEST_LEVEL:
        return 1.0
    shift = (n - 1) * excess
    return _below((chi_squared - (k - 1) - shift) / math.sqrt(2 * (k - 1) + 4 * shift))


def random_strings(strings: list[str], rate: float = FALSE_DISCOVERIES) -> list[int]:
    """Which of a document's strings pass as random at this rate of false discoveries.

    Only candidates count as tests: rulers and long words don't make the limit stricter.
    """
    chances = sorted((p, i) for i, p in enumerate(map(chance_of_text, strings)) if p is not None)
    passed = max((k for k, (p, _) in enumerate(chances, 1) if p <= rate * k / len(chances)), default=0)
    return sorted(i for _, i in chances[:passed])


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number in `KINDS`, end) of every secret, in order; ends are exclusive.

    Within one kind, spans don't overlap. What is left of an unbroken string around known forms is
    tested for randomness like any other string.
    """
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    parts, at = [], 0
    for start, _, end in sorted(spans):
        parts += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    rest = list(UNBROKEN.finditer("".join([*parts, text[at:]])))
    if rest:
        spans += [(rest[i].start(), 3, rest[i].end()) for i in random_strings([m[0] for m in rest])]
    return sorted(spans)


SPANS = "array<struct<kind: string, start: int, end: int>>"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with `secrets`: kind, start and end (exclusive, in code points) of every span.

    Whole texts are scanned; null texts have no secrets. A column of that name is replaced.
    """
    docs = docs.drop("secrets")
    schema = docs.select("*", F.lit(None).cast(SPANS).alias("secrets")).schema
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(text.as_py() or "")]
                for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, span)], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(scan, schema)


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """`docs` with `mask` in place of every secret in `text`, and all other columns as they are."""

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text in map(pa.StringScalar.as_py, batch["text"]):
                spans = find_secrets(text or "")
                texts.append(masked_text(text, spans, mask) if spans else text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(cover, docs.schema)


def masked_text(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    """The text with `mask` for each stretch that one or more overlapping spans cover."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secrets_report(docs: DataFrame) -> DataFrame:
    """doc_id, the number of spans of each known kind, a digest of these, and all spans as text."""
    scanned = scan_secrets(docs.select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return scanned.select(
        "doc_id",
        *map(of, KINDS[:3]),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
