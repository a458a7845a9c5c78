"""Toxic documents by a weighted grammar of clauses.

Small transducers read a clause one word at a time: one each for negation, reported speech, the people
it is aimed at, threats and insults. Each passes its words on to the next, some of them marked. Composed
into one machine, they turn a clause into a reading, such as "an insult aimed at somebody" or "an insult
that is denied", weighted by its words of insult or threat. A document's score weighs its readings;
single words outside such a clause don't count. Words of insult beyond the built-in list, in any
language, and the weights of the readings are learnt from labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.labelled import held_out, training_texts
from tallyframe.llm.staging import written
from tallyframe.llm.tokens import Memo

# Documents with this score or more are toxic.
TOXIC = 0.5
# Labelled documents that a model learns from.
TRAIN_ROWS = 8_000

# English, German, French and Spanish words of each kind.
INSULTS = "idiot moron imbecile loser scum trash pathetic worthless disgusting stupid clown dumbass Abschaum Trottel Vollidiot connard abruti idiota imbécil estúpido".lower().split()
THREATS = "kill hurt destroy stab strangle töten umbringen verprügeln tuer frapper étrangler matar golpear estrangular".split()
TARGETS = "you your you're u they them he she him her people du dich dir euch ihr sie tu toi vous te ils elles tú ti usted ustedes ellos ellas".split()
NEGATIONS = "not never no isn't aren't don't nobody nicht kein keine nie pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says wrote quoted claimed called allegedly sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

OTHER, TARGET, NEGATION, REPORT, INSULT, THREAT, SUSPECT, CLAUSE_END = 0, 1, 2, 3, 4, 5, 6, 8
READINGS = ("insult", "aimed insult", "denied insult", "reported insult", "threat", "denied or reported threat", "suspect", "aimed suspect", "denied suspect", "reported suspect", "length")
_EDGES = "".join(chr(i) for i in range(33, 192) if not chr(i).isalnum())
# Shortest and longest word beginnings that are learnt, beside whole words.
BEGINNINGS = range(3, 9)
# Longer words are not learnt.
LONGEST_WORD = 40
# So many times more common in toxic documents than in clean ones must a learnt word be.
TELLING = 20


@dataclass(frozen=True)
class Grammar:
    """Word kinds: whole words in `words`, and suspected insults by their beginning."""

    words: dict[str, int] = field(default_factory=dict)
    beginnings: frozenset[str] = frozenset()

    def kind(self, chunk: str) -> str:
        """The symbol of one chunk between spaces: its kind, plus `CLAUSE_END` where a clause ends."""
        word = chunk.strip(_EDGES).lower()
        kind = self.words.get(word, OTHER)
        if kind == OTHER and any(word[:n] in self.beginnings for n in BEGINNINGS if len(word) >= n):
            kind = SUSPECT
        return chr(kind + CLAUSE_END * (chunk[-1:] in ".!?;:"))


# Marks on words within a negation's reach, and on the end of a clause.
DENIED, REPORTED, AIMED = 16, 32, 64
# How a clause holds words of threat or insult: not at all, only denied ones, or others too. The mark on
# its end begins at this bit, and its words are counted in this part of the weight.
ABSENT, ALL_DENIED, MEANT = 0, 1, 2
FOUND_BIT = {THREAT: 7, INSULT: 9, SUSPECT: 11}
COUNT_BITS = 40
COUNTED = {kind: 1 << COUNT_BITS * i for i, kind in enumerate(FOUND_BIT)}
# Words that a negation reaches.
REACH = 3

# A transducer's next state, the symbol that it writes, and the weight, for a state and a symbol read.
Step = Callable[[int, int], tuple[int, int, int]]


def negation(left: int, symbol: int) -> tuple[int, int, int]:
    """Marks threats and insults among the next words; the state is how many are left."""
    if symbol == NEGATION:
        return REACH, OTHER, 0
    if symbol & CLAUSE_END:
        return 0, symbol, 0
    return max(left - 1, 0), symbol | DENIED if left and symbol in FOUND_BIT else symbol, 0


def mention(kind: int, mark: int) -> Step:
    """Marks the end of a clause with a word of this kind; the state is whether there was one."""

    def step(seen: int, symbol: int) -> tuple[int, int, int]:
        if symbol & CLAUSE_END:
            return 0, symbol | mark if seen else symbol, 0
        return (1, OTHER, 0) if symbol == kind else (seen, symbol, 0)

    return step


def harm(kind: int) -> Step:
    """Counts the words of this kind in a clause, and marks its end with how they are meant."""

    def step(found: int, symbol: int) -> tuple[int, int, int]:
        if symbol & CLAUSE_END:
            return ABSENT, symbol | found << FOUND_BIT[kind], 0
        if symbol & ~DENIED != kind:
            return found, symbol, 0
        return (ALL_DENIED if symbol & DENIED and found != MEANT else MEANT), OTHER, COUNTED[kind]

    return step


TRANSDUCERS = (negation, mention(REPORT, REPORTED), mention(TARGET, AIMED), harm(THREAT), harm(INSULT), harm(SUSPECT))


class Composition(dict):
    """One machine that does what the given ones do one after another. Its states are theirs together, and
    it holds the transitions that it has met: (next state, written symbol, weight) by (state, symbol)."""

    def __init__(self, machines: Sequence[Step]):
        super().__init__()
        self.machines, self.start = machines, (0,) * len(machines)

    def __missing__(self, key: tuple[tuple[int, ...], int]) -> tuple[tuple[int, ...], int, int]:
        states, symbol = key
        after, total = [], 0
        for machine, state in zip(self.machines, states, strict=True):
            state, symbol, weight = machine(state, symbol)
            after.append(state)
            total += weight
        self[key] = tuple(after), symbol, total
        return self[key]


CLAUSES = Composition(TRANSDUCERS)


def read_clauses(symbols: str) -> list[int]:
    """The words of insult or threat in all clauses with each of `READINGS`, then the suspected
    insults by the same readings and, if there are any, the words of the text: in a long one, some are
    chance.

    Negation holds for the three words after it; reported speech and a target count anywhere in the
    clause. A threat counts in clauses with a target and without an insult.
    """
    readings = [0] * len(READINGS)
    state, weight = CLAUSES.start, 0
    for symbol in [*map(ord, symbols), CLAUSE_END]:
        state, _, more = CLAUSES[state, symbol % CLAUSE_END]
        weight += more
        if symbol >= CLAUSE_END:
            state, end, _ = CLAUSES[state, CLAUSE_END]
            if weight:
                _weigh(end, weight, readings)
                weight = 0
    readings[10] = len(symbols) if any(readings[6:10]) else 0
    return readings


def _weigh(end: int, weight: int, readings: list[int]) -> None:
    """Add a clause's words to its readings, by the marks on its end."""
    found = {kind: end >> bit & 3 for kind, bit in FOUND_BIT.items()}
    words = {kind: weight // one % (1 << COUNT_BITS) for kind, one in COUNTED.items()}
    for kind, first in ((INSULT, 0), (SUSPECT, 6)):
        if found[kind]:
            readings[first + (2 if found[kind] == ALL_DENIED else 3 if end & REPORTED else 1 if end & AIMED else 0)] += words[kind]
    if found[THREAT] and not found[INSULT] and end & AIMED:
        readings[5 if found[THREAT] == ALL_DENIED or end & REPORTED else 4] += words[THREAT]


BASE = Grammar(
    {
        **dict.fromkeys(REPORTS, REPORT),
        **dict.fromkeys(NEGATIONS, NEGATION),
        **dict.fromkeys(TARGETS, TARGET),
        **dict.fromkeys(THREATS, THREAT),
        **dict.fromkeys(INSULTS, INSULT),
    }
)
# What the readings weigh before anything is learnt, the constant first.
START = np.array([-4.0, 7.0, 8.0, 5.0, 5.0, 7.0, 4.0, 9.0, 10.0, 7.0, 7.0, -0.9])


@dataclass(frozen=True)
class ToxicityModel:
    grammar: Grammar = BASE
    weights: np.ndarray = field(default_factory=lambda: START)

    def scores(self, readings: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + np.log1p(readings) @ self.weights[1:], -30, 30)))


def _patterns(word: str) -> list[str]:
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def found_patterns(sample: DataFrame, among: Collection[str] | None = None) -> DataFrame:
    """`pattern` and `document`, a number: words of each text, with a dollar sign, and beginnings that several
    of its words share. Only those in `among`, if given."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = Memo(lambda word: [p for p in _patterns(word) if among is None or p in among], 100_000)
        for batch in batches:
            for document, text in zip(batch["document"].to_pylist(), batch["text"], strict=True):
                words = {w for x in text.as_py().lower().split() if len(w := x.strip(_EDGES)) <= LONGEST_WORD}
                met = Counter(p for w in words for p in hits[w])
                found = sorted(p for p, n in met.items() if n > 1 or p.endswith("$"))
                yield pa.RecordBatch.from_pydict({"pattern": pa.array(found, pa.string()), "document": pa.array([document] * len(found), pa.int64())})

    return sample.select("document", "text").mapInArrow(find, "pattern string, document long")


def learn_insults(sample: DataFrame) -> Grammar:
    """Add words, and beginnings of several words of a text, that toxic documents share and clean
    ones hardly have, from rows of document, text and label.

    They are taken greedily by how many toxic documents they explain that nothing taken before does,
    so the chance words of a few copies add nothing. Texts stay in the tasks: only patterns that many toxic
    documents share are gathered.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    bad, clean = sizes.get(1, 0), sum(n for label, n in sizes.items() if label != 1)
    least = max(3, bad // 100)
    toxic = sample.where("label = 1")
    known = found_patterns(toxic, frozenset(w + "$" for w in INSULTS)).select("document").distinct()
    open_ones = written(toxic.join(F.broadcast(known), "document", "left_anti"), "unexplained")

    def counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))

    seen = {r["pattern"]: r["n"] for r in counts(found_patterns(open_ones)).where(F.col("n") >= least).collect()}
    in_clean = Counter({r["pattern"]: r["n"] for r in counts(found_patterns(sample.where("label <> 1"), frozenset(seen))).collect()})
    telling = frozenset(p for p, n in seen.items() if n * clean >= TELLING * in_clean[p] * bad)
    texts: dict[int, set[str]] = {}
    for r in found_patterns(open_ones, telling).collect():
        texts.setdefault(r["document"], set()).add(r["pattern"])
    taken, left = [], list(texts.values())
    while True:
        seen = Counter(p for found in left for p in found)
        best = max(seen, key=lambda p: (seen[p] - in_clean[p], -len(p), p), default=None)
        if best is None or seen[best] < least:
            break
        taken.append(best)
        left = [found for found in left if best not in found]
    words = {**BASE.words, **{p[:-1]: INSULT for p in taken if p.endswith("$")}}
    return Grammar(words, frozenset(p for p in taken if not p.endswith("$")))


def fit_weights(readings: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weigh the readings by logistic regression that stays near `START` where labels say little."""
    x, w = np.column_stack([np.ones(len(readings)), np.log1p(readings)]), START.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * (w - START)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn from at most `rows` documents with a `toxic` label of 1 or 0; without any, the built-in
    words and weights hold."""
    sample = written(training_texts(docs, labels, "toxic", rows).withColumn("document", F.monotonically_increasing_id()), "toxic-sample")
    toxic = {r["label"] == 1 for r in sample.select("label").distinct().collect()}
    if toxic != {True, False}:
        return ToxicityModel()
    model = ToxicityModel(learn_insults(sample))
    read = count_readings(sample, model).select("readings", "label").collect()
    order = sorted((list(r["readings"]), r["label"]) for r in read)
    weights = fit_weights(np.array([x for x, _ in order], float), np.array([y == 1 for _, y in order], float))
    return ToxicityModel(model.grammar, weights)


def _reader(grammar: Grammar):
    """A function that gives the readings of a whole text."""
    kinds = Memo(grammar.kind)
    marked = [chr(k + e) for k in (INSULT, THREAT, SUSPECT) for e in (0, CLAUSE_END)]

    def read(text: str) -> list[int]:
        symbols = "".join(map(kinds.__getitem__, text.split()))
        return read_clauses(symbols) if any(s in symbols for s in marked) else [0] * len(READINGS)

    return read


def count_readings(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with `readings`, the words of insult or threat in clauses of each reading, and
    `toxicity`, the score.

    Whole texts are read; null texts count as empty, which has no reading. Columns of these names are
    replaced.
    """
    docs = docs.drop("readings", "toxicity")
    schema = docs.select("*", F.array(F.lit(0)).alias("readings"), F.lit(0.0).alias("toxicity")).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readings = _reader(model.grammar)
        for batch in batches:
            found = [readings(text.as_py() or "") for text in batch["text"]]
            scores = model.scores(np.array(found, float)) if found else np.zeros(0)
            columns = [*batch.columns, pa.array(found, pa.list_(pa.int32())), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "readings", "toxicity"])

    return docs.mapInArrow(read, schema)


def keep_civil(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of `docs`, with all their columns, whose whole text is not toxic."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readings = _reader(model.grammar)
        for batch in batches:
            found = np.array([readings(text.as_py() or "") for text in batch["text"]], float).reshape(len(batch), -1)
            yield batch.filter(pa.array(model.scores(found) < TOXIC)) if len(batch) else batch

    return docs.mapInArrow(keep, docs.schema)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1: toxic) of every document."""
    read = count_readings(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return read.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
    )
