"""Near-duplicate documents by ProbMinHash, banding and verification.

A document is the set of its runs of five words, each weighted by how often it occurs. ProbMinHash
lets every run arrive at random times, the more often the heavier it is, and at random registers; a
register keeps the first to arrive. Two documents agree in a register with the probability Jaccard
similarity of their weighted sets. Documents that agree in all registers of a band are compared
exactly: they are linked if at least 0.8 of their distinct runs are common to both.

That rule ignores how often a run occurs, so every document also has a signature in which all runs
weigh the same. Without it, copies that differ in a line repeated many times would rarely meet.

Equal texts are one document from the start. A band's bucket links its members to one leader, not to
each other. Members that are not close enough to it are then compared with the other groups of their
bucket, as far as their distances to the leader allow a link: large groups of copies stay linear, and
no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.staging import written
from tallyframe.llm.tokens import Memo
from tallyframe.llm.vector_duplicates import smallest_reachable
from tallyframe.operators.links import connected_components

WORDS = 5
LEAST = 0.8
# A pair at the threshold shares no band of equally weighted runs once in 20,000 times.
BANDS, BAND_ROWS = 26, 5
# Buckets with more members are compared as tiles of blocks instead of as pairs.
PAIRED_MEMBERS = 64
BLOCK_MEMBERS = 1024
# Runs that a tile holds as columns at once.
TILE_RUNS = 4096
# Words whose documents are hashed together.
CHUNK_WORDS = 400_000


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers scrambled so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_runs(texts: list[str], hashes: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and which text each is from.

    Case is ignored. A text of fewer words is one run; an empty text has none.
    """
    words = [text.lower().split() for text in texts]
    words = [w + [""] * (WORDS - len(w)) if 0 < len(w) < WORDS else w for w in words]
    counts = np.array([len(w) for w in words], int)
    flat = np.fromiter((h for w in words for h in map(hashes.__getitem__, w)), "u8", int(counts.sum()))
    if not len(flat):
        return flat, np.zeros(0, int)
    owner = np.repeat(np.arange(len(texts)), counts)
    n = len(flat) - WORDS + 1
    runs = flat[:n].copy()
    for k in range(1, WORDS):
        runs = mixed(runs) + flat[k : k + n]
    whole = owner[:n] == owner[WORDS - 1 :]
    return mixed(runs[whole]), owner[:n][whole]


def signatures(runs: np.ndarray, owner: np.ndarray, n: int, registers: int = BANDS * BAND_ROWS) -> np.ndarray:
    """ProbMinHash of n weighted sets given as repeated members: the member in each register.

    A member stops as soon as its next arrival comes after the last register of its set was taken.
    """
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(new)
    weight = 1 + np.log(np.diff(np.append(begins, len(runs))))
    runs, owner = runs[begins], owner[begins]
    first, member = np.full(n * registers, np.inf), np.zeros(n * registers, "u8")
    time, arrival = np.zeros(len(runs)), 0
    while len(runs):
        arrival += 1
        draw = mixed(runs + np.uint64(arrival * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype("f8") + 0.5) / 2**53) / weight
        at = owner * registers + (mixed(draw) % np.uint64(registers)).astype(int)
        np.minimum.at(first, at, time)
        won = first[at] == time
        member[at[won]] = runs[won]
        early = time < first.reshape(n, registers).max(1)[owner]
        runs, owner, time, weight = runs[early], owner[early], time[early], weight[early]
    return member.reshape(n, registers)


def band_hashes(member: np.ndarray) -> np.ndarray:
    """One signed 64-bit hash for each band of registers."""
    rows = member.reshape(len(member), BANDS, BAND_ROWS)
    value = np.broadcast_to(np.arange(BANDS, dtype="u8"), rows.shape[:2])
    for k in range(BAND_ROWS):
        value = mixed(value + rows[:, :, k] + np.uint64(k))
    return value.astype("i8")


def text_bands(runs: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The different band hashes of n texts, text by text, and how many each text has.

    They come from two signatures: runs weigh the same in one, and by their number in the other. Both
    are equal for texts that repeat no run.
    """
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:] == runs[:-1]) & (owner[1:] == owner[:-1])
    has, repeats = np.unique(owner), np.unique(owner[again])
    level = band_hashes(signatures(runs[~again], owner[~again], n))
    some = np.isin(owner, repeats)
    weighted = band_hashes(signatures(runs[some], np.searchsorted(repeats, owner[some]), len(repeats)))
    new = weighted != level[repeats]
    hashes = np.concatenate([level[has].ravel(), weighted[new]])
    of = np.concatenate([np.repeat(has, BANDS), np.repeat(repeats, new.sum(1))])
    return hashes[np.argsort(of, kind="stable")], np.bincount(of, minlength=n)


def _word_hashes() -> Memo:
    return Memo(lambda word: xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")))


def document_bands(texts: DataFrame) -> DataFrame:
    """node and band hashes of every text that has words."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _word_hashes()
        for batch in batches:
            ids, texts = batch["node"].to_numpy(), [text.as_py() for text in batch["text"]]
            at = 0
            while at < len(texts):
                size, to = 0, at
                while to < len(texts) and size < CHUNK_WORDS:
                    size, to = size + len(texts[to]) // 6, to + 1
                runs, owner = word_runs(texts[at:to], hashes)
                bands, counts = text_bands(runs, owner, to - at)
                has = counts > 0
                ends = np.concatenate([[0], np.cumsum(counts[has])]).astype("i4")
                listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands))
                yield pa.RecordBatch.from_arrays([pa.array(ids[at:to][has]), listed], ["node", "bands"])
                at = to

    return texts.select("node", "text").mapInArrow(hash_texts, "node long, bands array<long>")


def distances(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) with `distance`, the share of their distinct runs that is not common to both."""
    texts_a, texts_b = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in ("a", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _word_hashes()
        leaders = Memo(lambda text: np.unique(word_runs([text], hashes)[0]), 64)
        for batch in batches:
            found = []
            for text_a, text_b in zip(batch["text_a"], batch["text_b"], strict=True):
                one, two = np.unique(word_runs([text_a.as_py()], hashes)[0]), leaders[text_b.as_py()]
                common = len(np.intersect1d(one, two, assume_unique=True))
                found.append(1 - common / (len(one) + len(two) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(found, pa.float64())], ["a", "b", "distance"])

    joined = pairs.join(texts_a, "a").join(texts_b, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compare, "a long, b long, distance double")


def text_digest() -> Column:
    """What tells the texts of `text` apart. Null and empty texts are equal."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def near_duplicate_groups(docs: DataFrame, least: float = LEAST) -> DataFrame:
    """doc_id, digest of the text, copy_of, component_id and kept of every document.

    `copy_of` is the smallest doc_id with the same text; `component_id` is the smallest doc_id reachable
    over links between near duplicates, and `kept` marks one document of each group, which has that
    doc_id. Null and empty texts are equal. Rows without doc_id are left out.

    A document is a doc_id with a text: equal rows are listed once, and a doc_id with several texts once
    for each. Groups of such texts can have the same component_id, but each has its own kept document.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    rows = rows.withColumn("digest", text_digest())
    listed = written(rows.select("doc_id", "digest").distinct(), "digests")
    copies = listed.groupBy("digest").agg(F.min("doc_id").alias("copy_of"))
    # Texts are numbered, as a doc_id can have several.
    copies = written(copies.withColumn("node", F.monotonically_increasing_id()), "copies")
    firsts = copies.withColumnRenamed("copy_of", "doc_id")
    texts = rows.join(firsts, ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"])
    texts = written(texts.select("node", "text"), "texts")
    banded = written(document_bands(texts), "bands")
    buckets = banded.select("node", F.explode("bands").alias("bucket"))
    # Buckets of one text are of no use: only the others are kept.
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    shared = shared.where("leader < last").drop("last")
    members = written(buckets.join(shared, "bucket"), "buckets")
    groups = linked_groups(members, banded, texts, least)
    grouped = copies.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    grouped = written(grouped.drop("node"), "grouped")
    first = grouped.groupBy("component").agg(F.min(F.struct("copy_of", "digest")).alias("first"))
    found = grouped.join(first, "component").select("digest", "copy_of", "first")
    return listed.join(found, "digest").select(
        "doc_id",
        "digest",
        "copy_of",
        F.col("first.copy_of").alias("component_id"),
        F.expr("doc_id = first.copy_of AND digest = first.digest").alias("kept"),
    )


def linked_groups(members: DataFrame, banded: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """node and component of all texts with a link to another text of their buckets.

    `members` has bucket, node and the bucket's leader; `banded` has each text's bands. Every member is compared with the leader.
    Where that leaves several groups in a bucket, members of different groups are compared as well,
    unless their distances to the leader rule a link out: the distance is a metric, so two texts are
    at least as far apart as these distances differ.
    """
    reach = 1 - least + 1e-9
    pairs = members.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    led = written(distances(pairs, texts), "near-distances")
    links = led.where(F.col("distance") <= reach).select("a", "b")
    groups = written(connected_components(links), "near-groups")
    placed = members.join(groups, "node", "left")
    placed = placed.select("bucket", "node", "leader", F.coalesce("component", "node").alias("part"))
    split = placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("n"))
    split = split.where("low < high")
    to_leader = led.select(F.col("a").alias("node"), F.col("b").alias("leader"), "distance")
    split = placed.join(split.select("bucket", "n"), "bucket").join(to_leader, ["node", "leader"], "left").drop("leader")
    split = split.join(banded, "node")
    # Rings around the leader, as wide as a link reaches: only the same ring and the next can link.
    split = split.withColumn("distance", F.coalesce("distance", F.lit(0.0)))
    split = written(split.withColumn("ring", F.floor(F.col("distance") / reach).cast("int")), "split-buckets")
    large, split = split.where(f"n > {PAIRED_MEMBERS}"), split.where(f"n <= {PAIRED_MEMBERS}")
    other = split.select("bucket", *(F.col(c).alias(f"{c}_b") for c in ("node", "part", "distance", "bands")), F.explode(F.array(F.col("ring") - 1, "ring", F.col("ring") + 1)).alias("ring"))
    # A pair that shares several buckets is made in the smallest of them only.
    near = f"part < part_b AND abs(distance - distance_b) <= {reach!r} AND bucket = array_min(array_intersect(bands, bands_b))"
    pairs = split.join(other, ["bucket", "ring"]).where(near)
    pairs = pairs.select(F.greatest("node", "node_b").alias("a"), F.least("node", "node_b").alias("b")).distinct()
    more = written(distances(pairs, texts).where(F.col("distance") <= reach).select("a", "b"), "near-links")
    if not large.isEmpty():
        more = more.unionByName(written(links_in_tiles(large, texts, least), "tile-links"))
    return groups if more.isEmpty() else connected_components(links.unionByName(more))


def links_in_tiles(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all texts of each large bucket that are `least` alike.

    `members` has bucket, the bucket's size n, node and part, the group so far. Every two blocks
    of a bucket are one task's tile. A tile counts the common runs of all its pairs as a matrix product
    and gives each text at most one link, to the first one that it reaches.
    """

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _word_hashes()
        for batch in batches:
            found = [np.unique(word_runs([text.as_py()], hashes)[0]).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(found, pa.binary())], ["node", "runs"])

    def compare(tile: pa.Table) -> pa.Table:
        ids, part, block = (tile[c].to_numpy() for c in ("node", "part", "block"))
        runs = [np.frombuffer(x, "u8") for x in tile["runs"].to_pylist()]
        size = np.array([len(x) for x in runs], "f4")
        _, column, times = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
        # Only runs of several documents can be common; they are numbered anew, in order.
        number = np.cumsum(times > 1) - 1
        shared = times[column] > 1
        column, owner = number[column[shared]], np.repeat(np.arange(len(ids)), size.astype(int))[shared]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        first, second = np.flatnonzero(block == tile["low"][0].as_py()), np.flatnonzero(block == tile["high"][0].as_py())
        common = np.zeros((len(first), len(second)), "f4")
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, TILE_RUNS):
            some = slice(*np.searchsorted(column, [at, at + TILE_RUNS]))
            has = np.zeros((len(ids), TILE_RUNS), "f4")
            has[owner[some], column[some] - at] = 1
            common += has[first] @ has[second].T
        near = common >= least * (size[first][:, None] + size[second] - common) - 1e-4
        i, j = np.nonzero(near & (part[first][:, None] != part[second]))
        root = smallest_reachable(len(ids), first[i], second[j])
        moved = root != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    needed = texts.join(members.select("node").distinct(), "node", "left_semi")
    hashed = written(needed.mapInArrow(hash_runs, "node long, runs binary"), "runs")
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    dealt = members.select("bucket", "node", "part", blocks.alias("blocks"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = tiles.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    tiles = tiles.select("bucket", "low", "high", "block", "node", "part").join(hashed, "node")
    return tiles.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")
