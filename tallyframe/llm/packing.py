"""Packing documents into training sequences of a fixed length with little padding.

Long documents are cut into full sequences and one remainder. The remainders are packed by their
lengths alone: the longest first, each into the pattern with the most room left (the shortest pack).
That works on counts for each length, so its cost depends on the sequence length and not on the
corpus. Pieces then take the places that the patterns hold for their length, by rank.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.staging import small_side, written
from tallyframe.llm.tokens import encoder, read_definition

PIECES = "doc_id long, start long, length int, doc_tokens long, part int, nth long, ids binary"
PLACES = "length int, first long, last long, first_sequence long, offset long"


def pack_lengths(counts: Mapping[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (lengths of one sequence) with the number of sequences of each, for so many pieces
    of each length. Lengths are placed longest first, into the pack with the most room."""
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    rooms: list[int] = []  # negated free room of packs, most room first; may name emptied entries

    def put(room: int, n: int, pattern: tuple[int, ...]) -> None:
        if not packs[room]:
            heapq.heappush(rooms, -room)
        packs[room].append((n, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            while rooms and not packs[-rooms[0]]:
                heapq.heappop(rooms)
            room = -rooms[0] if rooms else -1
            if room < length:
                # The next pieces share a new pack until it is full.
                each, last = capacity // length, left % (capacity // length)
                if left >= each:
                    put(capacity - each * length, left // each, (length,) * each)
                if last:
                    put(capacity - last * length, 1, (length,) * last)
                break
            n, pattern = packs[room].pop()
            if n > left:
                packs[room].append((n - left, pattern))
            used = min(n, left)
            left -= used
            put(room - length, used, (*pattern, length))
    return [pack for same in packs.values() for pack in same]


def places(packs: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """For each length, which ranks of its pieces go to which sequences, and where in them."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for n, pattern in packs:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], taken[length] + n - 1, sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return rows


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Encode each document, append `end_id` and cut the ids into pieces of at most `capacity`.

    `nth` numbers the pieces of equal length within their task's `part`.
    """
    definition = read_definition(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition).encode, np.array([end_id], "<u4").tobytes()
        part, met = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows: dict[str, list] = {c: [] for c in ("doc_id", "start", "length", "doc_tokens", "part", "nth", "ids")}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py() or "") + end
                for start in range(0, len(ids) // 4, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    length = len(piece) // 4
                    for column, value in zip(
                        rows.values(), (doc_id, start, length, len(ids) // 4, part, met[length], piece), strict=True
                    ):
                        column.append(value)
                    met[length] += 1
            yield pa.RecordBatch.from_pydict(
                {
                    c: pa.array(v, {"length": pa.int32(), "part": pa.int32(), "ids": pa.binary()}.get(c, pa.int64()))
                    for c, v in rows.items()
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its place: doc_id, start, length, doc_tokens, sequence_id,
    offset and ids (binary, little-endian unsigned 32-bit).

    `docs` has `doc_id` and `text`; other columns are ignored. A null or empty text is the end id
    alone. Repeated doc_ids are packed as separate documents. An empty table gives no pieces.
    """
    spark = docs.sparkSession
    pieces = written(cut_documents(docs, tokenizer_path, end_id, capacity), "pieces")
    held = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = written(held.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-ranks")
    counts = {r["length"]: r["n"] for r in bases.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = places(pack_lengths(counts, capacity))
    ranked = pieces.join(small_side(bases.drop("n"), bases.count(), 24), ["part", "length"])
    ranked = ranked.withColumn("rank", F.col("base") + F.col("nth"))
    # The table of places is bounded by the sequence length: a few rows for each pattern.
    where = F.broadcast(spark.createDataFrame(slots, PLACES).withColumnRenamed("length", "of_length"))
    found = (F.col("length") == F.col("of_length")) & F.col("rank").between(F.col("first"), F.col("last"))
    return ranked.join(where, found).select(
        "doc_id",
        "start",
        F.col("length").cast("long").alias("length"),
        "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
        "offset",
        "ids",
    )
