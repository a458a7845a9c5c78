"""Near-duplicate vectors by 8-bit products with proven error bounds.

Vectors of one label are dealt into blocks, and every two blocks form a tile that one task compares.
There each unit vector u is rounded to 8-bit steps, giving u' with the known error |u - u'|. The
product of two rounded vectors differs from the true cosine by at most |u - u'| + |u'| |v - v'|, so
only pairs whose rounded product comes that close to the threshold are computed again in double
precision, and no pair is lost. A tile reports each vector's number of links and its group within the
tile, not the pairs: a large group of copies costs as many rows as it has vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.staging import written
from tallyframe.operators.links import connected_components

BLOCK_ROWS = 4096
# Rows of a block that are multiplied at once, and the dimensions whose products stay exact in
# single precision: 127 * 127 * 1024 < 2 ** 24.
STRIP_ROWS = 1024
EXACT_DIMENSIONS = 1024


def usable(vector: str = "embedding"):
    """Not null, not zero, without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit steps of unit vectors, the size of a step, the length of what they lose, and their own."""
    step = np.abs(unit).max(1) / 127
    steps = np.rint(unit / step[:, None]).astype("i1")
    back = steps * step[:, None]
    return steps, step, np.linalg.norm(unit - back, axis=1) + 1e-12, np.linalg.norm(back, axis=1) + 1e-12


def linked_pairs(vectors: np.ndarray, first: np.ndarray, second: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of a row in `first` and one in `second` with a cosine of `least` or more."""
    length = np.linalg.norm(vectors, axis=1)
    steps, step, lost, kept = rounded(vectors / length[:, None])
    found_i, found_j = [np.zeros(0, int)], [np.zeros(0, int)]
    other = steps[second].astype("f4")
    for at in range(0, len(first), STRIP_ROWS):
        rows = first[at : at + STRIP_ROWS]
        own = steps[rows].astype("f4")
        product = np.zeros((len(rows), len(second)))
        for d in range(0, vectors.shape[1], EXACT_DIMENSIONS):
            product += own[:, d : d + EXACT_DIMENSIONS] @ other[:, d : d + EXACT_DIMENSIONS].T
        product *= step[rows][:, None] * step[second]
        product += lost[rows][:, None] + kept[rows][:, None] * lost[second]
        i, j = np.nonzero(product >= least)
        i, j = rows[i], second[j]
        for part in range(0, len(i), 100_000):  # bounds the memory where nearly all pairs are close
            a, b = i[part : part + 100_000], j[part : part + 100_000]
            near = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (length[a] * length[b]) >= least
            found_i.append(a[near])
            found_j.append(b[near])
    return np.concatenate(found_i), np.concatenate(found_j)


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node reachable over the links (i, j)."""
    root = np.arange(n)
    while len(i):
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        root = root[root]
        if (root == before).all():
            break
    return root


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector.

    Two vectors are linked if their labels are equal and their cosine is at least `least`.
    `component_id` is the smallest vec_id reachable by links, and `kept` marks that vector. Rows without
    a label and unusable vectors (null, zero, with null or non-finite components) link with nothing.
    Vectors of different length are never linked.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    valid = rows.where(F.col("label").isNotNull() & usable())
    # Equal vectors are compared once, by the first of them.
    firsts = written(
        valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    kind = ["label", F.size("embedding").alias("width")]
    sizes = firsts.groupBy(*kind).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    dealt = firsts.withColumn("width", F.size("embedding")).join(F.broadcast(sizes), ["label", "width"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    # A block meets itself and every other block once.
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "width", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "first", "copies", "embedding"
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("first")
        flat = group["embedding"].combine_chunks()
        values = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(group), -1)
        ids, copies, block = (group[c].to_numpy() for c in ("first", "copies", "block"))
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        i, j = linked_pairs(values, np.flatnonzero(block == low), np.flatnonzero(block == high), least)
        if low == high:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root = ids[smallest_reachable(len(ids), i, j)]
        some = links > 0
        return pa.table({"first": ids[some], "links": links[some].astype("i8"), "root": root[some]})

    tile = tiles.groupBy("label", "width", "low", "high").applyInArrow(compare, "first long, links long, root long")
    linked = written(tile, "vector-links")
    counts = linked.groupBy("first").agg(F.sum("links").alias("links"))
    groups = connected_components(linked.select(F.col("first").alias("a"), F.col("root").alias("b")))
    known = firsts.join(counts, "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
    known = known.select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    members = valid.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~(F.col("label").isNotNull() & usable())).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return members.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
