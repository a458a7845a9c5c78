"""Approximate nearest neighbours by inner product, over sharded, robustly pruned graphs.

The vectors are dealt into shards, and each shard gets a directed graph. Points are inserted in
batches: a greedy search of the graph so far proposes neighbours, and pruning keeps a proposal only
if no kept neighbour is closer to it by a factor, which leaves short edges in all directions and some
long ones. A query runs a beam search on every shard; the best of all shards are its result.

Graphs work on distances. One more coordinate gives all vectors of a shard the same length, which
makes the order by distance to a query the order by inner product. Much longer vectors have shards of
their own: beside them, single precision would not tell the others apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.staging import written
from tallyframe.llm.vector_duplicates import usable

SHARD_ROWS = 4096
QUERY_ROWS = 512
DEGREE, BUILD_BEAM, SEARCH_BEAM = 24, 48, 80
# How much closer than the new point a kept neighbour must be to a proposal to rule it out; squared.
RELAXED = 1.2**2
BATCH = 512
# How many times longer than its shortest vector a shard's longest can be, as a power of ten.
LENGTHS = 2
# Nodes that one step of a search expands at once.
EXPAND = 4


def levelled(vectors: np.ndarray) -> np.ndarray:
    """Vectors over the length of the longest, with one more coordinate that makes them all 1 long."""
    squares = np.einsum("ij,ij->i", vectors, vectors, dtype="f8")
    longest = squares.max()
    return np.column_stack([vectors / np.sqrt(longest), np.sqrt(1 - squares / longest)]).astype("f4")


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the `beam` nearest nodes found, nearest first, and their squared distances.

    Free places hold -1 and an infinite distance. All queries advance together.
    """
    n = len(queries)
    rows = np.arange(n)[:, None]
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, [start, -1]] = True
    nodes, far = np.full((n, beam), -1), np.full((n, beam), np.inf, "f4")
    nodes[:, 0] = start
    far[:, 0] = np.square(queries - points[start]).sum(1)
    done = np.ones((n, beam), bool)
    done[:, 0] = False
    size = np.einsum("ij,ij->i", points, points)
    own = np.einsum("ij,ij->i", queries, queries)
    active = np.arange(n)
    while len(active):
        open_first = np.argsort(done[active], axis=1, kind="stable")[:, :EXPAND]
        at = active[:, None]
        fresh = ~done[at, open_first]
        chosen = np.where(fresh, nodes[at, open_first], -1)
        done[at, open_first] = True
        near = np.where(chosen[:, :, None] >= 0, graph[chosen], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[at, near]] = -1
        seen[at, near] = True
        distance = size[near] + own[at] - 2 * np.einsum("qkd,qd->qk", points[near], queries[active])
        distance[near < 0] = np.inf
        all_far = np.concatenate([far[active], distance], axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        rows = np.arange(len(active))[:, None]
        far[active] = all_far[rows, best]
        nodes[active] = np.concatenate([nodes[active], near], axis=1)[rows, best]
        done[active] = np.concatenate([done[active], near < 0], axis=1)[rows, best]
        active = active[~done[active].all(1)]
    return nodes, far


def pruned(points: np.ndarray, of: np.ndarray, proposed: np.ndarray, degree: int) -> np.ndarray:
    """Up to `degree` diverse neighbours for each point in `of` out of its row of proposals.

    The nearest proposal left is kept; those much closer to it than to the point itself go.
    """
    own = points[of]
    other = points[proposed]
    distance = np.square(other - own[:, None, :]).sum(2)
    distance[(proposed < 0) | (proposed == of[:, None])] = np.inf
    kept = np.full((len(of), degree), -1)
    rows, left = np.arange(len(of)), distance.copy()
    for k in range(degree):
        nearest = left.argmin(1)
        some = np.isfinite(left[rows, nearest])
        if not some.any():
            break
        kept[some, k] = proposed[rows, nearest][some]
        between = np.square(other - other[rows, nearest][:, None, :]).sum(2)
        left[RELAXED * between <= distance] = np.inf
        left[rows, nearest] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, seed: int = 5) -> tuple[np.ndarray, int]:
    """Each point's neighbours (-1: none) and the node where searches start, the most central one."""
    n = len(points)
    start = int(np.square(points - points.mean(0)).sum(1).argmin())
    graph, used = np.full((n, 2 * degree), -1), np.zeros(n, int)
    order = np.random.default_rng(seed).permutation(n)
    order = order[order != start]
    at = 0
    while at < len(order):
        batch = order[at : at + min(max(at, 8), BATCH)]
        at += len(batch)
        proposed, _ = beam_search(points, graph, start, points[batch], beam)
        # Points of one batch don't find each other in the graph: their nearest are proposed as well.
        size = np.einsum("ij,ij->i", points[batch], points[batch])
        within = size[:, None] + size - 2 * points[batch] @ points[batch].T
        np.fill_diagonal(within, np.inf)
        close = batch[np.argsort(within, axis=1)[:, :8]] if len(batch) > 1 else np.full((1, 1), -1)
        graph[batch, :degree] = chosen = pruned(points, batch, np.concatenate([proposed, close], axis=1), degree)
        graph[batch, degree:] = -1
        used[batch] = (chosen >= 0).sum(1)
        # The way back: each neighbour also gets an edge to the new point, and is pruned when full.
        source, target = np.repeat(batch, degree), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        while len(target):
            first = np.ones(len(target), bool)
            first[1:] = target[1:] != target[:-1]
            full = target[first][used[target[first]] == graph.shape[1]]
            for part in range(0, len(full), BATCH):
                some = full[part : part + BATCH]
                graph[some, :degree] = pruned(points, some, graph[some], degree)
                graph[some, degree:] = -1
                used[some] = (graph[some] >= 0).sum(1)
            graph[target[first], used[target[first]]] = source[first]
            used[target[first]] += 1
            source, target = source[~first], target[~first]
    return graph.astype("i4"), start


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = SEARCH_BEAM, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k rows of `vectors` with the largest inner product
    with each row of `queries`, the query's own number left out, ties to the smaller vec_id.

    Both tables have `vec_id` and `embedding`, of one length. Null and zero vectors and those with null
    or non-finite components take no part. Fewer candidates give fewer rows.
    """

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where(usable() & F.col("vec_id").isNotNull())

    # Equal vectors are one node, which stands for the k + 1 smallest numbers among them.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    few = clean(vectors).withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1)
    points = few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    points = written(points.withColumn("square", square), "points")
    longest = points.agg(F.max("square")).first()[0]
    span = F.floor(F.log10(F.lit(longest).cast("double") / F.col("square")) / (2 * LENGTHS))
    shards, places = 0, [F.lit(None)]
    for number, size in sorted(points.groupBy(span).count().collect()):
        own = -(-size // shard_rows)
        places.append(F.when(span == number, shards + F.pmod(F.xxhash64("embedding"), F.lit(own))))
        shards += own
    shards = max(1, shards)

    def build(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        values = _matrix(group["embedding"])
        graph, start = build_graph(levelled(values))
        return pa.table(
            {
                "shard": group["shard"][:1],
                "start": pa.array([start], pa.int32()),
                "graph": [graph.tobytes()],
                "vectors": [values.tobytes()],
                "ids": pa.array([group["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
            }
        )

    dealt = points.withColumn("shard", F.coalesce(*places).cast("int")).drop("square")
    index = written(
        dealt.groupBy("shard").applyInArrow(build, "shard int, start int, graph binary, vectors binary, ids array<array<long>>"), "graphs"
    )

    asked = clean(queries)
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    asked = asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("asked")
    )
    # Every block of queries visits every shard.
    visits = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("shard", F.col("shard").cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                queries_of = batch["asked"][row].values
                numbers, wanted = queries_of.field("vec_id").to_numpy(), _matrix(queries_of.field("embedding"))
                ids = batch["ids"][row].as_py()
                values = np.frombuffer(batch["vectors"][row].as_py(), "f4").reshape(len(ids), -1)
                graph = np.frombuffer(batch["graph"][row].as_py(), "i4").reshape(len(ids), -1)
                # A query's length doesn't change the order.
                unit = wanted / np.linalg.norm(wanted.astype("f8"), axis=1, keepdims=True)
                level = np.column_stack([unit, np.zeros(len(unit))]).astype("f4")
                found, _ = beam_search(levelled(values), graph, batch["start"][row].as_py(), level, beam)
                yield _best(numbers, wanted.astype("f8"), values, ids, found, k)

    # One visit for each task's turn: the payloads are large and few.
    met = visits.join(index, "shard").repartition(shards * blocks).select("asked", "start", "graph", "vectors", "ids")
    results = met.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _best(numbers: np.ndarray, wanted: np.ndarray, values: np.ndarray, ids: list[list[int]], found: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best rows of one shard for each query, scored in double precision."""
    columns: tuple[list[int], list[int], list[float]] = ([], [], [])
    for number, query, nodes in zip(numbers.tolist(), wanted, found, strict=True):
        nodes = nodes[nodes >= 0]
        scores = (values[nodes].astype("f8") * query).sum(1)
        top = np.argsort(-scores, kind="stable")[: k + 1]
        rows = [(-s, i) for s, node in zip(scores[top].tolist(), nodes[top].tolist(), strict=True) for i in ids[node] if i != number]
        for score, i in sorted(rows)[:k]:
            for column, value in zip(columns, (number, i, -score), strict=True):
                column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])
