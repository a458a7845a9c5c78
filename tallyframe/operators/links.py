"""Connected components of a link table, by contraction.

In each round every node moves to the first of its neighbours and itself; links between different
targets remain, and the round's moves are kept. The first rounds order nodes by value, which folds
stars around a smallest node at once; later rounds order them by a new hash each, which shrinks any
graph by a constant factor in expectation, so long chains take few rounds as well. All steps are
joins and aggregations with partial sums: no node's neighbours are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import join_large
from tallyframe.sources.stages import stored

ROUNDS_BY_VALUE = 2


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable from it, of every node in `links` (a, b).

    Nodes can be of any type with an order. Loops, repeated links and either direction are fine; links
    with a null end are ignored.
    """
    left = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    moves: list[DataFrame] = []
    while not left.isEmpty():
        number = len(moves)
        order = F.lit(0) if number < ROUNDS_BY_VALUE else F.xxhash64(F.lit(number), "near")
        ends = (F.struct(F.col(x).alias("node"), F.col(y).alias("near")) for x in "ab" for y in "ab")
        near = left.select(F.inline(F.array(*ends))).withColumn("choice", F.struct(order.alias("at"), F.col("near").alias("near")))
        moved = stored(near.groupBy("node").agg(F.min("choice")["near"].alias("target")), "moves")
        moves.append(moved)
        to_a, to_b = (moved.select(F.col("node").alias(end), F.col("target").alias(f"to_{end}")) for end in ("a", "b"))
        kept = join_large(join_large(left, to_a, "a"), to_b, "b").where("to_a <> to_b")
        left = stored(kept.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[-1]
    for earlier in reversed(moves[:-1]):
        later = found.select(F.col("node").alias("target"), F.col("target").alias("final"))
        found = join_large(earlier, later, "target", "left").select("node", F.coalesce("final", "target").alias("target"))
    found = stored(found, "components") if len(moves) > 1 else found
    smallest = found.groupBy("target").agg(F.min("node").alias("component"))
    return join_large(found, smallest, "target").select("node", "component")
