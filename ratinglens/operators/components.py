"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.session import materialize


def _towards_least(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least id among the node and its neighbours."""
    both = pairs.union(pairs.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_to_least(pairs: DataFrame) -> DataFrame:
    """Of pairs with a > b, link a node and its smaller neighbours to the least of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    others = pairs.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", "least")).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Rows `id, component` for every id in pairs `a, b`; a component is named by its least id.

    Alternates two steps that keep the components and pull nodes towards the
    least id, until each node but the least is linked to that alone. The
    number of rounds grows with the logarithm of the largest component. Pairs
    are joined with one row per node, so a node with very many neighbours
    does not need them in one place.
    """
    pairs = materialize(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = None
    while True:
        before, state = state, pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        pairs = materialize(_smaller_to_least(_towards_least(pairs)))
    roots = pairs.select(F.col("b").alias("id")).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id").alias("component")))
