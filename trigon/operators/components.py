"""Connected components of an undirected graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.config import materialize


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``node`` and ``component``, the smallest node that it can reach, for every endpoint of ``edges``.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to its smallest neighbour. Every step
    keeps the components and at most the number of edges, and the number of
    rounds grows with the logarithm of the graph. A node with very many
    neighbours is reduced by partial aggregation before it is shuffled.
    Endpoints must not be null; self-loops make components of one node.
    """
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    pairs = materialize(pairs)
    state = None
    while True:
        found = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # Edges from each node to its larger neighbours now lead to the smallest one.
        large = both.filter("v >= u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        pairs = materialize(small.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots).distinct()
