"""Truss decomposition: how strongly each edge is tied into its surroundings by triangles.

The k-truss is the largest set of edges that each lie in at least k - 2
triangles of the set. Peeling a graph edge by edge takes as many rounds as
its densest part is deep, and more. Here every edge starts with its number of
triangles as an upper bound. In each round a triangle is as good as the lowest bound of its
edges, and an edge's bound falls to the largest h for which h of its
triangles are at least h good. The bounds settle at the truss numbers less two,
as a rule after a few dozen rounds, whatever the depth. After the first round,
only edges are looked at again that share a triangle with one whose bound has
just fallen below theirs. They soon are few, so most rounds are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigon.config import materialize, new_work_dir
from trigon.operators.graph import list_triangles

EDGE = ["src", "dst"]
FEW = 1 << 18  # so many rows are sent to all tasks, and the larger table they are joined to stays where it is


def _closing_vertices(edges: DataFrame) -> DataFrame:
    """Each edge that is in any triangle, with the third vertices of its triangles."""
    sides = [F.struct(F.col(x).alias("src"), F.col(y).alias("dst"), F.col(z).alias("third")) for x, y, z in ("abc", "acb", "bca")]
    return list_triangles(edges).select(F.inline(F.array(*sides))).groupBy(*EDGE).agg(F.collect_list("third").alias("thirds"))


def _other_sides(triangles: DataFrame, *keep: Column | str) -> DataFrame:
    """The two other edges of each triangle, given an edge and the ``third`` vertex."""
    sides = [F.struct(F.least(end, "third").alias("src"), F.greatest(end, "third").alias("dst")) for end in EDGE]
    return triangles.select(*keep, F.inline(F.array(*sides)))


def _settled_height(levels: Column) -> Column:
    """The largest h with h entries of at least h, given pairs of a level and how often it comes, highest level first."""
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(0).cast("bigint").alias("height"))

    def step(acc, entry):
        seen = acc["seen"] + entry["n"]
        return F.struct(seen.alias("seen"), F.greatest(acc["height"], F.least(entry["level"], seen)).alias("height"))

    return F.aggregate(levels, start, step, lambda acc: acc["height"])


def _handy(rows: DataFrame, n: int) -> DataFrame:
    """``rows``, sent to all tasks if there are few; ``n`` is their number or more."""
    return F.broadcast(rows) if n <= FEW else rows


def _fallen(looked_at: DataFrame, n: int, bounds: DataFrame) -> DataFrame:
    """The edges of ``looked_at`` (with bound, thirds; ``n`` triangles in all) whose bound falls, with the new one."""
    triangles = looked_at.select(*EDGE, F.col("bound").alias("own"), F.explode("thirds").alias("third"))
    sides = _handy(_other_sides(triangles, F.col("src").alias("of_src"), F.col("dst").alias("of_dst"), "own", "third"), 2 * n)
    edge = ["of_src", "of_dst", "own"]
    # All that follows is done per edge, so rows are dealt out by edge once.
    met = bounds.join(sides, EDGE).select(*edge, "third", "bound").repartition("of_src", "of_dst")
    levels = met.groupBy(*edge, "third").agg(F.min("bound").alias("level")).groupBy(*edge, "level").agg(F.count("level").alias("n"))
    per_edge = levels.groupBy(*edge).agg(F.sort_array(F.collect_list(F.struct("level", "n")), asc=False).alias("levels"))
    heights = per_edge.select(F.col("of_src").alias("src"), F.col("of_dst").alias("dst"), "own", _settled_height(F.col("levels")).alias("bound"))
    return heights.where("bound < own").drop("own")


def truss_numbers(edges: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``truss`` of every edge of a simple graph: the largest k whose k-truss holds the edge.

    An edge in no triangle has truss 2. Levels are counted per edge before they
    are put in a list, so the list of an edge in very many triangles stays
    short. Each round adds only the bounds that have fallen. As bounds never rise,
    the lowest of an edge is the one that holds.
    """
    folder, rounds = new_work_dir(edges.sparkSession, "truss"), 0
    edges = materialize(edges.select(*EDGE))
    closing = materialize(_closing_vertices(edges))
    looked_at = closing.select(*EDGE, F.size("thirds").cast("bigint").alias("bound"), "thirds")
    bounds = looked_at.drop("thirds")
    looked_at = looked_at.where("bound > 1")  # an edge in a triangle stays at one at least
    while n := looked_at.agg(F.sum(F.size("thirds"))).first()[0]:
        # Unlike a checkpoint, a table read back brings no conditions along, which would pile up over the rounds.
        path, rounds = f"{folder}/round={rounds}", rounds + 1
        _fallen(looked_at, n, bounds).write.parquet(path)
        fallen = edges.sparkSession.read.schema("src bigint, dst bigint, bound bigint").parquet(path)
        bounds = bounds.unionByName(fallen)
        # Every fallen edge has a triangle among the n, and each of them has two other edges.
        changed = n if n <= FEW else fallen.count()
        triangles = closing.join(_handy(fallen, changed), EDGE).select(*EDGE, "bound", F.explode("thirds").alias("third"))
        felt = _handy(_other_sides(triangles, "bound").groupBy(*EDGE).agg(F.min("bound").alias("felt")), 2 * n)
        lowest = bounds.join(felt, EDGE).groupBy(*EDGE).agg(F.min("bound").alias("bound"), F.first("felt").alias("felt"))
        again = _handy(lowest.where("felt < bound").drop("felt"), 2 * n)
        looked_at = materialize(closing.join(again, EDGE).select(*EDGE, "bound", "thirds"))
    lowest = bounds.groupBy(*EDGE).agg(F.min("bound").alias("bound"))
    truss = F.coalesce(F.col("bound"), F.lit(0)) + 2
    return edges.join(lowest, EDGE, "left").select(*EDGE, truss.cast("bigint").alias("truss"))
