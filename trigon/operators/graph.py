"""Simple-graph construction and exact triangle operators.

Every operator takes an edge DataFrame with BIGINT columns ``src`` and ``dst``
and an optional list of grouping columns ``by``; each group is an independent
graph (a window, a sampler setting, a batch prefix), so windows, sweeps and
histories share one implementation.

Triangles are found with the edge-iterator over a degree orientation: every
edge points from the endpoint of lower ``(degree, id)`` to the higher one, so
each vertex's out-list holds at most about sqrt(2m) neighbours even when one
hub touches a third of all edges. A triangle a -> b -> c is found once, at
its edge (a, b), as the element c of ``out(a) ∩ out(b)``. No operator emits
all pairs of a neighbourhood. The join on the head of an edge is salted for
high-degree heads, since a hub is the head of most of its edges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Heads with a degree above this are split over several join tasks.
HEAVY_DEGREE = 1 << 17
HEAVY_SALTS = 32


def _by(by: Sequence[str] | None) -> list[str]:
    return list(by or [])


def usable_rows(rows: DataFrame) -> Column:
    """Rows that can be graph edges: both endpoints set and not a self-loop."""
    return F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))


def undirected(rows: DataFrame, by=None, keep: Sequence[str] = ()) -> DataFrame:
    """Usable rows written as (least, greatest); repeats are kept."""
    return rows.where(usable_rows(rows)).select(
        *_by(by), F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), *keep
    )


def canonical_edges(rows: DataFrame, by=None) -> DataFrame:
    """The simple undirected graph: no nulls or self-loops, one row per pair, src < dst."""
    return undirected(rows, by).distinct()


def first_batch_edges(rows: DataFrame, batch: str = "batch_id", by=None) -> DataFrame:
    """Canonical edges with the smallest batch of a row holding each one."""
    b = _by(by)
    return (
        undirected(rows, b, keep=[F.col(batch).alias("batch_id")])
        .groupBy(*b, "src", "dst")
        .agg(F.min("batch_id").alias("batch_id"))
    )


def vertex_set(rows: DataFrame, by=None) -> DataFrame:
    """Every endpoint of a row whose two endpoints are set, self-loops included."""
    b = _by(by)
    return (
        rows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select(*b, F.explode(F.array("src", "dst")).alias("vertex"))
        .distinct()
    )


def adjacency_lists(edges: DataFrame, by=None) -> DataFrame:
    """Each vertex with the ascending array of its distinct neighbours, both directions."""
    b = _by(by)
    both = edges.select(*b, "src", "dst").unionByName(
        edges.select(*b, F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    return both.groupBy(*b, F.col("src").alias("vertex")).agg(
        F.array_sort(F.collect_set("dst")).alias("neighbors")
    )


def degrees(edges: DataFrame, by=None) -> DataFrame:
    """Degree of every vertex of a simple graph."""
    b = _by(by)
    return (
        edges.select(*b, F.explode(F.array("src", "dst")).alias("vertex"))
        .groupBy(*b, "vertex")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def oriented_edges(edges: DataFrame, by=None, attrs: Sequence[str] = ()) -> DataFrame:
    """Edges as ``u -> v`` from lower to higher ``(degree, id)``, with both degrees."""
    b = _by(by)
    deg = degrees(edges, b)
    ds = deg.select(*b, F.col("vertex").alias("src"), F.col("degree").alias("_ds"))
    dd = deg.select(*b, F.col("vertex").alias("dst"), F.col("degree").alias("_dd"))
    e = edges.select(*b, "src", "dst", *attrs).join(ds, [*b, "src"]).join(dd, [*b, "dst"])
    src_first = (F.col("_ds") < F.col("_dd")) | ((F.col("_ds") == F.col("_dd")) & (F.col("src") < F.col("dst")))
    return e.select(
        *b,
        F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("u"),
        F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("v"),
        F.when(src_first, F.col("_ds")).otherwise(F.col("_dd")).alias("du"),
        F.when(src_first, F.col("_dd")).otherwise(F.col("_ds")).alias("dv"),
        *attrs,
    )


def _attrs(attr) -> list[str]:
    if attr is None:
        return []
    return [attr] if isinstance(attr, str) else list(attr)


def _pivots(edges: DataFrame, by, attr, heavy_degree: int, salts: int) -> DataFrame:
    """One row per oriented edge (u, v) with the out-lists needed to close its triangles.

    ``rest`` holds the part of out(u) ranked above v and ``nb_v`` holds out(v);
    their common ids are the third vertices. Entries are ids, or structs
    ``(w, a0, a1...)`` where ``a<i>`` are the edge attributes asked for.
    """
    b = _by(by)
    attrs = _attrs(attr)
    o = oriented_edges(edges, b, attrs)
    fields = [F.col("dv").alias("d"), F.col("v").alias("w")]
    fields += [F.col(a).alias(f"a{i}") for i, a in enumerate(attrs)]
    out = o.groupBy(*b, "u").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("nb"), F.first("du").alias("du")
    )

    def entry(x):
        return F.struct(x["w"].alias("w"), *[x[f"a{i}"].alias(f"a{i}") for i in range(len(attrs))]) if attrs else x["w"]

    # Degrees have done their part once the lists are sorted, so they do not travel on.
    out = out.withColumn("entries", F.transform("nb", entry))
    cols = [*b, "u", F.col("e.w").alias("v"), F.col("e.d").alias("dv")]
    cols += [F.col(f"e.a{i}").alias(f"a{i}") for i in range(len(attrs))]
    piv = (
        out.select(*b, "u", "entries", F.posexplode("nb").alias("pos", "e"))
        .select(*cols, F.slice("entries", F.col("pos") + 2, F.size("entries") - F.col("pos") - 1).alias("rest"))
        .where(F.size("rest") > 0)
        .withColumn(
            "_salt",
            F.when(F.col("dv") > heavy_degree, F.pmod(F.xxhash64("u"), F.lit(salts))).otherwise(F.lit(0)),
        )
    )
    heads = out.select(
        *b,
        F.col("u").alias("v"),
        F.col("entries").alias("nb_v"),
        F.explode(
            F.when(F.col("du") > heavy_degree, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ).alias("_salt"),
    )
    return piv.join(heads, [*b, "v", "_salt"]).drop("_salt")


def _common_ids(p: DataFrame) -> Column:
    return F.array_intersect("rest", "nb_v")


def _with_common_attrs(p: DataFrame, n_attrs: int, combine: Callable[..., Column] = F.greatest) -> DataFrame:
    """Adds ``common``: third vertices with, per attribute, the three edges' values combined, by default the largest.

    Both lists hold distinct ids, so after sorting their union by id the common
    ids are exactly the adjacent equal pairs. The sorted union is its own
    column so that the lambdas below read it instead of re-sorting it.
    """
    q = p.withColumn("_merged", F.array_sort(F.concat("rest", "nb_v")))
    merged = F.col("_merged")
    idx = F.when(F.size(merged) >= 2, F.sequence(F.lit(0), F.size(merged) - 2)).otherwise(
        F.array().cast("array<int>")
    )
    hits = F.filter(idx, lambda i: merged[i]["w"] == merged[i + 1]["w"])
    common = F.transform(
        hits,
        lambda i: F.struct(
            merged[i]["w"].alias("w"),
            *[
                combine(F.col(f"a{k}"), merged[i][f"a{k}"], merged[i + 1][f"a{k}"]).alias(f"a{k}")
                for k in range(n_attrs)
            ],
        ),
    )
    return q.withColumn("common", common)


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row, 0 where a part is empty."""
    names = [c for f in frames for c in f.columns]
    parts = [
        f.select(*[(F.col(c) if c in f.columns else F.lit(None)).cast("bigint").alias(c) for c in names])
        for f in frames
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def triangle_counts_by(edges: DataFrame, by=None, heavy_degree: int = HEAVY_DEGREE, salts: int = HEAVY_SALTS) -> DataFrame:
    """Triangles per group; groups without a triangle have no row."""
    b = _by(by)
    p = _pivots(edges, b, None, heavy_degree, salts)
    return p.groupBy(*b).agg(F.sum(F.size(_common_ids(p))).cast("bigint").alias("triangles"))


def triangle_count(edges: DataFrame, heavy_degree: int = HEAVY_DEGREE, salts: int = HEAVY_SALTS) -> DataFrame:
    """One row: ``edges`` and ``triangles`` of a simple graph, 0 and 0 when empty."""
    n = edges.agg(F.count(F.lit(1)).alias("edges"))
    t = triangle_counts_by(edges, None, heavy_degree, salts)
    return combine_rows(n, t)


def list_triangles(edges: DataFrame, by=None, heavy_degree: int = HEAVY_DEGREE, salts: int = HEAVY_SALTS) -> DataFrame:
    """Each triangle once as ``a < b < c``."""
    b = _by(by)
    p = _pivots(edges, b, None, heavy_degree, salts)
    t = p.select(*b, "u", "v", F.explode(_common_ids(p)).alias("w")).select(
        *b, F.array_sort(F.array("u", "v", "w")).alias("t")
    )
    return t.select(*b, F.col("t")[0].alias("a"), F.col("t")[1].alias("b"), F.col("t")[2].alias("c"))


def edge_support(edges: DataFrame) -> DataFrame:
    """``triangles`` of each edge that is in any."""
    sides = [F.struct(F.col(x).alias("src"), F.col(y).alias("dst")) for x, y in ("ab", "ac", "bc")]
    return list_triangles(edges).select(F.inline(F.array(*sides))).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("triangles"))


def triangles_with_max(edges: DataFrame, attr, by=None, heavy_degree: int = HEAVY_DEGREE,
                       salts: int = HEAVY_SALTS) -> DataFrame:
    """Each triangle once as ``a < b < c`` with, per attribute, the largest value of its three edges."""
    b = _by(by)
    attrs = _attrs(attr)
    p = _with_common_attrs(_pivots(edges, b, attrs, heavy_degree, salts), len(attrs))
    t = p.select(*b, "u", "v", F.explode("common").alias("x")).select(
        *b, F.array_sort(F.array("u", "v", "x.w")).alias("t"),
        *[F.col(f"x.a{i}").alias(a) for i, a in enumerate(attrs)],
    )
    return t.select(*b, F.col("t")[0].alias("a"), F.col("t")[1].alias("b"), F.col("t")[2].alias("c"), *attrs)


def triangle_counts_by_max(edges: DataFrame, attr, by=None, heavy_degree: int = HEAVY_DEGREE,
                           salts: int = HEAVY_SALTS) -> DataFrame:
    """Triangles per group and per largest attribute values of their edges, without listing them."""
    b = _by(by)
    attrs = _attrs(attr)
    p = _with_common_attrs(_pivots(edges, b, attrs, heavy_degree, salts), len(attrs))
    return (
        p.select(*b, F.explode("common").alias("x"))
        .groupBy(*b, *[F.col(f"x.a{i}").alias(a) for i, a in enumerate(attrs)])
        .agg(F.count(F.lit(1)).alias("triangles"))
    )


def sorted_batches_of_triangles(edges: DataFrame, heavy_degree: int = HEAVY_DEGREE, salts: int = HEAVY_SALTS) -> DataFrame:
    """Numbers of triangles by the ``middle`` and ``last`` of their edges' ``batch_id``, without listing them."""
    p = _with_common_attrs(_pivots(edges, None, "batch_id", heavy_degree, salts), 1, lambda *b: F.array_sort(F.array(*b)))
    found = p.select(F.explode("common.a0").alias("b"))
    return found.groupBy(F.col("b")[1].alias("middle"), F.col("b")[2].alias("last")).agg(F.count(F.lit(1)).alias("triangles"))


def common_spans(*spans: Column) -> Column:
    """Where several lists of disjoint spans (start, end exclusive) overlap."""

    def overlap(a: Column, b: Column) -> Column:
        def cut(x: Column, y: Column) -> Column:
            return F.struct(F.greatest(x["start"], y["start"]).alias("start"), F.least(x["end"], y["end"]).alias("end"))

        return F.filter(F.flatten(F.transform(a, lambda x: F.transform(b, lambda y: cut(x, y)))), lambda s: s["start"] < s["end"])

    return reduce(overlap, spans)


def triangle_spans(edges: DataFrame, heavy_degree: int = HEAVY_DEGREE, salts: int = HEAVY_SALTS) -> DataFrame:
    """``start`` and ``end`` of each span in which a triangle exists, given the ``spans`` of each edge."""
    p = _with_common_attrs(_pivots(edges, None, "spans", heavy_degree, salts), 1, common_spans)
    return p.select(F.explode("common").alias("x")).select(F.inline("x.a0"))


def running_counts(points: DataFrame, at: str, edges: DataFrame) -> DataFrame:
    """``edges`` and ``triangles`` that exist at each point of ``points``, given the ``spans`` of each edge between points.

    Each edge and each triangle adds one where it appears and takes one away
    where it goes; these steps are summed up over the points, a small table.
    Nothing is counted once per point, so long spans cost no more than short ones.
    """

    def steps(spans: DataFrame, name: str) -> DataFrame:
        each = F.array(F.struct(F.col("start").alias(at), F.lit(1).alias("n")), F.struct(F.col("end").alias(at), F.lit(-1).alias("n")))
        return spans.select(F.inline(each)).groupBy(at).agg(F.sum("n").alias(name))

    table = points.select(at, F.lit(True).alias("asked"))
    for name, spans in (("edges", edges.select(F.inline("spans"))), ("triangles", triangle_spans(edges))):
        table = table.join(steps(spans, name), at, "full")
    so_far = Window.orderBy(at)
    counts = [F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in ("edges", "triangles")]
    return table.select(at, "asked", *counts).where("asked").drop("asked")


def local_triangle_counts(edges: DataFrame, vertices: DataFrame | None = None, by=None,
                          heavy_degree: int = HEAVY_DEGREE, salts: int = HEAVY_SALTS) -> DataFrame:
    """Triangles containing each vertex; vertices of ``vertices`` in none get 0.

    Without ``vertices`` every endpoint of ``edges`` is listed.
    """
    b = _by(by)
    p = _pivots(edges, b, None, heavy_degree, salts)
    common = _common_ids(p)
    n = F.size(common).cast("bigint")
    credits = F.concat(
        F.array(F.struct(F.col("u").alias("vertex"), n.alias("n")), F.struct(F.col("v").alias("vertex"), n.alias("n"))),
        F.transform(common, lambda w: F.struct(w.alias("vertex"), F.lit(1).cast("bigint").alias("n"))),
    )
    counts = (
        p.select(*b, F.explode(credits).alias("x"))
        .groupBy(*b, F.col("x.vertex").alias("vertex"))
        .agg(F.sum("x.n").alias("triangles"))
    )
    if vertices is None:
        vertices = edges.select(*b, F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    return vertices.select(*b, "vertex").join(counts, [*b, "vertex"], "left").select(
        *b, "vertex", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )
