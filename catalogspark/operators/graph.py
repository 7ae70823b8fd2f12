"""Graph jobs on the similar-product links and the recovered category hierarchy.

The graph is an edge DataFrame; every algorithm is a loop of joins and grouped
aggregates over it, with the working set checkpointed to the shared
checkpoint folder every few rounds so that lineage stays short and a lost
executor costs one round, not the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.session import cut_lineage, release, store_step

CHECKPOINT_EVERY = 4


def similar_graph(similars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): nodes are all asins of either column, edges the distinct non-loop rows."""
    nodes = (similars.select(F.col("product_asin").alias("node"))
             .union(similars.select(F.col("similar_asin").alias("node"))).distinct())
    edges = (similars.select(F.col("product_asin").alias("src"), F.col("similar_asin").alias("dst"))
             .filter(F.col("src") != F.col("dst")).distinct())
    return nodes, edges


def two_hop(similars: DataFrame, asin: str) -> DataFrame:
    """Items two hops from ``asin`` but not one, with the number of distinct middle items."""
    _, edges = similar_graph(similars)
    first = edges.filter(F.col("src") == F.lit(asin)).select(F.col("dst").alias("mid"))
    second = first.join(edges, first["mid"] == edges["src"]).select("mid", F.col("dst").alias("asin"))
    direct = first.select(F.col("mid").alias("asin"))
    return (second.filter(F.col("asin") != F.lit(asin))
            .join(direct, "asin", "left_anti")
            .groupBy("asin").agg(F.countDistinct("mid").alias("via")))


def neighborhood_sizes(similars: DataFrame) -> DataFrame:
    """Per node with out-edges: distinct items one hop away, and within two hops (itself excluded)."""
    _, edges = similar_graph(similars)
    hop1 = edges.groupBy("src").agg(F.count("*").alias("hop1"))
    second = (edges.alias("a").join(edges.alias("b"), F.col("a.dst") == F.col("b.src"))
              .select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst")))
    reach = (edges.unionByName(second).filter(F.col("src") != F.col("dst")).distinct()
             .groupBy("src").agg(F.count("*").alias("within2")))
    return (hop1.join(reach, "src", "left")
            .select(F.col("src").alias("asin"), "hop1", F.coalesce("within2", F.lit(0)).alias("within2")))


def hops_from(similars: DataFrame, asin: str, max_rounds: int | None = None) -> DataFrame:
    """Breadth-first search: the shortest hop count from ``asin`` to every item it reaches."""
    nodes, edges = similar_graph(similars)
    edges = edges.persist()
    seen = nodes.filter(F.col("node") == F.lit(asin)).select(F.col("node").alias("asin"),
                                                             F.lit(0).alias("hops"))
    seen = cut_lineage(seen)
    frontier = seen
    rounds = 0
    while frontier.limit(1).count() > 0 and (max_rounds is None or rounds < max_rounds):
        rounds += 1
        step = (frontier.join(edges, frontier["asin"] == edges["src"])
                .select(F.col("dst").alias("asin")).distinct()
                .join(seen, "asin", "left_anti")
                .withColumn("hops", F.lit(rounds)))
        frontier = cut_lineage(step)
        seen = cut_lineage(seen.unionByName(frontier))
    edges.unpersist()
    return seen.select("asin", F.col("hops").cast("int").alias("hops"))


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to, directly or through others.

    Minimum-label propagation over both edge directions, each round followed by
    pointer jumping (a label takes its own label's label), until no label changes.

    :param edges: ``src``, ``dst``.
    :return: ``node``, ``label``.
    """
    both = store_step(edges.select("src", "dst").union(edges.select("dst", "src")).toDF("a", "b").distinct())
    labels = store_step(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                         .select("node", F.least("node", "b").alias("label")))
    last = labels
    while True:
        own = labels.select("node", "label", F.col("label").alias("old"))
        offered = (both.join(labels, both["b"] == labels["node"])
                   .select(F.col("a").alias("node"), "label", F.lit(None).alias("old")))
        # Stored, as the links would otherwise be followed again for each side of the next join.
        lowered = store_step(own.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"), F.min("old").alias("old")))
        jumped = (lowered.alias("x").join(lowered.alias("y"), F.col("x.label") == F.col("y.node"), "left")
                  .select(F.col("x.node").alias("node"), F.least("x.label", "y.label").alias("label"), "x.old"))
        jumped = store_step(jumped)
        release(last, lowered)
        last, labels = jumped, jumped.select("node", "label")
        if jumped.filter("label != old").isEmpty():
            release(both)
            return labels


def connected_components(similars: DataFrame) -> DataFrame:
    """Weakly connected components; each is labelled by its smallest asin, with its size."""
    nodes, edges = similar_graph(similars)
    labels = cut_lineage(nodes.join(component_labels(edges), "node", "left").select("node", F.coalesce("label", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("asin"), F.col("label").alias("component"), "size"))


def pagerank(similars: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_rounds: int = 1000) -> DataFrame:
    """PageRank with uniform teleport; the rank of nodes without out-edges is spread over all nodes.

    Spreading adds the same to every node, so it only scales the solution of
    y(v) = 1 + damping * sum of y(u) / out(u), which is iterated and then divided
    by its sum.  Only nodes with out-edges feed others; the rest get their value
    once, at the end.  Several rounds run as one plan between checkpoints.
    Raises if the values still change by more than ``tol`` after ``max_rounds``.
    """
    nodes, edges = similar_graph(similars)
    out = edges.groupBy("src").agg(F.count("*").alias("out"))
    weighted = cut_lineage(edges.join(out, "src").select("src", "dst", (F.lit(damping) / F.col("out")).alias("w")))
    values = cut_lineage(weighted.select(F.col("src").alias("node")).distinct().withColumn("value", F.lit(1.0)))
    inner = cut_lineage(weighted.join(values.select(F.col("node").alias("dst")), "dst", "left_semi"))

    def flow(links, values):
        return links.join(values, links["src"] == values["node"]).select(F.col("dst").alias("node"), (F.col("value") * F.col("w")).alias("value"))

    for _ in range(0, max_rounds, CHECKPOINT_EVERY):
        for _ in range(CHECKPOINT_EVERY):
            kept = values.select("node", F.lit(1.0).alias("value"), F.col("value").alias("old"))
            fed = flow(inner, values).withColumn("old", F.lit(0.0))
            values = kept.unionByName(fed).groupBy("node").agg(F.sum("value").alias("value"), F.sum("old").alias("old"))
        values = cut_lineage(values)
        change = values.agg(F.max(F.abs(F.col("value") - F.col("old")) / F.col("value"))).first()[0]
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {change} after {max_rounds} rounds")
    whole = cut_lineage(nodes.withColumn("value", F.lit(1.0)).unionByName(flow(weighted, values.select("node", "value")))
                        .groupBy("node").agg(F.sum("value").alias("value")))
    total = whole.agg(F.sum("value")).first()[0]
    return whole.select(F.col("node").alias("asin"), (F.col("value") / F.lit(total)).alias("pagerank"))


def triangles(similars: DataFrame) -> DataFrame:
    """Per node, the triangles it closes in the undirected simple similar graph.

    Each undirected edge is oriented from its endpoint of lower (degree, asin) to
    the higher one; a triangle is then found once, at its lowest vertex, by
    closing pairs of that vertex's out-neighbours.  Orientation bounds every
    vertex's out-degree by the square root of twice the edge count.
    """
    nodes, edges = similar_graph(similars)
    simple = (edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degree = (simple.select(F.col("a").alias("node")).union(simple.select(F.col("b").alias("node")))
              .groupBy("node").agg(F.count("*").alias("deg")))
    da = degree.select(F.col("node").alias("a"), F.col("deg").alias("da"))
    db = degree.select(F.col("node").alias("b"), F.col("deg").alias("db"))
    ranked = simple.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = cut_lineage(ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                                         F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
                                         F.when(a_first, F.col("db")).otherwise(F.col("da")).alias("dv")))
    x, y = oriented.alias("x"), oriented.alias("y")
    later = (F.col("x.dv") < F.col("y.dv")) | ((F.col("x.dv") == F.col("y.dv")) & (F.col("x.v") < F.col("y.v")))
    wedges = (x.join(y, (F.col("x.u") == F.col("y.u")) & later)
              .select(F.col("x.u").alias("u"), F.col("x.v").alias("v"), F.col("y.v").alias("w")))
    closed = wedges.join(oriented.select(F.col("u").alias("v"), F.col("v").alias("w")), ["v", "w"], "left_semi")
    corners = closed.select(F.explode(F.array("u", "v", "w")).alias("node"))
    counts = corners.groupBy("node").agg(F.count("*").alias("triangles"))
    return (nodes.join(counts, "node", "left")
            .select(F.col("node").alias("asin"), F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def ancestor_closure(tree: DataFrame) -> DataFrame:
    """All (category, ancestor) pairs reachable upward through (child, parent) edges, with the
    shortest distance.  Semi-naive: each round extends only the pairs found in the round before."""
    edges = cut_lineage(tree.filter(F.col("parent_id").isNotNull())
                        .select(F.col("child_id").alias("mid"), F.col("parent_id").alias("up")).distinct())
    found = cut_lineage(edges.select(F.col("mid").alias("category_id"), F.col("up").alias("ancestor_id"),
                                     F.lit(1).alias("distance")))
    frontier = found
    distance = 1
    while frontier.limit(1).count() > 0:
        distance += 1
        step = (frontier.join(edges, frontier["ancestor_id"] == edges["mid"])
                .select("category_id", F.col("up").alias("ancestor_id")).distinct()
                .join(found, ["category_id", "ancestor_id"], "left_anti")
                .withColumn("distance", F.lit(distance)))
        frontier = cut_lineage(step)
        found = cut_lineage(found.unionByName(frontier))
    return found.select("category_id", "ancestor_id", F.col("distance").cast("int").alias("distance"))
