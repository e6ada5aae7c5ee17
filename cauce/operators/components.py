"""Connected components of a graph given as edges, or as (node, key) links
where nodes that share a key are linked; links chain transitively.

Node pairs of a key are never built: a key becomes a star around its
smallest node. Components are found by alternating two contractions of the
edge set ("large star" and "small star", Kiveris et al. 2014), each a grouped
minimum and a join. The number of rounds grows with the logarithm of the
longest chain, and there is no cap on it. Every round is checkpointed, so
plans stay short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.session import materialize


def _fingerprint(edges: DataFrame):
    """Count and order-free hash sum of an edge set; equal for equal sets."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return edges.agg(F.count(F.lit(1)), F.sum(hashed)).first()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = edges.select(F.col("a").alias("n"), F.col("b").alias("m")).unionByName(
        edges.select(F.col("b").alias("n"), F.col("b").alias("m")))
    least = around.groupBy("n").agg(F.min("m").alias("m"))
    return edges.join(least, edges["b"] == least["n"]).select("a", F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    moved = edges.join(least, edges["a"] == least["n"]).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges``: columns ``a, b`` (bigint); direction, repeats and loops do not
    matter, rows with a NULL end are ignored. Returns ``node, label`` for each
    node linked to another one, the smallest node of a component excluded
    (its label is itself).
    """
    current = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = _fingerprint(current)
    while seen[0]:
        current = materialize(_small_star(_large_star(current)))
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("label"))


def connected_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component label of every node.

    ``nodes``: one column ``node`` (bigint code; the smallest code of a
    component is its label). ``links``: ``node, key`` rows; a node may have
    several keys. Returns ``node, label``; a node without links is its own
    component.
    """
    keyed = links.select("node", "key").where(F.col("key").isNotNull())
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"))
    labels = component_labels(keyed.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    return nodes.select("node").join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
