"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.workspace import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); a component is named by its smallest node.

    Alternates large-star and small-star steps: each node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. The rounds
    grow with the logarithm of the longest path, whatever the order of the ids.
    Only the smallest neighbour is aggregated per node, so a node with very
    many neighbours is combined before the shuffle. Null ends and self-loops add
    no link; a node that has only those is left out unless it is its own
    neighbour.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.select("src", "dst").dropna()
    nodes = ends.select(F.col("src").alias("node")).union(ends.select("dst")).distinct()
    links = ends.filter("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    state = _state(links)
    while state[0]:
        links = _small_star(_large_star(links)).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return nodes.join(links.select(F.col("src").alias("node"), "dst"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("dst", "src"))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    return both.filter("dst > src").join(least, "src").select(
        F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("least"))
    others = links.join(least, "src").filter("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return others.union(least.select("src", F.col("least").alias("dst"))).distinct()
