"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.sources.catalog import checkpoint_root


def _both(rows: DataFrame, first: tuple[Column, Column], second: tuple[Column, Column], names: tuple[str, str]) -> DataFrame:
    """Two rows for each row, made in one pass."""
    return rows.select(F.inline(F.array(*[
        F.struct(*[value.alias(name) for value, name in zip(pair, names, strict=True)]) for pair in (first, second)])))


def _to_least(edges: DataFrame) -> DataFrame:
    """Connect each node's neighbours, and the node, to the least of them all."""
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least")).select(
        F.col("node").alias("hub"), "least")
    return edges.join(least, edges["node"] == least["hub"]).select("node", "other", "least")


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node is either the least of its neighbours or has no other neighbour than the least."""
    ends = _both(edges, (F.col("node"), F.lit(1)), (F.col("other"), F.lit(0)), ("node", "smaller"))
    return ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.count(F.lit(1)).alias("all")).where(
        "smaller > 0 AND all > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of ``links`` (a, b); the component is its least node.

    Alternates two steps until only stars are left: every node links its greater
    neighbours to its least neighbour, then its smaller ones. Paths shorten to
    stars in a few rounds. Nodes and links stay distributed; a node with very many
    links is pre-aggregated, and joined back with skew splitting.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    edges = edges.checkpoint()
    node, other, least = F.col("node"), F.col("other"), F.col("least")
    while not _are_stars(edges):
        large = _to_least(_both(edges, (node, other), (other, node), ("node", "other"))).where("other > node")
        large = large.select(other.alias("node"), least.alias("other")).where("node != other").distinct().checkpoint()
        edges = (_both(_to_least(large), (other, least), (node, least), ("node", "other"))
                 .where("node != other").distinct().checkpoint())
    return _both(edges, (node, other), (other, other), ("node", "component")).distinct()
