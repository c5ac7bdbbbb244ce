"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.sources.catalog import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that is not the smallest of its component.

    Alternates two steps until every edge leads straight to a root. The first
    joins each node's larger neighbours to its smallest one, the second its
    smaller neighbours. The number of rounds grows with the logarithm of the
    largest component. Smallest neighbours are found by an aggregate and joined
    back, so that a node with very many edges needs no task of its own.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    # An edge goes from the larger node to the smaller.
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct().checkpoint()
    while True:
        both = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        links = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), "smallest").distinct()
        links = links.select("node", F.col("smallest").alias("root"))
        stars = _to_smallest(links)
        links = (
            stars.select(F.explode(F.array("node", "other")).alias("node"), F.col("smallest").alias("root"))
            .where("node != root")
            .distinct()
            .checkpoint()
        )
        if _has_only_stars(links):
            return links


def _has_only_stars(links: DataFrame) -> bool:
    """Whether no root is itself a node and no node has two roots, which would join their components."""
    chained = links.join(links.select(F.col("node").alias("root")), "root", "left_semi")
    return chained.isEmpty() and links.groupBy("node").agg(F.count(F.lit(1)).alias("roots")).where("roots > 1").isEmpty()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link as (node, other, smallest): ``smallest`` of the node and all it is linked to."""
    smallest = links.groupBy("node").agg(F.min("root").alias("smallest"))
    return links.join(smallest, "node").select("node", F.col("root").alias("other"), F.least("node", "smallest").alias("smallest"))
