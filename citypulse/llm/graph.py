"""Connected components of an edge table, without bringing edges to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.workspace import checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Save ``df`` in the cluster's shared checkpoint folder and go on from the saved rows."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _linked_to_minimum(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link every node's neighbours to the least id among them and the node itself.

    With ``both_ways`` a node sees all neighbours and links the larger ones
    (large star); without, it sees only the smaller ones (small star).
    """
    seen = edges.select("a", "b")
    if both_ways:
        seen = seen.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = seen.join(least, "a")
    if both_ways:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node that has an edge to the least node it can reach.

    ``edges`` has two comparable columns ``a`` and ``b``; order, repeats and
    loops don't matter.  Returns ``(node, root)``, one row per node with a link
    to another node.  Alternates large-star and small-star rounds until the
    edges stop changing; each round is saved, so lineage stays short.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(edges.where("a > b").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        edges = materialize(_linked_to_minimum(_linked_to_minimum(edges, True), False))
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root")).distinct()
