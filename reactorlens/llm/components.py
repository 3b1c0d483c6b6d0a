"""Connected components of a graph too large for one machine.

Alternates two rewrites that keep the components and shrink the graph to one star each
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): every node hands
its larger neighbours, then its smaller ones, to the smallest node it knows. Each round
is a grouped minimum and a join, so no node's neighbours meet in one task, and the number
of rounds grows with the logarithm of the longest chain. Rounds are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reactorlens.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a, b: long), where the component is
    the smallest node reachable. Order, repeats and self-links of edges don't matter; rows
    with a null end are left out."""
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where("a > b and a is not null and b is not null").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(both, larger=True)
        links = _to_smallest(links, larger=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or all its, with the node itself) neighbours to its smallest."""
    least = links.groupBy(F.col("a").alias("_node")).agg(F.min("b").alias("_least"))
    joined = links.join(least, links["a"] == least["_node"])
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "_least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("_least").alias("b")).union(least.select("_node", "_least"))
    return moved.where("a <> b").distinct()
