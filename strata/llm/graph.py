"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import store


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to its smallest neighbour, itself included."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    least = least.select("node", F.least("node", "m").alias("m"))
    tied = near.where("b > a" if larger else "true").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        tied = tied.union(least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return tied.where("a != b").distinct()


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, root) for every node that has a link: the smallest node it is connected with.

    ``links`` has two columns of one orderable type.  Each pass ties nodes to smaller
    neighbours of their neighbours; the number of passes grows with the logarithm of the
    longest chain.  Neighbours are never gathered: a node with very many links costs no
    task more than its share.  Every pass is written to the shared folder.
    """
    links = store(links.toDF("a", "b").where("a != b"), name)
    before = None
    while True:
        links = store(_to_smallest(_to_smallest(links, larger=True), larger=False), name)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
