"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelens.llm.storage import saved


def connected_groups(links: DataFrame) -> DataFrame:
    """Group the ends of links: ``node`` and ``root``, the smallest node of its group.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Loops, repeated links and
    links with a null end change nothing, and a node without links has no row.

    Each round first ties every node's larger neighbours to its smallest one, then its
    smaller neighbours and itself.  Groups become stars around their smallest node after
    few rounds, about the logarithm of the longest path.  Smallest neighbours are found by
    aggregation and joined back, so a node with any number of links is no task of its own.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        size = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if size == before or size[0] == 0:
            break
        before = size
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        tied = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("least"))
        edges = saved(tied.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .union(least).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
