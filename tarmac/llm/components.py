"""Connected components of a graph given as a table of links.

Alternating star contraction: every node's links are pointed at its smallest
neighbour, first from the larger ends and then from the smaller ones, until
nothing changes. A node's neighbours are only ever reduced to their minimum, so
a hub with a large share of all links is combined before the shuffle, and
the joins back to the links are split on skew by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored


def _point_at_smallest(links: DataFrame) -> DataFrame:
    """Large star, then small star, over links (a, b) with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = large.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: columns node and component.

    ``links`` has two integer columns; direction, repeats and links of a node to
    itself don't matter, and links with a null are left out. Nodes without a
    link to another node are not in the result.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b))
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        links, before = stored(_point_at_smallest(links), "links"), state
