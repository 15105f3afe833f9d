"""Connected components of a link table, by alternating star contractions.

Every step links nodes to the smallest neighbour they know of. The number of links never grows, no step
gathers a node's neighbours in one place, and the number of steps grows with the logarithm of the longest
chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node among them and itself."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least, "a").where("b > a" if large else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns ``a``, ``b``).

    Links of a node to itself are ignored; repeated links do no harm.
    """
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        links = _star(_star(links, large=True), large=False).checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
