"""Connected components of a link table, with nothing gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ..config import checkpoint_root


#: Links per partition of the tables that a round writes: few links needn't fill many files.
PARTITION_LINKS = 500_000


def _towards_smallest(links: DataFrame, partitions: int) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, link to the smallest of them."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().coalesce(partitions).checkpoint()
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def _fingerprint(links: DataFrame) -> Row:
    """Equal for equal sets of links: their number and a sum of their hashes."""
    return links.agg(F.count(F.lit(1)).alias("links"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hashes")).first()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, from undirected links ``a``, ``b``.

    Each round hangs neighbours on the smallest node nearby, which ends in stars after a number
    of rounds that grows with the logarithm of the nodes.  Nodes without links are not returned
    but for the smallest of each component.  Rounds are written to the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _fingerprint(links)
    partitions = 1 + 2 * before["links"] // PARTITION_LINKS
    links = links.coalesce(partitions)
    while True:
        links = _towards_smallest(links, partitions).coalesce(partitions).checkpoint()
        now = _fingerprint(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
