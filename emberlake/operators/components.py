"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.session import checkpointed

# A graph of n nodes settles in about log(n) rounds; this only stops a faulty loop.
MAX_ROUNDS = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns ``a`` and ``b``) with its component.

    Returns one row per node that has a link to another node: ``node`` and ``component``,
    the smallest node that can be reached from it.  Each round points every node's larger
    neighbours, then its smaller ones, at the smallest node it sees, so chains shorten fast
    and the table never grows.  Links, nodes and labels stay distributed; each round is
    checkpointed in the shared folder.
    """
    stars = checkpointed(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = _state(stars)
    for _ in range(MAX_ROUNDS):
        stars = checkpointed(_point_smaller(_point_larger(stars)))
        now = _state(stars)
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError("components did not settle")
    roots = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _point_larger(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among itself and its neighbours."""
    both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _point_smaller(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("a").agg(F.min("b").alias("least"))
    moved = stars.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def _state(stars: DataFrame) -> tuple:
    """A count and two checksums that change whenever the set of links does."""
    mark = F.xxhash64("a", "b")
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(mark), F.sum(F.shiftright(mark, 32))).first())
