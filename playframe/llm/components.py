"""Connected components of links, and pairs inside large groups, as distributed jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.llm.storage import persisted


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``), the component being its smallest node.

    Each round first ties every node's larger neighbours to its smallest one, then its
    smaller neighbours, until only stars are left.  Rounds grow with the logarithm of the
    longest chain, and each is written to the shared folder before the next begins.
    """

    def stars(df: DataFrame) -> DataFrame:
        return persisted(df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)

    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stars(links.select("a", "b"))
    seen = digest(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = stars(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        tied = edges.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = stars(tied)
        before, seen = seen, digest(edges)
        if seen == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def meeting_groups(members: DataFrame, bucket: list[str], item: str, block: int) -> DataFrame:
    """Put members of a bucket into groups of about ``2 * block`` where any two of them meet.

    ``members`` gets ``side`` and ``meeting``: a bucket of up to ``block`` members is one
    group, a larger one is dealt into blocks that meet two by two, so no task ever holds a
    whole hot bucket.  ``side`` is 0 or 1 for the two blocks (0 for both if a block meets
    itself).  Buckets with a single member are left out, as it meets nobody.
    """
    sizes = persisted(
        members.groupBy(*bucket).agg(F.count("*").alias("in_bucket")).where("in_bucket > 1").withColumn("blocks", F.ceil(F.col("in_bucket") / block)),
        "buckets",
    )
    own = members.join(sizes.drop("in_bucket"), bucket).withColumn("own", F.pmod(F.xxhash64(item), "blocks"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return met.withColumn("side", (F.col("own") > F.col("other")).cast("int")).withColumn(
        "meeting", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    ).drop("own", "other", "blocks")


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``n - 1`` of a small graph, the smallest node each can reach."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if np.array_equal(new, low):
            return low
        low = new
