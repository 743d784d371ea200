"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemesh.llm.store import release, saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of ``edges`` (a, b): columns node, root.

    Alternates two steps that keep components whole: every node points its
    larger neighbours, then its smaller ones, at the smallest it knows.  Chains
    shorten by half or more each time.  A node's neighbours are joined to its
    minimum, never collected, so a hub with many links is only a skewed join.
    Null nodes and self links are ignored; an empty edge list gives no rows.
    """
    pairs = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = saved(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        release(edges.sparkSession)
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
