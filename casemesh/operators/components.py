"""People, cases or other records that belong together through a chain of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemesh.session import work_root


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) reaches: columns node, first.

    Each step gives every node's neighbours the smallest of them as their new
    link, once for the larger neighbours and once for the others.  Chains of any
    length shrink by a constant factor a step, and no node's neighbours are
    gathered in one row.  Steps end in reliable checkpoints.  Rows with a NULL
    and links of a node to itself are ignored.
    """
    work_root(links.sparkSession)
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while (state := _digest(down)) != seen:
        seen = state
        down = _smallest_for_smaller(_smallest_for_larger(down)).checkpoint()
    firsts = down.select("b").distinct()
    return down.select(F.col("a").alias("node"), F.col("b").alias("first")).unionByName(firsts.select(F.col("b").alias("node"), F.col("b").alias("first")))


def _digest(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _smallest_for_larger(down: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node next to it, itself included."""
    both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("near"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("near").alias("b")).distinct()


def _smallest_for_smaller(down: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = down.groupBy("a").agg(F.min("b").alias("near"))
    others = down.join(smallest, "a").where("b <> near").select(F.col("b").alias("a"), F.col("near").alias("b"))
    return others.unionByName(smallest.select("a", F.col("near").alias("b"))).distinct()
