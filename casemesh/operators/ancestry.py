"""Transitive ancestors in a parent-link table, by breadth-first joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ancestors(nodes: DataFrame, child: str = "id", parent: str = "parent_id") -> DataFrame:
    """``(id, ancestor_id, depth)`` for every node and each distinct node
    reached by following parent links, with the smallest depth.

    A parent that is not itself a node is listed and ends the chain; NULL
    ends it; a cycle stops when an id repeats, and a node never lists
    itself.  Each round joins the newest frontier to the parent links and
    keeps only pairs not found before, so the walk ends after at most as many
    rounds as the longest chain has links.  Each round's new pairs are
    checkpointed once, so the plan stays a union of short leaves however deep
    the hierarchy, and a lost executor recomputes one round, not all of them.
    """
    edges = nodes.select(F.col(child).alias("_c"), F.col(parent).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    frontier = edges.where(F.col("_c") != F.col("_p")).select(
        F.col("_c").alias("id"), F.col("_p").alias("ancestor_id"), F.lit(1).alias("depth")
    )
    frontier = frontier.checkpoint()
    rounds = [frontier]
    depth = 1
    while True:
        step = (
            frontier.join(edges, F.col("ancestor_id") == F.col("_c"), "inner")
            .select("id", F.col("_p").alias("ancestor_id"), F.lit(depth + 1).alias("depth"))
            .where(F.col("id") != F.col("ancestor_id"))
            .distinct()
        )
        found = _union(rounds).select("id", "ancestor_id")
        new = step.join(found, ["id", "ancestor_id"], "left_anti").checkpoint()
        if new.isEmpty():
            break
        rounds.append(new)
        frontier = new
        depth += 1
    return _union(rounds)


def _union(parts: list[DataFrame]) -> DataFrame:
    """Union of the checkpointed rounds; each round is written once, never rewritten."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
