"""Mixing a corpus so that each source supplies a target number of words, by entropy balancing.

Every document gets a rate, the number of copies that the mix should take.
Among all rates that meet the targets, those are chosen that change the corpus
least: the convex dual has one multiplier per source, found by Newton's method
over distributed sums, and a document's rate is the exponential of its
source's multiplier times its tilt.  Rates become whole copies by carrying
what rounding leaves over from one group of documents to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemesh.llm.store import saved

MOST = 3  # copies of a document, and times its own size that a source may supply
GROUP = 10_000  # documents of one source and size that are ranked together at most
WORDS = r"[^\x20\x09-\x0D]+"
ROUNDS = 60


def n_words(text: Column) -> Column:
    """Words by white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """A word target for each row of (source, source_size): columns and ``target``.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share
    all words by weight.  A target stops at ``MOST`` times its source's size;
    the rest goes to the others by weight.  With the sources sorted by how early
    they fill up, that ends at one level for all that are not full.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    every = Window.partitionBy()
    rows = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    rows = rows.withColumn("full", F.col("source_size").cast("double") * MOST).withColumn("level", F.col("full") / F.col("weight"))
    filling = Window.orderBy("level", F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("share", left / weights)
    rows = rows.withColumn("share", F.min(F.when(F.col("level") >= F.col("share"), F.struct("level", "share"))).over(every)["share"])
    return rows.select("source", "source_size", F.least("full", F.coalesce(F.col("share") * F.col("weight"), F.lit(0.0))).alias("target"))


def _rate(multiplier: str = "multiplier") -> Column:
    return F.least(F.lit(float(MOST)), F.exp(F.col(multiplier) * F.col("tilt")))


def _multipliers(groups: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve the dual: for each source, the multiplier at which its rates meet its target.

    ``groups`` holds source, size, tilt and n documents.  A Newton step outside
    the bracket known so far is replaced by its middle.
    """
    state = targets.withColumns({"multiplier": F.lit(0.0), "low": F.lit(-60.0), "high": F.lit(60.0)})
    for _ in range(ROUNDS):
        words = F.col("size") * F.col("n") * _rate()
        bends = F.when(F.exp(F.col("multiplier") * F.col("tilt")) < MOST, words * F.col("tilt")).otherwise(0.0)
        known = state.withColumnRenamed("source", "s")
        sums = groups.join(known, F.col("source").eqNullSafe(F.col("s"))).groupBy("source").agg(
            *(F.first(c).alias(c) for c in ("source_size", "target", "multiplier", "low", "high")), F.sum(words).alias("words"), F.sum(bends).alias("bend")
        )
        over = F.col("words") - F.col("target")
        step = F.col("multiplier") - F.try_divide(over, F.col("bend"))
        sums = sums.withColumns({"low": F.when(over < 0, F.col("multiplier")).otherwise(F.col("low")), "high": F.when(over > 0, F.col("multiplier")).otherwise(F.col("high"))})
        middle = (F.col("low") + F.col("high")) / 2
        off = F.abs(over) > F.greatest(F.lit(0.01), F.col("target") * 1e-7)
        moved = F.when(~off, F.col("multiplier")).when((step > F.col("low")) & (step < F.col("high")), step).otherwise(middle)
        sums = saved(sums.withColumns({"off": off & (F.col("high") - F.col("low") > 1e-9), "multiplier": moved}))
        state = sums.select("source", "source_size", "target", "multiplier", "low", "high")
        if sums.where("off").isEmpty():
            break
    return state


def _closer(groups: DataFrame, rounds: int = 4) -> DataFrame:
    """Move the sources' totals closer to their targets by one copy a round, of the size nearest to what is missing."""
    for _ in range(rounds):
        source = Window.partitionBy("source")
        missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        rows = groups.withColumn("missing", missing)
        free = F.when(F.col("missing") > 0, F.col("copies") < MOST * F.col("n")).otherwise(F.col("copies") > 0)
        helps = free & (F.col("size") > 0) & (F.col("size") < 2 * F.abs("missing"))
        rows = rows.withColumn("off", F.when(helps, F.struct(F.abs(F.col("size") - F.abs("missing")).alias("d"), "size")))
        rows = rows.withColumn("best", F.min("off").over(source))
        change = F.when(F.col("off") == F.col("best"), F.signum("missing")).otherwise(0)
        groups = rows.withColumn("copies", F.col("copies") + F.coalesce(change, F.lit(0)).cast("long")).drop("missing", "off", "best")
    return groups


def mix(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``docs`` with mix_size, mix_source_size, mix_target and mix_copies.

    ``size`` counts a document's words.  A longer document is tilted less: as
    each of its copies costs more words, its rate stays closer to one.  No
    document is taken more than ``MOST`` times.  Documents without words get no
    copies.  Null sources form one source; repeated rows are documents each.
    The same input gives the same mix.
    """
    rows = docs.withColumns({"mix_size": size, "mix_source": F.col(source_col), "mix_order": F.xxhash64(F.col(id_col).cast("string"))})
    # documents of one source and size have one rate; large groups are split
    counts = saved(rows.groupBy(F.col("mix_source").alias("source"), F.col("mix_size").alias("size")).agg(F.count("*").alias("n")))
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("documents"))
    targets = source_targets(sizes.select("source", "source_size"))
    mean = sizes.select(F.col("source").alias("s"), (F.col("source_size") / F.col("documents")).alias("mean"))
    tilt = F.greatest(F.lit(0.5), F.least(F.lit(2.0), F.coalesce(F.try_divide(F.col("mean"), F.col("size")), F.lit(1.0))))
    groups = saved(counts.join(mean, F.col("source").eqNullSafe(F.col("s"))).select("source", "size", "n", tilt.alias("tilt")))
    state = _multipliers(groups, targets).select(F.col("source").alias("s"), "source_size", "target", "multiplier")

    rated = groups.join(state, F.col("source").eqNullSafe(F.col("s"))).withColumn("rate", F.when(F.col("size") > 0, _rate()).otherwise(0.0))
    largest_first = Window.partitionBy("source").orderBy(F.desc("size"))
    upto = F.sum(F.col("rate") * F.col("n")).over(largest_first.rowsBetween(Window.unboundedPreceding, 0))
    rated = rated.withColumn("upto", F.floor(F.round(upto, 6) + 0.5))
    copies = F.col("upto") - F.coalesce(F.lag("upto").over(largest_first), F.lit(0))
    rated = rated.withColumn("copies", F.least(F.greatest(copies, F.lit(0)), F.col("n") * MOST))
    chosen = saved(_closer(rated.select("source", "size", "n", "source_size", "target", "copies")))
    chosen = chosen.toDF("g_source", "g_size", "g_n", "mix_source_size", "mix_target", "g_copies")

    # all documents of a group get the same whole copies; the first of them, by the hash of their ids, get one more
    rows = rows.join(chosen, F.col("mix_source").eqNullSafe(F.col("g_source")) & (F.col("mix_size") == F.col("g_size")))
    whole = F.floor(F.col("g_copies") / F.col("g_n"))
    more = F.col("g_copies") - whole * F.col("g_n")
    rows = rows.withColumn("mix_part", F.when(F.col("g_n") > GROUP, F.pmod("mix_order", F.ceil(F.col("g_n") / GROUP))))
    # a large group is ranked part by part, each after all documents of the parts before it
    parts = rows.where("mix_part is not null").groupBy(F.col("mix_source").alias("p_source"), F.col("mix_size").alias("p_size"), F.col("mix_part").alias("p_part")).count()
    before = Window.partitionBy("p_source", "p_size").orderBy("p_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("p_before", F.sum("count").over(before)).drop("count")
    same = F.col("mix_source").eqNullSafe(F.col("p_source")) & (F.col("mix_size") == F.col("p_size")) & (F.col("mix_part") == F.col("p_part"))
    rows = rows.join(parts, same, "left")
    rank = F.row_number().over(Window.partitionBy("mix_source", "mix_size", "mix_part").orderBy("mix_order", id_col))
    extra = F.coalesce(F.col("p_before"), F.lit(0)) + rank <= more
    return rows.withColumn("mix_copies", whole + extra.cast("int")).select(*docs.columns, "mix_size", "mix_source_size", "mix_target", "mix_copies")


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken (in words)."""
    sizes = saved(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")))
    return mix(sizes, F.col("size")).select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"), (F.col("mix_copies") * F.col("size")).alias("taken")
    )
