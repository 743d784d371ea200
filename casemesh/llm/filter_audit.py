"""What each text filter removes in any order of filters, kept up to date as files arrive.

A document's outcome in every order follows from the set of filters that it
fails, its mask.  So the audit keeps one counter per part of the corpus, mask
and label, and works out all orders from the counters.

Four filters look at the text alone.  The fifth fails documents whose text
also belongs to a document with a smaller id, and a later file may bring such
a document.  The stream therefore keeps, for each text, the document with the
smallest id so far.  When a smaller id arrives, the mask counted for the
earlier one is retracted and counted again as that of a copy.

Each micro-batch writes the texts whose smallest id changed and its changes of
the counters, and then one commit that names both.  A batch that is run again
after a failure starts over unless it was committed, so nothing is counted
twice.  A later call with the same folder only reads files that are new.
"""

from __future__ import annotations

import itertools
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemesh.llm.store import saved
from casemesh.sinks.fs import FileSystem

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SEEN = "text binary, id long, part string, mask int, good int, toxic int, before struct<part:string,mask:int,good:int,toxic:int>"
COUNTED = "part string, mask int, good int, toxic int, n long"


def text_mask(text: Column) -> Column:
    """Bits of the filters A to D that a text fails.

    A: under 50 words; B: fewer than 65 different words in 100; C: over 5
    capitals A-Z in 100 characters; D: any of # $ % & * |.
    """
    inner = F.btrim(text, F.lit(" \t\n\v\f\r"))
    words = F.when(inner != "", F.split(inner, "[ \\x09-\\x0D]+")).otherwise(F.array().cast("array<string>"))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    fails = [
        F.size(words) < 50,
        F.size(F.array_distinct(words)) * F.lit(100) < F.size(words) * F.lit(65),
        capitals.cast("long") * 100 > F.length(text).cast("long") * 5,
        text.rlike("[#$%&*|]"),
    ]
    return sum((f.cast("int") * (1 << k) for k, f in enumerate(fails)), F.lit(0))


def _narrow(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents without their texts, those of one text, part and label pre-aggregated to one row with the smallest id."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.unhex(F.sha2(text, 256)).alias("text"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"),
        F.coalesce("source", F.lit("")).alias("part"), text_mask(text).alias("mask"),
    )
    flag = lambda c: F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c)
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(flag("quality"), flag("toxic"))
    rows = rows.join(known, "id", "left").select("text", "id", "part", "mask", F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    return rows.groupBy("text", "part", "mask", "good", "toxic").agg(F.min("id").alias("id"), F.count("*").alias("n"))


class Audit:
    """The stored state and counters of one audit, in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.fs = FileSystem(spark, self.folder)

    def _stored(self, kind: str, schema: str, spark: SparkSession | None = None) -> DataFrame:
        spark = spark or self.spark
        names = sorted(n for n in self.fs.list_names(f"{self.folder}/commits") if n.endswith(".json"))
        paths = [json.loads(self.fs.read_text(f"{self.folder}/commits/{n}"))[kind] for n in names]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def _add(self, labels: DataFrame):
        """One micro-batch; ``batch`` numbers go on where an earlier call ended."""

        def run(docs: DataFrame, batch: int) -> None:
            commit = f"{self.folder}/commits/{batch:010d}.json"
            if self.fs.exists(commit):
                return
            spark = docs.sparkSession
            rows = saved(_narrow(docs, labels))
            first = F.min(F.struct("id", "part", "mask", "good", "toxic"))
            now = rows.groupBy("text").agg(first.alias("now"))
            earlier = self._stored("texts", SEEN, spark).groupBy("text").agg(first.alias("before"))
            moved = now.join(earlier, "text", "left").where("before is null or now.id < before.id")
            written = {kind: f"{self.folder}/{kind}/{batch}-{uuid.uuid4().hex}" for kind in ("texts", "counts")}
            moved.select("text", "now.*", F.when(F.col("before").isNotNull(), F.col("before").dropFields("id")).alias("before")).write.parquet(written["texts"])
            moved = spark.read.schema(SEEN).parquet(written["texts"])

            def counted(df, at, copy, n):
                return df.select(f"{at}part", (F.col(f"{at}mask") + (COPY if copy else 0)).alias("mask"), f"{at}good", f"{at}toxic", F.lit(n).cast("long").alias("n"))

            # all count as copies, but for the first of each text; an earlier first is one from now on
            retracted = moved.where("before is not null")
            changes = rows.select("part", (F.col("mask") + COPY).alias("mask"), "good", "toxic", "n")
            for change in (counted(moved, "", True, -1), counted(moved, "", False, 1), counted(retracted, "before.", False, -1), counted(retracted, "before.", True, 1)):
                changes = changes.union(change)
            changes.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).write.parquet(written["counts"])
            self.fs.create_new(commit, json.dumps(written))

        return run

    def update(self, path: str, labels: DataFrame, batches: int = 4) -> None:
        """Take in all files of the documents table at ``path`` that are new, in about ``batches`` micro-batches."""
        table = self.spark.read.parquet(path)
        files = -(-len(table.inputFiles()) // batches)
        # a table of one file can be streamed only as a pattern
        stream = self.spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, files)).parquet(f"{path[:-1]}[{path[-1]}]")
        sink = stream.select("doc_id", "source", "text").writeStream.foreachBatch(self._add(labels.select("doc_id", "quality", "toxic")))
        sink.option("checkpointLocation", f"{self.folder}/progress").trigger(availableNow=True).start().awaitTermination()

    def counts(self) -> DataFrame:
        """Documents by part, mask and label."""
        return self._stored("counts", COUNTED).groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))


def order_report(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of all orders, for each part.

    Returns part, filter_order, step (from 1) and numbers of documents: kept
    after the step, removed by it, redundant (failing, but removed earlier),
    unique_fails (failing no other filter), good_lost, toxic_lost, and shapley:
    what the step's filter removes, summed over all orders.
    """
    orders = ["".join(o) for o in itertools.permutations(FILTERS)]
    bits = {f: 1 << k for k, f in enumerate(FILTERS)}
    steps = [(o, s + 1, sum(bits[f] for f in o[:s]), bits[o[s]]) for o in orders for s in range(len(FILTERS))]
    # what a step does only depends on which filters ran before it: 80 cases for 600 steps
    cases = sorted({s[2:] for s in steps})
    case = F.explode(F.array(*(F.struct(F.lit(b).alias("ran"), F.lit(f).alias("bit")) for b, f in cases)))
    rows = counts.withColumn("case", case).select("*", "case.*")
    fails = F.col("mask").bitwiseAND(F.col("bit")) > 0
    left = F.col("mask").bitwiseAND(F.col("ran")) == 0
    total = lambda test: F.sum(F.when(test, F.col("n")).otherwise(0))
    rows = rows.groupBy("part", "ran", "bit").agg(
        total(left & ~fails).alias("kept"),
        total(left & fails).alias("removed"),
        total(~left & fails).alias("redundant"),
        total(F.col("mask") == F.col("bit")).alias("unique_fails"),
        total(left & fails & (F.col("good") == 1)).alias("good_lost"),
        total(left & fails & (F.col("toxic") == 1)).alias("toxic_lost"),
    )
    steps = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, ran int, bit int")
    every = F.sum("removed").over(Window.partitionBy("part", "bit"))
    out = rows.join(F.broadcast(steps), ["ran", "bit"]).withColumn("shapley", every)
    return out.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_audit(spark: SparkSession, path: str, labels: DataFrame, folder: str, batches: int = 4) -> DataFrame:
    """Bring the audit in ``folder`` up to date with the documents at ``path`` and report all orders of its filters.

    Documents have doc_id, source and text; ``labels`` have doc_id, quality
    and toxic, and documents without a label are neither good nor toxic.  A
    null text is an empty one, a null source the part of that name "".  Null
    ids come after all others.  Of rows that repeat an id and a text, one
    counts as the first and the others as copies.  An empty table gives no rows.
    """
    audit = Audit(spark, folder)
    audit.update(path, labels, batches)
    return order_report(audit.counts())
