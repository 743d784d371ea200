"""From raw documents to a training mix, in stages that each write their result.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
kept and ``folder`` holds the other tables.  All but the last return the
columns of ``docs``.  Filters judge each row by its text, also where rows share
an id or have none, and documents without text pass them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemesh.llm import benchmark_overlap, mixing, repeated_bytes, similar_texts, toxicity
from casemesh.llm.store import saved
from casemesh.session import fresh_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the labelled ones, finds toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    return toxicity.score(docs, model, out_col="toxicity_of_text").where(F.col("toxicity_of_text") < toxicity.TOXIC).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of documents that share 80 % of their five-word shingles, keep one row with the smallest id."""
    # ids may repeat with other texts, so a row goes by both; rows without an id come last
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("text"))
    classes = similar_texts.similar_texts(docs.select(key.alias("row_key"), "text"), words=5, num=4, den=5, id_col="row_key")
    rows = classes.where("n_shingles > 0").groupBy("row_key").agg(F.min("component_id").alias("kept"), F.count("*").alias("copies"))
    rows = saved(rows.where("row_key <> kept or copies > 1").select("row_key", F.expr("row_key = kept").alias("stays")))
    single = docs.join(rows, key == F.col("row_key"), "left_anti")
    copied = rows.where("stays")
    if copied.isEmpty():
        return single
    return single.unionByName(docs.join(copied, key == F.col("row_key")).dropDuplicates(["row_key"]).select(*docs.columns))


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once out of the texts."""
    return repeated_bytes.remove_repeats(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop documents that mostly consist of them."""
    return benchmark_overlap.remove_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their word targets; adds ``copy``, from 1."""
    mixed = mixing.mix(docs, mixing.n_words(F.col("text"))).where("mix_copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))).alias("copy"))


STAGES = [
    ("toxicity", reject_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated strings", remove_repeated_strings),
    ("benchmark", remove_benchmark),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
