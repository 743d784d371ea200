"""The corpus operators as jobs over a folder of tables: ``documents``, ``benchmark``, ``labels``, ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemesh.llm import benchmark_overlap, collocations, filter_audit, licenses, mixing, near_vectors, repeated_bytes, repeated_sentences, similar_texts, token_counts, top_matches, toxicity
from casemesh.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 90 % of their three-word shingles."""
    return similar_texts.similar_texts(_table(spark, folder, "documents"), words=3, num=9, den=10)


def unrepeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without sentence runs that an earlier document or place has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_sentences.remove_repeated_sentences(docs)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in the benchmark, in windows of ten words."""
    return benchmark_overlap.overlap_digest(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    return repeated_bytes.repeat_digest(_table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, by family."""
    docs = _table(spark, folder, "documents")
    possible = licenses.possible_notices(docs)
    return licenses.licence_notices(docs, licenses.fit(spark, docs, possible), possible)


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of the documents; the tokenizer file defaults to word_bpe_49k.json in TOKENIZER_DIR."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.token_counts(_table(spark, folder, "documents"), file)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_matches.top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    return mixing.mixed_sizes(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from three quarters of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    found = toxicity.score(docs, toxicity.fit(docs, labels.where(~toxicity.held_out())))
    return found.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language among phrases that occur a hundred times."""
    return collocations.collocations(_table(spark, folder, "documents"))


def likely_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine that an approximate search finds for every fiftieth vector."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in all 120 orders."""
    labels = _table(spark, folder, "labels")
    return filter_audit.filter_audit(spark, f"{folder.rstrip('/')}/documents.parquet", labels, fresh_folder(spark, "filter-audit"))
