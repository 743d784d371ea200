"""The stages on the smallest sample and on odd rows."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (10**9, "", "en", None, 0), (10**9 + 1, None, None, "src1", None)], docs.schema)
    docs = docs.unionByName(odd).withColumn("root", F.lit("r"))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = out.checkpoint()
        counts.append(docs.count())
        assert docs.where("doc_id is null").count() == 1
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.agg(F.max("copy")).first()[0] <= 3 and last.count() > 0


def test_run(spark):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).count() > 0


def test_one_row_of_each_class_stays(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [
        (1, text("a"), "x"), (1, text("a"), "x"),  # the same row twice
        (3, text("b"), "x"), (7, text("b") + " end", "x"), (7, text("c"), "x"),  # one id, two texts
        (None, text("c"), "x"), (None, text("d"), "x"), (None, text("d"), "x"), (8, None, "x"), (8, None, "x"), (9, "", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    want = [rows[k] for k in (0, 2, 4, 6, 8, 9, 10)]
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").checkpoint()
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
    left = corpus_pipeline.remove_repeated_strings(spark, kept, "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted(want, key=str)


def test_toxic_documents_are_those_the_scores_call_toxic(spark, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    monkeypatch.setattr(corpus_pipeline.toxicity, "fit", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline.toxicity, "score", lambda docs, model, out_col="score": docs.withColumn(out_col, F.col("doc_id") / 10))
    docs = spark.createDataFrame([(k, "some text") for k in range(6)], "doc_id long, text string")
    assert sorted(r[0] for r in corpus_pipeline.reject_toxic(spark, docs, folder).collect()) == [0, 1, 2]
