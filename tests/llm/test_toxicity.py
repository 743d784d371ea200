"""Toxicity scores on held-out labelled documents and on misspellings."""

import random

import numpy as np
from pyspark.sql import functions as F

from casemesh.llm import toxicity
from casemesh.llm.toxicity import fit, held_out, score


def made_up(n, seed=1):
    """Invented documents; toxic ones hold an insult made up for the test, sometimes misspelt."""
    rng = random.Random(seed)
    parts = ["ba", "lo", "mi", "tes", "ran", "ku", "vo", "shi"]
    rows = []
    for k in range(n):
        words = ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 200))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["grumblewort", "grumblewart", "Grumbleworts", "snotfink"])
        rows.append((k, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up(1500)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (9000, ""), (9001, "grumblewortt"), (9002, "!!!")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], 1, r[2]) for r in rows] + [(9000, 1, None)], "doc_id long, quality int, toxic int")
    model = fit(docs, labels.where(~held_out()))
    found = {r["doc_id"]: r for r in score(docs.withColumn("held", held_out()), model).collect()}
    held = [r for r in rows if found[r[0]]["held"]]
    hit = np.array([found[r[0]]["score"] >= 0.3 for r in held])
    toxic = np.array([r[2] for r in held]) == 1
    assert len(held) > 300 and hit[toxic].mean() > 0.95 and hit[~toxic].mean() < 0.02
    assert found[9001]["score"] > 0.3  # unseen spelling
    assert max(found[k]["score"] for k in (None, 9000, 9002)) < 0.3
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score(docs, fit(docs, none)).where(F.col("score") < 0.3).count() == 2
    assert score(docs.limit(0), fit(docs, none)).count() == 0


def test_phrases_of_harmless_words(spark):
    rng = random.Random(4)
    rows = []
    for k in range(900):  # invented texts: "river stone" is toxic as a phrase only
        words = [w for r in made_up(1, seed=k) for w in r[1].split() if w[0] not in "gGs"] + ["ba"] * 6
        at, toxic = rng.randrange(len(words) - 5), int(rng.random() < 0.3)
        words[at : at + 5] = ["river", "stone", "mi", "lo", "ku"] if toxic else ["river", "mi", "lo", "ku", "stone"]
        rows.append((k, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = score(docs, fit(docs, docs.where(~held_out()))).where(held_out()).collect()
    toxic, clean = ([r["score"] for r in found if r["toxic"] == k] for k in (1, 0))
    assert min(toxic) > max(clean)


def test_training_leaves_the_calling_process_alone(spark, monkeypatch):
    rows = made_up(200)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    monkeypatch.setattr(toxicity, "units", None)  # tasks import their own
    assert fit(docs, docs).weights.any()
