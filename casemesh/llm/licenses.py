"""Licence notices in documents, found by a paragraph classifier trained here.

A notice shares enough words with a template, or speaks of rights.  One pass
over all texts finds the paragraphs that do, and only they go on.  They become
sparse counts of hashed word n-grams, and a multinomial logistic regression
tells licence families from ordinary text.  It is trained on half of the ordinary
ones among them; a prediction counts only above a probability that hardly any of
the other half reaches.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemesh.llm.store import saved

FEATURES = 1 << 14
NOTICE_WEIGHT = 20.0  # of a template in training
ORDINARY_WEIGHT = 4000.0  # of all ordinary paragraphs together at most, and 1 of each
SHARED = 0.6  # part of the words that a paragraph and a template must share
REACHED = 0.999  # part of the ordinary paragraphs that stay below the least probability of a notice
STEPS = 10_000  # probabilities are compared in steps of one part of so many
UNKNOWN = "unknown"

# Usual notices of each family.
TEMPLATES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 3.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}
# Lines that name no known family; those that speak of rights or licences become UNKNOWN.
OTHER = [
    "All rights reserved.", "Licensed under the terms of a separate agreement.", "Released under the terms below.",
    "This work is licensed to the customer.", "This program is free.", "The public may use this work.", "Version 2.0.", "License",
]

RIGHTS = ["license", "licence", "licensed", "licenced", "spdx", "copyright", "copyrighted"]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _grams(words: Column) -> Column:
    """The words and the pairs of neighbours."""
    return F.concat(words, F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), F.coalesce(b, F.lit("")))))


def paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Non-empty lines of every text: ``id_col``, paragraph (its number, from 0), line."""
    lines = docs.select(F.col(id_col), F.posexplode(F.split(text_col, "\n")).alias("paragraph", "line"))
    return lines.where(F.trim("line") != "")


def possible_notices(docs: DataFrame) -> DataFrame:
    """The :func:`paragraphs` that share enough words with a template or may speak of rights: all that can be notices.

    They are few, and are stored, so that the texts are read once for training and for the result."""
    templates = [sorted(set(re.findall(r"[^\W_]+", t.lower()))) for texts in TEMPLATES.values() for t in texts]
    known = F.array(*(F.array(*map(F.lit, t)) for t in templates))
    rights = [*RIGHTS, "reserved"]
    telling = sorted({w for t in templates for w in t} | set(rights))

    def fits(own: Column) -> Column:
        # few of a paragraph's words are in any template, so only those are compared
        some = F.array(F.filter(own, lambda w: w.isin(telling)))
        near = lambda hits: F.exists(known, lambda t: _part(F.size(F.array_intersect(t, hits)), own, t) >= SHARED)
        return F.exists(some, lambda hits: F.exists(hits, lambda w: w.isin(rights)) | ((F.size(hits) > 1) & near(hits)))

    # inside exists() the words are a variable, found once a paragraph
    return saved(paragraphs(docs).where(F.col("line").contains("©") | F.exists(F.array(F.array_distinct(_words(F.col("line")))), fits)))


def _part(overlap: Column, own: Column, template: Column) -> Column:
    """The part of words that ``overlap`` common ones are of the shorter text, which counts as three words at least."""
    return overlap / F.greatest(F.least(F.size(own), F.size(template)), F.lit(3))


class LicenceModel:
    """A fitted classifier with the probability each prediction must reach."""

    def __init__(self, regression: LogisticRegressionModel, least: float):
        self.regression, self.least = regression, least

    def predict(self, lines: DataFrame) -> DataFrame:
        """``lines`` with family and probability of the likeliest known family."""
        hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
        rows = hashed.transform(lines.withColumn("words", _words(F.col("line"))).withColumn("grams", _grams(F.col("words"))))
        rows = self.regression.transform(rows).withColumn("likely", F.slice(vector_to_array("probability"), 2, len(TEMPLATES)))
        families = F.array(*map(F.lit, TEMPLATES))
        probability = F.array_max("likely")
        return rows.withColumns({"probability": probability, "family": F.element_at(families, F.array_position("likely", probability).cast("int"))}).select(
            *lines.columns, "words", "family", "probability"
        )


def _speaks_of_rights() -> Column:
    """Whether a paragraph with its ``words`` speaks of a licence, of copyright or of reserved rights."""
    named = F.exists("words", lambda w: w.isin(RIGHTS))
    reserved = F.array_contains("words", "reserved") & F.array_join("words", " ").contains("rights reserved")
    return named | reserved | F.col("line").contains("©")


def _shared_words() -> Column:
    """The largest part of words that a paragraph shares with a template of its family."""
    found = None
    for family, texts in TEMPLATES.items():
        overlaps = []
        for text in texts:
            template = F.array_distinct(_words(F.lit(text)))
            own = F.array_distinct("words")
            overlaps.append(_part(F.size(F.array_intersect(own, template)), own, template))
        best = F.greatest(*overlaps)
        found = F.when(F.col("family") == family, best) if found is None else found.when(F.col("family") == family, best)
    return found


def _pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(F.filter(_grams(words), lambda g: g.contains(" ") & ~g.endswith(" ")))


def _without_notices(lines: DataFrame) -> DataFrame:
    """``lines`` but those that mostly repeat the wording of templates, as each line of a wrapped notice does.

    Pairs of words tell them from ordinary text, which has the same single words.
    """
    texts = [re.findall(r"[^\W_]+", t.lower()) for family in TEMPLATES.values() for t in family]
    known = F.array(*(F.lit(f"{a} {b}") for a, b in sorted({pair for words in texts for pair in zip(words, words[1:])})))
    own = _pairs(_words(F.col("line")))
    return lines.where(F.size(F.array_intersect(own, known)) < SHARED * F.greatest(F.size(own), F.lit(3)))


def fit(spark: SparkSession, docs: DataFrame, possible: DataFrame | None = None) -> LicenceModel:
    """Train on the templates, parts of them, and the ordinary paragraphs of all ``docs`` that resemble notices.

    ``possible`` are the :func:`possible_notices` of ``docs``, if known."""
    notices = [(k + 1, t) for k, texts in enumerate(TEMPLATES.values()) for t in texts] + [(0, t) for t in OTHER]
    known = spark.createDataFrame(notices, "label int, line string")
    words = F.split("line", " ")
    parts = known.where("label > 0").withColumn("keep", F.explode(F.sequence(F.lit(0), F.lit(4))))
    parts = parts.select("label", F.array_join(F.slice(words, 1, F.greatest(F.size(words) - F.col("keep"), F.lit(4))), " ").alias("line"))
    lines = (possible_notices(docs) if possible is None else possible).where(~F.lower("line").rlike("licen[sc]e|copyright|redistribut|spdx"))
    ordinary = saved(_without_notices(lines).select("line", F.pmod(F.xxhash64("doc_id", "paragraph"), F.lit(2)).alias("half")))
    trained = ordinary.where("half = 0")
    weight = min(1.0, ORDINARY_WEIGHT / max(1, trained.count()))
    train = known.unionByName(parts).withColumn("weight", F.lit(NOTICE_WEIGHT)).unionByName(
        trained.select(F.lit(0).alias("label"), "line", F.lit(weight).alias("weight"))
    )
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    rows = hashed.transform(train.withColumn("grams", _grams(_words(F.col("line"))))).select("label", "features", "weight")
    model = LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-3, maxIter=40).fit(rows)
    return LicenceModel(model, max(0.5, _reached(LicenceModel(model, 0.5).predict(ordinary.where("half = 1")))))


def _reached(held: DataFrame) -> float:
    """The least step of probability that the part REACHED of all rows does not exceed; 0 without rows."""
    steps = held.groupBy(F.ceil(F.col("probability") * STEPS).alias("step")).count().orderBy("step").collect()  # STEPS rows at most
    left = REACHED * sum(r["count"] for r in steps)
    for row in steps:
        left -= row["count"]
        if left <= 0:
            return row["step"] / STEPS
    return 0.0


def licence_notices(docs: DataFrame, model: LicenceModel, possible: DataFrame | None = None) -> DataFrame:
    """Every licence notice: doc_id, paragraph, family, probability, shared (part of words shared with a template).

    A notice that speaks of a licence, of copyright or of reserved rights but
    fits no family has the family ``unknown``.  Null and empty texts have none; repeated rows repeat theirs.  ``possible`` as in :func:`fit`.
    """
    rows = model.predict(possible_notices(docs) if possible is None else possible)
    speaks = _speaks_of_rights()
    rows = rows.where((F.col("probability") >= model.least) | speaks).withColumn("shared", _shared_words())
    sure = (F.col("probability") >= model.least) & (F.col("shared") >= SHARED)
    return rows.where(sure | speaks).select("doc_id", "paragraph", F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("family"), "probability", "shared")
