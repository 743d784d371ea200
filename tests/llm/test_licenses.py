"""Licence notices in made-up documents."""

import random

from casemesh.llm.licenses import _reached, fit, licence_notices, possible_notices


def test_families_and_ordinary_text(spark):
    rng = random.Random(6)
    words = "the of a work is this under version public free use general to river stone walks".split()
    text = lambda: "\n".join(" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(4))
    notices = {
        "Apache": "Licensed under the Apache License, Version 2.0", "GPL": "This work is licensed under the GNU General Public License, version 2.",
        "MIT": "Released under the MIT license", "CC": "Licensed under CC BY-NC 3.0.", "unknown": "Licensed under the terms of the river accord.",
    }
    rights = ["All rights reserved.", "Copyright 2021 River Press", "© River Press"]
    rows, want = [], set()
    for k in range(200):
        family = rng.choice([*notices, None, None, None])
        rows.append((k, text() + (f"\n{notices[family]}\n" + text() if family else "")))
        if family:
            want.add((k, 4, family))
    for k, line in enumerate(rights):
        rows.append((500 + k, text() + f"\n{line}\n" + text()))
        want.add((500 + k, 4, "unknown"))
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (902, "\n\n")], "doc_id long, text string")
    model = fit(spark, docs)
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in licence_notices(docs, model).collect()} == want
    assert licence_notices(docs.limit(0), fit(spark, docs.limit(0))).count() == 0


def test_wrapped_notices_in_the_sample(spark):
    wrapped = "Permission is hereby granted, free of charge, to any person obtaining a copy"
    rng = random.Random(3)
    text = lambda: " ".join(rng.choices("river stone walks to the old mill and any person of a village".split(), k=12))
    rows = [(k, "\n".join([text(), wrapped if k % 4 == 0 else text(), text()])) for k in range(120)] + [(200, "Released under the MIT License.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["paragraph"], r["family"]) for r in licence_notices(docs, fit(spark, docs)).collect()}
    assert found == {(k, 1, "MIT") for k in range(0, 120, 4)} | {(200, 0, "MIT")}


def test_every_paragraph_counts_in_training(spark):
    """Ordinary lines in the words of a template, a few among many other documents, are all seen."""
    alike = "The file may use a copy of this License you not obtain".replace("License", "one")  # made up from words of the Apache notice
    rows = [(k, "river stone walks to the old mill") for k in range(12_000)] + [(20_000 + k, f"{alike} {k}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in possible_notices(docs).collect()} == {20_000 + k for k in range(40)}
    assert licence_notices(docs, fit(spark, docs)).count() == 0


def test_threshold_from_all_rows(spark):
    held = spark.range(100_000).selectExpr("if(id < 99900, 0.25, 0.875) AS probability")
    assert _reached(held) == 0.25 and _reached(held.where("probability > 0.5")) == 0.875 and _reached(held.limit(0)) == 0
