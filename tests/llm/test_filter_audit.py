"""The filter audit against applying the filters document by document, in every order."""

import itertools
import re
from collections import Counter

from casemesh.llm import filter_audit as a
from casemesh.session import fresh_folder


def fails(doc, docs):
    _, _, text = doc
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    found = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any((t or "") == text and i < doc[0] for i, _, t in docs),
    }
    return {f for f, failed in found.items() if failed}


def brute(docs, labels):
    out = []
    for part in {s or "" for _, s, _ in docs}:
        own = [(d[0], fails(d, docs)) for d in docs if (d[1] or "") == part]
        shapley, rows = Counter(), []
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i, failed in left if f in failed]
                redundant = sum(f in failed for _, failed in own) - len(gone)
                left = [x for x in left if f not in x[1]]
                shapley[f] += len(gone)
                lost = [sum(labels.get(i, (0, 0))[k] for i in gone) for k in (0, 1)]
                rows.append((f, (part, "".join(order), step, len(left), len(gone), redundant, sum(failed == {f} for _, failed in own), *lost)))
        out += [(*row, shapley[f]) for f, row in rows]
    return sorted(out)


# made-up texts: each filter alone, several together, blanks of all kinds, copies across parts, empty and null ones
LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [LONG, LONG + " #", "A" * 40 + LONG, "same " * 60, f"\x0b{LONG}\t", "", None, "Ä É " + LONG, LONG + "\x1cx", "short $ TEXT"]
DOCS = [(i * 7 % 41, ["s1", "s2", None, ""][i % 4], TEXTS[i * i % len(TEXTS)]) for i in range(40)]
LABELS = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 41, 2)}


def test_any_arrival_order_and_later_files(spark):
    labels = spark.createDataFrame([(i, *q) for i, q in LABELS.items()], "doc_id long, quality int, toxic int")
    for docs in (DOCS, DOCS[::-1]):
        path, folder = fresh_folder(spark, "docs") + "/documents.parquet", fresh_folder(spark, "audit")

        def arrive(rows):
            spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, mask int").coalesce(1).write.mode("append").parquet(path)

        for at in range(0, 30, 10):
            arrive(docs[at : at + 10])
        first = a.filter_audit(spark, path, labels, folder, batches=3)
        assert sorted(map(tuple, first.collect())) == brute(docs[:30], LABELS)
        assert len(a.Audit(spark, folder).fs.list_names(f"{folder}/commits")) >= 3
        arrive(docs[30:])
        again = sorted(map(tuple, a.filter_audit(spark, path, labels, folder).collect()))
        assert again == brute(docs, LABELS) and len(again) == 3 * 600
        assert sorted(map(tuple, a.filter_audit(spark, path, labels, folder).collect())) == again


def test_repeated_batch_counts_once(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    audit = a.Audit(spark, fresh_folder(spark, "audit"))
    add = audit._add(labels)
    docs = spark.createDataFrame(DOCS, "doc_id long, source string, text string")
    add(docs, 0)
    once = sorted(map(tuple, audit.counts().collect()))
    add(docs, 0)
    assert sorted(map(tuple, audit.counts().collect())) == once


def test_repeated_rows_null_ids_and_empty_table(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    path = fresh_folder(spark, "docs") + "/documents.parquet"
    spark.createDataFrame([(1, "s", LONG), (1, "s", LONG), (None, "s", LONG)], "doc_id long, source string, text string").write.parquet(path)
    row = a.filter_audit(spark, path, labels, fresh_folder(spark, "audit")).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (1, 2, 1, 1)
    none = fresh_folder(spark, "docs") + "/documents.parquet"
    spark.createDataFrame([], "doc_id long, source string, text string").write.parquet(none)
    assert a.filter_audit(spark, none, labels, fresh_folder(spark, "audit")).collect() == []
