"""Benchmark overlap against a brute-force search of every window."""

import hashlib
import random
import re

import pytest

from casemesh.llm.benchmark_overlap import benchmark_overlap, overlap_digest, remove_overlap


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, length):
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, t in items:
            t = words(t)
            size = min(length, len(t))
            windows = {tuple(t[k : k + size]) for k in range(len(t) - size + 1)} if t else set()
            for k in range(len(w) - size + 1 if size else 0):
                if tuple(w[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        out[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def tables(seed):
    rng = random.Random(seed)
    some = lambda n: rng.choices(["Alpha", "beta", "GAMMA", "été", "x9", "delta", "eps", "zeta"], k=n)
    items = [(k, " ".join(some(rng.choice([1, 4, 9, 10, 11, 30])))) for k in range(3, 25)] + [(1, None), (2, " .. "), (30, "One-two  three")]
    items.append((31, items[5][1]))
    docs = [(k, rng.choice([" ", ", ", "\n"]).join(some(rng.randrange(40)) + words(rng.choice(items)[1]) + some(rng.randrange(9)))) for k in range(60)]
    return docs + [(60, None), (61, ""), (62, "say one two, three!")], items


@pytest.mark.parametrize("limit", [16 << 20, 400])
def test_digest_equals_brute_force(spark, limit, monkeypatch):
    docs, items = tables(limit)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in overlap_digest(frame, bench).collect()}
    assert got == brute(docs, items, 10)
    split = benchmark_overlap(frame, bench, index_bytes=limit)
    assert sorted(split.collect()) == sorted(benchmark_overlap(frame, bench).collect())


def test_removal(spark):
    passage = "the quick brown fox jumps over the lazy dog again"
    long = " ".join(f"w{k}" for k in range(30))
    rows = [(1, f"{long}. The Quick, brown fox jumps over the lazy dog AGAIN! End", "a"), (2, passage, "b"), (3, None, "c"), (None, "clean", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    bench = spark.createDataFrame([(7, passage)], "item_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in remove_overlap(docs, bench).collect()}
    assert got == {1: (f"{long}. ! End", "a"), 3: (None, "c"), None: ("clean", None)}
    assert remove_overlap(docs, bench.limit(0)).count() == 4
    assert overlap_digest(docs.limit(0), bench).count() == 0


def test_slices_of_the_benchmark_change_nothing(spark):
    docs, items = tables(5)
    rng = random.Random(5)
    docs = [(rng.choice([None, k // 2]), t) for k, t in docs]  # repeated and missing ids
    docs += [(900, " ".join([items[4][1], items[9][1], items[14][1], "and a few words"])), (900, "other text")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for find in (benchmark_overlap, remove_overlap):
        whole, sliced = (sorted(find(frame, bench, index_bytes=n).collect(), key=str) for n in (16 << 20, 300))
        assert whole == sliced
    assert benchmark_overlap(frame, bench, index_bytes=300).count() == len(docs)
