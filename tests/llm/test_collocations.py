"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from casemesh.llm import collocations as c


def brute(rows, least, best):
    """Every phrase, cut and longer phrase looked at one by one."""
    count, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        count.setdefault(lang, Counter())[tuple(words[i : i + k])] += 1
    out = []
    for lang, seen in count.items():
        common = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in common.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= seen[p[i:j]]}
        scored = []
        for p, a in common.items():
            if p not in covered:
                cuts = [(1000 * a * total[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        out += [(lang, n, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


# made-up texts: repeats, overlaps, a hot pair, other scripts, odd blanks, empty and null values
ROWS = [
    ("en", "New York is big. new york, is old; the New York Times of new york"),
    ("en", "a a a a a a b a a a! a a"),
    ("en", "a a a a a a b a a a! a a"),
    ("en", "the quick\tbrown fox  the quick brown fox the quick brown fox\x0cthe quick brown fox"),
    (None, "naïve Ärger naïve Ärger naïve ärger naïve Ärger"),
    ("und", "naïve Ärger"),
    ("de", "new york new york"),
    ("de", ""), ("de", None), ("fr", "..."), ("fr", " "),
]


@pytest.mark.parametrize("best", [3, 1000])
def test_equals_a_count_of_every_phrase(spark, best):
    docs = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "lang string, text string, n int, phrase string").repartition(3)
    got = sorted(map(tuple, c.collocations(docs, least=2, best=best).collect()))
    assert got == brute(ROWS, 2, best) and len(got) > 5


def test_split_stripes(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(draw.choice(["en", "de"]), " ".join(draw.choices(["ab", "cd", "ef.", "gh", "Ij"], [9, 3, 2, 1, 1], k=draw.randrange(60)))) for _ in range(80)]
    monkeypatch.setattr(c, "HELD", 40)
    monkeypatch.setattr(c, "WIDE", 50)
    # functions of a module that is pickled by value take its patched limit to the workers
    cloudpickle.register_pickle_by_value(c)
    try:
        docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
        got = sorted(map(tuple, c.collocations(docs, least=5).collect()))
    finally:
        cloudpickle.unregister_pickle_by_value(c)
    assert got == brute(rows, 5, 2000) and len(got) > 5


def test_rows_of_stripes_follow_the_texts():
    """A hundred times as many frequent prefixes in a task make no more rows than there are parts."""
    class Every:
        value = np.full(1 << (c.MARK_BITS - 3), 255, np.uint8)

    class Never:
        value = np.zeros(1 << (c.MARK_BITS - 3), np.uint8)

    text = " ".join(f"w{k * k % 9973}" for k in range(20_000))
    batch = pa.record_batch([pa.array(["en"]), pa.array([text])], ["lang", "text"])
    rows = pa.Table.from_batches(c._stripes(2, Every, Never, 16)([batch]))
    assert rows.num_rows == 16
    merged = pa.Table.from_batches(c._merge(1)(rows.to_batches()))
    assert sum(merged["n"].to_pylist()) == 19_999
    words = text.split()
    assert merged.num_rows == len(set(zip(words, words[1:])))


def test_scores_beyond_64_bits(spark):
    phrases = spark.createDataFrame([("en", "x y", 10**12, [10**12], [3 * 10**12])], "lang string, text string, n long, lefts array<long>, rights array<long>")
    sizes = spark.createDataFrame([("en", 10**13)], "lang string, words long")
    assert c._ranked(phrases, sizes, 5).first()["score"] == 1000 * 10**12 * 10**13 // (3 * 10**24)


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
