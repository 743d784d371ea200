"""Repeated byte strings against a brute-force count of every window."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from casemesh.llm import repeated_bytes
from casemesh.llm.repeated_bytes import remove_repeats, repeat_digest
from casemesh.llm.suffix_array import common_prefixes, suffix_order


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    times = Counter(t[k : k + length] for t in data for k in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if times[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return out


def corpus(seed):
    rng = random.Random(seed)
    some = lambda n: "".join(rng.choices("abcdefghij é\n", k=n))
    passages = [some(n) for n in (150, 199, 200, 201, 260, 700, 3000)]
    texts = [None, "", "x" * 900, "ab" * 300, some(5000)]
    for _ in range(60):
        texts.append("".join(rng.choice([some(rng.randrange(1, 300)), rng.choice(passages)]) for _ in range(rng.randrange(1, 6))))
    copy = list(texts[-1] + texts[-2])
    for _ in range(12):
        edited = list(copy)
        edited[rng.randrange(len(edited))] = "#"
        texts.append("".join(edited))
    return texts + [texts[10], texts[10], texts[4]]


@pytest.mark.parametrize("share", [2048, 3])
def test_digest_equals_brute_force(spark, share, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "PART", 500)
    texts = corpus(share)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = [tuple(r)[1:] for r in sorted(repeat_digest(docs, share=share).collect())]
    assert got == brute(texts, 200)


def test_suffix_array_sorts_and_measures():
    rng = np.random.default_rng(1)
    data = np.concatenate([rng.integers(97, 99, 3000), np.full(500, 97), rng.integers(97, 123, 2000)]).astype(np.uint8)
    data = np.concatenate([data, data[100:900]])
    order = suffix_order(data)
    text = data.tobytes()
    assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:])
    shared = common_prefixes(data, order, 200)
    for k in range(1, len(order), 7):
        a, b = text[order[k - 1] :][:200], text[order[k] :][:200]
        assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_removal_keeps_rows_columns_and_whole_characters(spark):
    passage = "é" * 50 + "".join(chr(97 + k % 26) * (k % 5 + 1) for k in range(90))
    rows = [(1, "one " + passage, "x"), (2, passage + " two", None), (None, None, "y"), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string")
    got = {r[0]: tuple(r)[1:] for r in remove_repeats(docs).collect()}
    assert got == {1: ("one ", "x"), 2: (" two", None), None: (None, "y"), 3: ("", "z")}
    assert remove_repeats(docs.limit(0)).count() == 0


def test_tasks_search_many_texts_in_little_memory():
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefgh ", k=4000)) for _ in range(1000)]
    batch = pa.record_batch([pa.array(range(1000), pa.int64()), pa.array(texts)], ["doc", "text"])
    rows = [(k, 0, k, False, False, t.encode()) for k, t in enumerate(texts[:500])]
    shards = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), repeated_bytes._CUT.types)], schema=repeated_bytes._CUT)
    for search, given in ((repeated_bytes._find_segments(200), batch), (repeated_bytes._search_shards(200, 1), shards)):
        tracemalloc.start()
        for _ in search([given]):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 64 << 20
