"""The n-gram join against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from casemesh.llm import similar_texts as similar
from casemesh.llm.similar_texts import similar_texts


def brute(rows, words, num, den):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            both = len(sets[x] & sets[y])
            if x < y and both and den * both >= num * len(sets[x] | sets[y]):
                a, b = sorted((find(x), find(y)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    rows, i = [], 0
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([2, 8, 60, 120]))
        for _ in range(rng.choice([1, 1, 2, 12])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((i, " ".join(text)))
            i += 1
    return rows + [(i, None), (i + 1, ""), (i + 2, " \n\t"), (i + 3, "One"), (i + 4, "one"), (i + 5, "ÉCOLE x"), (i + 6, "école x")]


@pytest.mark.parametrize("words, num, den, block", [(3, 9, 10, 2048), (5, 4, 5, 2048), (3, 9, 10, 4)])
def test_classes_equal_brute_force(spark, words, num, den, block):
    rows = corpus(words + block)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r[0]: (r[1], r[2]) for r in similar_texts(docs, words, num, den, block=block).collect()}
    assert got == brute(rows, words, num, den)


def test_clashing_columns_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (2, "a b c d", None), (None, "z z", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    got = sorted(similar_texts(docs).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 1, None)]
    assert similar_texts(docs.limit(0)).count() == 0


def test_one_id_with_different_texts(spark):
    long = " ".join(f"w{k}" for k in range(40))
    near = long + " end"
    rows = [(5, long), (5, "p q r s t u"), (5, "p q r s t v"), (7, near), (9, "some other text of seven words")]
    got = sorted(tuple(r) for r in similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(5, 2, 5), (5, 2, 5), (5, 36, 5), (7, 37, 5), (9, 2, 9)]


def test_single_links_between_classes_of_a_large_key(spark):
    # each text has nine of thirteen words, all but the listed ones; texts with eight words in common link
    left_out = {
        24: """17bc 039a 578a 4689 136c 0368 68bc 028c 589c 678c 23bc 059c 257a 59ac 589a 478c 679b 138b 15ac 058a
            027b 24ac 014c 045b 579b 15ab 479c 389c 1679 245c 2abc 589b 279b 4578 0457 126c 047b 58ab 1459 146c""",
        36: """456b 028a 156b 024a 1357 158a 356a 69bc 467c 46bc 478a 345b 0389 014a 68ac 248b 359c 0567 378c 05ac
            478a 135c 279a 14ab 27bc 489b 0378 147b 035c 469c 267c 369a 156b 457c 0238 078a 468c 0457 046c 78bc""",
    }
    texts = [" ".join(f"g{g}w{k}" for k in range(13) if f"{k:x}" not in out) for g, outs in left_out.items() for out in outs.split()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r[0]: (r[1], r[2]) for r in similar_texts(docs, 1, 4, 5, block=8).collect()}
    assert got == brute(list(enumerate(texts)), 1, 4, 5)


def _block_of(sets, num, den):
    """One key's nodes, as the candidate search gets them."""
    same = len(sets)
    columns = {
        "node": pa.array(range(same), pa.int64()),
        "key": pa.array([7] * same, pa.int64()),
        "block": pa.array([0] * same, pa.int32()),
        "part": pa.array([0] * same, pa.int32()),
        "root": pa.array(range(same), pa.int64()),
        "home": np.ones(same, dtype=bool),
        "n": pa.array([len(s) for s in sets], pa.int64()),
        "point": [np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=64).astype("<u2").tobytes() for s in sets],
        "parity": [similar._parity(s, num, den) for s in sets],
    }
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})


def test_unrelated_long_texts_with_a_common_passage_are_no_candidates():
    rng = np.random.default_rng(3)
    grams = lambda n: rng.integers(0, (1 << 64) - 1, n, dtype=np.uint64)
    passage = grams(30)
    sets = [np.unique(np.append(grams(6000), passage)) for _ in range(40)]
    sets.append(np.append(sets[0][300:], np.uint64(5)))  # a near copy
    found = [tuple(r.values()) for b in similar._candidates(4, 5, 0, 50)(iter([_block_of(sets, 4, 5)])) for r in b.to_pylist()]
    assert found == [(0, 40, False)]


def test_parities_differ_in_no_more_bits_than_the_sets_in_ngrams():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (1, 40, 700, 5000, 90_000)]
    sets += [s[len(s) // 9 :] for s in sets] + [np.append(s, np.uint64(11)) for s in sets]
    i, j = np.triu_indices(len(sets), 1)
    bound = similar._differing([similar._parity(s, 4, 5) for s in sets], i, j)
    differing = [len(np.setxor1d(sets[a], sets[b])) for a, b in zip(i, j)]
    assert (bound <= differing).all() and bound.any()
