"""Nearest vectors against an exhaustive search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemesh.llm import near_vectors as v

SCHEMA = "vec_id long, embedding array<float>, score string, list int"  # names that the search uses itself


def table(spark, rows):
    return spark.createDataFrame([(i, x if x is None else [float(c) for c in x], "s", 1) for i, x in rows], SCHEMA).repartition(5)


def exact(x, queries, k=5):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit[queries] @ unit.T
    near[np.arange(len(queries)), queries] = -2
    return [list(np.lexsort((np.arange(len(x)), -row.round(12)))[:k]) for row in near]


@pytest.mark.parametrize("kind", ["groups", "no groups"])
def test_recall_and_scores(spark, kind):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(5000, 24)).astype(np.float32)
    if kind == "groups":
        x = x / 4 + draw.normal(size=(30, 24))[np.minimum(draw.integers(45, size=5000), 29)]  # a third in one group
    x = x.astype(np.float32).astype(float)
    got = v.near_vectors(table(spark, enumerate(x)), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    want = exact(x, np.arange(0, 5000, 50))
    assert [(r.query_id, r["rank"]) for r in got] == [(q, k) for q in range(0, 5000, 50) for k in range(1, 6)]
    hits = sum(r.vec_id in want[r.query_id // 50] for r in got)
    assert hits >= 0.93 * len(got)
    for r in got:
        a, b = x[r.query_id], x[r.vec_id]
        assert r.score == pytest.approx(a @ b / np.sqrt((a @ a) * (b @ b)), abs=1e-12)


def test_abandons_most_far_candidates_early():
    draw = np.random.default_rng(1)
    columns = draw.normal(size=(256, 2000))
    columns /= np.linalg.norm(columns, axis=0)
    query = columns[:, 0]
    assert list(v.scan(columns, query, np.arange(2000), 0.5)) == [0]
    read = columns.copy()
    read[64:] = np.nan  # what a candidate holds after its first blocks is not looked at
    assert len(v.scan(np.ascontiguousarray(read), query, np.arange(1, 2000), 0.5)) == 0


def test_ties_copies_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1, 0]), (5, [1, 0]), (3, [2, 0]), (3, [2, 0]), (4, [0, 1]), (6, [-1, 0]), (50, [1]), (7, [0, 0]), (8, None), (9, [nan, 1]), (10, [inf, 0]), (None, [1, 0]), (100, []), (0, [1, 0])]
    got = v.near_vectors(table(spark, rows), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, round(r.score, 6)) for r in got] == [
        (0, 3, 1), (0, 3, 1), (0, 5, 1), (0, 50, 1), (0, 4, 0), (50, 0, 1), (50, 0, 1), (50, 3, 1), (50, 3, 1), (50, 5, 1)
    ]


def test_few_and_no_rows(spark):
    assert [r.vec_id for r in v.near_vectors(table(spark, [(0, [1, 0]), (1, [0, 1])]), F.col("vec_id") == 0).collect()] == [1]
    assert v.near_vectors(table(spark, []), F.col("vec_id") == 0).collect() == []
    assert v.near_vectors(table(spark, [(0, [0, 0])]), F.col("vec_id") == 0).collect() == []
