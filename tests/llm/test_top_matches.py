"""Top matches against a full sort of all scores."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemesh.llm.top_matches import top_matches


@pytest.mark.parametrize("zeros", [0.0, 0.8])
def test_equals_brute_force(spark, zeros):
    rng = random.Random(5)
    rows = [(k, [0.0 if rng.random() < zeros else rng.choice([-0.5, -0.013, 0.02, 0.4, 0.7]) for _ in range(6)]) for k in range(300)]
    rows += [(k, rows[0][1]) for k in range(300, 320)] + [(320, []), (350, [0.5, 0.25])]
    odd = [(400, None), (450, [1.0, None]), (500, [float("nan")]), (550, [float("inf")]), (None, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    got = sorted(tuple(r) for r in top_matches(frame.repartition(5), F.col("vec_id") % 50 == 0).collect())
    single = lambda x: math.floor(256 * float(np.float32(x)))
    ints = {k: [single(x) for x in v] for k, v in rows}
    want = []
    for q in (k for k in ints if k % 50 == 0):
        found = sorted((-sum(a * b for a, b in zip(ints[q], v)), k) for k, v in ints.items() if k != q)[:5]
        want += [(q, n + 1, k, -s) for n, (s, k) in enumerate(found)]
    assert got == sorted(want)


def test_few_rows(spark):
    frame = spark.createDataFrame([(0, [1.0]), (3, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_matches(frame, F.col("vec_id") % 50 == 0).collect()] == [(0, 1, 3, 131072)]
    assert top_matches(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_large_components(spark):
    frame = spark.createDataFrame([(0, [3e5, -4e6]), (1, [2e6, 1.0]), (2, [7e5, -9e5])], "vec_id long, embedding array<double>")
    want = [(0, 1, 2, 256**2 * (3 * 7 * 10**10 + 4 * 9 * 10**11)), (0, 2, 1, 256**2 * (6 * 10**11 - 4 * 10**6))]
    assert [tuple(r) for r in top_matches(frame, F.col("vec_id") == 0).orderBy("rank").collect()] == want
    with pytest.raises(Exception, match="too large for exact scores"):
        top_matches(frame.select("vec_id", F.transform("embedding", lambda x: x * 1e9).alias("embedding")), F.col("vec_id") == 0).collect()
