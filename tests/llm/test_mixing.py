"""Targets by a plain reshare loop, and what the mix takes of each source."""

import random
from collections import defaultdict

import pytest

from casemesh.llm import mixing


def targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    full, left, total = {}, set(order), float(sum(sizes.values()))
    while True:
        rest = total - sum(full.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        over = {s for s in left if share[s] > 3 * sizes[s]}
        if not over:
            return full | share
        full |= {s: 3.0 * sizes[s] for s in over}
        left -= over


@pytest.mark.parametrize("group", [10_000, 5])
def test_totals_meet_targets(spark, group, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", group)
    rng = random.Random(4)
    rows = []
    for source, n in (("b", 300), ("a", 40), ("ä", 10), ("B", 100), (None, 30), ("c", 3), ("", 150), ("zero", 2)):
        for _ in range(n):
            size = 0 if source == "zero" else rng.choice([0, 1, 20, 20, 300, rng.randrange(1, 900)])
            rows.append((len(rows), " \n".join(["w"] * size), source, 0))
    rows += [rows[5], (None, "x y", "a", 1), (9999, None, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = sorted(map(tuple, mixing.mixed_sizes(docs.repartition(5)).collect()), key=str)
    assert len(found) == len(rows)
    sizes, taken, want = defaultdict(int), defaultdict(int), {}
    source_of = {r[0]: r[2] for r in rows}
    for i, size, source_size, target, t in found:
        s = source_of[i]
        sizes[s] += size
        taken[s] += t
        want[s] = (source_size, target)
        assert 0 <= t <= 3 * size
    expected = targets(sizes)
    for s, (source_size, target) in want.items():
        assert source_size == sizes[s] and target == pytest.approx(expected[s])
        assert abs(taken[s] - target) <= max(20, 0.01 * target)
    assert found == sorted(map(tuple, mixing.mixed_sizes(docs.repartition(3)).collect()), key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mixed_sizes(docs).count() == 0
