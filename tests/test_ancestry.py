"""Ancestor walk on made-up hierarchies with cycles, missing parents and long chains."""

from casemesh.operators.ancestry import ancestors


def walk(spark, edges):
    df = spark.createDataFrame(edges, "id bigint, parent_id bigint")
    return sorted(tuple(r) for r in ancestors(df).collect())


def test_chain_cycle_missing_parent(spark):
    edges = [(1, 2), (2, 3), (3, None), (4, 5), (5, 4), (6, 99), (7, 7), (8, 4)]
    assert walk(spark, edges) == [
        (1, 2, 1), (1, 3, 2), (2, 3, 1), (4, 5, 1), (5, 4, 1), (6, 99, 1), (8, 4, 1), (8, 5, 2),
    ]


def test_long_chain_is_followed_to_the_top(spark):
    n = 30
    edges = [(i, i + 1) for i in range(n)] + [(n, None)]
    got = walk(spark, edges)
    assert (0, n, n) in got and len(got) == n * (n + 1) // 2
