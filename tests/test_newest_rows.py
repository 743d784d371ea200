"""The newest row of each key."""

from casemesh.operators.dedup import latest_by_key


def test_the_greatest_row_wins_and_null_is_lowest(spark):
    rows = [(1, 5, "a", None), (1, 5, "b", None), (1, None, "z", 9), (2, None, None, 1), (2, None, None, 3), (None, 1, "n", 1)]
    df = spark.createDataFrame(rows, "k int, t int, text string, more int")
    for order in (["t", "text"], ["t", "k", "t"], [df.t, df.text]):
        got = latest_by_key(df, ["k"], order)
        assert got.columns == df.columns
        assert {tuple(r) for r in got.collect()} == {(1, 5, "b", None), (2, None, None, 3), (None, 1, "n", 1)}


def test_a_column_that_orders_rows_moves_once(spark):
    df = spark.createDataFrame([(1, 5, "a")], "k int, t int, text string")
    plan = latest_by_key(df, ["k"], ["t", *df.columns])._jdf.queryExecution().optimizedPlan().toString()
    packed = next(line[line.index("max(") :] for line in plan.splitlines() if "max(" in line)
    assert packed.count("text#") == 1
