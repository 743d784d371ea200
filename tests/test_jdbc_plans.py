"""JDBC read slicing (no database needed)."""

from casemesh.settings import LoadWindow
from casemesh.sinks.jdbc import create_column_types
from casemesh.sources.jdbc import window_predicates


def test_window_predicates_cover_window_in_column_format():
    w = LoadWindow.of("2023-07-17 00:00:00", "2023-07-19 00:00:00")
    assert window_predicates("GXSJ", w, "compact") == [
        "GXSJ >= '20230717000000' AND GXSJ < '20230718000000'",
        "GXSJ >= '20230718000000' AND GXSJ < '20230719000000'",
    ]
    assert window_predicates("SLRQ", w, "dashed", days_per_slice=7) == [
        "SLRQ >= '2023-07-17 00:00:00' AND SLRQ < '2023-07-19 00:00:00'"
    ]


def test_text_columns_are_not_cut(spark):
    frame = spark.createDataFrame([], "id bigint, note string, code string")
    assert create_column_types(frame, {"code": "VARCHAR(2)"}) == "id BIGINT, code VARCHAR(2)"
